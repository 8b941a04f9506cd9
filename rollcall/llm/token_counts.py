"""Token totals by source, language and tokenizer version, kept by deltas.

A corpus changes by batches of inserts, deletes and revisions.  A batch is
reduced to signed sums before anything is stored, and the totals are the sums
of all batches, so that a change costs its own texts and never a recount.

Every attempt to commit a batch writes a folder of its own in the store.  Of
the attempts with the same batch id, readers take one complete attempt, so a
retried, repeated or broken-off commit counts once and nothing is deleted.
"""

from __future__ import annotations

import base64
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.byte_bpe import PATTERN, blocks
from rollcall.llm.common import rows_of, staged, with_library

KEYS = ["source", "lang", "tokenizer"]
STORED = "batch string, attempt string, parts long, source string, lang string, tokenizer string, docs long, tokens long"


def signed_sums(changes: DataFrame, tokenizer: str, rank_file: bytes) -> DataFrame:
    """Sums of a batch of changes by source and language.

    ``changes`` has ``text``, ``source``, ``lang`` and ``sign``: +1 for an added
    text, -1 for a removed one; a revision is both.  Returns KEYS, ``docs`` and
    ``tokens``.  A null or empty text is a document without tokens; null sources
    and languages form groups of their own.  Each task sums before the shuffle.
    """
    held = changes.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, held.value.splitlines())}
        codec = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for rows in rows_of(batches, 2048):
            sums = defaultdict(lambda: [0, 0])
            for r in rows:
                group = sums[r["source"], r["lang"]]
                group[0] += r["sign"]
                group[1] += r["sign"] * sum(len(codec.encode_ordinary(b)) for b in blocks(r["text"] or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()),
                 pa.array([v[0] for v in sums.values()], pa.int64()),
                 pa.array([v[1] for v in sums.values()], pa.int64())],
                ["source", "lang", "docs", "tokens"])

    parts = changes.select("source", "lang", F.col("sign").cast("int"), "text").transform(with_library).mapInArrow(
        run, "source string, lang string, docs long, tokens long")
    return parts.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


def commit_batch(store: str, batch: str, sums: DataFrame) -> None:
    """Add a batch's signed sums to the store, once for each batch id."""
    spark = sums.sparkSession
    if not _complete(_stored(spark, store)).where(F.col("batch") == batch).isEmpty():
        return
    sums = staged(sums, "token-deltas")
    attempt = uuid.uuid4().hex
    sums.select(
        F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.lit(sums.count()).alias("parts"),
        *KEYS, "docs", "tokens").write.parquet(f"{store}/attempt-{attempt}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``docs`` and ``tokens`` by KEYS; groups with neither are left out."""
    return (
        _complete(_stored(spark, store)).groupBy(*KEYS)
        .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .where("docs <> 0 OR tokens <> 0")
    )


def _stored(spark: SparkSession, store: str) -> DataFrame:
    """All rows in the store; none before its first commit."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/attempt-*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(f"{store}/attempt-*")


def _complete(rows: DataFrame) -> DataFrame:
    """The rows of one complete attempt for every batch."""
    whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("parts").alias("due"))
    chosen = whole.where("n = due").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch", "attempt"])
