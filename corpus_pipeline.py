"""From raw documents to token ids: the stages of the training corpus.

Every stage works on all documents that the one before it kept, written as
Parquet in between.  All but the last return the columns of ``documents``, and any
others, unchanged.  Null and empty texts go in the first stage.  Rows with a null or
repeated doc_id are documents of their own; rows that are equal in id, text and
language stay or go together until one of them is left with the near copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import byte_bpe, jaccard_join, language_id, language_model, mixing
from rollcall.llm.common import free_name, small_side, staged


def _row_key() -> Column:
    """Stands for the doc_id in the operators, as a doc_id may be missing or repeated."""
    return F.xxhash64("doc_id", "text", "lang")


def _without(docs: DataFrame, keys: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` without (or, by a semi join, only with) the rows of ``keys``."""
    name = free_name(docs, "row_key")
    keys = staged(keys.select(F.col("doc_id").alias(name)).distinct(), "row-keys")
    return docs.join(small_side(keys), _row_key() == F.col(name), how)


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and those between two languages."""
    found = language_id.predict(docs.withColumn("doc_id", _row_key()), language_id.train(docs))
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | F.col("ambiguous")))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that read unlike the trusted text of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id", "quality")
    known = staged(labels.distinct(), "trusted-labels")
    keys = docs.select("doc_id", _row_key().alias("key")).join(small_side(known), "doc_id")
    trusted = keys.select(F.col("key").alias("doc_id"), "quality")
    verdicts = language_model.judge_texts(docs.withColumn("doc_id", _row_key()), trusted)
    return _without(docs, verdicts.where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    groups = staged(jaccard_join.similar_groups(docs.withColumn("doc_id", _row_key())), "groups")
    rest = _without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    once = _without(rest, repeated)
    again = _without(rest, repeated, "left_semi").dropDuplicates(["doc_id", "text", "lang"])
    return once.unionByName(again)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that toxic text is 1% of the tokens; junk has
    gone before."""
    known = mixing.quality_domains(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.repeat_by_rate(docs, mixing.mix_documents(docs, known, {"clean": 0.99, "toxic": 0.01}))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of the bytes they decode to."""
    return byte_bpe.round_trip(docs, byte_bpe.read_ranks()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("recognise_language", recognise_language),
    ("filter_quality", filter_quality),
    ("drop_near_copies", drop_near_copies),
    ("mix_domains", mix_domains),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
