"""Exact Jaccard self-join of texts on word shingles, by prefix filtering.

Two shingle sets of Jaccard similarity t or more differ in few members, so if
the members of both are put in one global order, both sets have a common
member among their first few (the prefix), and k common members if the prefix
is made k - 1 longer.  The join uses this twice:

1. In hash order, prefixes are short samples of the sets.  A set whose sampled
   members hardly occur elsewhere has no partner and leaves the join; with
   real text that is nearly all of it, and only the samples are shuffled.
2. The sets that are left are ordered from rare to frequent shingles.  Each is
   indexed under the rare shingles of its prefix, one at a time, and under
   combinations of two of its frequent shingles, so that a passage that many
   documents share doesn't bring them all together.

Sets that meet under an index key belong to one family, directly or over
others; partners always do.  Families are cut into chunks of bounded size, every
two chunks of a family are compared exactly, and each comparison returns a few
links that connect what is linked, never all pairs.  Equal sets count as one
from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import rows_of, small_side, staged, with_library
from rollcall.llm.components import merge_labels

#: Occurrences from which a shingle counts as frequent.
FREQUENT = 128
#: Sets of a family that one task compares with as many others, and shingles
#: that it counts at a time.
CHUNK, WIDTH = 1024, 4096
#: Bytes of a text that are cut into words at a time.
BLOCK_BYTES = 1 << 22


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, A-Z lower-cased."""
    data = text.encode().lower()  # bytes.lower and bytes.split know ASCII only
    found, start = [], 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and data[end:end + 1].strip():
            end += 1
        words = data[start:end].split()
        found.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words.  A
    shorter text is one shingle; a text without words has none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _row_key() -> Column:
    """Tells rows apart where a doc_id is missing or repeated."""
    return F.xxhash64("doc_id", "text").alias("row")


def _needed(size: int, percent: int) -> int:
    """Members that a set of this size must share with any partner."""
    return -(-size * percent // 100)


def _sampled(size: int) -> int:
    """Common members that the hash-ordered prefixes of partners hold."""
    return 1 + size // 20


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: set size, a 128-bit digest of the set and its hash-ordered prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            sets = [shingle_set(r["text"], words) for r in rows]
            heads = [s[:len(s) - _needed(len(s), percent) + _sampled(len(s))] for s in sets]
            ends = np.cumsum([0, *map(len, heads)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["doc_id"] for r in rows], pa.int64()),
                 pa.array([r["row"] for r in rows], pa.int64()),
                 pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate(heads).view(np.int64)))],
                ["doc_id", "row", "n_shingles", "node", "head"])

    rows = docs.select(F.col("doc_id").cast("long"), _row_key(), "text")
    return rows.transform(with_library).mapInArrow(
        run, "doc_id long, row long, n_shingles long, node binary, head array<long>")


def _shared(tokens: DataFrame) -> DataFrame:
    """The shingles that two or more sets have, with their number of sets."""
    return tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")


def _survivors(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with enough sampled shingles that occur in other sets too."""
    tokens = sets.select("node", "row", "n_shingles", F.explode("head").alias("token"))
    shared = staged(_shared(tokens).select("token"), "shared-shingles")
    least = F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 20) + 1
    return (
        tokens.join(small_side(shared), "token")
        .groupBy("node", "row", "n_shingles").agg(F.count("*").alias("found"))
        .where(F.col("found") >= least)
        .select("node", "row")
    )


def _full_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """(node, tokens) for the whole sets of the chosen rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            sets = [shingle_set(r["text"], words) for r in rows]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["node"] for r in rows], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate(sets).view(np.int64)))],
                ["node", "tokens"])

    rows = docs.select(_row_key(), "text").join(chosen, "row").select("node", "text")
    return rows.transform(with_library).mapInArrow(run, "node binary, tokens array<long>")


def _index(members: DataFrame, percent: int) -> DataFrame:
    """Index keys of each set: its prefix's rare shingles, and combinations of
    two frequent ones.  ``members`` has each set's shared shingles, rare first.

    A set's unshared shingles come first in the order, so they use up the
    prefix; partners have two common shingles in prefixes one longer, which
    are both frequent if neither is found under a rare one.
    """
    free = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    room = (free + 2 - (F.col("n_shingles") - F.size("shared"))).cast("int")
    prefix = members.select("node", "n_shingles", F.slice("shared", 1, room).alias("prefix"))
    rare = F.transform(F.filter("prefix", lambda t: t["sets"] < FREQUENT), lambda t: t["token"])
    often = F.transform(F.filter("prefix", lambda t: t["sets"] >= FREQUENT), lambda t: t["token"])
    lists = prefix.select("node", "n_shingles", rare.alias("rare"), often.alias("often"))
    single = lists.select("node", "n_shingles", F.explode("rare").alias("key"))
    first = lists.select("node", "n_shingles", "often", F.posexplode("often").alias("at", "one"))
    pairs = first.select(
        "node", "n_shingles", "one",
        F.explode(F.slice("often", F.col("at") + 2, F.size("often"))).alias("two"),
    ).select("node", "n_shingles", F.xxhash64("one", "two").alias("key"))
    return single.unionByName(pairs)


def _connected(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it can reach over links among ``sets``."""
    tokens, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    met = times[place] > 1
    column = (np.cumsum(times > 1) - 1)[place[met]]
    owner = owner[met]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((times > 1).sum()), WIDTH):
        low, high = np.searchsorted(column, [start, start + WIDTH])
        has = np.zeros((len(sets), min(WIDTH, int(column[high - 1]) - start + 1)), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    linked = common * 100 >= (sizes[:, None] + sizes[None, :] - common) * percent
    np.fill_diagonal(linked, True)
    reach = np.arange(len(sets))
    while True:
        nearer = np.where(linked, reach[None, :], len(sets)).min(axis=1)
        if (nearer == reach).all():
            return reach
        reach = nearer


def _linked(members: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Component labels (``node``, ``label``) of the sets in ``members``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        reach = _connected(group["n_shingles"].to_numpy(np.float32), list(group["tokens"]), percent)
        apart = reach != np.arange(len(reach))
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"a": nodes[apart], "b": nodes[reach[apart]]})

    alone = members.select("node", F.col("node").alias("label"))
    first = index.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last"))
    meetings = index.join(first.where("b <> last").select("key", "b"), "key")
    families = merge_labels(alone, meetings.select(F.col("node").alias("a"), "b"))
    sizes = families.groupBy("label").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"), F.count("*").alias("n"))
    sizes = staged(sizes.where("n > 1").drop("n"), "families")
    own = F.pmod(F.xxhash64("node"), F.col("chunks"))
    placed = families.join(sizes, "label").select("node", "label", "chunks", own.alias("own"))
    both = placed.select(
        "node", "label", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    sets = members.select("node", "n_shingles", F.transform("shared", lambda t: t["token"]).alias("tokens"))
    links = (
        both.join(sets, "node")
        .groupBy("label", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .applyInPandas(compare, "a binary, b binary")
    )
    return merge_labels(alone, links)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of Jaccard similarity >= percent/100.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text``; others
    are not read): ``doc_id``, ``n_shingles`` (size of its set of distinct
    shingles) and ``component_id``, the smallest doc_id that can be reached over
    links, its own included.  Null, empty and blank texts have no shingles and
    no links.  Equal texts are linked; a null doc_id stays null and takes the
    smallest id of its group, null if there is none.
    """
    rows = staged(_signatures(docs, words, percent), "shingle-signatures")
    texts = rows.where("n_shingles > 0")
    first = texts.groupBy("node").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.select("node", "row").join(first, "node").where("row <> first").select("row").distinct()
    sets = texts.join(small_side(staged(copies, "shingle-copies")), "row", "left_anti")
    chosen = staged(_survivors(sets, percent), "shingle-survivors")
    full = staged(_full_sets(docs, small_side(chosen), words), "shingle-sets")
    if full.count() > chosen.count():  # rows that are repeated as a whole
        full = staged(full.dropDuplicates(["node"]), "shingle-sets")
    each = full.select(
        "node", F.size("tokens").cast("long").alias("n_shingles"), F.explode("tokens").alias("token"))
    members = staged(
        each.join(_shared(each), "token")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("shared"))
        .where(F.size("shared") * 100 >= F.col("n_shingles") * percent), "shingle-members")
    labels = _linked(members, staged(_index(members, percent), "shingle-index"), percent)
    groups = texts.select("doc_id", "n_shingles", "node").join(small_side(labels), "node", "left")
    groups = groups.withColumn("label", F.coalesce("label", "node"))
    least = groups.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    linked = groups.join(least, "label").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def similar_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), words=4, percent=85)
