"""A Merkle manifest of a corpus: one root digest, and a proof for every document.

Each document is a leaf.  The leaves of a language, by id, form a tree in which
every FAN neighbours have a parent; the languages' roots form another.  Nodes are
kept in append logs, written in the order in which they are complete (postorder).
A builder covers SPAN aligned leaves and writes one segment of the log, so that any
number of builders work side by side; the roots of their segments are the leaves of
the next log.  As all subtrees but the last are full, a node's place in its segment
follows from the sizes of the subtrees before it, and a proof is read from there
without a search.

Digests are lowercase hex sha256 of texts; a parent's text is that of its children's
digests.  Null values are leaves' values like any other, rows with equal ids are
ordered by their digests, and an empty table has no rows in its manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import small_side, staged, with_library
from rollcall.operators.ranking import ordered_index

#: Children of a node, levels that one builder covers, and its leaves.
FAN, LEVELS = 8, 4
SPAN = FAN**LEVELS
#: Columns that a document's leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What stands beside a node on each level up to the root, from below.
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text; nulls as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    return next(h for h in range(64) if FAN**h >= leaves)


def write_log(leaves: list[str], height: int) -> list[str]:
    """All nodes up to ``height``, in the order in which they are complete."""
    log, runs = [], [[] for _ in range(height + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs[:height]:
            run.append(node)
            if len(run) < FAN and number < len(leaves):
                break
            node = _digest(run)
            log.append(node)
            run.clear()
    return log


def log_place(level: int, index: int, leaves: int) -> int:
    """Where a node stands in the log: after its last leaf, the subtrees that
    were complete before that, and its own lower levels."""
    last = min((index + 1) * FAN**level, leaves) - 1
    return level + sum(last // FAN**k for k in range(height_of(leaves) + 1))


def read_proofs(log: list[str], leaves: int, height: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf, the siblings on every level, followed by those ``above`` the log."""
    proofs = [above]
    for level in reversed(range(height)):
        nodes = -(-leaves // FAN**level)
        found = []
        for start in range(0, nodes, FAN):
            run = [log[log_place(level, i, leaves)] for i in range(start, min(start + FAN, nodes))]
            for i in range(len(run)):
                found.append([{"left": "".join(run[:i]), "right": "".join(run[i + 1:])}, *proofs[start // FAN]])
        proofs = found
    return proofs


def _height(size: int, leaves: int) -> int:
    """Levels of a segment with so many leaves, in a tree that has ``size`` there."""
    return LEVELS if size > SPAN else height_of(leaves)


def _write_segment(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("index")
    size = rows["size"][0].as_py()
    log = write_log(rows["node"].to_pylist(), _height(size, rows.num_rows))
    return pa.table({"tree": rows["tree"][:1], "segment": rows["segment"][:1], "size": rows["size"][:1],
                     "log": pa.array([log], pa.list_(pa.string()))})


def append_logs(items: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Layers of (items, segments) for trees with the leaves ``items``: ``tree``,
    ``size`` (its leaves), ``index`` (from 0) and ``node`` (digest)."""
    layers, most = [], items.agg(F.max("size")).first()[0] or 0
    while most:
        items = items.withColumn("segment", F.floor(F.col("index") / SPAN)).transform(with_library)
        segments = staged(
            items.select("tree", "segment", "size", "index", "node").groupBy("tree", "segment").applyInArrow(
                _write_segment, "tree long, segment long, size long, log array<string>"), "manifest-log")
        layers.append((items, segments))
        items = segments.where(F.col("size") > SPAN).select(
            "tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("segment").alias("index"),
            F.element_at("log", -1).alias("node"))
        most = -(-most // SPAN) if most > SPAN else 0
    return layers


def tree_roots(layers: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(tree, node) of each tree's root."""
    tops = [s.where(F.col("size") <= SPAN).select("tree", F.element_at("log", -1).alias("node")) for _, s in layers]
    return reduce(DataFrame.unionByName, tops)


def _reader(names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds proofs to the rows of a segment, keeping the columns ``names``."""

    def run(rows: pa.Table, head: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        size, leaves = rows["size"][0].as_py(), rows.num_rows
        proofs = read_proofs(head["log"][0].as_py(), leaves, _height(size, leaves), head["proof"][0].as_py())
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return rows.select(names).append_column("proof", pa.array(proofs, kind))

    return run


def prove(layers: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The lowest layer's items with their ``proof``; ``above`` has the ``proof`` of each tree's root."""
    lower = None
    for items, segments in reversed(layers):
        heads = segments.where(F.col("size") <= SPAN).join(above.select("tree", "proof"), "tree")
        if lower is not None:
            inner = lower.select("tree", F.col("index").alias("segment"), "proof")
            heads = heads.unionByName(segments.where(F.col("size") > SPAN).join(inner, ["tree", "segment"]))
        kept = items.drop("segment")
        schema = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes)
        lower = items.groupBy("tree", "segment").cogroup(heads.groupBy("tree", "segment")).applyInArrow(
            _reader(kept.columns), f"{schema}, proof {PROOF}")
    return lower


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def corpus_proofs(docs: DataFrame, **carried: Column) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of its language),
    ``root``, ``proof`` and the ``carried`` columns.

    A document belongs to the corpus of a root if ``fold`` of its digest and its
    proof gives that root.
    """
    leaves = docs.select("doc_id", "lang", leaf_digest(*FIELDS).alias("node"), *(c.alias(n) for n, c in carried.items()))
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "node")]
    ranged = staged(leaves.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "manifest-leaves")
    numbered = staged(ordered_index(ranged, order, F.col("part"), "place").drop("part"), "manifest-leaves")
    trees = staged(numbered.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "manifest-trees")
    items = numbered.join(small_side(trees), numbered["lang"].eqNullSafe(trees["lang"])).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("index"), "node", "doc_id", *carried)
    layers = append_logs(items)
    if not layers:
        return items.select("doc_id", F.col("node").alias("leaf"), F.col("node").alias("subroot"),
                            F.col("node").alias("root"), F.lit(None).cast(PROOF).alias("proof"), *carried)
    subroots = staged(tree_roots(layers), "manifest-subroots")
    count, last = subroots.agg(F.count("*"), F.max("tree")).first()
    forest = ordered_index(subroots, [F.col("tree")], F.floor(F.col("tree") * 1000 / last), "index").select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
        (F.col("index") - 1).alias("index"), "node", F.col("tree").alias("of_tree"))
    tops = append_logs(staged(forest, "manifest-subroots"))
    root = tree_roots(tops).first()["node"]
    nothing = subroots.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(PROOF).alias("proof"))
    known = staged(prove(tops, nothing).select(F.col("of_tree").alias("tree"), "proof", F.col("node").alias("subroot")),
                   "manifest-subroots")
    return prove(layers, known).join(small_side(known.select("tree", "subroot")), "tree").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof", *carried)
