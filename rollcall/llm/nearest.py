"""Approximate nearest neighbours by a forest of random projections.

Each tree halves the vectors again and again at the median of a random
projection, learned on a bounded sample.  A query walks all trees at once: one
priority queue holds the branches of every tree by how far the query lies on
the wrong side of their cuts, and the nearest are opened first until the
leaves hold enough vectors.  The vectors in these leaves are then compared
exactly.  Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import share, staged, with_library

TREES, LEAF_ROWS, DEPTHS = 10, 400, (5, 10)
#: Vectors that the trees are learned from, and how many rows the opened leaves
#: hold for each vector: every row lies in one leaf of each tree.
SAMPLE, OPENED = 20_000, 1.5
ROW_BLOCK, QUERY_BLOCK = 8192, 1024


@dataclass
class Forest:
    """Projections and cuts in heap order, and each leaf's share of the sample."""

    planes: np.ndarray  # tree, node, component
    cuts: np.ndarray    # tree, node
    shares: np.ndarray  # tree, leaf

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        trees, nodes, _ = self.planes.shape
        out = np.zeros((len(vectors), trees), np.int32)
        for t in range(trees):
            at = np.zeros(len(vectors), np.int64)
            for _ in range((nodes + 1).bit_length() - 1):
                side = np.einsum("ij,ij->i", vectors, self.planes[t, at]) > self.cuts[t, at]
                at = 2 * at + 1 + side
            out[:, t] = at - nodes
        return out

    def opened(self, query: np.ndarray, amount: float, enough: float = 0.0) -> np.ndarray:
        """Which leaves (tree, leaf) the query opens, nearest branches first,
        until they hold ``amount`` times the number of vectors, and those of one
        tree, which are distinct, the share ``enough`` of all vectors."""
        trees, nodes, _ = self.planes.shape
        sides = self.planes @ query - self.cuts
        found, met = np.zeros(self.shares.shape, bool), np.zeros(trees)
        queue = [(0.0, t, 0) for t in range(trees)]
        while queue and (amount > 0 or met.max() < enough):
            far, t, node = heapq.heappop(queue)
            if node >= nodes:
                found[t, node - nodes] = True
                amount -= self.shares[t, node - nodes]
                met[t] += self.shares[t, node - nodes]
                continue
            side = sides[t, node]
            heapq.heappush(queue, (far, t, 2 * node + 1 + int(side > 0)))
            heapq.heappush(queue, (max(far, abs(side)), t, 2 * node + 1 + int(side <= 0)))
        return found


def plant(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 7) -> Forest:
    """A forest with 2**depth leaves a tree, cut at the sample's medians."""
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((trees, 2 ** depth - 1, sample.shape[1]))
    planes /= np.linalg.norm(planes, axis=2, keepdims=True)
    cuts, shares = np.zeros(planes.shape[:2]), np.zeros((trees, 2 ** depth))
    for t in range(trees):
        at = np.zeros(len(sample), np.int64)
        for node in range(2 ** depth - 1):
            inside = np.flatnonzero(at == node)
            along = sample[inside] @ planes[t, node]
            cuts[t, node] = np.median(along) if len(along) else 0.0
            at[inside] = 2 * node + 1 + (along > cuts[t, node])
    forest = Forest(planes, cuts, shares)
    for t, leaves in enumerate(forest.leaves(sample).T):
        shares[t] = np.bincount(leaves, minlength=2 ** depth) / max(len(sample), 1)
    return forest


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest rows by inner product for every row whose ``vec_id`` is
    divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the exact inner product in
    double precision), nearest first and ties to the smaller vec_id.  A query
    doesn't find its own id.  Rows without an id, and vectors that are null,
    empty, zero, hold a null or non-finite component or don't have the most
    common length, take no part.  Repeated rows count once; an id with
    several vectors is found, and searches, by each, and its best score counts.
    """
    spark = vectors.sparkSession
    double = F.col("embedding").cast("array<double>")
    whole = vectors.select(F.col("vec_id").cast("long"), double.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    width = whole.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = whole.where(F.size("vector") == F.lit(width or 0)).withColumn("key", F.xxhash64("vector"))
    ids = rows.select("key", "vec_id").distinct()
    # A vector shared by many rows is searched once; k + 1 of its ids are enough.
    first = Window.partitionBy("key").orderBy("vec_id")
    ids_kept = staged(ids.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
                      .select("key", "vec_id"), "vector-ids")
    distinct = staged(
        rows.groupBy("key").agg(
            F.first("vector").alias("vector"), F.min("vec_id").alias("low"),
            F.max(F.col("vec_id") % every == 0).alias("asks")), "vectors")
    count, asking = distinct.agg(F.count("*"), F.count_if("asks")).first()
    sample = distinct.where(share("key") < min(1.0, SAMPLE / max(count, 1))).select("key", "vector").toArrow()
    points = _matrix(sample.sort_by("key").column("vector").to_pylist())
    depth = int(np.clip(np.ceil(np.log2(max(count, 1) / LEAF_ROWS)), *DEPTHS)) if len(points) else 0
    held = spark.sparkContext.broadcast(plant(points, depth))
    row_blocks, query_blocks = -(-count // ROW_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector").to_pylist())
            leaves = held.value.leaves(matrix) if len(matrix) else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(leaves), pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [np.packbits(held.value.opened(v, OPENED, (k + 1) / count)).tobytes()
                      for v in _matrix(batch.column("vector").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(opened, pa.binary())], [*batch.schema.names, "opened"])

    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            matrix, leaves = _matrix(right["vector"]), np.stack(right["leaves"])
            keys, low = right["key"].to_numpy(), right["low"].to_numpy()
            spots = leaves + np.arange(leaves.shape[1]) * held.value.shares.shape[1]
            for query, vector, bits in zip(left["key"], _matrix(left["vector"]), left["opened"]):
                opened = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
                near = np.flatnonzero(opened[spots].any(axis=1))
                scores = matrix[near] @ vector
                best = np.lexsort((low[near], -scores))[:k + 1]
                out.append(pd.DataFrame({"query": query, "key": keys[near[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "key": [], "score": []})

    def block(n: int) -> Column:
        return F.pmod(F.col("key"), F.lit(n)).cast("int")

    placed = distinct.select("key", "vector", "low").transform(with_library).mapInArrow(
        place, "key long, vector array<double>, low long, leaves array<int>")
    targets = placed.select(
        "*", block(row_blocks).alias("row_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asking_rows = distinct.where("asks").select("key", "vector").transform(with_library).mapInArrow(
        ask, "key long, vector array<double>, opened binary")
    queries = asking_rows.select(
        "key", "vector", "opened", block(query_blocks).alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("row_block"))
    found = (
        queries.groupBy("row_block", "query_block").cogroup(targets.groupBy("row_block", "query_block"))
        .applyInPandas(compare, "query long, key long, score double")
    )
    low = distinct.select("key", "low")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "low")
    top = staged(
        found.join(low, "key").withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
        .select("query", "key", "score"), "nearest-vectors")
    asked = ids.where(F.col("vec_id") % every == 0).select(F.col("key").alias("query"), F.col("vec_id").alias("query_id"))
    pairs = (
        asked.join(top, "query").join(ids_kept, "key").where("vec_id <> query_id")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows for every 20th embedding."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"))
