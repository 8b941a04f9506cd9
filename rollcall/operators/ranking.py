"""Ordered numbering without an unpartitioned window.

A global row number over a large table would put every row in one task.
Here rows are grouped into buckets by a coarse key that never decreases
along the order (a short prefix of a string key, or a block of an integer
range).  Bucket sizes are counted with a partial aggregate, their running
offsets are computed on that small table, and rows are numbered inside their
bucket; the number is offset + position.  The bucket table has one row per
bucket, which the caller bounds by construction, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_index(df: DataFrame, order: list[Column], bucket: Column,
                  name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    ``bucket`` must be non-decreasing along ``order`` and take a bounded
    number of values.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = b.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_offset", "_pos")
    )


def _join_on_keys(rows: DataFrame, per_key: DataFrame, keys: list[str]) -> DataFrame:
    """Joins per-key values back to the rows; null keys match each other, so
    rows with a null key are kept and numbered within their own group."""
    right = per_key.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in per_key.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(right, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def string_prefix_bucket(col: str, width: int = 3) -> Column:
    """A prefix of a string key: non-decreasing along the key's binary order."""
    return F.substring(F.col(col), 1, width)


def rank_within(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` numbering rows in ``order`` within each key.

    Rows of one key are split by ``bucket`` (non-decreasing along
    ``order``, for example the hour of a timestamp), so a key holding a large
    share of all rows is numbered by many tasks: bucket sizes come from a
    partial aggregate, running offsets per key from a window over that much
    smaller table, and positions from a window per (key, bucket).
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *keys, "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = b.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    return (
        _join_on_keys(local, offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_offset", "_pos")
    )


def carry_forward(df: DataFrame, keys: list[str], order: list[Column], value: str,
                  bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` up to and including each row
    in ``order`` within its key.

    As in ``rank_within``, a key's rows are split by ``bucket`` (non-
    decreasing along ``order``): the last value of each (key, bucket) is a
    partial aggregate, the value carried into each bucket comes from a
    window over that small table, and the rest from a window per
    (key, bucket).
    """
    b = df.withColumn("_bucket", bucket)
    o = F.struct(*order)
    ends = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), o)).alias("_bucket_last"))
    before = ends.select(
        *keys, "_bucket",
        F.last("_bucket_last", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carried"))
    within = F.last(F.col(value), ignorenulls=True).over(
        Window.partitionBy(*keys, "_bucket").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0))
    return (
        _join_on_keys(b.withColumn("_within", within), before, [*keys, "_bucket"])
        .withColumn(name, F.coalesce(F.col("_within"), F.col("_carried")))
        .drop("_bucket", "_within", "_carried")
    )
