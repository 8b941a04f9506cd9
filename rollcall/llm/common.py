"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.publish import publish

#: Rows up to which one side of a join may be broadcast; keys and small values
#: of so many rows stay near 100 MB.  Larger sides are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Bytes of rows that Spark hands to a Python worker at a time.  An executor holds each
#: batch several times over, outside its heap and in the worker.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 22


def with_library(df: DataFrame) -> DataFrame:
    """``df``, with this library's folder on the import path of Python workers
    that are started from here on; a cluster may also have it installed.
    Unless the session sets the size of their batches, it is bounded from here on."""
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = df.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if folder not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, folder])
    return df


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so that
    later steps and retries start from the written rows."""
    return publish(df.sparkSession, job, {"rows": df})["rows"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame) -> DataFrame:
    """Mark a staged frame for broadcasting if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def share(*cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def labelled_sample(df: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` distinct texts of each label (all, if fewer).

    ``df`` has the columns ``text`` and ``label``.  Texts are chosen by a hash
    of their content at a rate set by the label's distinct texts, so copies
    neither swell the sample nor crowd their label out of it.
    """
    known = df.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    rates = known.groupBy(label).agg((F.lit(float(per_label)) / F.count_distinct(F.xxhash64("text"))).alias("rate"))
    chosen = known.join(F.broadcast(rates), label).where(share("text") < F.col("rate"))
    return chosen.groupBy(label, F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"))


def rows_of(batches: Iterator[pa.RecordBatch], step: int = 128) -> Iterator[list[dict]]:
    """Arrow batches as short lists of rows, to bound the memory of long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step).to_pylist()


def slices_of(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into runs of rows with about ``size`` bytes of text, to bound
    memory; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
