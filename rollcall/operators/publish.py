"""Publishing new table versions.

Parquet has no row-level update, so a job that changes a table writes a new
version of it into a fresh folder under the shared work folder and hands the
written files on.  Reading back what was written also cuts the lineage: a
lost executor recomputes from the written files, not from the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import new_run_dir, shared_dir


def publish(spark: SparkSession, job: str, frames: dict[str, DataFrame],
            run_dir: str | None = None) -> dict[str, DataFrame]:
    """Write each frame as ``<run_dir>/<name>`` and return them read back."""
    run = run_dir or new_run_dir(spark, job)
    out = {}
    for name, df in frames.items():
        path = f"{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def reuse(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that feeds several outputs, so it is computed once
    (decoding uploaded bytes, say) and later steps read the saved rows.
    The checkpoint lives in the shared folder the session names."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
