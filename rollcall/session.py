"""Session settings and the shared work folder.

Jobs that publish tables write them under the folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
temporary folder; a cluster session without it is refused, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rollcall job relies on: UTC wall clock for timestamp_ntz
# arithmetic, adaptive execution for skewed joins and small shuffles.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "rollcall") -> SparkSession:
    """A session with rollcall's settings; the web UI stays off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark



def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and published tables."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; rollcall jobs need a shared folder"
            )
        current = tempfile.mkdtemp(prefix="rollcall-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never one that is being read."""
    base = shared_dir(spark)
    return f"{base}/rollcall-out/{job}/{uuid.uuid4().hex}"
