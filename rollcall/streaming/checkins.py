"""QR check-in intake as a stream.

The request log is read as a stream in file order, without any stream state.  Each
micro-batch judges its scans against the static tables by their own ts,
appends the outcomes under its batch id, and writes the accepted scans
folded per (event, student).  The fold keeps, per field, the value of the
scan with the greatest (ts, cmd_id); it is associative and commutative, so
the current state is the fold of all batches' rows, a micro-batch writes
only its own rows, an older scan that arrives late never overwrites a newer
one, a repeated command changes nothing, and the final state equals the batch job's.  Every write is keyed by batch id and overwrites its own
folder, so a restarted query that replays a batch leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.commands import load_commands, order_key
from rollcall.operators.publish import publish, reuse
from rollcall.plans.rules.scans import (QR_BODY, QR_CHECKINS_SQL, QR_OUTCOME_COLUMNS,
                                        decide_qr_checkins, merge_scans)
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables
from rollcall.streaming.common import (MAX_FILES, read_batches, run_to_end, snapshot_dir, stream_table,
                                       write_batch)

STATE_KEY = ["event_id", "student_id"]


def scan_changes(accepted: DataFrame) -> DataFrame:
    """Accepted scans as foldable change rows carrying their order."""
    o = order_key()
    return accepted.select(
        *STATE_KEY, F.col("status").alias("_status"), o.alias("_status_o"),
        F.col("qr_data").alias("_qr"), F.when(F.col("qr_data").isNotNull(), o).alias("_qr_o"),
        F.col("device_info").alias("_device"),
        F.when(F.col("device_info").isNotNull(), o).alias("_device_o"),
        F.col("ts").alias("_first_ts"), F.col("ts").alias("_last_ts"),
    )


def fold_changes(rows: DataFrame) -> DataFrame:
    """Folds change rows per pair; associative, so earlier folds can be
    folded again with new rows."""
    return rows.groupBy(*STATE_KEY).agg(
        F.max_by("_status", "_status_o").alias("_status"), F.max("_status_o").alias("_status_o"),
        F.max_by("_qr", "_qr_o").alias("_qr"), F.max("_qr_o").alias("_qr_o"),
        F.max_by("_device", "_device_o").alias("_device"), F.max("_device_o").alias("_device_o"),
        F.min("_first_ts").alias("_first_ts"), F.max("_last_ts").alias("_last_ts"),
    )


def current_state(spark: SparkSession, out_dir: str, outcomes: DataFrame) -> DataFrame:
    """The check-in state after every micro-batch so far: the fold of all
    batches' folded changes (the fold is associative and commutative)."""
    changes = read_batches(spark, out_dir, "changes")
    if changes is None:
        return fold_changes(scan_changes(outcomes.where(F.lit(False))))
    return fold_changes(changes.drop("batch_id"))


def checkin_batch_writer(t: Tables, out_dir: str):
    """The foreachBatch function of the check-in stream."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        cmds = load_commands(batch, "qr_checkin", QR_BODY)
        decided = reuse(decide_qr_checkins(t, cmds).select(*QR_OUTCOME_COLUMNS, "ts", "qr_data", "device_info"))
        write_batch(decided, out_dir, "outcomes", batch_id)
        write_batch(fold_changes(scan_changes(decided.where("accepted"))), out_dir, "changes", batch_id)

    return apply


def stream_checkins(t: Tables, root: str, out_dir: str, max_files: int = MAX_FILES) -> DataFrame:
    """Runs the check-in stream over everything available and returns the
    outcome rows; the final participants and logs are published beside."""
    spark = t.spark
    scans = stream_table(spark, root, "request_log", max_files).where(F.col("kind") == "qr_checkin")
    run_to_end(scans.writeStream.foreachBatch(checkin_batch_writer(t, out_dir)),
               f"{out_dir}/checkpoint")
    outcomes = read_batches(spark, out_dir, "outcomes")
    if outcomes is None:
        return spark.createDataFrame([], "cmd_id long, accepted boolean, reason string, "
                                         "event_id string, student_id string, status string")
    participants, logs = merge_scans(t, current_state(spark, out_dir, outcomes))
    return publish(spark, "stream_checkins", {
        "outcomes": outcomes.select(*QR_OUTCOME_COLUMNS).dropDuplicates(["cmd_id"]),
        "event_participants": participants, "attendance_logs": logs}, snapshot_dir(out_dir))["outcomes"]


def stream_checkins_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_checkins(Tables.from_path(spark, root), root, new_run_dir(spark, "stream_checkins"))


# The stream's final outcomes equal the batch job's.
STREAM_CHECKINS_SQL = QR_CHECKINS_SQL
