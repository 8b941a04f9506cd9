"""Event registrations as a stream.

Requests are applied in arrival order: within a micro-batch by
(received_at, cmd_id), across micro-batches as they come.  Each micro-batch is
decided by the batch rule against the stored registrations and those that
earlier micro-batches admitted, so no request is dropped for being late and a
popular event is handled by the rule's own set operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.commands import load_commands
from rollcall.operators.publish import publish, reuse
from rollcall.plans.rules.registrations import (OUTCOME_COLUMNS, REGISTER_BODY, admitted_rows,
                                                decide_registrations, registrations_sql)
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables
from rollcall.streaming.common import (MAX_FILES, read_batches, run_to_end, snapshot_dir, stream_table,
                                       write_batch)


def stream_registrations(t: Tables, root: str, out_dir: str, max_files: int = MAX_FILES) -> DataFrame:
    """Runs the stream over everything available, ``max_files`` files at a time,
    and returns one outcome per request."""
    spark = t.spark
    log = stream_table(spark, root, "request_log", max_files).where(F.col("kind") == "event_register")

    def apply(batch: DataFrame, batch_id: int) -> None:
        now, requests = t, batch
        earlier = read_batches(spark, out_dir, "decisions", before=batch_id)
        if earlier is not None:
            requests = batch.join(earlier.select("cmd_id"), "cmd_id", "left_anti").select(*batch.columns)
            now = t.replace(event_participants=t.event_participants.unionByName(admitted_rows(earlier)))
        commands = reuse(load_commands(requests, "event_register", REGISTER_BODY))
        write_batch(decide_registrations(now, commands, time_col="received_at"), out_dir, "decisions", batch_id)

    run_to_end(log.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    decisions = read_batches(spark, out_dir, "decisions")
    if decisions is None:
        empty = load_commands(t.request_log.limit(0), "event_register", REGISTER_BODY)
        decisions = decide_registrations(t, empty)
    publish(spark, "stream_registrations", {
        "event_participants": t.event_participants.unionByName(admitted_rows(decisions))}, snapshot_dir(out_dir))
    return decisions.select(*OUTCOME_COLUMNS)


def stream_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_registrations(Tables.from_path(spark, root), root,
                                new_run_dir(spark, "stream_registrations"))


# The stream's outcomes equal the batch rule applied in arrival order.
STREAM_REGISTRATIONS_SQL = registrations_sql("received_at")
