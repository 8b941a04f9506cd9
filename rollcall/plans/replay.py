"""Applying the whole request log to produce the next snapshot of every table.

The rule jobs run as phases in the order of an event's life (accounts and
profiles, event creation, registrations, check-ins and photo proof,
corrections, edits and closing, certificates, on-duty requests, deletes),
each phase reading the tables the previous one published.  Within a phase every
rule keeps its own (ts, cmd_id) order; across phases the order is the
phase order, so a request that depends on a later phase's effect in ts
order (a registration for an event created later in the same log, say) is
judged against the earlier phases' tables.  Each phase's tables are written
to the shared folder and read back, which keeps lineage short and lets a
lost executor recompute one phase only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.publish import publish
from rollcall.plans.rules import (account_requests, certificate_requests, deletes, duty_requests,
                                  event_requests, registrations, scans)
from rollcall.schemas import SCHEMAS, TABLE_NAMES
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables

MUTABLE = [n for n in TABLE_NAMES if n not in ("request_log", "upload_listing")]


def _steps():
    """(job name, rule, names of the tables it returns after its outcomes)."""
    return [
        ("student_signups", account_requests.student_signups, ["users", "students"]),
        ("admin_signups", account_requests.admin_signups, ["users", "admins"]),
        ("student_profile_edits", account_requests.student_profile_edits, ["students", None]),
        ("student_reviews", account_requests.student_reviews, ["students"]),
        ("login_stamps", account_requests.login_stamps, ["users"]),
        ("event_creation", event_requests.event_creation, ["campus_events"]),
        ("event_registrations", registrations.event_registrations, ["event_participants"]),
        ("qr_checkins", scans.qr_checkins, ["event_participants", "attendance_logs"]),
        ("photo_proofs", scans.photo_proofs, ["attendance_logs", "event_participants", None]),
        ("participant_edits", event_requests.participant_edits, ["event_participants"]),
        ("event_edits", event_requests.event_edits, ["campus_events", "event_participants", None]),
        ("close_events", event_requests.close_events, ["campus_events", "event_participants", None]),
        ("certificate_submissions", certificate_requests.certificate_submissions, ["certificates", None]),
        ("certificate_awards", certificate_requests.certificate_awards, ["certificates"]),
        ("certificate_reviews", certificate_requests.certificate_reviews, ["certificates"]),
        ("certificate_edits", certificate_requests.certificate_edits, ["certificates", None]),
        ("duty_request_intake", duty_requests.duty_request_intake,
         ["students", "on_duty_requests", None]),
        ("duty_reviews", duty_requests.duty_reviews, ["on_duty_requests"]),
        ("duty_request_edits", duty_requests.duty_request_edits, ["on_duty_requests"]),
        ("duty_withdrawals", duty_requests.duty_withdrawals, ["on_duty_requests", "on_duty_attendance"]),
        ("duty_checkins", scans.duty_checkins, ["on_duty_attendance", None]),
    ]


def replay_request_log(t: Tables, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Runs every rule over the log in phase order.

    Returns (one row per table: table_name, rows_before, rows_after;
    every command's outcome: job, cmd_id, accepted, reason).  The final
    tables are published under ``run_dir/final``.
    """
    spark = t.spark
    before = {n: t.get(n) for n in MUTABLE}
    outcomes = []
    current = t
    for i, (job, rule, names) in enumerate(_steps()):
        result = rule(current)
        out, tables = result[0], result[1:]
        changed = {name: df for name, df in zip(names, tables) if name is not None}
        if "cmd_id" in out.columns:
            out = out.select(F.lit(job).alias("job"), "cmd_id", "accepted", "reason")
        else:
            out = spark.createDataFrame([], "job string, cmd_id long, accepted boolean, reason string")
        written = publish(spark, job, {"outcomes": out, **changed}, f"{run_dir}/{i:02d}_{job}")
        outcomes.append(written.pop("outcomes"))
        current = current.replace(**written)
    out, tables = deletes.cascade_deletes(current)
    written = publish(spark, "cascade_deletes", {"outcomes": out.select(
        F.lit("cascade_deletes").alias("job"), "cmd_id", "accepted", "reason"), **tables},
        f"{run_dir}/99_cascade_deletes")
    outcomes.append(written.pop("outcomes"))
    final = publish(spark, "replay", {n: written[n].select(*SCHEMAS[n].names) for n in MUTABLE},
                    f"{run_dir}/final")
    counts = [
        before[n].select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
            final[n].select(F.lit(0).alias("b"), F.lit(1).alias("a")))
        .agg(F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("rows_before"),
             F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("rows_after"))
        .select(F.lit(n).alias("table_name"), "rows_before", "rows_after")
        for n in MUTABLE
    ]
    return reduce(DataFrame.unionByName, counts), reduce(DataFrame.unionByName, outcomes)


def replay_request_log_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "replay_request_log")
    counts, _ = replay_request_log(Tables.from_path(spark, root), run)
    return counts
