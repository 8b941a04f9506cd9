"""Event registration requests: admit or refuse, in order, within seat limits.

Checks, first failing wins: the body parses, the event exists, is not
cancelled, registration is not closed at the request's own time, the
requester has a student profile, the student has no registration for the
event yet, and a seat is free.

Batch equivalence: requests that pass the checks not touched by earlier
requests are candidates.  The first candidate of each (event, student) pair
leads it; later ones are "already registered" if the leader got a seat and
"full" otherwise (seats only ever fill up within a batch).  Leaders of an
event are numbered in (ts, cmd_id) order and the first ``free seats`` of
them are admitted.  The numbering splits each event by minute, so the
festival event that draws a large share of requests is ranked by many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.common import new_id
from rollcall.functions.payloads import registration_closed, start_timestamp
from rollcall.operators.appends import with_defaults
from rollcall.operators.commands import (ACTING_STUDENT_SQL, acting_student, body_schema,
                                         commands_sql, first_per_key, first_reason, load_commands,
                                         new_id_sql)
from rollcall.operators.publish import publish
from rollcall.session import new_run_dir, shared_dir
from rollcall.operators.ranking import rank_within
from rollcall.plans.payloads import EVENT_STARTS_SQL
from rollcall.sources.tables import Tables

REGISTER_BODY = body_schema("event_id", "student_id")

OUTCOME_COLUMNS = ["cmd_id", "accepted", "reason", "event_id", "student_id", "participant_id"]

SEAT_STATUSES = ["registered", "attended", "late"]


def registration_requests(t: Tables, cmds: DataFrame | None = None) -> DataFrame:
    """Registration commands with every check that earlier requests of the
    same batch cannot change: ``static_reason`` and the resolved student."""
    if cmds is None:
        cmds = load_commands(t.request_log, "event_register", REGISTER_BODY)
    ev = t.campus_events.select(
        F.col("id").alias("event_id"), F.lit(True).alias("_event_found"),
        F.col("status").alias("event_status"), "event_date",
        start_timestamp(F.col("event_date"), F.col("event_time")).alias("starts_at"),
        "max_participants",
    )
    known = t.students.select(F.col("id").alias("body_student_id"), F.lit(True).alias("_known"))
    existing = t.event_participants.groupBy("event_id", "student_id").agg(
        F.min_by("status", "id").alias("existing_status"), F.lit(True).alias("_has_row"))
    c = (
        cmds.select("cmd_id", "ts", "received_at", "user_id", "body_ok",
                    F.col("b.event_id").alias("event_id"),
                    F.col("b.student_id").alias("body_student_id"))
        .join(ev, "event_id", "left")
        .join(acting_student(t.students), "user_id", "left")
        .join(known, "body_student_id", "left")
        .withColumn("student_id", F.coalesce(
            F.col("acting_student_id"), F.when(F.col("_known"), F.col("body_student_id"))))
        .join(existing, ["event_id", "student_id"], "left")
    )
    ex = F.col("existing_status")
    has_row = F.coalesce(F.col("_has_row"), F.lit(False))
    reason = first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("_event_found").isNull(), "event_not_found"),
        (F.col("event_status") == "Cancelled", "cancelled"),
        (registration_closed(F.col("event_status"), F.col("event_date"), F.col("starts_at"),
                             F.col("ts")), "closed"),
        (F.col("student_id").isNull(), "no_profile"),
        (has_row & ex.isin("attended", "late"), "already_checked_in"),
        (has_row & (ex == "absent"), "concluded"),
        (has_row, "already_registered"),
    )
    return c.withColumn("static_reason", reason)


def decide_registrations(t: Tables, cmds: DataFrame | None = None,
                         requests: DataFrame | None = None, time_col: str = "ts") -> DataFrame:
    """Outcome per registration command (see the module docstring).

    ``requests`` may be a materialized ``registration_requests`` result: the
    ordering steps below read it several times, and reading written rows
    beats re-parsing the request log for each branch.  ``time_col`` picks
    the application order: ``ts`` (default) or ``received_at`` (arrival);
    the checks always use each request's own ts."""
    if requests is None:
        shared_dir(t.spark)
        requests = registration_requests(t, cmds).checkpoint()
    c = requests
    cand = F.col("static_reason").isNull()
    c = first_per_key(c, ["event_id", "student_id"], "_leader", where=cand, time_col=time_col)
    taken = (
        t.event_participants.where(F.col("status").isin(*SEAT_STATUSES))
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("_taken"))
    )
    leaders = rank_within(
        c.where("_leader").select("cmd_id", "event_id", F.col(time_col).alias("_t")),
        ["event_id"], [F.col("_t"), F.col("cmd_id")], F.date_trunc("minute", F.col("_t")), "_seat_rank",
    ).select("cmd_id", "_seat_rank")
    c = c.join(leaders, "cmd_id", "left").join(taken, "event_id", "left")
    limited = F.coalesce(F.col("max_participants") > 0, F.lit(False))
    free = F.greatest(F.lit(0).cast("long"),
                      F.col("max_participants").cast("long") - F.coalesce(F.col("_taken"), F.lit(0)))
    leader_admitted = F.col("_leader") & (~limited | (F.col("_seat_rank") <= free))
    c = c.withColumn("_leader_admitted", leader_admitted)
    # a repeat of a pair follows its leader's fate
    pair_fate = c.where("_leader").select("event_id", "student_id",
                                          F.col("_leader_admitted").alias("_pair_admitted"))
    c = c.join(pair_fate, ["event_id", "student_id"], "left")
    reason = (
        F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
        .when(F.col("_leader"), F.when(F.col("_leader_admitted"), F.lit(None)).otherwise("full"))
        .when(F.col("_pair_admitted"), F.lit("already_registered"))
        .otherwise(F.lit("full"))
    )
    resolved = ~F.coalesce(F.col("static_reason").isin(
        "bad_body", "event_not_found", "cancelled", "closed", "no_profile"), F.lit(False))
    return c.select(
        "cmd_id", "ts", reason.alias("reason"), "event_id",
        F.when(resolved, F.col("student_id")).alias("student_id"),
    ).select(
        "cmd_id", F.col("reason").isNull().alias("accepted"), "reason", "event_id", "student_id",
        F.when(F.col("reason").isNull(), new_id(F.lit("event_register"), F.col("cmd_id")))
        .alias("participant_id"), "ts",
    )


def admitted_rows(decided: DataFrame) -> DataFrame:
    """The event_participants rows that accepted requests add."""
    rows = decided.where("accepted").select(F.col("participant_id").alias("id"), "event_id", "student_id", "ts")
    return with_defaults(rows, "event_participants", "id")


def event_registrations(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Returns (outcome per command, event_participants with admissions)."""
    decided = decide_registrations(t)
    return decided.select(*OUTCOME_COLUMNS), t.event_participants.unionByName(admitted_rows(decided))


def event_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    """Decides every request and writes the rows to append to event_participants,
    ``new_event_participants``; the stored table is not written again."""
    t = Tables.from_path(spark, root)
    run = new_run_dir(spark, "event_registrations")
    requests = publish(spark, "event_registrations", {"checked": registration_requests(t)}, run)["checked"]
    decided = publish(spark, "event_registrations",
                      {"decided": decide_registrations(t, requests=requests)}, run)["decided"]
    publish(spark, "event_registrations", {"new_event_participants": admitted_rows(decided)}, run)
    return decided.select(*OUTCOME_COLUMNS)


def registrations_sql(time_col: str = "ts") -> str:
    """DuckDB statement of registration outcomes applied in ``time_col``
    order (ts, or received_at for arrival order)."""
    return f"""
WITH c AS {commands_sql("event_register", "event_id", "student_id")},
r AS (
  SELECT c.cmd_id, c.ts, c.received_at, c.ok, c.event_id, e.id AS found, e.status, e.event_date, e.starts_at,
         e.max_participants,
         coalesce(a.acting_student_id,
                  CASE WHEN EXISTS (SELECT 1 FROM students s WHERE s.id = c.student_id)
                       THEN c.student_id END) AS sid
  FROM c
  LEFT JOIN {EVENT_STARTS_SQL} e ON e.id = c.event_id
  LEFT JOIN {ACTING_STUDENT_SQL} a ON a.user_id = c.user_id
), x AS (
  SELECT event_id, student_id, arg_min(status, id) AS st FROM event_participants GROUP BY ALL
), s AS (
  SELECT r.*,
         CASE WHEN NOT r.ok THEN 'bad_body'
              WHEN r.found IS NULL THEN 'event_not_found'
              WHEN r.status = 'Cancelled' THEN 'cancelled'
              WHEN coalesce(lower(trim(r.status)) IN ('completed', 'archived'), false)
                   OR r.event_date < CAST(r.ts AS DATE)
                   OR coalesce(r.event_date = CAST(r.ts AS DATE) AND r.starts_at <= r.ts, false)
                THEN 'closed'
              WHEN r.sid IS NULL THEN 'no_profile'
              WHEN x.event_id IS NOT NULL AND x.st IN ('attended', 'late') THEN 'already_checked_in'
              WHEN x.event_id IS NOT NULL AND x.st = 'absent' THEN 'concluded'
              WHEN x.event_id IS NOT NULL THEN 'already_registered'
         END AS static_reason
  FROM r LEFT JOIN x ON x.event_id = r.event_id AND x.student_id = r.sid
), lead AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, sid ORDER BY {time_col}, cmd_id) = 1 AS leader
  FROM s WHERE static_reason IS NULL
), seat AS (
  SELECT l.*, row_number() OVER (PARTITION BY event_id ORDER BY {time_col}, cmd_id) AS seat_rank
  FROM lead l WHERE leader
), taken AS (
  SELECT event_id, count(*) AS n FROM event_participants
  WHERE status IN ('registered', 'attended', 'late') GROUP BY event_id
), fate AS (
  SELECT seat.event_id, seat.sid, seat.cmd_id,
         NOT coalesce(seat.max_participants > 0, false)
         OR seat.seat_rank <= greatest(0, seat.max_participants - coalesce(taken.n, 0)) AS admitted
  FROM seat LEFT JOIN taken ON taken.event_id = seat.event_id
), d AS (
  SELECT s.cmd_id, s.event_id, s.static_reason, s.sid,
         CASE WHEN s.static_reason IS NOT NULL THEN s.static_reason
              WHEN f.cmd_id = s.cmd_id THEN CASE WHEN f.admitted THEN NULL ELSE 'full' END
              WHEN f.admitted THEN 'already_registered'
              ELSE 'full' END AS reason
  FROM s LEFT JOIN fate f ON f.event_id = s.event_id AND f.sid = s.sid AND s.static_reason IS NULL
)
SELECT cmd_id, reason IS NULL AS accepted, reason, event_id,
       CASE WHEN coalesce(static_reason IN ('bad_body', 'event_not_found', 'cancelled', 'closed',
                                            'no_profile'), false) THEN NULL ELSE sid END AS student_id,
       CASE WHEN reason IS NULL THEN {new_id_sql("event_register", "cmd_id")} END AS participant_id
FROM d
"""


EVENT_REGISTRATIONS_SQL = registrations_sql("ts")
