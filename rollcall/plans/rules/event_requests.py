"""Event requests: create, close, edit, and correct registrations.

Closing an event marks its still-registered students absent and records an
absence for each of them without a check-in; absences go to their own
output, never into the check-in log (they would inflate every check-in
count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.common import new_id
from rollcall.functions.payloads import event_is_over, normalized_time
from rollcall.operators.commands import (body_schema, commands_sql, first_per_key, first_reason,
                                         load_commands, new_id_sql, order_key)
from rollcall.operators.publish import publish
from rollcall.operators.ranking import carry_forward
from rollcall.schemas import SCHEMAS
from rollcall.sources.tables import Tables

EVENT_FIELDS = ["name", "description", "event_date", "event_time", "venue", "category", "status",
                "max_participants"]
DRAFT_BODY = body_schema("event_id", *EVENT_FIELDS)


def _iso_millis(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def event_creation(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Creates events from admin drafts, each with its QR payload.
    Returns (outcome per draft, campus_events with the new rows)."""
    cmds = load_commands(t.request_log, "event_create", DRAFT_BODY)
    admins = t.admins.groupBy("user_id").agg(F.min("id").alias("created_by"))
    c = cmds.select("cmd_id", "ts", "user_id", "body_ok", "b.*").drop("event_id").join(
        admins, "user_id", "left")
    c = c.withColumn("_day", F.try_to_timestamp(F.col("event_date"), F.lit("yyyy-MM-dd")).cast("date"))
    reason = first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("name").isNull() | F.col("_day").isNull(), "missing_fields"),
        (F.col("event_time").isNull() | F.col("venue").isNull(), "not_null"),
    )
    c = c.withColumn("reason", reason).withColumn(
        "new_event_id", F.when(F.col("reason").isNull(), new_id(F.lit("event_create"), F.col("cmd_id"))))
    qr = F.to_json(F.struct(
        F.col("new_event_id").alias("eventId"), F.lit("event_attendance").alias("type"),
        F.col("name").alias("name"), F.col("venue").alias("venue"),
        _iso_millis(F.col("ts")).alias("timestamp")))
    rows = c.where(F.col("reason").isNull()).select(
        F.col("new_event_id").alias("id"), "name", "description", F.col("_day").alias("event_date"),
        normalized_time(F.col("event_time")).alias("event_time"), "venue", "category",
        F.coalesce(F.col("status"), F.lit("Active")).alias("status"), qr.alias("qr_data"),
        F.col("max_participants").try_cast("int").alias("max_participants"),
        F.lit(15).alias("grace_period_minutes"), "created_by",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    outcomes = c.select("cmd_id", F.col("reason").isNull().alias("accepted"), "reason",
                        F.col("new_event_id").alias("event_id"))
    return outcomes, t.campus_events.unionByName(rows.select(*SCHEMAS["campus_events"].names))


def event_creation_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, events = event_creation(Tables.from_path(spark, root))
    return publish(spark, "event_creation", {"outcomes": outcomes, "campus_events": events})["outcomes"]


# --- closing ---------------------------------------------------------------------------

def close_at(t: Tables, closings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Applies closings (event_id, ts, cmd_id: the first closing command of
    each event) to the registrations.

    Returns (per closing: cmd_id, marked_absent, absences_recorded;
    event_participants with registered rows of closed events turned absent;
    absences: event_id, student_id, venue, ts).
    """
    reg = t.event_participants.where(F.col("status") == "registered").join(
        closings.select("event_id"), "event_id", "left_semi")
    logged = t.attendance_logs.select("event_id", "student_id").distinct()
    venues = t.campus_events.select(F.col("id").alias("event_id"), "venue")
    absences = (
        reg.select("event_id", "student_id").distinct()
        .join(logged, ["event_id", "student_id"], "left_anti")
        .join(closings.select("event_id", "ts"), "event_id")
        .join(venues, "event_id", "left")
        .select("event_id", "student_id", "venue", "ts")
    )
    marked = reg.groupBy("event_id").agg(F.count(F.lit(1)).alias("marked_absent"))
    recorded = absences.groupBy("event_id").agg(F.count(F.lit(1)).alias("absences_recorded"))
    per_close = closings.join(marked, "event_id", "left").join(recorded, "event_id", "left").select(
        "cmd_id", F.coalesce("marked_absent", F.lit(0)).cast("long").alias("marked_absent"),
        F.coalesce("absences_recorded", F.lit(0)).cast("long").alias("absences_recorded"))
    ep = t.event_participants.join(
        closings.select("event_id", F.col("ts").alias("_closed_at")), "event_id", "left")
    turn = (F.col("status") == "registered") & F.col("_closed_at").isNotNull()
    participants = ep.select(
        "id", "event_id", "student_id",
        F.when(turn, F.lit("absent")).otherwise(F.col("status")).alias("status"),
        "check_in_time", "notes", "created_at",
        F.when(turn, F.col("_closed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return per_close, participants, absences


ID_BODY = body_schema("id")


def close_events(t: Tables):
    """Returns (outcomes, campus_events, event_participants, absences)."""
    cmds = load_commands(t.request_log, "event_close", ID_BODY)
    ev = t.campus_events.select(F.col("id").alias("event_id"), F.lit(True).alias("_found"))
    c = cmds.select("cmd_id", "ts", "body_ok", F.col("b.id").alias("event_id")).join(ev, "event_id", "left")
    c = c.withColumn("reason", first_reason((~F.col("body_ok"), "bad_body"),
                                            (F.col("_found").isNull(), "event_not_found")))
    c = first_per_key(c, ["event_id"], "_first", where=F.col("reason").isNull())
    closings = c.where("_first").select("event_id", "ts", "cmd_id")
    per_close, participants, absences = close_at(t, closings)
    outcomes = c.join(per_close, "cmd_id", "left").select(
        "cmd_id", F.col("reason").isNull().alias("accepted"), "reason",
        F.coalesce("marked_absent", F.lit(0)).cast("long").alias("marked_absent"),
        F.coalesce("absences_recorded", F.lit(0)).cast("long").alias("absences_recorded"))
    last_close = c.where(F.col("reason").isNull()).groupBy("event_id").agg(F.max("ts").alias("_ts"))
    events = t.campus_events.join(last_close.withColumnRenamed("event_id", "id"), "id", "left").select(
        *[F.when(F.col("_ts").isNotNull(), F.lit("Completed")).otherwise(F.col(n)).alias(n)
          if n == "status" else
          F.when(F.col("_ts").isNotNull(), F.col("_ts")).otherwise(F.col(n)).alias(n)
          if n == "updated_at" else F.col(n)
          for n in SCHEMAS["campus_events"].names])
    return outcomes, events, participants, absences


def close_events_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, events, participants, absences = close_events(Tables.from_path(spark, root))
    out = publish(spark, "close_events", {"outcomes": outcomes, "campus_events": events,
                                          "event_participants": participants,
                                          "absences": absences})
    return out["outcomes"]


# --- edits -------------------------------------------------------------------------------

def with_running_value(df: DataFrame, col: str, keys: list[str], name: str) -> DataFrame:
    """Adds ``name``: the last non-null ``col`` up to and including each
    command, per key; keys are split by minute so a hot key is many tasks."""
    return carry_forward(df, keys, [F.col("ts"), F.col("cmd_id")], col,
                         F.date_trunc("minute", F.col("ts")), name)


def last_values(accepted: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key: each field's last non-null value among accepted commands."""
    last = order_key()
    return accepted.groupBy(key).agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), last)).alias(f"_new_{f}") for f in fields],
        F.max("ts").alias("_last_ts"),
    )


def event_edits(t: Tables):
    """Returns (outcomes, campus_events, event_participants, absences).

    Missing or null fields keep the stored value.  A command after which the
    event is over (completed or archived) closes it, as closing does.
    """
    cmds = load_commands(t.request_log, "event_update", DRAFT_BODY, tuple(EVENT_FIELDS))
    ev = t.campus_events.select(F.col("id").alias("event_id"), F.lit(True).alias("_found"),
                                F.col("status").alias("_stored_status"))
    c = cmds.select("cmd_id", "ts", "body_ok", "b.*").join(ev, "event_id", "left")
    c = c.withColumn("reason", first_reason((~F.col("body_ok"), "bad_body"),
                                            (F.col("_found").isNull(), "event_not_found")))
    c = c.withColumn("event_date", F.col("event_date").try_cast("date")).withColumn(
        "max_participants", F.col("max_participants").try_cast("int"))
    acc = c.where(F.col("reason").isNull())
    after = with_running_value(acc.select("cmd_id", "ts", "event_id", "status", "_stored_status"),
                               "status", ["event_id"], "_run").select(
        "cmd_id", "ts", "event_id", F.coalesce("_run", "_stored_status").alias("status_after"))
    c = c.join(after.select("cmd_id", "status_after"), "cmd_id", "left")
    completing = after.where(event_is_over(F.col("status_after")))
    firsts = completing.groupBy("event_id").agg(F.min(order_key()).alias("_o")).select(
        "event_id", F.col("_o.ts").alias("ts"), F.col("_o.cmd_id").alias("cmd_id"))
    _, participants, absences = close_at(t, firsts)
    outcomes = c.select("cmd_id", F.col("reason").isNull().alias("accepted"), "reason", "event_id",
                        F.col("status_after").alias("status"))
    changes = last_values(acc.withColumnRenamed("event_id", "id"), "id", EVENT_FIELDS)
    merged = t.campus_events.join(changes, "id", "left")
    cols = []
    for n in SCHEMAS["campus_events"].names:
        if n in EVENT_FIELDS:
            cols.append(F.coalesce(F.col(f"_new_{n}"), F.col(n)).alias(n))
        elif n == "updated_at":
            cols.append(F.coalesce(F.col("_last_ts"), F.col(n)).alias(n))
        else:
            cols.append(F.col(n))
    return outcomes, merged.select(*cols), participants, absences


def event_edits_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, events, participants, absences = event_edits(Tables.from_path(spark, root))
    out = publish(spark, "event_edits", {"outcomes": outcomes, "campus_events": events,
                                         "event_participants": participants, "absences": absences})
    return out["outcomes"]


PARTICIPANT_BODY = body_schema("id", "status", "notes")
PARTICIPANT_STATUSES = ["registered", "attended", "late", "absent"]


def participant_edits(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Admin corrections of registration status and notes; null keeps.
    Returns (outcomes, event_participants)."""
    cmds = load_commands(t.request_log, "participant_update", PARTICIPANT_BODY, ("status", "notes"))
    ep = t.event_participants.select(F.col("id").alias("participant_id"), F.lit(True).alias("_found"),
                                     F.col("status").alias("_stored_status"))
    c = cmds.select("cmd_id", "ts", "body_ok", F.col("b.id").alias("participant_id"),
                    F.col("b.status").alias("status"), F.col("b.notes").alias("notes"))
    c = c.join(ep, "participant_id", "left")
    c = c.withColumn("reason", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("_found").isNull(), "not_found"),
        (F.col("status").isNotNull() & ~F.col("status").isin(*PARTICIPANT_STATUSES), "invalid_status"),
    ))
    acc = c.where(F.col("reason").isNull())
    after = with_running_value(acc.select("cmd_id", "ts", "participant_id", "status", "_stored_status"),
                               "status", ["participant_id"], "_run").select(
        "cmd_id", F.coalesce("_run", "_stored_status").alias("status_after"))
    outcomes = c.join(after, "cmd_id", "left").select(
        "cmd_id", F.col("reason").isNull().alias("accepted"), "reason", "participant_id",
        F.col("status_after").alias("status"))
    changes = last_values(acc.withColumnRenamed("participant_id", "id"), "id", ["status", "notes"])
    merged = t.event_participants.join(changes, "id", "left").select(
        *[F.coalesce(F.col(f"_new_{n}"), F.col(n)).alias(n) if n in ("status", "notes") else
          F.coalesce(F.col("_last_ts"), F.col(n)).alias(n) if n == "updated_at" else F.col(n)
          for n in SCHEMAS["event_participants"].names])
    return outcomes, merged


def participant_edits_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, participants = participant_edits(Tables.from_path(spark, root))
    return publish(spark, "participant_edits",
                   {"outcomes": outcomes, "event_participants": participants})["outcomes"]


ATTEND_BODY = body_schema("event_id", "student_id")


def manual_attendance(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Marks registered students as attended by hand, whatever their status was.

    Every registration of the named event and student is marked with the time of the
    last accepted command; notes stay and no check-in log is written.  Commands come
    from the web portal.  Returns (outcomes, event_participants).
    """
    pair = ["event_id", "student_id"]
    c = load_commands(t.portal_requests, "participant_attend", ATTEND_BODY).select("cmd_id", "ts", "body_ok", "b.*")
    registered = t.event_participants.join(c.select(*pair).distinct(), pair, "left_semi").groupBy(*pair).agg(
        F.count("*").alias("rows_marked"))
    c = c.join(registered, pair, "left").withColumn("reason", first_reason(
        (~F.col("body_ok"), "bad_body"), (F.col("rows_marked").isNull(), "not_found")))
    last = c.where("reason IS NULL").groupBy(*pair).agg(F.max("ts").alias("_at"))
    marked = F.col("_at").isNotNull()
    participants = t.event_participants.join(last, pair, "left").withColumn(
        "status", F.when(marked, "attended").otherwise(F.col("status"))).withColumn(
        "check_in_time", F.coalesce("_at", "check_in_time")).withColumn(
        "updated_at", F.coalesce("_at", "updated_at")).select(*SCHEMAS["event_participants"].names)
    return c.select("cmd_id", F.col("reason").isNull().alias("accepted"), "reason",
                    F.when(F.col("reason").isNull(), F.col("rows_marked")).otherwise(0).cast("long").alias("rows_marked")), participants


def manual_attendance_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, participants = manual_attendance(Tables.from_path(spark, root))
    return publish(spark, "manual_attendance",
                   {"outcomes": outcomes, "event_participants": participants})["outcomes"]


CLOSE_EVENTS_SQL = f"""
WITH d AS (
  SELECT c.cmd_id, c.ts, c.id AS event_id,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN NOT EXISTS (SELECT 1 FROM campus_events e WHERE e.id = c.id) THEN 'event_not_found'
         END AS reason
  FROM {commands_sql("event_close", "id")} c
), f AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, reason IS NULL ORDER BY ts, cmd_id) AS rn FROM d
), m AS (
  SELECT event_id, count(*) AS marked FROM event_participants WHERE status = 'registered'
  GROUP BY event_id
), ab AS (
  SELECT p.event_id, count(DISTINCT p.student_id) AS recorded
  FROM event_participants p
  WHERE p.status = 'registered' AND NOT EXISTS (
    SELECT 1 FROM attendance_logs l WHERE l.event_id = p.event_id AND l.student_id = p.student_id)
  GROUP BY p.event_id
)
SELECT cmd_id, reason IS NULL AS accepted, reason,
       (CASE WHEN reason IS NULL AND rn = 1 THEN coalesce(m.marked, 0) ELSE 0 END)::BIGINT AS marked_absent,
       (CASE WHEN reason IS NULL AND rn = 1 THEN coalesce(ab.recorded, 0) ELSE 0 END)::BIGINT
         AS absences_recorded
FROM f LEFT JOIN m USING (event_id) LEFT JOIN ab USING (event_id)
"""

PARTICIPANT_EDITS_SQL = f"""
WITH d AS (
  SELECT c.cmd_id, c.ts, c.id AS participant_id, c.status, p.status AS stored,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN p.id IS NULL THEN 'not_found'
              WHEN c.status IS NOT NULL
                   AND c.status NOT IN ('registered', 'attended', 'late', 'absent') THEN 'invalid_status'
         END AS reason
  FROM {commands_sql("participant_update", "id", "status", keep_empty=("status",))} c
  LEFT JOIN event_participants p ON p.id = c.id
), after AS (
  SELECT cmd_id, coalesce(last_value(status IGNORE NULLS) OVER (
           PARTITION BY participant_id ORDER BY ts, cmd_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), stored) AS status_after
  FROM d WHERE reason IS NULL
)
SELECT d.cmd_id, d.reason IS NULL AS accepted, d.reason, d.participant_id, a.status_after AS status
FROM d LEFT JOIN after a USING (cmd_id)
"""

EVENT_CREATION_SQL = f"""
SELECT cmd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN {new_id_sql("event_create", "cmd_id")} END AS event_id
FROM (
  SELECT c.*,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.name IS NULL OR try_strptime(c.event_date, '%Y-%m-%d') IS NULL THEN 'missing_fields'
              WHEN c.event_time IS NULL OR c.venue IS NULL THEN 'not_null'
         END AS reason
  FROM {commands_sql("event_create", "name", "event_date", "event_time", "venue")} c
)
"""


EVENT_EDITS_SQL = f"""
WITH d AS (
  SELECT c.cmd_id, c.ts, c.event_id, c.status, e.status AS stored,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN e.id IS NULL THEN 'event_not_found' END AS reason
  FROM {commands_sql("event_update", "event_id", "status", keep_empty=("status",))} c
  LEFT JOIN campus_events e ON e.id = c.event_id
), after AS (
  SELECT cmd_id, coalesce(last_value(status IGNORE NULLS) OVER (
           PARTITION BY event_id ORDER BY ts, cmd_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), stored) AS status_after
  FROM d WHERE reason IS NULL
)
SELECT d.cmd_id, d.reason IS NULL AS accepted, d.reason, d.event_id, a.status_after AS status
FROM d LEFT JOIN after a USING (cmd_id)
"""
