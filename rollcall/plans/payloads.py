"""Payload jobs over whole tables: upload screening, event schedules and
the events' stored QR payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import (QR_SCHEMA, add_minutes, file_facts, grace_minutes,
                                         is_json_object, parse_json_object,
                                         registration_closed, screen_reason, start_timestamp)
from rollcall.plans.defaults import DEFAULT_AS_OF
from rollcall.sources.tables import Tables


def distinct_commands(log: DataFrame) -> DataFrame:
    """One row per cmd_id: rows sharing a cmd_id are copies of one request."""
    return log.dropDuplicates(["cmd_id"])


def screen_uploads(t: Tables) -> DataFrame:
    """Accepts or rejects every uploaded file of the request log by its
    upload kind's type and size policy."""
    cmds = distinct_commands(t.request_log.where(F.col("file").isNotNull()).select("cmd_id", file_facts().alias("file")))
    reason = screen_reason(F.col("file.kind"), F.col("file.mime_type"),
                           F.col("file.original_name"), F.col("file.size"))
    return cmds.select("cmd_id", F.col("file.kind").alias("kind"), reason.alias("reason")).select(
        "cmd_id", "kind", F.col("reason").isNull().alias("accepted"), "reason")


def screen_uploads_job(spark: SparkSession, root: str) -> DataFrame:
    return screen_uploads(Tables.from_path(spark, root))


SCREEN_UPLOADS_SQL = """
WITH f AS (
  SELECT DISTINCT ON (cmd_id) cmd_id, file.kind AS kind, file.mime_type AS mime,
         lower(regexp_extract(file.original_name, '(\\.[^./\\\\]*)$', 1)) AS ext, file.size AS size
  FROM request_log WHERE file IS NOT NULL
), r AS (
  SELECT cmd_id, kind,
    CASE
      WHEN kind IN ('profile-photos', 'onduty-selfies') THEN
        CASE WHEN coalesce(mime IN ('image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp'), false) = false
               THEN 'bad_type'
             WHEN size > 5 * 1048576 THEN 'too_large' END
      WHEN kind = 'onduty-documents' THEN
        CASE WHEN NOT (coalesce(mime IN ('image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp',
                                         'application/pdf', 'application/msword',
                                         'application/vnd.openxmlformats-officedocument.wordprocessingml.document'), false)
                       OR coalesce(ext IN ('.jpg', '.jpeg', '.png', '.gif', '.webp', '.pdf', '.doc', '.docx'), false))
               THEN 'bad_type'
             WHEN size > 50 * 1048576 THEN 'too_large' END
      WHEN kind = 'certificates' THEN
        CASE WHEN coalesce(mime IN ('application/pdf', 'image/jpeg', 'image/jpg', 'image/png'), false) = false
               THEN 'bad_type'
             WHEN size > 10 * 1048576 THEN 'too_large' END
      ELSE 'unknown_kind' END AS reason
  FROM f
)
SELECT cmd_id, kind, reason IS NULL AS accepted, reason FROM r
"""


def event_schedule(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each event's start, grace, whether registration is closed and whether
    a check-in at ``as_of`` is within grace.

    Registration closes for completed or archived events, events dated
    before the day of ``as_of``, and events on that day whose start has
    passed; an event without a usable time stays open all its day.  Within
    grace means ``as_of`` is at most start plus grace, with no lower bound.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    ev = t.campus_events
    starts = start_timestamp(F.col("event_date"), F.col("event_time"))
    grace = grace_minutes(F.col("grace_period_minutes"))
    closed = registration_closed(F.col("status"), F.col("event_date"), F.col("starts_at"), now)
    return ev.select(
        F.col("id").alias("event_id"), starts.alias("starts_at"), grace.alias("grace_minutes"),
        "status", "event_date",
    ).select(
        "event_id", "starts_at", "grace_minutes",
        closed.alias("registration_closed"),
        F.when(F.col("starts_at").isNotNull(),
               now <= add_minutes(F.col("starts_at"), F.col("grace_minutes"))).alias("within_grace"),
    )


def event_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return event_schedule(Tables.from_path(spark, root))


EVENT_SCHEDULE_SQL = f"""
WITH p AS (
  SELECT id, status, event_date, coalesce(grace_period_minutes, 15)::INTEGER AS grace_minutes,
         regexp_extract(event_time, '^([0-9]{{1,2}}):([0-9]{{2}})(:([0-9]{{2}}))?$', ['h', 'm', 'x', 's']) AS parts,
         regexp_matches(event_time, '^([0-9]{{1,2}}):([0-9]{{2}})(:([0-9]{{2}}))?$') AS ok
  FROM campus_events
), s AS (
  SELECT id, status, event_date, grace_minutes,
         CASE WHEN ok AND parts.h::INT <= 23 AND parts.m::INT <= 59
                   AND coalesce(nullif(parts.s, '')::INT, 0) <= 59
              THEN make_timestamp(year(event_date), month(event_date), day(event_date),
                                  parts.h::INT, parts.m::INT, coalesce(nullif(parts.s, '')::INT, 0))
         END AS starts_at
  FROM p
)
SELECT id AS event_id, starts_at, grace_minutes,
       coalesce(lower(trim(status)) IN ('completed', 'archived'), false)
         OR coalesce(event_date < CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE), false)
         OR coalesce(event_date = CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE)
                     AND starts_at <= TIMESTAMP '{DEFAULT_AS_OF}', false) AS registration_closed,
       CASE WHEN starts_at IS NOT NULL
            THEN TIMESTAMP '{DEFAULT_AS_OF}' <= starts_at + to_minutes(grace_minutes) END AS within_grace
FROM s
"""


def event_qr_payloads(t: Tables) -> DataFrame:
    """Decodes each event's stored QR payload and checks it names the event."""
    qr = parse_json_object(F.col("qr_data"), QR_SCHEMA)
    return t.campus_events.select(
        F.col("id").alias("event_id"), is_json_object(F.col("qr_data")).alias("_obj"),
        qr.alias("qr"),
    ).select(
        "event_id",
        F.col("qr.eventId").alias("qr_event_id"), F.col("qr.type").alias("qr_type"),
        F.col("qr.name").alias("qr_name"), F.col("qr.venue").alias("qr_venue"),
        F.col("qr.timestamp").alias("qr_timestamp"),
        (F.col("_obj") & F.col("qr.eventId").isNotNull()).alias("valid"),
        F.coalesce(F.col("qr.eventId") == F.col("event_id"), F.lit(False)).alias("matches"),
    ).select("event_id", "qr_event_id", "qr_type", "qr_name", "qr_venue", "qr_timestamp",
             F.coalesce("valid", F.lit(False)).alias("valid"), "matches")


def event_qr_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return event_qr_payloads(Tables.from_path(spark, root))


EVENT_QR_PAYLOADS_SQL = """
WITH q AS (
  SELECT id, CASE WHEN json_valid(qr_data) AND json_type(qr_data) = 'OBJECT' THEN qr_data::JSON END AS j
  FROM campus_events
)
SELECT id AS event_id, j->>'eventId' AS qr_event_id, j->>'type' AS qr_type, j->>'name' AS qr_name,
       j->>'venue' AS qr_venue, j->>'timestamp' AS qr_timestamp,
       coalesce(j IS NOT NULL AND j->>'eventId' IS NOT NULL, false) AS valid,
       coalesce(j->>'eventId' = id, false) AS matches
FROM q
"""


# Each event's start, grace and status, as DuckDB text for SQL statements.
EVENT_STARTS_SQL = """(
  SELECT id, status, event_date, grace_minutes, max_participants,
         CASE WHEN ok AND parts.h::INT <= 23 AND parts.m::INT <= 59
                   AND coalesce(nullif(parts.s, '')::INT, 0) <= 59
              THEN make_timestamp(year(event_date), month(event_date), day(event_date),
                                  parts.h::INT, parts.m::INT, coalesce(nullif(parts.s, '')::INT, 0))
         END AS starts_at
  FROM (
    SELECT id, status, event_date, coalesce(grace_period_minutes, 15)::INTEGER AS grace_minutes,
           max_participants,
           regexp_extract(event_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS parts,
           coalesce(regexp_matches(event_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$'), false) AS ok
    FROM campus_events
  )
)"""
