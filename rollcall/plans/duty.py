"""On-duty (leave to attend elsewhere) listings: requests, due check-ins
and recorded duty attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.common import contains_pattern, given
from rollcall.functions.payloads import start_timestamp
from rollcall.plans.defaults import DEFAULT_AS_OF
from rollcall.sources.tables import Tables


def _admin_names(t: Tables) -> DataFrame:
    return t.admins.select(F.col("id").alias("approved_by"),
                           F.col("name").alias("approved_by_name"))


def list_duty_requests(t: Tables, status=None, search=None, date_from=None, date_to=None,
                       student_id=None) -> DataFrame:
    """Requests of known students with the reviewing admin's name.  Date
    bounds select requests lying inside the range; the search covers student
    name, email, registration number and host college."""
    r = t.on_duty_requests
    if given(status):
        r = r.where(F.col("status") == status)
    if given(date_from):
        r = r.where(F.col("start_date") >= F.lit(date_from).cast("date"))
    if given(date_to):
        r = r.where(F.col("end_date") <= F.lit(date_to).cast("date"))
    if given(student_id):
        r = r.where(F.col("student_id") == student_id)
    st = t.students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"),
                           F.col("email").alias("student_email"), "registration_number")
    rows = r.join(st, "student_id", "inner")
    if given(search):
        rows = rows.where(
            contains_pattern("student_name", search) | contains_pattern("student_email", search)
            | contains_pattern("registration_number", search)
            | contains_pattern("college_name", search)
        )
    return (
        rows.join(_admin_names(t), "approved_by", "left")
        .orderBy(F.col("created_at").desc(), F.col("id"))
        .select(F.col("id").alias("request_id"), "student_id", "student_name",
                "registration_number", "college_name", "start_date", "start_time", "end_date",
                "end_time", "status", "approved_by_name")
    )


def list_duty_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return list_duty_requests(Tables.from_path(spark, root))


LIST_DUTY_REQUESTS_SQL = """
SELECT r.id AS request_id, r.student_id, s.name AS student_name, s.registration_number,
       r.college_name, r.start_date, r.start_time, r.end_date, r.end_time, r.status,
       a.name AS approved_by_name
FROM on_duty_requests r
JOIN students s ON s.id = r.student_id
LEFT JOIN admins a ON a.id = r.approved_by
"""


def duty_due(t: Tables, as_of: str = DEFAULT_AS_OF, student_id=None) -> DataFrame:
    """Approved requests covering the day of ``as_of`` that have no duty
    check-in on that day yet, latest start first."""
    day = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    r = t.on_duty_requests.where(
        (F.col("status") == "approved") & (F.col("start_date") <= day) & (F.col("end_date") >= day))
    if given(student_id):
        r = r.where(F.col("student_id") == student_id)
    done = t.on_duty_attendance.where(F.to_date("check_in_time") == day).select(
        F.col("on_duty_request_id").alias("id"), "student_id")
    return (
        r.join(done, ["id", "student_id"], "left_anti")
        .join(_admin_names(t), "approved_by", "left")
        .select(F.col("id").alias("request_id"), "student_id", "college_name", "start_date",
                "start_time", "end_date", "end_time", "approved_by_name")
        .orderBy(F.col("start_date").desc(), "request_id")
    )


def duty_due_job(spark: SparkSession, root: str) -> DataFrame:
    return duty_due(Tables.from_path(spark, root))


DUTY_DUE_SQL = f"""
SELECT r.id AS request_id, r.student_id, r.college_name, r.start_date, r.start_time,
       r.end_date, r.end_time, a.name AS approved_by_name
FROM on_duty_requests r
LEFT JOIN admins a ON a.id = r.approved_by
WHERE r.status = 'approved'
  AND r.start_date <= CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE)
  AND r.end_date >= CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE)
  AND NOT EXISTS (
    SELECT 1 FROM on_duty_attendance d
    WHERE d.on_duty_request_id = r.id AND d.student_id = r.student_id
      AND CAST(d.check_in_time AS DATE) = CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE))
"""


def list_duty_attendance(t: Tables, student_id=None, date_from=None, date_to=None) -> DataFrame:
    """Duty check-ins of known students and requests, filtered by whole days,
    newest first."""
    a = t.on_duty_attendance
    if given(student_id):
        a = a.where(F.col("student_id") == student_id)
    if given(date_from):
        a = a.where(F.to_date("check_in_time") >= F.lit(date_from).cast("date"))
    if given(date_to):
        a = a.where(F.to_date("check_in_time") <= F.lit(date_to).cast("date"))
    st = t.students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"),
                           "registration_number")
    r = t.on_duty_requests.select(F.col("id").alias("request_id"), "college_name",
                                  "start_date", "end_date")
    return (
        a.select(F.col("id").alias("attendance_id"), F.col("on_duty_request_id").alias("request_id"),
                 "student_id", "check_in_time", "latitude", "longitude", "address",
                 "selfie_photo_url")
        .join(st, "student_id", "inner").join(r, "request_id", "inner")
        .select("attendance_id", "request_id", "student_id", "student_name",
                "registration_number", "college_name", "start_date", "end_date",
                "check_in_time", "latitude", "longitude", "address", "selfie_photo_url")
        .orderBy(F.col("check_in_time").desc_nulls_first(), "attendance_id")
    )


def list_duty_attendance_job(spark: SparkSession, root: str) -> DataFrame:
    return list_duty_attendance(Tables.from_path(spark, root))


LIST_DUTY_ATTENDANCE_SQL = """
SELECT d.id AS attendance_id, d.on_duty_request_id AS request_id, d.student_id,
       s.name AS student_name, s.registration_number, r.college_name, r.start_date, r.end_date,
       d.check_in_time, d.latitude, d.longitude, d.address, d.selfie_photo_url
FROM on_duty_attendance d
JOIN students s ON s.id = d.student_id
JOIN on_duty_requests r ON r.id = d.on_duty_request_id
"""


def duty_compliance(t: Tables) -> DataFrame:
    """Per approved on-duty request: the days it covers, the days with a duty
    check-in by the request's check-ins, and the days without one."""
    r = t.on_duty_requests.where(F.col("status") == "approved").select(
        F.col("id").alias("request_id"), "student_id", "start_date", "end_date",
        F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0)).cast("long")
        .alias("days_requested"))
    days = t.on_duty_attendance.where(F.col("check_in_time").isNotNull()).select(
        F.col("on_duty_request_id").alias("request_id"), F.to_date("check_in_time").alias("day")
    ).distinct()
    covered = days.join(r.select("request_id", "start_date", "end_date"), "request_id").where(
        F.col("day").between(F.col("start_date"), F.col("end_date"))
    ).groupBy("request_id").agg(F.count(F.lit(1)).alias("days_checked_in"))
    return r.join(covered, "request_id", "left").select(
        "request_id", "student_id", "start_date", "end_date", "days_requested",
        F.coalesce("days_checked_in", F.lit(0)).cast("long").alias("days_checked_in"),
        (F.col("days_requested") - F.coalesce("days_checked_in", F.lit(0))).cast("long")
        .alias("days_missing"),
    ).orderBy(F.col("days_missing").desc(), "request_id")


def duty_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return duty_compliance(Tables.from_path(spark, root))


DUTY_COMPLIANCE_SQL = """
SELECT r.id AS request_id, r.student_id, r.start_date, r.end_date,
       greatest(r.end_date - r.start_date + 1, 0)::BIGINT AS days_requested,
       count(DISTINCT CAST(d.check_in_time AS DATE))::BIGINT AS days_checked_in,
       (greatest(r.end_date - r.start_date + 1, 0)
        - count(DISTINCT CAST(d.check_in_time AS DATE)))::BIGINT AS days_missing
FROM on_duty_requests r
LEFT JOIN on_duty_attendance d
  ON d.on_duty_request_id = r.id AND d.check_in_time IS NOT NULL
 AND CAST(d.check_in_time AS DATE) BETWEEN r.start_date AND r.end_date
WHERE r.status = 'approved'
GROUP BY r.id, r.student_id, r.start_date, r.end_date
"""


def duty_event_clashes(t: Tables) -> DataFrame:
    """Check-ins at campus events while the student was on approved leave elsewhere.

    One row per approved request and check-in log in its span, both ends included.
    Requests and logs meet by student and day, so that a student with many rows is
    shared by many tasks; spans are first cut to the days that have logs at all.
    """
    logs = t.attendance_logs.where("timestamp IS NOT NULL").select(
        F.col("id").alias("log_id"), "student_id", "event_id", "timestamp", F.to_date("timestamp").alias("day"))
    first, last = logs.agg(F.min("day"), F.max("day")).first()
    starts = start_timestamp(F.col("start_date"), F.col("start_time"))
    ends = start_timestamp(F.col("end_date"), F.col("end_time"))
    days = F.sequence(F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last)))
    spans = t.on_duty_requests.where("status = 'approved'").select(
        F.col("id").alias("request_id"), "student_id", "college_name", "start_date", "end_date",
        starts.alias("starts_at"), ends.alias("ends_at"),
    ).where((F.col("starts_at") <= F.col("ends_at")) & (F.col("end_date") >= F.lit(first)) & (F.col("start_date") <= F.lit(last)))
    return spans.withColumn("day", F.explode(days)).join(logs, ["student_id", "day"]).where(
        F.col("timestamp").between(F.col("starts_at"), F.col("ends_at"))).select(
        "request_id", "log_id", "student_id", "event_id", "college_name", "timestamp")


def duty_event_clashes_job(spark: SparkSession, root: str) -> DataFrame:
    return duty_event_clashes(Tables.from_path(spark, root))
