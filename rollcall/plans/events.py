"""Event reports: statistics, listings, attendance rates, capacity, top-k.

Distinct counts are computed by first reducing each child table to one row per
(event, student) with 0/1 flags and then summing the flags per event.  Both
steps aggregate map-side before their shuffle, so a festival event holding a
large share of all registrations is pre-combined in every task instead of
landing whole in one, and several conditional distinct counts cost one pass
instead of an ``Expand`` per count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.common import flag, given, pct, pct_half_up
from rollcall.plans.defaults import DEFAULT_AS_OF
from rollcall.sources.tables import Tables


# --- shared per-event child aggregates -------------------------------------

def participant_pairs(ep: DataFrame) -> DataFrame:
    """One row per (event_id, student_id) with a flag per exact status."""
    s = F.col("status")
    return ep.groupBy("event_id", "student_id").agg(
        F.max(flag(s == "attended")).alias("is_attended"),
        F.max(flag(s == "late")).alias("is_late"),
        F.max(flag(s == "absent")).alias("is_absent"),
        F.max(flag(s == "registered")).alias("is_registered"),
        F.max(flag(s.isin("attended", "late"))).alias("is_present"),
    )


def participant_counts(ep: DataFrame) -> DataFrame:
    """Per event: distinct students in total and per registration status."""
    return participant_pairs(ep).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("total_participants"),
        F.sum("is_attended").cast("long").alias("attended_count"),
        F.sum("is_late").cast("long").alias("late_count"),
        F.sum("is_absent").cast("long").alias("absent_count"),
        F.sum("is_registered").cast("long").alias("registered_count"),
        F.sum("is_present").cast("long").alias("present_count"),
    )


def log_pairs(logs: DataFrame) -> DataFrame:
    """One row per (event_id, student_id) of the logs with proof flags."""
    photo = F.col("proof_photo_url").isNotNull()
    lat = F.col("latitude").isNotNull()
    lon = F.col("longitude").isNotNull()
    return logs.groupBy("event_id", "student_id").agg(
        F.max(flag(photo)).alias("has_photo"),
        F.max(flag(lat & lon)).alias("has_gps"),
        F.max(flag(lat)).alias("has_latitude"),
        F.max(flag(photo & lat & lon)).alias("has_complete"),
    )


def log_counts(logs: DataFrame) -> DataFrame:
    """Per event: distinct students with a check-in, photo, GPS, full proof."""
    return log_pairs(logs).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("check_ins_count"),
        F.sum("has_photo").cast("long").alias("photos_uploaded"),
        F.sum("has_gps").cast("long").alias("gps_locations"),
        F.sum("has_complete").cast("long").alias("complete_proofs"),
    )


STATISTICS_COUNTS = [
    "total_participants", "attended_count", "late_count", "absent_count",
    "registered_count", "check_ins_count", "photos_uploaded", "gps_locations",
    "complete_proofs",
]


def event_statistics(t: Tables) -> DataFrame:
    """Per event: distinct students by registration status and by proof kind.

    Every campus_events row appears, with zeros where nothing matches.
    Repeated registrations and repeated logs never count twice, and logs
    count whether or not the student registered.
    """
    events = t.campus_events.select(
        F.col("id").alias("event_id"), "name", "event_date", "status"
    )
    joined = (
        events.join(participant_counts(t.event_participants), "event_id", "left")
        .join(log_counts(t.attendance_logs), "event_id", "left")
    )
    return joined.select(
        "event_id", "name", "event_date", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in STATISTICS_COUNTS],
    )


def event_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return event_statistics(Tables.from_path(spark, root))


EVENT_STATISTICS_SQL = """
SELECT e.id AS event_id, e.name, e.event_date, e.status,
       coalesce(p.total_participants, 0)::BIGINT AS total_participants,
       coalesce(p.attended_count, 0)::BIGINT AS attended_count,
       coalesce(p.late_count, 0)::BIGINT AS late_count,
       coalesce(p.absent_count, 0)::BIGINT AS absent_count,
       coalesce(p.registered_count, 0)::BIGINT AS registered_count,
       coalesce(l.check_ins_count, 0)::BIGINT AS check_ins_count,
       coalesce(l.photos_uploaded, 0)::BIGINT AS photos_uploaded,
       coalesce(l.gps_locations, 0)::BIGINT AS gps_locations,
       coalesce(l.complete_proofs, 0)::BIGINT AS complete_proofs
FROM campus_events e
LEFT JOIN (
  SELECT event_id,
         count(DISTINCT student_id) AS total_participants,
         count(DISTINCT CASE WHEN status = 'attended' THEN student_id END) AS attended_count,
         count(DISTINCT CASE WHEN status = 'late' THEN student_id END) AS late_count,
         count(DISTINCT CASE WHEN status = 'absent' THEN student_id END) AS absent_count,
         count(DISTINCT CASE WHEN status = 'registered' THEN student_id END) AS registered_count
  FROM event_participants GROUP BY event_id
) p ON p.event_id = e.id
LEFT JOIN (
  SELECT event_id,
         count(DISTINCT student_id) AS check_ins_count,
         count(DISTINCT CASE WHEN proof_photo_url IS NOT NULL THEN student_id END) AS photos_uploaded,
         count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                             THEN student_id END) AS gps_locations,
         count(DISTINCT CASE WHEN proof_photo_url IS NOT NULL AND latitude IS NOT NULL
                              AND longitude IS NOT NULL THEN student_id END) AS complete_proofs
  FROM attendance_logs GROUP BY event_id
) l ON l.event_id = e.id
"""


# --- listings ----------------------------------------------------------------

def list_events(t: Tables, status=None, category=None, date_from=None, date_to=None,
                event_id=None, student_id=None) -> DataFrame:
    """event_statistics rows by filters, newest first, optionally with one
    student's registration on each event (events they did not join stay)."""
    stats = event_statistics(t)
    ev = t.campus_events.select(F.col("id").alias("event_id"), F.col("category"))
    if given(category):
        stats = stats.join(ev.where(F.col("category") == category).select("event_id"),
                           "event_id", "left_semi")
    if given(status):
        stats = stats.where(F.col("status") == status)
    if given(date_from):
        stats = stats.where(F.col("event_date") >= F.lit(date_from).cast("date"))
    if given(date_to):
        stats = stats.where(F.col("event_date") <= F.lit(date_to).cast("date"))
    if given(event_id):
        stats = stats.where(F.col("event_id") == event_id)
    if given(student_id):
        mine = t.event_participants.where(F.col("student_id") == student_id).select(
            "event_id", F.col("id").alias("participant_id"),
            F.col("status").alias("registration_status"), "check_in_time",
        )
        out = stats.join(mine, "event_id", "left")
    else:
        out = stats.select(
            "*", F.lit(None).cast("string").alias("participant_id"),
            F.lit(None).cast("string").alias("registration_status"),
            F.lit(None).cast("timestamp_ntz").alias("check_in_time"),
        )
    cols = ["event_id", "name", "event_date", "status", *STATISTICS_COUNTS,
            "participant_id", "registration_status", "check_in_time"]
    return out.select(*cols).orderBy(
        F.col("event_date").desc_nulls_last(), "event_id", F.col("participant_id").asc_nulls_first()
    )


def list_events_job(spark: SparkSession, root: str) -> DataFrame:
    return list_events(Tables.from_path(spark, root))


LIST_EVENTS_SQL = f"""
SELECT s.*, NULL::VARCHAR AS participant_id, NULL::VARCHAR AS registration_status,
       NULL::TIMESTAMP AS check_in_time
FROM ({EVENT_STATISTICS_SQL}) s
"""


def active_events(t: Tables, category=None) -> DataFrame:
    """Events whose status is exactly Active, oldest first, with counts."""
    ev = t.campus_events.where(F.col("status") == "Active")
    if given(category):
        ev = ev.where(F.col("category") == category)
    ev = ev.select(F.col("id").alias("event_id"), "name", "event_date", "event_time",
                   "venue", "category", "max_participants")
    stats = event_statistics(t).select("event_id", "total_participants",
                                       "attended_count", "check_ins_count")
    return ev.join(stats, "event_id", "left").orderBy(
        F.col("event_date").asc_nulls_last(), F.col("event_time").asc_nulls_last(), "event_id"
    )


def active_events_job(spark: SparkSession, root: str) -> DataFrame:
    return active_events(Tables.from_path(spark, root))


ACTIVE_EVENTS_SQL = f"""
SELECT e.id AS event_id, e.name, e.event_date, e.event_time, e.venue, e.category,
       e.max_participants, s.total_participants, s.attended_count, s.check_ins_count
FROM campus_events e JOIN ({EVENT_STATISTICS_SQL}) s ON s.event_id = e.id
WHERE e.status = 'Active'
"""


def upcoming_events(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active events from the day of ``as_of`` through ``days`` days ahead."""
    day = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    return (
        t.campus_events.where(
            (F.col("status") == "Active")
            & F.col("event_date").between(day, F.date_add(day, days))
        )
        .select(F.col("id").alias("event_id"), "name", "event_date", "event_time",
                "venue", "category", "max_participants")
        .orderBy("event_date", "event_time", "event_id")
    )


def upcoming_events_job(spark: SparkSession, root: str) -> DataFrame:
    return upcoming_events(Tables.from_path(spark, root))


UPCOMING_EVENTS_SQL = f"""
SELECT id AS event_id, name, event_date, event_time, venue, category, max_participants
FROM campus_events
WHERE status = 'Active'
  AND event_date BETWEEN CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE)
                     AND CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE) + INTERVAL 30 DAY
"""


# --- attendance measures --------------------------------------------------------

def event_attendance_rates(t: Tables, date_from=None, date_to=None, department=None,
                           college=None) -> DataFrame:
    """Per event: participant counts and the share of registration rows marked
    attended (late is not attended).

    With a department or college filter only rows of matching students are
    kept and events left without rows are dropped.
    """
    ep = t.event_participants.select("event_id", "student_id", "status")
    filtered = given(department) or given(college)
    if filtered:
        st = t.students.select(F.col("id").alias("student_id"), "department", "college")
        if given(department):
            st = st.where(F.col("department") == department)
        if given(college):
            st = st.where(F.col("college") == college)
        ep = ep.join(st.select("student_id").distinct(), "student_id", "left_semi")
    s = F.col("status")
    pairs = ep.groupBy("event_id", "student_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(flag(s == "attended")).alias("n_attended_rows"),
        F.max(flag(s == "attended")).alias("is_attended"),
        F.max(flag(s == "registered")).alias("is_registered"),
        F.max(flag(s == "absent")).alias("is_absent"),
    )
    per_event = pairs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("total_participants"),
        F.sum("is_attended").cast("long").alias("attended_count"),
        F.sum("is_registered").cast("long").alias("registered_count"),
        F.sum("is_absent").cast("long").alias("absent_count"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_attended_rows").cast("long").alias("n_attended_rows"),
    )
    ev = t.campus_events.select(F.col("id").alias("event_id"), "name", "event_date")
    if given(date_from):
        ev = ev.where(F.col("event_date") >= F.lit(date_from).cast("date"))
    if given(date_to):
        ev = ev.where(F.col("event_date") <= F.lit(date_to).cast("date"))
    out = ev.join(per_event, "event_id", "inner" if filtered else "left")
    counts = ["total_participants", "attended_count", "registered_count", "absent_count"]
    return out.select(
        "event_id", "name", "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        pct(F.coalesce(F.col("n_attended_rows"), F.lit(0)),
            F.coalesce(F.col("n_rows"), F.lit(0))).alias("attendance_rate"),
    ).orderBy(F.col("event_date").desc_nulls_last(), "event_id")


def event_attendance_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return event_attendance_rates(Tables.from_path(spark, root))


def event_attendance_summary(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Recent and future events with attended, late and absent counts and the
    share of attended-or-late students, rounded half up to two places."""
    day = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    ev = t.campus_events.where(F.col("event_date") >= F.date_sub(day, days)).select(
        F.col("id").alias("event_id"), "name", "event_date")
    counts = participant_counts(t.event_participants)
    out = ev.join(counts, "event_id", "left").select(
        "event_id", "name", "event_date",
        F.coalesce("total_participants", F.lit(0)).cast("long").alias("total_registered"),
        F.coalesce("attended_count", F.lit(0)).cast("long").alias("attended"),
        F.coalesce("late_count", F.lit(0)).cast("long").alias("late"),
        F.coalesce("absent_count", F.lit(0)).cast("long").alias("absent"),
        F.coalesce("present_count", F.lit(0)).cast("long").alias("present"),
    )
    return out.select(
        "event_id", "name", "event_date", "total_registered", "attended", "late", "absent",
        pct_half_up("present", "total_registered").alias("attendance_percentage"),
    ).orderBy(F.col("event_date").desc_nulls_last(), "event_id")


def event_attendance_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return event_attendance_summary(Tables.from_path(spark, root))


def event_capacity(t: Tables) -> DataFrame:
    """Per event: seats taken (rows registered, attended or late), seats left
    and whether it is full; a null or 0 limit means unlimited."""
    taken = (
        t.event_participants.where(F.col("status").isin("registered", "attended", "late"))
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("seats_taken"))
    )
    ev = t.campus_events.select(F.col("id").alias("event_id"), "max_participants")
    out = ev.join(taken, "event_id", "left").withColumn(
        "seats_taken", F.coalesce("seats_taken", F.lit(0)).cast("long"))
    unlimited = F.col("max_participants").isNull() | (F.col("max_participants") == 0)
    return out.select(
        "event_id", "max_participants", "seats_taken",
        unlimited.alias("unlimited"),
        F.when(unlimited, F.lit(None).cast("long")).otherwise(
            F.greatest(F.lit(0).cast("long"),
                       F.col("max_participants").cast("long") - F.col("seats_taken"))
        ).alias("free_seats"),
        F.when(unlimited, F.lit(False)).otherwise(
            F.col("seats_taken") >= F.col("max_participants")).alias("is_full"),
    )


def event_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    return event_capacity(Tables.from_path(spark, root))


EVENT_CAPACITY_SQL = """
SELECT event_id, max_participants, seats_taken, unlimited,
       CASE WHEN unlimited THEN NULL ELSE greatest(0, max_participants - seats_taken) END::BIGINT AS free_seats,
       CASE WHEN unlimited THEN false ELSE seats_taken >= max_participants END AS is_full
FROM (
  SELECT e.id AS event_id, e.max_participants,
         (SELECT count(*) FROM event_participants ep
          WHERE ep.event_id = e.id AND ep.status IN ('registered', 'attended', 'late'))::BIGINT AS seats_taken,
         (e.max_participants IS NULL OR e.max_participants = 0) AS unlimited
  FROM campus_events e
)
"""


def photo_compliance(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """For recent events, attending students with photo or location proof and
    the photo share rounded half up to two places."""
    day = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    ev = t.campus_events.where(F.col("event_date") >= F.date_sub(day, days)).select(
        F.col("id").alias("event_id"), "name", "event_date")
    present = (
        t.event_participants.where(F.col("status").isin("attended", "late"))
        .select("event_id", "student_id").distinct()
        .join(ev.select("event_id"), "event_id", "left_semi")
    )
    proofs = log_pairs(t.attendance_logs.join(ev.select("event_id"), "event_id", "left_semi"))
    per_event = present.join(proofs, ["event_id", "student_id"], "left").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("total_attended"),
        F.sum(F.coalesce("has_photo", F.lit(0))).cast("long").alias("with_photo"),
        F.sum(F.coalesce("has_latitude", F.lit(0))).cast("long").alias("with_location"),
    )
    return ev.join(per_event, "event_id", "inner").select(
        "event_id", "name", "event_date", "total_attended", "with_photo", "with_location",
        pct_half_up("with_photo", "total_attended").alias("photo_compliance_percent"),
    ).orderBy(F.col("event_date").desc_nulls_last(), "event_id")


def photo_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return photo_compliance(Tables.from_path(spark, root))


# --- top-k and dashboards -------------------------------------------------------

def top_events_by_certificates(t: Tables, k: int = 10) -> DataFrame:
    """The k events with the most certificates (zero-count events qualify)."""
    per_event = t.certificates.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("certificate_count"),
        F.count_if(F.col("status") == "Approved").alias("approved_count"),
    )
    ev = t.campus_events.select(F.col("id").alias("event_id"),
                                F.col("name").alias("event_name"), "event_date")
    scored = ev.join(per_event, "event_id", "left").select(
        "event_id", "event_name", "event_date",
        F.coalesce("certificate_count", F.lit(0)).cast("long").alias("certificate_count"),
        F.coalesce("approved_count", F.lit(0)).cast("long").alias("approved_count"),
    )
    order = [F.col("certificate_count").desc(), F.col("event_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "event_id", "event_name", "event_date", "certificate_count", "approved_count",
    )


def top_events_by_certificates_job(spark: SparkSession, root: str) -> DataFrame:
    return top_events_by_certificates(Tables.from_path(spark, root))


TOP_EVENTS_BY_CERTIFICATES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY certificate_count DESC, event_id)::INTEGER AS rank, *
  FROM (
    SELECT e.id AS event_id, e.name AS event_name, e.event_date,
           count(c.id)::BIGINT AS certificate_count,
           count(CASE WHEN c.status = 'Approved' THEN 1 END)::BIGINT AS approved_count
    FROM campus_events e LEFT JOIN certificates c ON c.event_id = e.id
    GROUP BY e.id, e.name, e.event_date
  )
) WHERE rank <= 10
"""


def dashboard_counts(t: Tables) -> DataFrame:
    """One row of admin dashboard figures, from a single pass over the three
    tables: their status columns are unioned and summed together."""
    s, e, c = "student", "event", "certificate"
    parts = [
        t.students.select(F.lit(s).alias("src"), "status"),
        t.campus_events.select(F.lit(e).alias("src"), "status"),
        t.certificates.select(F.lit(c).alias("src"), "status"),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    src, st = F.col("src"), F.col("status")
    return u.agg(
        F.count_if(src == s).alias("students_total"),
        F.count_if((src == s) & (st == "approved")).alias("students_approved"),
        F.count_if((src == s) & (st == "pending")).alias("students_pending"),
        F.count_if(src == e).alias("events_total"),
        F.count_if((src == e) & (st == "Active")).alias("events_active"),
        F.count_if((src == e) & (st == "Completed")).alias("events_completed"),
        F.count_if(src == c).alias("certificates_total"),
        F.count_if((src == c) & (st == "Approved")).alias("certificates_approved"),
        F.count_if((src == c) & (st == "Pending")).alias("certificates_pending"),
    )


def dashboard_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_counts(Tables.from_path(spark, root))


DASHBOARD_COUNTS_SQL = """
SELECT
  (SELECT count(*) FROM students)::BIGINT AS students_total,
  (SELECT count(*) FROM students WHERE status = 'approved')::BIGINT AS students_approved,
  (SELECT count(*) FROM students WHERE status = 'pending')::BIGINT AS students_pending,
  (SELECT count(*) FROM campus_events)::BIGINT AS events_total,
  (SELECT count(*) FROM campus_events WHERE status = 'Active')::BIGINT AS events_active,
  (SELECT count(*) FROM campus_events WHERE status = 'Completed')::BIGINT AS events_completed,
  (SELECT count(*) FROM certificates)::BIGINT AS certificates_total,
  (SELECT count(*) FROM certificates WHERE status = 'Approved')::BIGINT AS certificates_approved,
  (SELECT count(*) FROM certificates WHERE status = 'Pending')::BIGINT AS certificates_pending
"""


def record_counts(t: Tables) -> DataFrame:
    """Row counts of accounts, students and events, and active accounts."""
    users = t.users.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_active")).alias("active_users"),
    )
    students = t.students.agg(F.count(F.lit(1)).alias("value"))
    events = t.campus_events.agg(F.count(F.lit(1)).alias("value"))
    return (
        users.select(F.lit("users").alias("metric"), F.col("users").alias("value"))
        .unionByName(students.select(F.lit("students").alias("metric"), "value"))
        .unionByName(events.select(F.lit("events").alias("metric"), "value"))
        .unionByName(users.select(F.lit("active_users").alias("metric"),
                                  F.col("active_users").alias("value")))
    )


def record_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return record_counts(Tables.from_path(spark, root))


RECORD_COUNTS_SQL = """
SELECT 'users' AS metric, count(*)::BIGINT AS value FROM users
UNION ALL SELECT 'students', count(*)::BIGINT FROM students
UNION ALL SELECT 'events', count(*)::BIGINT FROM campus_events
UNION ALL SELECT 'active_users', count(*) FILTER (WHERE is_active)::BIGINT FROM users
"""


def attendance_funnel(t: Tables) -> DataFrame:
    """Per event, its registered students narrowing down: registered, of them
    checked in, with a photo on a check-in, and with full proof on one
    check-in; each step also as a share of the registered, rounded half up."""
    reg = t.event_participants.select("event_id", "student_id").distinct()
    steps = reg.join(log_pairs(t.attendance_logs), ["event_id", "student_id"], "left").groupBy(
        "event_id").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count("has_photo").alias("checked_in"),
        F.sum(F.coalesce("has_photo", F.lit(0))).cast("long").alias("with_photo"),
        F.sum(F.coalesce("has_complete", F.lit(0))).cast("long").alias("with_full_proof"),
    )
    ev = t.campus_events.select(F.col("id").alias("event_id"), "name", "event_date")
    out = ev.join(steps, "event_id", "left").select(
        "event_id", "name", "event_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("registered", "checked_in", "with_photo", "with_full_proof")])
    return out.select(
        "*",
        pct_half_up("checked_in", "registered").alias("checked_in_percent"),
        pct_half_up("with_full_proof", "registered").alias("full_proof_percent"),
    ).orderBy(F.col("event_date").desc_nulls_last(), "event_id")


def attendance_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_funnel(Tables.from_path(spark, root))


ATTENDANCE_FUNNEL_SQL = """
SELECT event_id, name, event_date, registered, checked_in, with_photo, with_full_proof,
       CASE WHEN registered = 0 THEN NULL
            ELSE floor((20000 * checked_in + registered) / (2 * registered))::DOUBLE / 100 END
         AS checked_in_percent,
       CASE WHEN registered = 0 THEN NULL
            ELSE floor((20000 * with_full_proof + registered) / (2 * registered))::DOUBLE / 100 END
         AS full_proof_percent
FROM (
  SELECT e.id AS event_id, e.name, e.event_date,
         count(DISTINCT p.student_id)::BIGINT AS registered,
         count(DISTINCT CASE WHEN l.id IS NOT NULL THEN p.student_id END)::BIGINT AS checked_in,
         count(DISTINCT CASE WHEN l.proof_photo_url IS NOT NULL THEN p.student_id END)::BIGINT AS with_photo,
         count(DISTINCT CASE WHEN l.proof_photo_url IS NOT NULL AND l.latitude IS NOT NULL
                              AND l.longitude IS NOT NULL THEN p.student_id END)::BIGINT AS with_full_proof
  FROM campus_events e
  LEFT JOIN event_participants p ON p.event_id = e.id
  LEFT JOIN attendance_logs l ON l.event_id = p.event_id AND l.student_id = p.student_id
  GROUP BY e.id, e.name, e.event_date
)
"""
