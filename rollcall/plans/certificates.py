"""Certificate listings, ownership and overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.common import given
from rollcall.sources.tables import Tables


def list_certificates(t: Tables, status=None, student_id=None, event_id=None,
                      order: str = "uploaded") -> DataFrame:
    """Certificates of known students with student and optional event
    details; the review queue orders by upload time, a student's approved
    list by approval time, newest first."""
    if order not in ("uploaded", "approved"):
        raise ValueError("order must be 'uploaded' or 'approved'")
    c = t.certificates
    if given(status):
        c = c.where(F.col("status") == status)
    if given(student_id):
        c = c.where(F.col("student_id") == student_id)
    if given(event_id):
        c = c.where(F.col("event_id") == event_id)
    st = t.students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"),
                           "registration_number")
    ev = t.campus_events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"))
    key = "uploaded_at" if order == "uploaded" else "approved_at"
    return (
        c.select(F.col("id").alias("certificate_id"), "student_id", "event_id", "title",
                 "certificate_type", "status", "file_url", "uploaded_at", "approved_at")
        .join(st, "student_id", "inner")
        .join(ev, "event_id", "left")
        .select("certificate_id", "student_id", "student_name", "registration_number",
                "event_id", "event_name", "title", "certificate_type", "status", "file_url",
                "uploaded_at", "approved_at")
        .orderBy(F.col(key).desc_nulls_first(), "certificate_id")
    )


def list_certificates_job(spark: SparkSession, root: str) -> DataFrame:
    return list_certificates(Tables.from_path(spark, root))


LIST_CERTIFICATES_SQL = """
SELECT c.id AS certificate_id, c.student_id, s.name AS student_name, s.registration_number,
       c.event_id, e.name AS event_name, c.title, c.certificate_type, c.status, c.file_url,
       c.uploaded_at, c.approved_at
FROM certificates c
JOIN students s ON s.id = c.student_id
LEFT JOIN campus_events e ON e.id = c.event_id
"""


def certificate_owners(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each certificate (among ``ids``, a one-column DataFrame, if given) with
    the account id and email of the student who owns it."""
    c = t.certificates.select(F.col("id").alias("certificate_id"), "student_id", "status")
    if ids is not None:
        c = c.join(ids.select(F.col(ids.columns[0]).alias("certificate_id")),
                   "certificate_id", "left_semi")
    st = t.students.select(F.col("id").alias("student_id"), "user_id")
    users = t.users.select(F.col("id").alias("user_id"), F.col("email").alias("owner_email"))
    return (
        c.join(st, "student_id", "inner").join(users, "user_id", "inner")
        .select("certificate_id", "student_id", "status",
                F.col("user_id").alias("owner_user_id"), "owner_email")
    )


def certificate_owners_job(spark: SparkSession, root: str) -> DataFrame:
    return certificate_owners(Tables.from_path(spark, root))


CERTIFICATE_OWNERS_SQL = """
SELECT c.id AS certificate_id, c.student_id, c.status, u.id AS owner_user_id,
       u.email AS owner_email
FROM certificates c JOIN students s ON s.id = c.student_id JOIN users u ON u.id = s.user_id
"""


def certificate_overview(t: Tables) -> DataFrame:
    """One row: certificates in total and by exact status."""
    s = F.col("status")
    return t.certificates.agg(
        F.count(F.lit(1)).alias("total_certificates"),
        F.count_if(s == "Approved").alias("approved_certificates"),
        F.count_if(s == "Pending").alias("pending_certificates"),
        F.count_if(s == "Rejected").alias("rejected_certificates"),
    )


def certificate_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return certificate_overview(Tables.from_path(spark, root))


CERTIFICATE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_certificates,
       count(*) FILTER (WHERE status = 'Approved')::BIGINT AS approved_certificates,
       count(*) FILTER (WHERE status = 'Pending')::BIGINT AS pending_certificates,
       count(*) FILTER (WHERE status = 'Rejected')::BIGINT AS rejected_certificates
FROM certificates
"""
