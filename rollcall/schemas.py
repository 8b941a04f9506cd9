"""Declared schemas of the eleven stored tables.

Column order is the storage order.  Times of day are ``HH:mm:ss`` strings and
timestamps carry no zone (read as UTC wall clock).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
INT = T.IntegerType()
LONG = T.LongType()
LAT = T.DecimalType(10, 8)
LON = T.DecimalType(11, 8)


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


FILE_TYPE = _struct(
    ("kind", S), ("original_name", S), ("mime_type", S), ("size", LONG),
    ("content", T.BinaryType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("id", S), ("email", S), ("password_hash", S), ("role", S),
        ("is_active", BOOL), ("last_login", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "admins": _struct(
        ("id", S), ("user_id", S), ("name", S), ("phone", S), ("department", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "students": _struct(
        ("id", S), ("user_id", S), ("name", S), ("email", S), ("phone", S),
        ("college", S), ("department", S), ("year", S), ("registration_number", S),
        ("address", S), ("date_of_birth", DATE), ("profile_photo_url", S),
        ("status", S), ("created_at", TS), ("updated_at", TS),
    ),
    "campus_events": _struct(
        ("id", S), ("name", S), ("description", S), ("event_date", DATE),
        ("event_time", S), ("venue", S), ("category", S), ("status", S),
        ("qr_data", S), ("max_participants", INT), ("grace_period_minutes", INT),
        ("created_by", S), ("created_at", TS), ("updated_at", TS),
    ),
    "event_participants": _struct(
        ("id", S), ("event_id", S), ("student_id", S), ("status", S),
        ("check_in_time", TS), ("notes", S), ("created_at", TS), ("updated_at", TS),
    ),
    "attendance_logs": _struct(
        ("id", S), ("student_id", S), ("event_id", S), ("timestamp", TS),
        ("location_latitude", LAT), ("location_longitude", LON), ("device_info", S),
        ("qr_data", S), ("status", S), ("notes", S), ("proof_photo_url", S),
        ("latitude", LAT), ("longitude", LON), ("photo_taken_at", TS),
        ("created_at", TS), ("updated_at", TS),
    ),
    "certificates": _struct(
        ("id", S), ("student_id", S), ("event_id", S), ("title", S), ("file_name", S),
        ("file_url", S), ("certificate_type", S), ("status", S), ("remarks", S),
        ("uploaded_at", TS), ("approved_at", TS), ("approved_by", S), ("category", S),
        ("issue_date", DATE), ("description", S), ("issued_by", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "on_duty_requests": _struct(
        ("id", S), ("student_id", S), ("college_name", S), ("start_date", DATE),
        ("start_time", S), ("end_date", DATE), ("end_time", S), ("reason", S),
        ("document_url", S), ("status", S), ("approved_by", S),
        ("rejection_reason", S), ("created_at", TS), ("updated_at", TS),
    ),
    "on_duty_attendance": _struct(
        ("id", S), ("on_duty_request_id", S), ("student_id", S), ("check_in_time", TS),
        ("latitude", LAT), ("longitude", LON), ("address", S),
        ("selfie_photo_url", S), ("qr_data", S), ("created_at", TS),
    ),
    "request_log": _struct(
        ("cmd_id", LONG), ("received_at", TS), ("ts", TS), ("user_id", S),
        ("kind", S), ("body", S), ("file", FILE_TYPE),
    ),
    "upload_listing": _struct(
        ("path", S), ("modification_time", TS), ("length", LONG),
    ),
}

TABLE_NAMES = list(SCHEMAS)

# The log of requests sent through the web portal; its rows are like request_log's.
SCHEMAS["portal_requests"] = SCHEMAS["request_log"]

# Columns that the schema declares NOT NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "users": ["id", "email", "password_hash", "role", "is_active"],
    "admins": ["id", "user_id", "name"],
    "students": ["id", "user_id", "name", "email", "phone", "college", "department",
                 "year", "registration_number"],
    "campus_events": ["id", "name", "event_date", "event_time", "venue", "qr_data"],
    "event_participants": ["id", "event_id", "student_id"],
    "attendance_logs": ["id", "student_id", "event_id"],
    "certificates": ["id", "student_id", "title"],
    "on_duty_requests": ["id", "student_id", "college_name", "start_date", "start_time",
                         "end_date", "end_time", "reason", "status"],
    "on_duty_attendance": ["id", "on_duty_request_id", "student_id", "latitude",
                           "longitude"],
}

# Maximum text lengths declared by the schema (varchar(n)).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "users": {"email": 255, "password_hash": 255, "role": 20},
    "admins": {"name": 255, "phone": 20, "department": 100},
    "students": {"name": 255, "email": 255, "phone": 20, "college": 255,
                 "department": 100, "year": 10, "registration_number": 50,
                 "status": 20},
    "campus_events": {"name": 255, "venue": 255, "category": 100, "status": 20},
    "event_participants": {"status": 20},
    "attendance_logs": {"status": 20},
    "certificates": {"title": 255, "file_name": 255, "certificate_type": 50,
                     "status": 20, "category": 100},
    "on_duty_requests": {"college_name": 255, "document_url": 500, "status": 20},
    "on_duty_attendance": {"selfie_photo_url": 500},
}

# Allowed status values per table, as the schema's CHECK constraints state them.
ALLOWED_VALUES: dict[str, dict[str, list[str]]] = {
    "users": {"role": ["admin", "student"]},
    "students": {"status": ["pending", "approved", "rejected"]},
    "campus_events": {"status": ["Active", "Completed", "Cancelled"]},
    "event_participants": {"status": ["registered", "attended", "late", "absent"]},
    "attendance_logs": {"status": ["attended", "late", "verified"]},
    "certificates": {"status": ["Pending", "Approved", "Rejected"]},
    "on_duty_requests": {"status": ["pending", "approved", "rejected"]},
}

# Unique keys beyond the primary key ``id``.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "users": [["id"], ["email"]],
    "admins": [["id"], ["user_id"]],
    "students": [["id"], ["user_id"], ["email"], ["registration_number"]],
    "campus_events": [["id"]],
    "event_participants": [["id"], ["event_id", "student_id"]],
    "attendance_logs": [["id"]],
    "certificates": [["id"]],
    "on_duty_requests": [["id"]],
    "on_duty_attendance": [["id"]],
}

# Foreign keys: (table, column, parent table, on-delete rule).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("admins", "user_id", "users", "cascade"),
    ("students", "user_id", "users", "cascade"),
    ("campus_events", "created_by", "admins", "restrict"),
    ("event_participants", "event_id", "campus_events", "cascade"),
    ("event_participants", "student_id", "students", "cascade"),
    ("attendance_logs", "event_id", "campus_events", "cascade"),
    ("attendance_logs", "student_id", "students", "cascade"),
    ("certificates", "student_id", "students", "cascade"),
    ("certificates", "event_id", "campus_events", "set null"),
    ("certificates", "approved_by", "admins", "restrict"),
    ("on_duty_requests", "student_id", "students", "cascade"),
    ("on_duty_requests", "approved_by", "admins", "set null"),
    ("on_duty_attendance", "on_duty_request_id", "on_duty_requests", "cascade"),
    ("on_duty_attendance", "student_id", "students", "cascade"),
]

# The five columns that hold stored file URLs, with their upload folder.
URL_COLUMNS: list[tuple[str, str, str]] = [
    ("students", "profile_photo_url", "profile-photos"),
    ("attendance_logs", "proof_photo_url", "attendance-photos"),
    ("certificates", "file_url", "certificates"),
    ("on_duty_requests", "document_url", "onduty-documents"),
    ("on_duty_attendance", "selfie_photo_url", "onduty-selfies"),
]
