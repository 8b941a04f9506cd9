"""Account requests: student and admin sign-ups, profile edits and photos,
profile reviews and login stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.common import new_id
from rollcall.functions.payloads import screen_reason
from rollcall.operators.commands import (body_schema, commands_sql, first_per_key, first_reason,
                                         load_commands, new_id_sql, order_key)
from rollcall.operators.files import file_url, store_attachments, stored_name, with_content
from rollcall.operators.publish import publish, reuse
from rollcall.plans.defaults import DEFAULT_BASE_URL
from rollcall.schemas import SCHEMAS
from rollcall.session import new_run_dir, shared_dir
from rollcall.sources.tables import Tables

SIGNUP_BODY = body_schema(
    "full_name", "name", "email", "password_hash", "phone_number", "phone", "college",
    "department", "year", "roll_number", "registration_number", "address", "date_of_birth",
)

# A whole-value email shape: no spaces or @ around one @ and a dot after it.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def _b(field: str) -> Column:
    return F.col(f"b.{field}")


def _signup_fields(cmds: DataFrame) -> DataFrame:
    b = _b  # short name for the body fields below
    return cmds.select(
        "cmd_id", "ts", "user_id", "body_ok",
        F.coalesce(b("full_name"), b("name")).alias("name"), b("email").alias("email"),
        b("password_hash").alias("password_hash"),
        F.coalesce(b("phone_number"), b("phone")).alias("phone"),
        b("college").alias("college"), b("department").alias("department"), b("year").alias("year"),
        F.coalesce(b("roll_number"), b("registration_number")).alias("registration_number"),
        b("address").alias("address"), b("date_of_birth").alias("date_of_birth"),
    )


def _accept_rounds(cands: DataFrame, spark) -> DataFrame:
    """Accepted sign-ups among candidates with two unique keys.

    A candidate that comes first in both its email group and its
    registration-number group can be blocked by nothing earlier, so it is
    accepted; its later rivals on either key are then out.  Repeating this
    settles every chain of conflicts; each round is checkpointed.
    """
    shared_dir(spark)
    remaining = cands.select("cmd_id", "ts", "email", "registration_number")
    accepted = None
    while True:
        marked = first_per_key(remaining, ["email"], "_fe")
        marked = first_per_key(marked, ["registration_number"], "_fr")
        newly = marked.where(F.col("_fe") & F.col("_fr")).select(
            "cmd_id", "ts", "email", "registration_number").checkpoint()
        if newly.isEmpty():
            break
        accepted = newly if accepted is None else accepted.unionByName(newly).checkpoint()
        remaining = (
            remaining.join(newly.select("cmd_id"), "cmd_id", "left_anti")
            .join(newly.select("email"), "email", "left_anti")
            .join(newly.select("registration_number"), "registration_number", "left_anti")
            .checkpoint()
        )
        if remaining.isEmpty():
            break
    if accepted is None:
        accepted = remaining.limit(0)
    return accepted


def _earlier_accepted(c: DataFrame, accepted: DataFrame, key: str, flag: str) -> DataFrame:
    first = accepted.select(F.col(key), F.struct("ts", "cmd_id").alias("_acc_order"))
    return c.join(first, key, "left").withColumn(
        flag, F.coalesce(F.col("_acc_order") < order_key(), F.lit(False))).drop("_acc_order")


def student_signups(t: Tables):
    """Returns (outcomes, users, students).

    Checks, first failing wins: body, required fields, email already used
    (by an account or an earlier accepted sign-up), the profile's not-null
    fields, registration number already used.  An account and a pending
    profile are created together or not at all.
    """
    cmds = _signup_fields(load_commands(t.request_log, "student_signup", SIGNUP_BODY))
    users_email = t.users.select("email", F.lit(True).alias("_email_used")).distinct()
    regs = t.students.select("registration_number", F.lit(True).alias("_reg_used")).distinct()
    c = cmds.join(users_email, "email", "left").join(regs, "registration_number", "left")
    missing = (F.col("name").isNull() | F.col("email").isNull() | F.col("password_hash").isNull()
               | F.col("registration_number").isNull())
    not_null = (F.col("phone").isNull() | F.col("college").isNull() | F.col("department").isNull()
                | F.col("year").isNull())
    c = c.withColumn("_pre", first_reason((~F.col("body_ok"), "bad_body"), (missing, "missing_fields"),
                                          (F.col("_email_used"), "email_taken")))
    c = c.withColumn("_post", first_reason((not_null, "not_null"), (F.col("_reg_used"), "reg_taken")))
    cands = c.where(F.col("_pre").isNull() & F.col("_post").isNull())
    accepted = _accept_rounds(cands, t.spark)
    c = _earlier_accepted(c, accepted, "email", "_email_conflict")
    c = _earlier_accepted(c, accepted, "registration_number", "_reg_conflict")
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_email_conflict"), F.lit("email_taken"))
        .when(F.col("_post").isNotNull(), F.col("_post"))
        .when(F.col("_reg_conflict"), F.lit("reg_taken"))
    )
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    c = c.withColumn("new_user_id", F.when(F.col("accepted"), new_id(F.lit("signup_user"), F.col("cmd_id"))))
    c = c.withColumn("new_student_id",
                     F.when(F.col("accepted"), new_id(F.lit("signup_student"), F.col("cmd_id"))))
    acc = c.where("accepted")
    new_users = acc.select(
        F.col("new_user_id").alias("id"), "email", "password_hash", F.lit("student").alias("role"),
        F.lit(True).alias("is_active"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    new_students = acc.select(
        F.col("new_student_id").alias("id"), F.col("new_user_id").alias("user_id"), "name", "email",
        "phone", "college", "department", "year", "registration_number", "address",
        F.col("date_of_birth").try_cast("date").alias("date_of_birth"),
        F.lit(None).cast("string").alias("profile_photo_url"), F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    outcomes = c.select("cmd_id", "accepted", "reason", F.col("new_user_id").alias("user_id"),
                        F.col("new_student_id").alias("student_id"))
    return (outcomes, t.users.unionByName(new_users.select(*SCHEMAS["users"].names)),
            t.students.unionByName(new_students.select(*SCHEMAS["students"].names)))


def student_signups_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, users, students = student_signups(Tables.from_path(spark, root))
    return publish(spark, "student_signups",
                   {"outcomes": outcomes, "users": users, "students": students})["outcomes"]


ADMIN_BODY = body_schema("name", "email", "password_hash")


def admin_signups(t: Tables):
    """Returns (outcomes, users, admins).  The first valid sign-up per new
    email is accepted; later ones find the email taken."""
    cmds = load_commands(t.request_log, "admin_signup", ADMIN_BODY)
    c = cmds.select("cmd_id", "ts", "body_ok", F.col("b.name").alias("name"),
                    F.col("b.email").alias("email"), F.col("b.password_hash").alias("password_hash"))
    used = t.users.select("email", F.lit(True).alias("_used")).distinct()
    c = c.join(used, "email", "left")
    c = c.withColumn("_static", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("name").isNull() | F.col("email").isNull() | F.col("password_hash").isNull(),
         "missing_fields"),
        (~F.col("email").rlike(EMAIL_PATTERN), "bad_email"),
        (F.col("_used"), "email_taken"),
    ))
    c = first_per_key(c, ["email"], "_first", where=F.col("_static").isNull())
    reason = F.when(F.col("_static").isNotNull(), F.col("_static")).when(
        ~F.col("_first"), F.lit("email_taken"))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    c = c.withColumn("user_id", F.when(F.col("accepted"), new_id(F.lit("admin_user"), F.col("cmd_id"))))
    c = c.withColumn("admin_id", F.when(F.col("accepted"), new_id(F.lit("admin"), F.col("cmd_id"))))
    acc = c.where("accepted")
    users = acc.select(F.col("user_id").alias("id"), "email", "password_hash",
                       F.lit("admin").alias("role"), F.lit(True).alias("is_active"),
                       F.lit(None).cast("timestamp_ntz").alias("last_login"),
                       F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    admins = acc.select(F.col("admin_id").alias("id"), "user_id", "name",
                        F.lit(None).cast("string").alias("phone"),
                        F.lit(None).cast("string").alias("department"),
                        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return (c.select("cmd_id", "accepted", "reason", "user_id", "admin_id"),
            t.users.unionByName(users.select(*SCHEMAS["users"].names)),
            t.admins.unionByName(admins.select(*SCHEMAS["admins"].names)))


def admin_signups_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, users, admins = admin_signups(Tables.from_path(spark, root))
    return publish(spark, "admin_signups",
                   {"outcomes": outcomes, "users": users, "admins": admins})["outcomes"]


# --- profile edits ---------------------------------------------------------------------

PATCH_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("patch", T.MapType(T.StringType(), T.StringType())),
])
PROFILE_TEXT_FIELDS = ["name", "phone", "college", "department", "year", "address"]
REQUIRED_PROFILE_FIELDS = ["name", "phone", "college", "department", "year"]


def _has(key: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("patch"), F.lit(key)), F.lit(False))


def _patched(key: str) -> Column:
    """The patch value with empty text as null (a clear)."""
    return F.nullif(F.col("patch")[key], F.lit(""))


def student_profile_edits(t: Tables, base_url: str = DEFAULT_BASE_URL):
    """Returns (outcomes, students, stored photos).

    Patches are three-state: an absent key keeps the value, an empty or null
    one clears it, any other sets it; clearing a required field is refused.
    Per field the last accepted patch that names it wins.
    """
    cmds = load_commands(t.request_log, ["student_update", "profile_photo"], PATCH_BODY)
    c = cmds.select("cmd_id", "ts", "kind", "file", "body_ok", F.col("b.id").alias("student_id"),
                    F.col("b.patch").alias("patch"))
    c = c.join(t.students.select(F.col("id").alias("student_id"), F.lit(True).alias("_found")),
               "student_id", "left")
    dob_key = F.when(_has("date_of_birth"), F.lit("date_of_birth")).when(
        _has("dateOfBirth"), F.lit("dateOfBirth"))
    dob_text = F.nullif(F.col("patch")[dob_key], F.lit(""))
    clears_required = F.lit(False)
    for f in REQUIRED_PROFILE_FIELDS:
        clears_required = clears_required | (_has(f) & _patched(f).isNull())
    is_update = F.col("kind") == "student_update"
    photo_reason = screen_reason(F.lit("profile-photos"), F.col("file.mime_type"),
                                 F.col("file.original_name"), F.col("file.size"))
    reason = first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("_found").isNull(), "not_found"),
        (is_update & clears_required, "not_null"),
        (is_update & dob_text.isNotNull() & dob_text.try_cast("date").isNull(), "bad_date"),
    )
    reason = F.when(reason.isNull() & ~is_update, photo_reason).otherwise(reason)
    name = stored_name(F.col("cmd_id"), F.col("file.original_name"))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "_photo_url", F.when(~is_update, file_url(base_url, "profile-photos", name))).withColumn(
        "_photo_name", F.when(~is_update, name)).withColumn(
        "_dob_set", is_update & dob_key.isNotNull()).withColumn("_dob", dob_text.try_cast("date"))
    c = reuse(c)
    acc = c.where("accepted")
    last = order_key()
    aggs = [F.max_by(F.struct(_patched(f).alias("v")), F.when(is_update & _has(f), last)).alias(f"_{f}")
            for f in PROFILE_TEXT_FIELDS]
    aggs.append(F.max_by(F.struct(F.col("_dob").alias("v")), F.when(F.col("_dob_set"), last)).alias("_dob_new"))
    aggs.append(F.max_by(F.col("_photo_url"), F.when(~is_update, last)).alias("_photo"))
    aggs.append(F.max("ts").alias("_last_ts"))
    changes = acc.groupBy("student_id").agg(*aggs).withColumnRenamed("student_id", "id")
    merged = t.students.join(changes, "id", "left")
    cols = []
    for n in SCHEMAS["students"].names:
        if n in PROFILE_TEXT_FIELDS:
            cols.append(F.when(F.col(f"_{n}").isNotNull(), F.col(f"_{n}.v")).otherwise(F.col(n)).alias(n))
        elif n == "date_of_birth":
            cols.append(F.when(F.col("_dob_new").isNotNull(), F.col("_dob_new.v")).otherwise(F.col(n)).alias(n))
        elif n == "profile_photo_url":
            cols.append(F.coalesce(F.col("_photo"), F.col(n)).alias(n))
        elif n == "updated_at":
            cols.append(F.coalesce(F.col("_last_ts"), F.col(n)).alias(n))
        else:
            cols.append(F.col(n))
    photos = acc.where(~is_update).select(
        "cmd_id", F.lit("profile-photos").alias("kind"), F.col("_photo_name").alias("name"),
        F.col("_photo_url").alias("url"), F.col("file.mime_type").alias("mime_type"),
        F.col("file.size").alias("size"))
    return c.select("cmd_id", "accepted", "reason", "student_id"), merged.select(*cols), with_content(photos, t.request_log)


def student_profile_edits_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, students, photos = student_profile_edits(Tables.from_path(spark, root))
    run = new_run_dir(spark, "student_profile_edits")
    store_attachments(photos, f"{run}/attachments")
    return publish(spark, "student_profile_edits", {"outcomes": outcomes, "students": students},
                   run)["outcomes"]


DECISION_BODY = body_schema("id", "status", "notes")


def student_reviews(t: Tables):
    """Returns (outcomes, students): approve or reject from any status; the
    last accepted decision per student wins."""
    cmds = load_commands(t.request_log, "student_review", DECISION_BODY)
    c = cmds.select("cmd_id", "ts", "body_ok", F.col("b.id").alias("student_id"),
                    F.col("b.status").alias("status"))
    c = c.join(t.students.select(F.col("id").alias("student_id"), F.lit(True).alias("_found")),
               "student_id", "left")
    c = c.withColumn("reason", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (~F.coalesce(F.col("status").isin("approved", "rejected"), F.lit(False)), "invalid_status"),
        (F.col("_found").isNull(), "not_found"),
    )).withColumn("accepted", F.col("reason").isNull())
    changes = c.where("accepted").groupBy("student_id").agg(
        F.max_by("status", order_key()).alias("_status"), F.max("ts").alias("_ts")
    ).withColumnRenamed("student_id", "id")
    students = t.students.join(changes, "id", "left").select(
        *[F.coalesce(F.col("_status"), F.col(n)).alias(n) if n == "status" else
          F.coalesce(F.col("_ts"), F.col(n)).alias(n) if n == "updated_at" else F.col(n)
          for n in SCHEMAS["students"].names])
    outcomes = c.select("cmd_id", "accepted", "reason", "student_id",
                        F.when(F.col("accepted"), F.col("status")).alias("status"))
    return outcomes, students


def student_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, students = student_reviews(Tables.from_path(spark, root))
    return publish(spark, "student_reviews", {"outcomes": outcomes, "students": students})["outcomes"]


def login_stamps(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Returns (one row per account with logins, users with last_login set).
    Active accounts take their latest login time; inactive ones keep theirs."""
    logins = load_commands(t.request_log, "login").groupBy("user_id").agg(F.max("ts").alias("_latest"))
    users = t.users.join(logins.withColumnRenamed("user_id", "id"), "id", "left")
    stamp = F.col("_latest").isNotNull() & F.coalesce(F.col("is_active"), F.lit(False))
    new_users = users.select(
        *[F.when(stamp, F.col("_latest")).otherwise(F.col(n)).alias(n)
          if n in ("last_login", "updated_at") else F.col(n) for n in SCHEMAS["users"].names])
    report = users.where(F.col("_latest").isNotNull()).select(
        F.col("id").alias("user_id"), "is_active",
        F.when(stamp, F.col("_latest")).otherwise(F.col("last_login")).alias("last_login"))
    return report, new_users


def login_stamps_job(spark: SparkSession, root: str) -> DataFrame:
    report, users = login_stamps(Tables.from_path(spark, root))
    return publish(spark, "login_stamps", {"report": report, "users": users})["report"]


LOGIN_STAMPS_SQL = """
SELECT u.id AS user_id, u.is_active,
       CASE WHEN u.is_active THEN l.latest ELSE u.last_login END AS last_login
FROM users u
JOIN (SELECT user_id, max(ts) AS latest FROM request_log WHERE kind = 'login' GROUP BY user_id) l
  ON l.user_id = u.id
"""


STUDENT_REVIEWS_SQL = f"""
SELECT cmd_id, reason IS NULL AS accepted, reason, student_id,
       CASE WHEN reason IS NULL THEN status END AS status
FROM (
  SELECT c.cmd_id, c.id AS student_id, c.status,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.status IS NULL OR c.status NOT IN ('approved', 'rejected') THEN 'invalid_status'
              WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.id = c.id) THEN 'not_found'
         END AS reason
  FROM {commands_sql("student_review", "id", "status")} c
)
"""

ADMIN_SIGNUPS_SQL = f"""
WITH c AS (
  SELECT cmd_id, ts, ok, name, email, password_hash,
         CASE WHEN NOT ok THEN 'bad_body'
              WHEN name IS NULL OR email IS NULL OR password_hash IS NULL THEN 'missing_fields'
              WHEN NOT regexp_full_match(email, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+') THEN 'bad_email'
              WHEN email IN (SELECT email FROM users WHERE email IS NOT NULL) THEN 'email_taken'
         END AS static_reason
  FROM {commands_sql("admin_signup", "name", "email", "password_hash")}
), ranked AS (
  SELECT *, CASE WHEN static_reason IS NULL THEN
              row_number() OVER (PARTITION BY email, static_reason IS NULL ORDER BY ts, cmd_id) END AS rn
  FROM c
), decided AS (
  SELECT cmd_id, coalesce(static_reason, CASE WHEN rn > 1 THEN 'email_taken' END) AS reason FROM ranked
), hashed AS (
  SELECT cmd_id, reason,
         sha256(concat_ws(chr(1), 'admin_user', CAST(cmd_id AS VARCHAR))) AS hu,
         sha256(concat_ws(chr(1), 'admin', CAST(cmd_id AS VARCHAR))) AS ha
  FROM decided
)
SELECT cmd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN concat_ws('-', hu[1:8], hu[9:12], hu[13:16], hu[17:20], hu[21:32]) END
         AS user_id,
       CASE WHEN reason IS NULL THEN concat_ws('-', ha[1:8], ha[9:12], ha[13:16], ha[17:20], ha[21:32]) END
         AS admin_id
FROM hashed
"""


STUDENT_PROFILE_EDITS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (cmd_id) cmd_id, kind, file,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok,
         CASE WHEN json_valid(body) THEN body END AS jbody
  FROM request_log WHERE kind IN ('student_update', 'profile_photo')
), p AS (
  SELECT c.*, nullif(json_extract_string(jbody, '$.id'), '') AS student_id,
         coalesce(json_keys(json_extract(jbody, '$.patch')), []) AS keys,
         json_extract(jbody, '$.patch') AS patch
  FROM c
), f AS (
  SELECT p.*,
         list_has_any(list_filter(keys, lambda k: k IN ('name', 'phone', 'college', 'department', 'year')
                                  AND nullif(json_extract_string(patch, '$."' || k || '"'), '') IS NULL),
                      ['name', 'phone', 'college', 'department', 'year']) AS clears,
         nullif(json_extract_string(patch, CASE WHEN list_contains(keys, 'date_of_birth') THEN '$.date_of_birth'
                                                ELSE '$.dateOfBirth' END), '') AS dob
  FROM p
)
SELECT cmd_id, reason IS NULL AS accepted, reason, student_id
FROM (
  SELECT f.cmd_id, f.student_id,
         CASE WHEN NOT f.ok THEN 'bad_body'
              WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.id = f.student_id) THEN 'not_found'
              WHEN f.kind = 'student_update' AND f.clears THEN 'not_null'
              WHEN f.kind = 'student_update' AND f.dob IS NOT NULL AND TRY_CAST(f.dob AS DATE) IS NULL
                THEN 'bad_date'
              WHEN f.kind = 'profile_photo' AND coalesce(file.mime_type IN (
                     'image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp'), false) = false
                THEN 'bad_type'
              WHEN f.kind = 'profile_photo' AND file.size > 5 * 1048576 THEN 'too_large'
         END AS reason
  FROM f
)
"""


# One command at a time: a recursive walk in (ts, cmd_id) order that carries
# the emails and registration numbers in use.
STUDENT_SIGNUPS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT row_number() OVER (ORDER BY ts, cmd_id) AS i, cmd_id, ok,
         coalesce(full_name, name) AS name, email, password_hash,
         coalesce(phone_number, phone) AS phone, college, department, year,
         coalesce(roll_number, registration_number) AS reg
  FROM {commands_sql("student_signup", "full_name", "name", "email", "password_hash", "phone_number",
                     "phone", "college", "department", "year", "roll_number", "registration_number")}
), walk AS (
  SELECT 0::BIGINT AS i, NULL::BIGINT AS cmd_id, NULL::VARCHAR AS reason,
         (SELECT coalesce(list(email), []) FROM users WHERE email IS NOT NULL) AS emails,
         (SELECT coalesce(list(registration_number), []) FROM students
          WHERE registration_number IS NOT NULL) AS regs
  UNION ALL
  SELECT n.i, n.cmd_id, r.reason,
         CASE WHEN r.reason IS NULL THEN list_append(w.emails, n.email) ELSE w.emails END,
         CASE WHEN r.reason IS NULL THEN list_append(w.regs, n.reg) ELSE w.regs END
  FROM walk w
  JOIN c n ON n.i = w.i + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN NOT n.ok THEN 'bad_body'
                WHEN n.name IS NULL OR n.email IS NULL OR n.password_hash IS NULL OR n.reg IS NULL
                  THEN 'missing_fields'
                WHEN list_contains(w.emails, n.email) THEN 'email_taken'
                WHEN n.phone IS NULL OR n.college IS NULL OR n.department IS NULL OR n.year IS NULL
                  THEN 'not_null'
                WHEN list_contains(w.regs, n.reg) THEN 'reg_taken'
           END AS reason
  ) r
)
SELECT cmd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN {new_id_sql("signup_user", "cmd_id")} END AS user_id,
       CASE WHEN reason IS NULL THEN {new_id_sql("signup_student", "cmd_id")} END AS student_id
FROM walk WHERE i > 0
"""
