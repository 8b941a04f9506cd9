"""Certificate requests: student uploads, direct awards, reviews and edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.common import new_id
from rollcall.functions.payloads import file_extension, screen_reason
from rollcall.operators.appends import with_defaults
from rollcall.operators.commands import (ACTING_STUDENT_SQL, acting_student, body_schema,
                                         commands_sql, first_reason, load_commands, new_id_sql,
                                         order_key)
from rollcall.operators.files import email_folder, file_url, store_attachments, with_content
from rollcall.operators.publish import publish, reuse
from rollcall.operators.ranking import carry_forward
from rollcall.plans.defaults import DEFAULT_AS_OF, DEFAULT_BASE_URL
from rollcall.schemas import MAX_LENGTH, SCHEMAS
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables

# White space that a JavaScript trim removes, as a Java regex class.
JS_SPACE = r"[\s\p{Z}\x{FEFF}]"


def js_trim(col: Column) -> Column:
    """Strips leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, rf"^{JS_SPACE}+|{JS_SPACE}+$", "")


def certificate_file_name(ts: Column, cmd_id: Column, original_name: Column) -> Column:
    """``cert-<epoch ms>-<cmd id><ext>`` for a stored certificate file."""
    return F.concat(F.lit("cert-"), F.unix_millis(ts.cast("timestamp")).cast("string"), F.lit("-"),
                    cmd_id.cast("string"), F.coalesce(file_extension(original_name), F.lit("")))


def certificate_file_url(base_url: str, email: Column, name: Column) -> Column:
    return file_url(base_url, F.concat(F.lit("certificates/"), email_folder(email)), name)


UPLOAD_BODY = body_schema("title", "category", "certificate_type", "description", "event_id")


def certificate_submissions(t: Tables, base_url: str = DEFAULT_BASE_URL):
    """Returns (outcomes, certificates, stored files).  Student uploads are
    filed as Pending after the file, title and profile checks."""
    cmds = load_commands(t.request_log, "certificate_upload", UPLOAD_BODY)
    emails = t.students.select(F.col("id").alias("acting_student_id"), F.col("email").alias("_email"))
    c = cmds.select("cmd_id", "ts", "user_id", "file", "body_ok", "b.*").join(
        acting_student(t.students), "user_id", "left").join(emails, "acting_student_id", "left")
    title = js_trim(F.col("title"))
    file_reason = screen_reason(F.lit("certificates"), F.col("file.mime_type"),
                               F.col("file.original_name"), F.col("file.size"))
    reason = first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("file").isNull(), "no_file"),
        (file_reason == "bad_type", "bad_type"),
        (file_reason == "too_large", "too_large"),
        (F.coalesce(title, F.lit("")) == "", "missing_title"),
        (F.col("acting_student_id").isNull(), "no_profile"),
    )
    name = certificate_file_name(F.col("ts"), F.col("cmd_id"), F.col("file.original_name"))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "certificate_id", F.when(F.col("accepted"), new_id(F.lit("certificate_upload"), F.col("cmd_id")))
    ).withColumn("_name", name).withColumn("_url", certificate_file_url(base_url, F.col("_email"), name))
    c = reuse(c)
    acc = c.where("accepted")
    rows = acc.select(
        F.col("certificate_id").alias("id"), F.col("acting_student_id").alias("student_id"),
        "event_id", title.alias("title"), F.col("_name").alias("file_name"),
        F.col("_url").alias("file_url"),
        F.coalesce(F.col("category"), F.col("certificate_type")).alias("certificate_type"),
        F.lit("Pending").alias("status"), F.col("description").alias("remarks"),
        F.col("ts").alias("uploaded_at"), F.lit(None).cast("timestamp_ntz").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"), "category",
        F.lit(None).cast("date").alias("issue_date"), "description",
        F.lit(None).cast("string").alias("issued_by"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    files = acc.select("cmd_id", F.lit("certificates").alias("kind"), F.col("_name").alias("name"),
                       F.col("_url").alias("url"), F.col("file.mime_type").alias("mime_type"),
                       F.col("file.size").alias("size"))
    outcomes = c.select("cmd_id", "accepted", "reason", "certificate_id")
    return (outcomes, t.certificates.unionByName(rows.select(*SCHEMAS["certificates"].names)),
            with_content(files, t.request_log))


def certificate_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, certs, files = certificate_submissions(Tables.from_path(spark, root))
    run = new_run_dir(spark, "certificate_submissions")
    store_attachments(files, f"{run}/attachments")
    return publish(spark, "certificate_submissions", {"outcomes": outcomes, "certificates": certs},
                   run)["outcomes"]


AWARD_BODY = body_schema("student_id", "event_id", "title", "certificate_type", "issued_by",
                         "issued_date")


def certificate_awards(t: Tables):
    """Returns (outcomes, certificates).  Awards are filed as Approved with
    no file; the issue date defaults to the request's date."""
    cmds = load_commands(t.request_log, "certificate_award", AWARD_BODY)
    c = cmds.select("cmd_id", "ts", "body_ok", "b.*").join(
        t.students.select(F.col("id").alias("student_id"), F.lit(True).alias("_found")),
        "student_id", "left")
    reason = first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("student_id").isNull() | F.col("title").isNull(), "missing_fields"),
        (F.col("_found").isNull(), "student_not_found"),
    )
    issue = F.coalesce(F.col("issued_date").try_cast("date"), F.to_date("ts"))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "certificate_id", F.when(F.col("accepted"), new_id(F.lit("certificate_award"), F.col("cmd_id")))
    ).withColumn("issue_date", F.when(F.col("accepted"), issue))
    rows = c.where("accepted").select(
        F.col("certificate_id").alias("id"), "student_id", "event_id", "title",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("string").alias("file_url"),
        "certificate_type", F.lit("Approved").alias("status"), F.lit(None).cast("string").alias("remarks"),
        F.col("ts").alias("uploaded_at"), F.lit(None).cast("timestamp_ntz").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"), F.lit(None).cast("string").alias("category"),
        "issue_date", F.lit(None).cast("string").alias("description"), "issued_by",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    outcomes = c.select("cmd_id", "accepted", "reason", "certificate_id", "issue_date")
    return outcomes, t.certificates.unionByName(rows.select(*SCHEMAS["certificates"].names))


def certificate_awards_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, certs = certificate_awards(Tables.from_path(spark, root))
    return publish(spark, "certificate_awards", {"outcomes": outcomes, "certificates": certs})["outcomes"]


def event_certificates(t: Tables, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Participation certificates for everyone who attended a completed event, late or
    not, and has no certificate of any status for it.

    Returns (one row per issued certificate, the new certificates rows).  With those
    appended to the table, a second run issues nothing.
    """
    pair = ["student_id", "event_id"]
    attended = t.event_participants.where(F.col("status").isin("attended", "late")).select(*pair).distinct()
    held = t.certificates.where("event_id IS NOT NULL").select(*pair)
    issued = (
        attended.join(t.campus_events.where("status = 'Completed'").select(
            F.col("id").alias("event_id"), F.col("name").alias("event_name")), "event_id")
        .join(t.students.select(F.col("id").alias("student_id"), F.col("name").alias("student_name")), "student_id")
        .join(held, pair, "left_anti")
        .select(*pair, new_id(F.lit("event_certificate"), *pair, F.lit(as_of)).alias("certificate_id"), "student_name", "event_name"))
    issued = publish(t.spark, "event_certificates", {"issued": issued})["issued"]
    longest = MAX_LENGTH["certificates"]["title"]
    rows = issued.select(
        F.col("certificate_id").alias("id"), *pair,
        F.substring(F.concat(F.lit("Participation: "), "event_name"), 1, longest).alias("title"),
        F.lit("participation").alias("certificate_type"), F.lit("Approved").alias("status"),
        F.to_date(F.lit(as_of)).alias("issue_date"))
    return issued, with_defaults(rows, "certificates", "id", as_of)


def event_certificates_job(spark: SparkSession, root: str) -> DataFrame:
    issued, rows = event_certificates(Tables.from_path(spark, root))
    publish(spark, "event_certificates", {"new_certificates": rows})
    return issued


REVIEW_BODY = body_schema("id", "status", "notes")
CERTIFICATE_STATUSES = ["Approved", "Pending", "Rejected"]


def _admin_of(t: Tables) -> DataFrame:
    return t.admins.groupBy("user_id").agg(F.min("id").alias("admin_id"))


def certificate_reviews(t: Tables):
    """Returns (outcomes, certificates).  Sets status; non-null notes replace
    the remarks; a reviewer with an admin profile is stamped with the time."""
    cmds = load_commands(t.request_log, "certificate_review", REVIEW_BODY, ("notes",))
    c = cmds.select("cmd_id", "ts", "user_id", "body_ok", F.col("b.id").alias("certificate_id"),
                    F.col("b.status").alias("status"), F.col("b.notes").alias("notes"))
    c = c.join(t.certificates.select(F.col("id").alias("certificate_id"), F.lit(True).alias("_found")),
               "certificate_id", "left").join(_admin_of(t), "user_id", "left")
    c = c.withColumn("reason", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (~F.coalesce(F.col("status").isin(*CERTIFICATE_STATUSES), F.lit(False)), "invalid_status"),
        (F.col("_found").isNull(), "not_found"),
    )).withColumn("accepted", F.col("reason").isNull())
    last = order_key()
    changes = c.where("accepted").groupBy("certificate_id").agg(
        F.max_by("status", last).alias("_status"),
        F.max_by("notes", F.when(F.col("notes").isNotNull(), last)).alias("_notes"),
        F.max_by(F.struct("ts", "admin_id"), F.when(F.col("admin_id").isNotNull(), last)).alias("_stamp"),
        F.max("ts").alias("_ts"),
    ).withColumnRenamed("certificate_id", "id")
    merged = t.certificates.join(changes, "id", "left")
    cols = []
    for n in SCHEMAS["certificates"].names:
        if n == "status":
            cols.append(F.coalesce("_status", n).alias(n))
        elif n == "remarks":
            cols.append(F.coalesce("_notes", n).alias(n))
        elif n == "approved_at":
            cols.append(F.when(F.col("_stamp").isNotNull(), F.col("_stamp.ts")).otherwise(F.col(n)).alias(n))
        elif n == "approved_by":
            cols.append(F.when(F.col("_stamp").isNotNull(), F.col("_stamp.admin_id")).otherwise(F.col(n)).alias(n))
        elif n == "updated_at":
            cols.append(F.coalesce("_ts", n).alias(n))
        else:
            cols.append(F.col(n))
    outcomes = c.select("cmd_id", "accepted", "reason", "certificate_id",
                        F.when(F.col("accepted"), F.col("status")).alias("status"))
    return outcomes, merged.select(*cols)


def certificate_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, certs = certificate_reviews(Tables.from_path(spark, root))
    return publish(spark, "certificate_reviews", {"outcomes": outcomes, "certificates": certs})["outcomes"]


EDIT_BODY = body_schema("id", "title", "category", "certificate_type", "description", "event_id",
                        "status", "remarks")
KEPT_FIELDS = ["title", "category", "certificate_type", "event_id"]


def certificate_edits(t: Tables, base_url: str = DEFAULT_BASE_URL):
    """Returns (outcomes, certificates, stored files).

    Only the owner or an admin may edit; only an admin changes status.
    Remarks take the description if given, else an admin's remarks.  A new
    file replaces the file name and URL.
    """
    cmds = load_commands(t.request_log, "certificate_update", EDIT_BODY, (*KEPT_FIELDS, "status", "remarks"))
    owners = t.certificates.select(F.col("id").alias("certificate_id"), F.lit(True).alias("_found"),
                                   F.col("student_id").alias("_owner_student"),
                                   F.col("status").alias("_stored_status")).join(
        t.students.select(F.col("id").alias("_owner_student"), F.col("user_id").alias("_owner_user"),
                          F.col("email").alias("_owner_email")), "_owner_student", "left")
    roles = t.users.select(F.col("id").alias("user_id"), F.col("role").alias("_role"))
    c = cmds.select("cmd_id", "ts", "user_id", "file", "body_ok",
                    F.col("b.id").alias("certificate_id"), "b.title", "b.category",
                    "b.certificate_type", "b.description", "b.event_id", "b.status", "b.remarks")
    c = c.join(owners, "certificate_id", "left").join(roles, "user_id", "left")
    is_admin = F.coalesce(F.col("_role") == "admin", F.lit(False))
    is_owner = F.coalesce(F.col("_owner_user") == F.col("user_id"), F.lit(False))
    file_reason = F.when(F.col("file").isNotNull(), screen_reason(
        F.lit("certificates"), F.col("file.mime_type"), F.col("file.original_name"), F.col("file.size")))
    c = c.withColumn("reason", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("_found").isNull(), "not_found"),
        (~(is_admin | is_owner), "forbidden"),
        (file_reason == "bad_type", "bad_type"),
        (file_reason == "too_large", "too_large"),
    )).withColumn("accepted", F.col("reason").isNull())
    name = certificate_file_name(F.col("ts"), F.col("cmd_id"), F.col("file.original_name"))
    c = c.withColumn("_new_status", F.when(is_admin, F.col("status"))).withColumn(
        "_new_remarks", F.coalesce(F.col("description"), F.when(is_admin, F.col("remarks")))).withColumn(
        "_file_name", F.when(F.col("file").isNotNull(), name)).withColumn(
        "_file_url", F.when(F.col("file").isNotNull(),
                            certificate_file_url(base_url, F.col("_owner_email"), name)))
    acc = c.where("accepted")
    after = carry_forward(
        acc.select("cmd_id", "ts", "certificate_id", "_new_status", "_stored_status"),
        ["certificate_id"], [F.col("ts"), F.col("cmd_id")], "_new_status",
        F.date_trunc("minute", F.col("ts")), "_run",
    ).select("cmd_id", F.coalesce("_run", "_stored_status").alias("status_after"))
    last = order_key()
    pick = {f: f for f in KEPT_FIELDS}
    pick.update({"status": "_new_status", "remarks": "_new_remarks", "file_name": "_file_name",
                 "file_url": "_file_url"})
    changes = acc.groupBy("certificate_id").agg(
        *[F.max_by(F.col(src), F.when(F.col(src).isNotNull(), last)).alias(f"_set_{dst}")
          for dst, src in pick.items()],
        F.max("ts").alias("_ts"),
    ).withColumnRenamed("certificate_id", "id")
    merged = t.certificates.join(changes, "id", "left").select(
        *[F.coalesce(F.col(f"_set_{n}"), F.col(n)).alias(n) if n in pick else
          F.coalesce(F.col("_ts"), F.col(n)).alias(n) if n == "updated_at" else F.col(n)
          for n in SCHEMAS["certificates"].names])
    files = acc.where(F.col("file").isNotNull()).select(
        "cmd_id", F.lit("certificates").alias("kind"), F.col("_file_name").alias("name"),
        F.col("_file_url").alias("url"), F.col("file.mime_type").alias("mime_type"),
        F.col("file.size").alias("size"))
    outcomes = c.join(after, "cmd_id", "left").select(
        "cmd_id", "accepted", "reason", "certificate_id", F.col("status_after").alias("status"))
    return outcomes, merged, with_content(files, t.request_log)


def certificate_edits_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, certs, files = certificate_edits(Tables.from_path(spark, root))
    run = new_run_dir(spark, "certificate_edits")
    store_attachments(files, f"{run}/attachments")
    return publish(spark, "certificate_edits", {"outcomes": outcomes, "certificates": certs},
                   run)["outcomes"]


CERTIFICATE_REVIEWS_SQL = f"""
SELECT cmd_id, reason IS NULL AS accepted, reason, id AS certificate_id,
       CASE WHEN reason IS NULL THEN status END AS status
FROM (
  SELECT c.*,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.status IS NULL OR c.status NOT IN ('Approved', 'Pending', 'Rejected')
                THEN 'invalid_status'
              WHEN NOT EXISTS (SELECT 1 FROM certificates x WHERE x.id = c.id) THEN 'not_found'
         END AS reason
  FROM {commands_sql("certificate_review", "id", "status")} c
)
"""

CERTIFICATE_AWARDS_SQL = f"""
SELECT cmd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN {new_id_sql("certificate_award", "cmd_id")} END AS certificate_id,
       CASE WHEN reason IS NULL THEN coalesce(TRY_CAST(issued_date AS DATE), CAST(ts AS DATE)) END
         AS issue_date
FROM (
  SELECT c.*,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.student_id IS NULL OR c.title IS NULL THEN 'missing_fields'
              WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.id = c.student_id) THEN 'student_not_found'
         END AS reason
  FROM {commands_sql("certificate_award", "student_id", "title", "issued_date")} c
)
"""


# Certificate upload policy as DuckDB text: the reason a file fails, or null.
CERTIFICATE_FILE_SQL = """CASE
  WHEN coalesce(file.mime_type IN ('application/pdf', 'image/jpeg', 'image/jpg', 'image/png'), false) = false
    THEN 'bad_type'
  WHEN file.size > 10 * 1048576 THEN 'too_large' END"""

CERTIFICATE_SUBMISSIONS_SQL = f"""
WITH c AS (
  SELECT c.*, r.file, {CERTIFICATE_FILE_SQL} AS file_reason,
         regexp_replace(c.title, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')
           AS trimmed
  FROM {commands_sql("certificate_upload", "title")} c
  JOIN (SELECT DISTINCT ON (cmd_id) cmd_id, file FROM request_log WHERE kind = 'certificate_upload') r
    USING (cmd_id)
)
SELECT cmd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN {new_id_sql("certificate_upload", "cmd_id")} END AS certificate_id
FROM (
  SELECT c.cmd_id,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.file IS NULL THEN 'no_file'
              WHEN c.file_reason IS NOT NULL THEN c.file_reason
              WHEN coalesce(c.trimmed, '') = '' THEN 'missing_title'
              WHEN a.acting_student_id IS NULL THEN 'no_profile'
         END AS reason
  FROM c LEFT JOIN {ACTING_STUDENT_SQL} a ON a.user_id = c.user_id
)
"""

CERTIFICATE_EDITS_SQL = f"""
WITH c AS (
  SELECT c.*, r.file, CASE WHEN r.file IS NOT NULL THEN {CERTIFICATE_FILE_SQL} END AS file_reason
  FROM {commands_sql("certificate_update", "id", "status", keep_empty=("status",))} c
  JOIN (SELECT DISTINCT ON (cmd_id) cmd_id, file FROM request_log WHERE kind = 'certificate_update') r
    USING (cmd_id)
), d AS (
  SELECT c.cmd_id, c.ts, c.id AS certificate_id, x.status AS stored,
         CASE WHEN u.role = 'admin' THEN c.status END AS new_status,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN x.id IS NULL THEN 'not_found'
              WHEN NOT (coalesce(u.role = 'admin', false) OR coalesce(s.user_id = c.user_id, false))
                THEN 'forbidden'
              WHEN c.file_reason IS NOT NULL THEN c.file_reason
         END AS reason
  FROM c
  LEFT JOIN certificates x ON x.id = c.id
  LEFT JOIN students s ON s.id = x.student_id
  LEFT JOIN users u ON u.id = c.user_id
), after AS (
  SELECT cmd_id, coalesce(last_value(new_status IGNORE NULLS) OVER (
           PARTITION BY certificate_id ORDER BY ts, cmd_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), stored) AS status_after
  FROM d WHERE reason IS NULL
)
SELECT d.cmd_id, d.reason IS NULL AS accepted, d.reason, d.certificate_id, a.status_after AS status
FROM d LEFT JOIN after a USING (cmd_id)
"""
