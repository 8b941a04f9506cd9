"""On-duty requests: intake, reviews, edits and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.common import new_id
from rollcall.functions.payloads import (BASE64_PATTERN, MIB, decoded_photo, normalized_time,
                                         screen_reason, start_timestamp)
from rollcall.operators.commands import (ACTING_STUDENT_SQL, acting_student, base64_size_sql,
                                         body_schema, commands_sql, first_per_key, first_reason,
                                         load_commands, look_up, new_id_sql, order_key,
                                         with_body)
from rollcall.operators.files import file_url, store_attachments, stored_name, with_content
from rollcall.operators.publish import publish, reuse
from rollcall.operators.ranking import carry_forward, rank_within
from rollcall.plans.defaults import DEFAULT_BASE_URL
from rollcall.schemas import SCHEMAS
from rollcall.session import new_run_dir, shared_dir
from rollcall.sources.tables import Tables

REQUEST_FIELDS = ["college_name", "start_date", "start_time", "end_date", "end_time", "reason"]
INTAKE_BODY = body_schema(*REQUEST_FIELDS, "document_base64", "document_type")
# Document types accepted with a base64 document, and the extension each is stored with.
DOCUMENT_TYPES = {"application/pdf": ".pdf", "image/jpeg": ".jpg", "image/jpg": ".jpg",
                  "image/png": ".png"}
DOCUMENT_LIMIT = 50 * MIB


def _moment(date_text, time_text):
    return start_timestamp(date_text.try_cast("date"), time_text)


def uploaded_documents(log: DataFrame) -> DataFrame:
    """The log's on-duty requests, copies included: parsed body and the document's
    bytes (null when there is none or its text cannot be decoded)."""
    text = F.col("b.document_base64")
    return with_body(log.where(F.col("kind") == "duty_request"), INTAKE_BODY).withColumn(
        "content", F.when(text.rlike(BASE64_PATTERN), decoded_photo(text)))


def duty_request_intake(t: Tables, base_url: str = DEFAULT_BASE_URL):
    """Returns (outcomes, students with created profiles, on_duty_requests,
    stored documents).

    A requester with an account but no student profile gets one, approved and named after
    the local part of the account email, by their first well-formed request;
    it stays even if that request then fails a later check.  Documents count by
    their size until they are stored; no other join carries their bytes.
    """
    cmds = uploaded_documents(t.request_log).select(
        "cmd_id", "ts", "user_id", "body_ok", *[F.col(f"b.{f}").alias(f) for f in REQUEST_FIELDS],
        F.col("b.document_type").alias("document_type"),
        F.col("b.document_base64").isNotNull().alias("_doc_given"),
        F.length("content").cast("long").alias("_doc_size")).dropDuplicates(["cmd_id"])
    status = t.students.select(F.col("id").alias("acting_student_id"),
                               F.col("status").alias("_profile_status"))
    accounts = t.users.groupBy(F.col("id").alias("user_id")).agg(
        F.min("email").alias("_account_email"), F.lit(True).alias("_has_account"))
    c = look_up(cmds.withColumnRenamed("reason", "leave_reason"), acting_student(t.students), "user_id")
    c = look_up(look_up(c, status, "acting_student_id"), accounts, "user_id")
    start = _moment(F.col("start_date"), F.col("start_time"))
    end = _moment(F.col("end_date"), F.col("end_time"))
    missing = F.lit(False)
    for f in REQUEST_FIELDS:
        missing = missing | F.col("leave_reason" if f == "reason" else f).isNull()
    missing = missing | start.isNull() | end.isNull()
    unknown = F.col("acting_student_id").isNull() & F.col("_has_account").isNull()
    c = c.withColumn("_pre", first_reason(
        (~F.col("body_ok"), "bad_body"), (missing, "missing_fields"), (unknown, "user_not_found")))
    c = first_per_key(c, ["user_id"], "created_profile",
                      where=F.col("_pre").isNull() & F.col("acting_student_id").isNull())
    created_id = new_id(F.lit("duty_profile"), F.col("user_id"))
    c = c.withColumn("student_id", F.coalesce(F.col("acting_student_id"), created_id)).withColumn(
        "_status", F.coalesce(F.col("_profile_status"), F.when(F.col("acting_student_id").isNull(), F.lit("approved"))))
    doc_given = F.col("_doc_given")
    bad_doc = doc_given & (~F.coalesce(F.col("document_type").isin(*DOCUMENT_TYPES), F.lit(False))
                           | F.col("_doc_size").isNull() | (F.col("_doc_size") > DOCUMENT_LIMIT))
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).otherwise(first_reason(
        (~F.coalesce(F.col("_status") == "approved", F.lit(False)), "not_approved"),
        (start < F.col("ts"), "start_in_past"),
        (end <= start, "bad_range"),
        (start > F.timestamp_add("MONTH", F.lit(12), F.col("ts")), "too_far"),
        (bad_doc, "bad_document"),
    ))
    ext = F.lit("")
    for mime, e in DOCUMENT_TYPES.items():
        ext = F.when(F.col("document_type") == mime, F.lit(e)).otherwise(ext)
    doc_name = F.concat(new_id(F.lit("duty_document"), F.col("cmd_id")), ext)
    c = reuse(c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "request_id", F.when(F.col("accepted"), new_id(F.lit("duty_request"), F.col("cmd_id")))
    ).withColumn("_doc_name", F.when(doc_given, doc_name)).withColumn(
        "_doc_url", F.when(doc_given, file_url(base_url, "onduty-documents", doc_name))))
    acc = c.where("accepted")
    rows = acc.select(
        F.col("request_id").alias("id"), "student_id", "college_name",
        F.col("start_date").try_cast("date").alias("start_date"),
        normalized_time(F.col("start_time")).alias("start_time"),
        F.col("end_date").try_cast("date").alias("end_date"),
        normalized_time(F.col("end_time")).alias("end_time"), F.col("leave_reason").alias("reason"),
        F.col("_doc_url").alias("document_url"), F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit(None).cast("string").alias("rejection_reason"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    local_part = F.substring_index(F.col("_account_email"), "@", 1)
    profiles = c.where("created_profile").select(
        F.col("student_id").alias("id"), "user_id", F.coalesce(local_part, F.lit("Student")).alias("name"),
        F.col("_account_email").alias("email"), F.lit("").alias("phone"),
        F.lit("Default").alias("college"), F.lit("CS").alias("department"), F.lit("1st").alias("year"),
        F.concat(F.lit("OD-"), F.upper(F.substring(F.sha2(F.col("user_id"), 256), 1, 12)))
        .alias("registration_number"),
        F.lit(None).cast("string").alias("address"), F.lit(None).cast("date").alias("date_of_birth"),
        F.lit(None).cast("string").alias("profile_photo_url"), F.lit("approved").alias("status"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    docs = with_content(acc.where(F.col("_doc_name").isNotNull()).select(
        "cmd_id", F.lit("onduty-documents").alias("kind"), F.col("_doc_name").alias("name"),
        F.col("_doc_url").alias("url"), F.col("document_type").alias("mime_type"),
        F.col("_doc_size").alias("size")), uploaded_documents(t.request_log).select(
            "cmd_id", F.struct("content").alias("file")))
    outcomes = c.select("cmd_id", "accepted", F.col("reason"), "request_id",
                        F.col("created_profile"))
    return (outcomes, t.students.unionByName(profiles.select(*SCHEMAS["students"].names)),
            t.on_duty_requests.unionByName(rows.select(*SCHEMAS["on_duty_requests"].names)),
            docs)


def duty_request_intake_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, students, requests, docs = duty_request_intake(Tables.from_path(spark, root))
    run = new_run_dir(spark, "duty_request_intake")
    store_attachments(docs, f"{run}/attachments")
    return publish(spark, "duty_request_intake",
                   {"outcomes": outcomes, "students": students, "on_duty_requests": requests},
                   run)["outcomes"]


REVIEW_BODY = body_schema("id", "status", "notes")


def duty_reviews(t: Tables):
    """Returns (outcomes, on_duty_requests).  The last accepted review of a
    request sets status, reviewer and rejection reason."""
    cmds = load_commands(t.request_log, "duty_review", REVIEW_BODY)
    admins = t.admins.groupBy("user_id").agg(F.min("id").alias("admin_id"))
    c = cmds.select("cmd_id", "ts", "user_id", "body_ok", F.col("b.id").alias("request_id"),
                    F.col("b.status").alias("status"), F.col("b.notes").alias("notes"))
    c = c.join(t.on_duty_requests.select(F.col("id").alias("request_id"), F.lit(True).alias("_found")),
               "request_id", "left").join(admins, "user_id", "left")
    c = c.withColumn("reason", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (~F.coalesce(F.col("status").isin("approved", "rejected"), F.lit(False)), "invalid_status"),
        ((F.col("status") == "rejected") & F.col("notes").isNull(), "missing_reason"),
        (F.col("_found").isNull(), "not_found"),
        (F.col("admin_id").isNull(), "no_admin"),
    )).withColumn("accepted", F.col("reason").isNull())
    changes = c.where("accepted").groupBy("request_id").agg(
        F.max_by(F.struct("status", "admin_id", "notes", "ts"), order_key()).alias("_last")
    ).withColumnRenamed("request_id", "id")
    merged = t.on_duty_requests.join(changes, "id", "left")
    hit = F.col("_last").isNotNull()
    src = {"status": "_last.status", "approved_by": "_last.admin_id",
           "rejection_reason": "_last.notes", "updated_at": "_last.ts"}
    requests = merged.select(*[F.when(hit, F.col(src[n])).otherwise(F.col(n)).alias(n) if n in src
                               else F.col(n) for n in SCHEMAS["on_duty_requests"].names])
    outcomes = c.select("cmd_id", "accepted", "reason", "request_id",
                        F.when(F.col("accepted"), F.col("status")).alias("status"))
    return outcomes, requests


def duty_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, requests = duty_reviews(Tables.from_path(spark, root))
    return publish(spark, "duty_reviews", {"outcomes": outcomes, "on_duty_requests": requests})["outcomes"]


PATCH_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("patch", T.MapType(T.StringType(), T.StringType())),
])


def _own_request(t: Tables) -> DataFrame:
    return t.on_duty_requests.select(
        F.col("id").alias("request_id"), F.lit(True).alias("_found"),
        F.col("status").alias("_req_status"), F.col("student_id").alias("_req_student"),
        *[F.col(f).alias(f"_cur_{f}") for f in REQUEST_FIELDS]).join(
        t.students.select(F.col("id").alias("_req_student"), F.col("user_id").alias("_owner")),
        "_req_student", "left")


def _decide_date_edits(c: DataFrame, guess: DataFrame) -> DataFrame:
    """One round: decide every edit given a guess of which earlier edits were
    accepted.  Times an edit does not name come from the latest accepted
    earlier edit that named them (carried forward per request, split by
    minute), else from the stored request."""
    g = c.join(guess, "cmd_id")
    bucket = F.date_trunc("minute", F.col("ts"))
    order = [F.col("ts"), F.col("cmd_id")]
    for f in ("start_time", "end_time"):
        g = g.withColumn(f"_v_{f}", F.when(F.col("_accepted") & F.col(f"has_{f}"), F.col(f"p_{f}")))
        g = carry_forward(g, ["request_id"], order, f"_v_{f}", bucket, f"_carried_{f}")
        g = g.withColumn(f"_eff_{f}", F.when(F.col(f"has_{f}"), F.col(f"p_{f}")).otherwise(
            F.coalesce(F.col(f"_carried_{f}"), F.col(f"_cur_{f}"))))
    start = _moment(F.col("p_start_date"), F.col("_eff_start_time"))
    end = _moment(F.col("p_end_date"), F.col("_eff_end_time"))
    both = F.col("has_start_date") & F.col("has_end_date")
    reason = F.when(F.col("static_reason").isNotNull(), F.col("static_reason")).otherwise(first_reason(
        (both & (start < F.col("ts")), "start_in_past"),
        (both & (end <= start), "bad_range"),
    ))
    return g.select("cmd_id", reason.alias("reason"))


def _usable(field: str, value: Column) -> Column:
    """Whether a patch value can be stored in ``field``."""
    if field.endswith("_date"):
        return value.try_cast("date").isNotNull()
    if field.endswith("_time"):
        return _moment(F.lit("2000-01-01"), value).isNotNull()
    return value.isNotNull()


def _settle_edits(t: Tables, cmds: DataFrame, *file_checks: tuple[Column, str]) -> tuple[DataFrame, DataFrame]:
    """Outcome of every edit, which keeps the command's columns, and the
    on_duty_requests that the accepted ones leave.

    Students edit their own pending requests.  Dates are rechecked only when
    both are in the patch, with the stored times (as earlier accepted edits
    left them) filling in missing ones.  A null, or a date or time that does not
    parse, counts as missing from the patch.
    """
    c = cmds.select("cmd_id", "ts", "user_id", "body_ok", "file", F.col("b.id").alias("request_id"),
                    F.col("b.patch").alias("patch")).join(_own_request(t), "request_id", "left")
    for f in REQUEST_FIELDS:
        value = F.col("patch")[f]
        c = c.withColumn(f"p_{f}", F.when(_usable(f, value), value))
        c = c.withColumn(f"has_{f}", F.col(f"p_{f}").isNotNull())
    c = c.withColumn("static_reason", first_reason(
        (~F.col("body_ok"), "bad_body"), *file_checks,
        (F.col("_found").isNull(), "not_found"),
        (~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)), "forbidden"),
        (F.col("_req_status") != "pending", "not_pending"),
    ))
    # Decisions depend only on earlier edits, so recomputing all of them from
    # the previous round's decisions fixes at least one more edit of every
    # chain per round; when a round changes nothing, they equal applying the
    # edits one at a time.  Each round is checkpointed.
    shared_dir(t.spark)
    c = c.checkpoint()
    guess = c.select("cmd_id", F.col("static_reason").isNull().alias("_accepted"))
    while True:
        decided_now = _decide_date_edits(c, guess).checkpoint()
        new_guess = decided_now.select("cmd_id", F.col("reason").isNull().alias("_accepted"))
        changed = new_guess.join(guess.withColumnRenamed("_accepted", "_before"), "cmd_id").where(
            F.col("_accepted") != F.col("_before")).count()
        guess = new_guess
        if changed == 0:
            break
    decided = c.drop("reason").join(decided_now, "cmd_id", "left").withColumn(
        "accepted", F.col("reason").isNull())
    last = order_key()
    changes = decided.where("accepted").groupBy("request_id").agg(
        *[F.max_by(F.struct(F.col(f"p_{f}").alias("v")), F.when(F.col(f"has_{f}"), last)).alias(f"_set_{f}")
          for f in REQUEST_FIELDS],
        F.max("ts").alias("_ts"),
    ).withColumnRenamed("request_id", "id")
    merged = t.on_duty_requests.join(changes, "id", "left")
    cols = []
    for n in SCHEMAS["on_duty_requests"].names:
        if n in REQUEST_FIELDS:
            v = F.col(f"_set_{n}.v")
            if n in ("start_date", "end_date"):
                v = v.try_cast("date")
            elif n in ("start_time", "end_time"):
                v = normalized_time(v)
            cols.append(F.when(F.col(f"_set_{n}").isNotNull(), v).otherwise(F.col(n)).alias(n))
        elif n == "updated_at":
            cols.append(F.coalesce("_ts", n).alias(n))
        else:
            cols.append(F.col(n))
    return decided, merged.select(*cols)


def duty_request_edits(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Edits of requests by their students.  Returns (outcomes, on_duty_requests)."""
    decided, requests = _settle_edits(t, load_commands(t.request_log, "duty_update", PATCH_BODY))
    return decided.select("cmd_id", "accepted", "reason", "request_id"), requests


def duty_request_edits_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, requests = duty_request_edits(Tables.from_path(spark, root))
    return publish(spark, "duty_request_edits",
                   {"outcomes": outcomes, "on_duty_requests": requests})["outcomes"]


def duty_documents(t: Tables, base_url: str = DEFAULT_BASE_URL):
    """Edits that bring a new supporting document, from the web portal.

    The document must pass the upload policy; the rest follows the rules of edits.
    Each accepted one replaces the document that the request has by then.  Returns
    (outcomes, on_duty_requests, stored documents, replaced documents: the command
    and the URL that may be deleted).
    """
    cmds = load_commands(t.portal_requests, "duty_update", PATCH_BODY).where(F.col("file").isNotNull())
    refused = screen_reason(F.lit("onduty-documents"), F.col("file.mime_type"), F.col("file.original_name"), F.col("file.size"))
    decided, requests = _settle_edits(t, cmds, (refused == "bad_type", "bad_type"), (refused == "too_large", "too_large"))
    name = stored_name(F.col("cmd_id"), F.col("file.original_name"))
    order = [F.col("ts"), F.col("cmd_id")]
    accepted = reuse(rank_within(
        decided.where("accepted").select("cmd_id", "ts", "request_id", "file", name.alias("name"),
                                         file_url(base_url, "onduty-documents", name).alias("url")),
        ["request_id"], order, F.date_trunc("minute", F.col("ts")), "turn"))
    before = accepted.select("request_id", (F.col("turn") + 1).alias("turn"), F.col("url").alias("replaced_url")).unionByName(
        t.on_duty_requests.where("document_url IS NOT NULL").select(
            F.col("id").alias("request_id"), F.lit(1).cast("long").alias("turn"), F.col("document_url").alias("replaced_url")))
    replaced = accepted.join(before, ["request_id", "turn"]).select("cmd_id", "replaced_url")
    last = accepted.groupBy(F.col("request_id").alias("id")).agg(F.max_by("url", "turn").alias("_url"))
    requests = requests.join(last, "id", "left").withColumn("document_url", F.coalesce("_url", "document_url")).select(
        *SCHEMAS["on_duty_requests"].names)
    files = accepted.select("cmd_id", F.lit("onduty-documents").alias("kind"), "name", "url", "file.mime_type", "file.size")
    outcomes = decided.join(replaced, "cmd_id", "left").select(
        "cmd_id", "accepted", "reason", F.when(F.col("accepted"), F.col("request_id")).alias("request_id"),
        F.col("replaced_url").isNotNull().alias("replaced"))
    return outcomes, requests, with_content(files, t.portal_requests), replaced


def duty_documents_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, requests, files, replaced = duty_documents(Tables.from_path(spark, root))
    run = new_run_dir(spark, "duty_documents")
    store_attachments(files, f"{run}/attachments")
    return publish(spark, "duty_documents", {"outcomes": outcomes, "on_duty_requests": requests,
                                             "replaced_documents": replaced}, run)["outcomes"]


ID_BODY = body_schema("id")


def duty_withdrawals(t: Tables):
    """Returns (outcomes, on_duty_requests, on_duty_attendance).  The first
    valid withdrawal deletes the request and its check-ins; any later one
    finds it gone."""
    cmds = load_commands(t.request_log, "duty_withdraw", ID_BODY)
    c = cmds.select("cmd_id", "ts", "user_id", "body_ok", F.col("b.id").alias("request_id")).join(
        _own_request(t), "request_id", "left")
    c = c.withColumn("static_reason", first_reason(
        (~F.col("body_ok"), "bad_body"),
        (F.col("_found").isNull(), "not_found"),
        (~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)), "forbidden"),
        (F.col("_req_status") != "pending", "not_pending"),
    ))
    winners = c.where(F.col("static_reason").isNull()).groupBy("request_id").agg(
        F.min(order_key()).alias("_win"))
    c = c.join(winners, "request_id", "left")
    after = F.coalesce(F.col("_win") < order_key(), F.lit(False))
    reason = F.when(after, F.lit("not_found")).otherwise(F.col("static_reason"))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    gone = winners.select(F.col("request_id").alias("id"))
    requests = t.on_duty_requests.join(gone, "id", "left_anti")
    attendance = t.on_duty_attendance.join(
        gone.withColumnRenamed("id", "on_duty_request_id"), "on_duty_request_id", "left_anti")
    return (c.select("cmd_id", "accepted", "reason", "request_id"),
            requests.select(*SCHEMAS["on_duty_requests"].names),
            attendance.select(*SCHEMAS["on_duty_attendance"].names))


def duty_withdrawals_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, requests, attendance = duty_withdrawals(Tables.from_path(spark, root))
    return publish(spark, "duty_withdrawals",
                   {"outcomes": outcomes, "on_duty_requests": requests,
                    "on_duty_attendance": attendance})["outcomes"]


DUTY_REVIEWS_SQL = f"""
SELECT cmd_id, reason IS NULL AS accepted, reason, id AS request_id,
       CASE WHEN reason IS NULL THEN status END AS status
FROM (
  SELECT c.*,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.status IS NULL OR c.status NOT IN ('approved', 'rejected') THEN 'invalid_status'
              WHEN c.status = 'rejected' AND c.notes IS NULL THEN 'missing_reason'
              WHEN NOT EXISTS (SELECT 1 FROM on_duty_requests r WHERE r.id = c.id) THEN 'not_found'
              WHEN NOT EXISTS (SELECT 1 FROM admins a WHERE a.user_id = c.user_id) THEN 'no_admin'
         END AS reason
  FROM {commands_sql("duty_review", "id", "status", "notes")} c
)
"""

DUTY_WITHDRAWALS_SQL = f"""
WITH c AS (
  SELECT c.cmd_id, c.ts, c.id AS request_id,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN r.id IS NULL THEN 'not_found'
              WHEN s.user_id IS NULL OR s.user_id <> c.user_id THEN 'forbidden'
              WHEN r.status IS NULL OR r.status <> 'pending' THEN 'not_pending'
         END AS static_reason
  FROM {commands_sql("duty_withdraw", "id")} c
  LEFT JOIN on_duty_requests r ON r.id = c.id
  LEFT JOIN students s ON s.id = r.student_id
), win AS (
  SELECT request_id, min(ts) AS wts, arg_min(cmd_id, (ts, cmd_id)) AS wcmd
  FROM c WHERE static_reason IS NULL GROUP BY request_id
)
SELECT c.cmd_id, reason IS NULL AS accepted, reason, c.request_id
FROM (
  SELECT c.*, CASE WHEN w.wcmd IS NOT NULL AND (c.ts, c.cmd_id) > (w.wts, w.wcmd) THEN 'not_found'
                   ELSE c.static_reason END AS reason
  FROM c LEFT JOIN win w ON w.request_id = c.request_id
) c
"""


def duty_edits_sql(log: str, file_checks: str = "") -> str:
    """DuckDB text of the outcome of every edit in ``log``: each request's edits walked
    one at a time in (ts, cmd_id) order, carrying the start and end times that accepted
    edits leave behind.  ``file_checks`` are CASE branches over ``f.file``."""
    return f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT ON (cmd_id) cmd_id, ts, user_id, file,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok,
         CASE WHEN json_valid(body) THEN body END AS jbody
  FROM {log} WHERE kind = 'duty_update'
), f AS (
  SELECT p.*, nullif(json_extract_string(jbody, '$.id'), '') AS request_id,
         json_extract_string(jbody, '$.patch.start_date') AS sd,
         json_extract_string(jbody, '$.patch.start_time') AS st,
         json_extract_string(jbody, '$.patch.end_date') AS ed,
         json_extract_string(jbody, '$.patch.end_time') AS et,
         CASE WHEN try_strptime(sd, '%Y-%m-%d') IS NOT NULL THEN sd END AS p_sd,
         CASE WHEN try_strptime(st, ['%H:%M:%S', '%H:%M']) IS NOT NULL THEN st END AS p_st,
         CASE WHEN try_strptime(ed, '%Y-%m-%d') IS NOT NULL THEN ed END AS p_ed,
         CASE WHEN try_strptime(et, ['%H:%M:%S', '%H:%M']) IS NOT NULL THEN et END AS p_et
  FROM p
), s AS (
  SELECT f.*, r.start_time AS cur_st, r.end_time AS cur_et,
         CASE WHEN NOT f.ok THEN 'bad_body'
              {file_checks}
              WHEN r.id IS NULL THEN 'not_found'
              WHEN o.user_id IS NULL OR o.user_id <> f.user_id OR f.user_id IS NULL THEN 'forbidden'
              WHEN r.status IS NULL OR r.status <> 'pending' THEN 'not_pending'
         END AS static_reason
  FROM f
  LEFT JOIN on_duty_requests r ON r.id = f.request_id
  LEFT JOIN students o ON o.id = r.student_id
), c AS (
  SELECT s.*, row_number() OVER (PARTITION BY request_id ORDER BY ts, cmd_id) AS k
  FROM s WHERE static_reason IS NULL
), walk AS (
  SELECT request_id, 0::BIGINT AS k, NULL::BIGINT AS cmd_id, NULL::VARCHAR AS reason,
         any_value(cur_st) AS st, any_value(cur_et) AS et
  FROM c GROUP BY request_id
  UNION ALL
  SELECT n.request_id, n.k, n.cmd_id, r.reason,
         CASE WHEN r.reason IS NULL THEN coalesce(n.p_st, w.st) ELSE w.st END,
         CASE WHEN r.reason IS NULL THEN coalesce(n.p_et, w.et) ELSE w.et END
  FROM walk w
  JOIN c n ON n.request_id = w.request_id AND n.k = w.k + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN n.p_sd IS NULL OR n.p_ed IS NULL THEN NULL
                WHEN x.start_at < n.ts THEN 'start_in_past'
                WHEN x.end_at <= x.start_at THEN 'bad_range'
           END AS reason
    FROM (SELECT
            try_strptime(n.p_sd || ' ' || coalesce(n.p_st, w.st), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
              AS start_at,
            try_strptime(n.p_ed || ' ' || coalesce(n.p_et, w.et), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
              AS end_at) x
  ) r
)
SELECT cmd_id, reason IS NULL AS accepted, reason, request_id
FROM (
  SELECT cmd_id, static_reason AS reason, request_id FROM s WHERE static_reason IS NOT NULL
  UNION ALL
  SELECT cmd_id, reason, request_id FROM walk WHERE k > 0
)
"""


DUTY_REQUEST_EDITS_SQL = duty_edits_sql("request_log")


# The upload policy for on-duty documents.
DOCUMENT_CHECKS_SQL = r"""
              WHEN NOT (coalesce(f.file.mime_type IN (
                          'image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp', 'application/pdf',
                          'application/msword',
                          'application/vnd.openxmlformats-officedocument.wordprocessingml.document'), false)
                        OR coalesce(lower(regexp_extract(f.file.original_name, '(\.[^./\\]*)$', 1)) IN (
                          '.jpg', '.jpeg', '.png', '.gif', '.webp', '.pdf', '.doc', '.docx'), false)) THEN 'bad_type'
              WHEN f.file.size > 50 * 1048576 THEN 'too_large'"""

DUTY_DOCUMENTS_SQL = f"""
SELECT e.cmd_id, e.accepted, e.reason, CASE WHEN e.accepted THEN e.request_id END AS request_id,
       e.accepted AND (r.document_url IS NOT NULL
                       OR row_number() OVER (PARTITION BY e.request_id, e.accepted ORDER BY c.ts, c.cmd_id) > 1) AS replaced
FROM ({duty_edits_sql("(SELECT * FROM portal_requests WHERE file IS NOT NULL)", DOCUMENT_CHECKS_SQL)}) e
JOIN (SELECT DISTINCT cmd_id, ts FROM portal_requests) c ON c.cmd_id = e.cmd_id
LEFT JOIN on_duty_requests r ON r.id = e.request_id
"""


DUTY_REQUEST_INTAKE_SQL = f"""
WITH c AS (
  SELECT c.* EXCLUDE (reason), c.reason AS leave_reason,
         try_strptime(c.start_date || ' ' || c.start_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS s_at,
         try_strptime(c.end_date || ' ' || c.end_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS e_at
  FROM {commands_sql("duty_request", "college_name", "start_date", "start_time", "end_date", "end_time",
                     "reason", "document_base64", "document_type")} c
), pre AS (
  SELECT c.*, a.acting_student_id, s.status AS profile_status,
         CASE WHEN NOT c.ok THEN 'bad_body'
              WHEN c.college_name IS NULL OR c.start_date IS NULL OR c.start_time IS NULL
                   OR c.end_date IS NULL OR c.end_time IS NULL OR c.leave_reason IS NULL
                   OR c.s_at IS NULL OR c.e_at IS NULL THEN 'missing_fields'
              WHEN a.acting_student_id IS NULL
                   AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id) THEN 'user_not_found'
         END AS pre_reason
  FROM c
  LEFT JOIN {ACTING_STUDENT_SQL} a ON a.user_id = c.user_id
  LEFT JOIN students s ON s.id = a.acting_student_id
), creators AS (
  SELECT user_id, arg_min(cmd_id, (ts, cmd_id)) AS creator FROM pre
  WHERE pre_reason IS NULL AND acting_student_id IS NULL GROUP BY user_id
), d AS (
  SELECT pre.*, coalesce(pre.cmd_id = cr.creator, false) AS created_profile,
         coalesce(pre.profile_status,
                  CASE WHEN pre.acting_student_id IS NULL THEN 'approved' END)
           AS status,
         {base64_size_sql("pre.document_base64")} AS doc_bytes
  FROM pre LEFT JOIN creators cr ON cr.user_id = pre.user_id
), r AS (
  SELECT d.*,
         CASE WHEN pre_reason IS NOT NULL THEN pre_reason
              WHEN status IS NULL OR status <> 'approved' THEN 'not_approved'
              WHEN s_at < ts THEN 'start_in_past'
              WHEN e_at <= s_at THEN 'bad_range'
              WHEN s_at > ts + INTERVAL 12 MONTH THEN 'too_far'
              WHEN document_base64 IS NOT NULL AND (
                     document_type IS NULL
                     OR document_type NOT IN ('application/pdf', 'image/jpeg', 'image/jpg', 'image/png')
                     OR doc_bytes IS NULL OR doc_bytes > 50 * 1048576) THEN 'bad_document'
         END AS reason
  FROM d
)
SELECT cmd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN {new_id_sql("duty_request", "cmd_id")} END AS request_id,
       created_profile
FROM r
"""
