"""Deletes of events, students and certificates, following the schema's
cascade, set-null and blocking rules.

Applying deletes one at a time equals this: every stored row is removed by
the earliest accepted command that reaches it (an event delete reaches the
event's registrations and check-ins; a student delete reaches the account,
every profile of it and everything hanging off those; a certificate delete
reaches the certificate).  A command's rows_deleted counts the rows whose
earliest remover it is, so a row already gone is never counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.commands import body_schema, first_reason, load_commands, order_key
from rollcall.operators.publish import publish, reuse
from rollcall.schemas import SCHEMAS
from rollcall.sources.tables import Tables

ID_BODY = body_schema("id")
DELETE_KINDS = ["event_delete", "student_delete", "certificate_delete"]


def _earliest(*cols: Column) -> Column:
    present = [F.coalesce(c, F.lit(None)) for c in cols]
    return reduce(lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b)),
                  present)


def cascade_deletes(t: Tables):
    """Returns (outcomes, dict of the nine tables after the deletes)."""
    cmds = load_commands(t.request_log, DELETE_KINDS, ID_BODY)
    c = cmds.select("cmd_id", "ts", "kind", "user_id", "body_ok", F.col("b.id").alias("target"))
    c = c.withColumn("_o", order_key())
    events = t.campus_events.select(F.col("id").alias("target"), F.lit(True).alias("_event"))
    profile = t.students.select(F.col("id").alias("target"), F.col("user_id").alias("_unit"))
    cert_owner = t.certificates.select(F.col("id").alias("target"), F.lit(True).alias("_cert"),
                                       F.col("student_id").alias("_cert_student")).join(
        t.students.select(F.col("id").alias("_cert_student"), F.col("user_id").alias("_owner_user")),
        "_cert_student", "left")
    roles = t.users.select(F.col("id").alias("user_id"), F.col("role").alias("_role"))
    c = c.join(events, "target", "left").join(profile, "target", "left").join(
        cert_owner, "target", "left").join(roles, "user_id", "left")
    kind = F.col("kind")
    exists = (F.when(kind == "event_delete", F.col("_event").isNotNull())
              .when(kind == "student_delete", F.col("_unit").isNotNull())
              .otherwise(F.col("_cert").isNotNull()))
    # read by every table's plan below
    c = reuse(c.withColumn("_exists", F.coalesce(F.col("body_ok") & exists, F.lit(False))))
    # events and accounts are removed only by their own kind: the first wins
    ev_del = c.where((kind == "event_delete") & F.col("_exists")).groupBy(
        F.col("target").alias("event_id")).agg(F.min("_o").alias("_ev_o"))
    user_del = c.where((kind == "student_delete") & F.col("_exists")).groupBy(
        F.col("_unit").alias("unit")).agg(F.min("_o").alias("_user_o"))
    # a certificate goes with its owner's account, or by its own delete
    c = c.join(user_del.withColumnRenamed("unit", "_owner_user").withColumnRenamed("_user_o", "_owner_o"),
               "_owner_user", "left")
    is_admin = F.coalesce(F.col("_role") == "admin", F.lit(False))
    is_owner = F.coalesce(F.col("_owner_user") == F.col("user_id"), F.lit(False))
    cert_alive = F.col("_owner_o").isNull() | (F.col("_o") < F.col("_owner_o"))
    cert_cand = (kind == "certificate_delete") & F.col("_exists") & cert_alive & (is_admin | is_owner)
    cert_del = c.where(cert_cand).groupBy(F.col("target").alias("cert_id")).agg(
        F.min("_o").alias("_cert_o"))
    c = (c.join(ev_del.withColumnRenamed("event_id", "target"), "target", "left")
         .join(user_del.withColumnRenamed("unit", "_unit"), "_unit", "left")
         .join(cert_del.withColumnRenamed("cert_id", "target"), "target", "left"))
    first_of = (F.when(kind == "event_delete", F.col("_ev_o"))
                .when(kind == "student_delete", F.col("_user_o")).otherwise(F.col("_cert_o")))
    gone_before = F.coalesce(first_of < F.col("_o"), F.lit(False))
    cert_gone = (kind == "certificate_delete") & ~cert_alive
    reason = first_reason(
        (~F.col("body_ok"), "bad_body"),
        (~F.col("_exists") | gone_before | cert_gone, "not_found"),
        ((kind == "certificate_delete") & ~(is_admin | is_owner), "forbidden"),
    )
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())

    # earliest remover of every stored row
    ev = ev_del.select("event_id", F.col("_ev_o"))
    units = t.students.select(F.col("id").alias("student_id"), F.col("user_id").alias("unit")).join(
        user_del, "unit", "left").select("student_id", "_user_o")
    o = F.col("_by")

    def by_event_or_student(df: DataFrame) -> DataFrame:
        return (df.join(ev, "event_id", "left").join(units, "student_id", "left")
                .withColumn("_by", _earliest(F.col("_ev_o"), F.col("_user_o"))))

    ep = by_event_or_student(t.event_participants)
    logs = by_event_or_student(t.attendance_logs)
    users = t.users.join(user_del.withColumnRenamed("unit", "id"), "id", "left").withColumn("_by", F.col("_user_o"))
    students = t.students.join(user_del.withColumnRenamed("unit", "user_id"), "user_id", "left").withColumn(
        "_by", F.col("_user_o"))
    certs = (t.certificates.join(units, "student_id", "left")
             .join(cert_del.withColumnRenamed("cert_id", "id"), "id", "left")
             .join(ev, "event_id", "left")
             .withColumn("_by", _earliest(F.col("_user_o"), F.col("_cert_o"))))
    requests = t.on_duty_requests.join(units, "student_id", "left").withColumn("_by", F.col("_user_o"))
    req_by = requests.select(F.col("id").alias("on_duty_request_id"), F.col("_by").alias("_req_by"))
    duty = (t.on_duty_attendance.join(units, "student_id", "left").join(req_by, "on_duty_request_id", "left")
            .withColumn("_by", _earliest(F.col("_user_o"), F.col("_req_by"))))
    camp = t.campus_events.join(ev.withColumnRenamed("event_id", "id"), "id", "left").withColumn(
        "_by", F.col("_ev_o"))
    removed = [df.where(o.isNotNull()).select(F.col("_by.cmd_id").alias("cmd_id"))
               for df in (ep, logs, users, students, certs, requests, duty, camp)]
    deleted = reduce(DataFrame.unionByName, removed).groupBy("cmd_id").agg(
        F.count(F.lit(1)).alias("rows_deleted"))
    nulls = certs.where(F.col("_ev_o").isNotNull() & (o.isNull() | (F.col("_ev_o") < o))).select(
        F.col("_ev_o.cmd_id").alias("cmd_id")).groupBy("cmd_id").agg(F.count(F.lit(1)).alias("rows_nulled"))
    outcomes = c.join(deleted, "cmd_id", "left").join(nulls, "cmd_id", "left").select(
        "cmd_id", "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce("rows_deleted", F.lit(0))).otherwise(0).cast("long")
        .alias("rows_deleted"),
        F.when(F.col("accepted"), F.coalesce("rows_nulled", F.lit(0))).otherwise(0).cast("long")
        .alias("rows_nulled"))

    def keep(df: DataFrame, name: str) -> DataFrame:
        return df.where(o.isNull()).select(*SCHEMAS[name].names)

    cert_cols = [F.when(F.col("_ev_o").isNotNull(), F.lit(None).cast("string")).otherwise(F.col(n)).alias(n)
                 if n == "event_id" else F.col(n) for n in SCHEMAS["certificates"].names]
    tables = {
        "users": keep(users, "users"),
        "admins": t.admins,
        "students": keep(students, "students"),
        "campus_events": keep(camp, "campus_events"),
        "event_participants": keep(ep, "event_participants"),
        "attendance_logs": keep(logs, "attendance_logs"),
        "certificates": certs.where(o.isNull()).select(*cert_cols),
        "on_duty_requests": keep(requests, "on_duty_requests"),
        "on_duty_attendance": keep(duty, "on_duty_attendance"),
    }
    return outcomes, tables


def cascade_deletes_job(spark: SparkSession, root: str) -> DataFrame:
    outcomes, tables = cascade_deletes(Tables.from_path(spark, root))
    return publish(spark, "cascade_deletes", {"outcomes": outcomes, **tables})["outcomes"]


# Every delete walked one at a time in (ts, cmd_id) order, carrying the ids
# of deleted events, accounts and certificates; each step counts the rows it
# removes that no earlier step removed.
CASCADE_DELETES_SQL = """
WITH RECURSIVE c AS (
  SELECT row_number() OVER (ORDER BY ts, cmd_id) AS i, cmd_id, kind, user_id, ok,
         nullif(json_extract_string(jbody, '$.id'), '') AS target
  FROM (SELECT DISTINCT ON (cmd_id) cmd_id, ts, kind, user_id,
               coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok,
               CASE WHEN json_valid(body) THEN body END AS jbody
        FROM request_log WHERE kind IN ('event_delete', 'student_delete', 'certificate_delete'))
), st AS (
  SELECT id, user_id FROM students
), ep AS (
  SELECT p.event_id, s.user_id AS u FROM event_participants p LEFT JOIN st s ON s.id = p.student_id
), lg AS (
  SELECT l.event_id, s.user_id AS u FROM attendance_logs l LEFT JOIN st s ON s.id = l.student_id
), ce AS (
  SELECT x.id, x.event_id, s.user_id AS u FROM certificates x LEFT JOIN st s ON s.id = x.student_id
), rq AS (
  SELECT q.id, s.user_id AS u FROM on_duty_requests q LEFT JOIN st s ON s.id = q.student_id
), da AS (
  SELECT s.user_id AS u_own, r.u AS u_req FROM on_duty_attendance d
  LEFT JOIN st s ON s.id = d.student_id LEFT JOIN rq r ON r.id = d.on_duty_request_id
), walk AS (
  SELECT 0::BIGINT AS i, NULL::BIGINT AS cmd_id, NULL::VARCHAR AS reason, 0::BIGINT AS deleted,
         0::BIGINT AS nulled, []::VARCHAR[] AS ev, []::VARCHAR[] AS us, []::VARCHAR[] AS cs
  UNION ALL
  SELECT n.i, n.cmd_id, r.reason,
         CASE WHEN r.reason IS NULL THEN r.deleted ELSE 0 END,
         CASE WHEN r.reason IS NULL THEN r.nulled ELSE 0 END,
         CASE WHEN r.reason IS NULL AND n.kind = 'event_delete' THEN list_append(w.ev, n.target) ELSE w.ev END,
         CASE WHEN r.reason IS NULL AND n.kind = 'student_delete' THEN list_append(w.us, r.unit) ELSE w.us END,
         CASE WHEN r.reason IS NULL AND n.kind = 'certificate_delete' THEN list_append(w.cs, n.target)
              ELSE w.cs END
  FROM walk w
  JOIN c n ON n.i = w.i + 1
  CROSS JOIN LATERAL (
    SELECT
      CASE WHEN NOT n.ok THEN 'bad_body'
           WHEN n.kind = 'event_delete' AND (NOT EXISTS (SELECT 1 FROM campus_events e WHERE e.id = n.target)
                                             OR list_contains(w.ev, n.target)) THEN 'not_found'
           WHEN n.kind = 'student_delete' AND (unit_row.unit_found IS NULL
                                               OR coalesce(list_contains(w.us, unit_row.unit), false))
             THEN 'not_found'
           WHEN n.kind = 'certificate_delete' AND (cert_row.cid IS NULL OR list_contains(w.cs, n.target)
                                                   OR coalesce(list_contains(w.us, cert_row.owner), false))
             THEN 'not_found'
           WHEN n.kind = 'certificate_delete'
                AND coalesce((SELECT role FROM users WHERE id = n.user_id), '') <> 'admin'
                AND coalesce(cert_row.owner <> n.user_id OR n.user_id IS NULL OR cert_row.owner IS NULL, true)
             THEN 'forbidden'
      END AS reason,
      unit_row.unit AS unit,
      CASE n.kind
        WHEN 'event_delete' THEN 1
          + (SELECT count(*) FROM ep WHERE ep.event_id = n.target
             AND NOT coalesce(list_contains(w.us, ep.u), false))
          + (SELECT count(*) FROM lg WHERE lg.event_id = n.target
             AND NOT coalesce(list_contains(w.us, lg.u), false))
        WHEN 'student_delete' THEN
          (SELECT count(*) FROM users WHERE id = unit_row.unit)
          + (SELECT count(*) FROM st WHERE st.user_id = unit_row.unit)
          + (SELECT count(*) FROM ep WHERE ep.u = unit_row.unit AND NOT list_contains(w.ev, ep.event_id))
          + (SELECT count(*) FROM lg WHERE lg.u = unit_row.unit AND NOT list_contains(w.ev, lg.event_id))
          + (SELECT count(*) FROM ce WHERE ce.u = unit_row.unit AND NOT list_contains(w.cs, ce.id))
          + (SELECT count(*) FROM rq WHERE rq.u = unit_row.unit)
          + (SELECT count(*) FROM da WHERE (da.u_own = unit_row.unit OR da.u_req = unit_row.unit)
             AND NOT coalesce(list_contains(w.us, da.u_own), false)
             AND NOT coalesce(list_contains(w.us, da.u_req), false))
        ELSE 1 END AS deleted,
      CASE WHEN n.kind = 'event_delete' THEN
        (SELECT count(*) FROM ce WHERE ce.event_id = n.target AND NOT list_contains(w.cs, ce.id)
         AND NOT coalesce(list_contains(w.us, ce.u), false)) ELSE 0 END AS nulled
    FROM (SELECT max(user_id) AS unit, count(*) AS unit_found FROM st WHERE st.id = n.target
          HAVING count(*) > 0) unit_row
    FULL JOIN (SELECT max(x.id) AS cid, max(s.user_id) AS owner FROM certificates x
               LEFT JOIN st s ON s.id = x.student_id WHERE x.id = n.target HAVING count(*) > 0) cert_row
      ON true
    RIGHT JOIN (SELECT 1) one ON true
  ) r
)
SELECT cmd_id, reason IS NULL AS accepted, reason, deleted AS rows_deleted, nulled AS rows_nulled
FROM walk WHERE i > 0
"""
