"""Data quality audits and repairs: constraint violations, missing and
duplicate profiles, placeholder backfill, log de-duplication and retention.

Repairs that find "the oldest row per key" aggregate the key first and join
the minimum back, rather than ranking inside a window: the aggregate is
combined map-side, so an account or a (student, event, time) key holding a
large share of rows never lands whole in one task, and adaptive execution
splits the skewed side of the join back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.common import new_id
from rollcall.operators.publish import publish
from rollcall.operators.ranking import ordered_index, string_prefix_bucket
from rollcall.plans.defaults import DEFAULT_AS_OF
from rollcall.schemas import (ALLOWED_VALUES, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL,
                              SCHEMAS, UNIQUE_KEYS)
from rollcall.sources.tables import Tables

def _violation(table: str, rule: str, column: str, value: F.Column) -> F.Column:
    return F.struct(
        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        value.cast("string").alias("value"),
    ).alias("v")


def row_checks(table: str) -> list[F.Column]:
    """Per not-null, allowed-value and length rule of a table: the violation, or null."""
    checks = []
    for col in NOT_NULL.get(table, []):
        checks.append(F.when(F.col(col).isNull(), _violation(table, "not_null", col, F.lit(None))))
    for col, allowed in ALLOWED_VALUES.get(table, {}).items():
        bad = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
        checks.append(F.when(bad, _violation(table, "allowed_value", col, F.col(col))))
    for col, limit in MAX_LENGTH.get(table, {}).items():
        bad = F.length(F.col(col)) > limit
        checks.append(F.when(bad, _violation(table, "max_length", col, F.length(F.col(col)))))
    return checks


def _row_rules(t: Tables, table: str) -> DataFrame:
    """Not-null, allowed-value and length violations of one table, found in
    one pass: each row builds its list of failed rules, which is exploded."""
    found = t.get(table).select(
        F.col("id").alias("row_id"),
        F.filter(F.array(*row_checks(table)), lambda x: x.isNotNull()).alias("vs"))
    return found.where(F.size("vs") > 0).select(
        F.lit(table).alias("table_name"), "row_id", F.explode("vs").alias("v")
    ).select("table_name", "row_id", "v.rule", "v.column_name", "v.value")


def _unique_rules(t: Tables, table: str) -> DataFrame | None:
    parts = []
    df = t.get(table)
    for key in UNIQUE_KEYS.get(table, []):
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        dup_keys = df.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") > 1).drop("_n")
        rows = df.where(not_null).join(dup_keys, key, "left_semi")
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
            F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("column_name"),
            value.alias("value"),
        ))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _foreign_rules(t: Tables) -> list[DataFrame]:
    parts = []
    for table, col, parent, _ in FOREIGN_KEYS:
        child = t.get(table).where(F.col(col).isNotNull())
        keys = t.get(parent).select(F.col("id").alias(col))
        parts.append(child.join(keys, col, "left_anti").select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
            F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
        ))
    return parts


def constraint_audit(t: Tables) -> DataFrame:
    """One row per row that breaks a declared not-null, allowed-value,
    length, uniqueness or foreign-key rule: table_name, row_id, rule,
    column_name and the offending value.  A null status passes the
    allowed-value rule; a null reference passes the foreign-key rule."""
    parts = []
    for table in NOT_NULL:
        parts.append(_row_rules(t, table))
        uniq = _unique_rules(t, table)
        if uniq is not None:
            parts.append(uniq)
    parts.extend(_foreign_rules(t))
    return reduce(DataFrame.unionByName, parts)


def constraint_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return constraint_audit(Tables.from_path(spark, root))


def missing_profiles(t: Tables) -> DataFrame:
    """Student accounts with no student profile, newest first."""
    return (
        t.users.where(F.col("role") == "student")
        .join(t.students.select(F.col("user_id").alias("id")), "id", "left_anti")
        .select(F.col("id").alias("user_id"), "email", "created_at", "is_active")
        .orderBy(F.col("created_at").desc_nulls_first(), "user_id")
    )


def missing_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_profiles(Tables.from_path(spark, root))


MISSING_PROFILES_SQL = """
SELECT u.id AS user_id, u.email, u.created_at, u.is_active
FROM users u
WHERE u.role = 'student' AND NOT EXISTS (SELECT 1 FROM students s WHERE s.user_id = u.id)
"""

# Registration numbers handed to backfilled profiles start here.
FIRST_PLACEHOLDER_NUMBER = 100000
# Width of the integer blocks used to number free registration numbers.
NUMBER_BLOCK = 1 << 20


def profile_backfill(t: Tables, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Placeholder approved profiles for student accounts lacking one.

    Taking those accounts in user-id order, the i-th gets the i-th smallest
    number from 100000 up whose decimal text is not yet a registration
    number.  Returns (created profiles, students with them appended).
    """
    spark = t.spark
    missing = missing_profiles(t).select("user_id", "email")
    n_missing = missing.count()
    digits = F.col("registration_number")
    taken = (
        t.students.where(digits.rlike("^[1-9][0-9]{0,17}$"))
        .select(digits.cast("long").alias("n"))
        .where(F.col("n") >= FIRST_PLACEHOLDER_NUMBER).distinct()
    )
    n_taken = taken.count()
    end = FIRST_PLACEHOLDER_NUMBER + n_missing + n_taken
    free = spark.range(FIRST_PLACEHOLDER_NUMBER, end).select(F.col("id").alias("n")).join(
        taken, "n", "left_anti")
    free = ordered_index(free, [F.col("n")], F.floor(F.col("n") / NUMBER_BLOCK), "i")
    users = ordered_index(missing, [F.col("user_id")], string_prefix_bucket("user_id"), "i")
    ts = F.lit(as_of).cast("timestamp_ntz")
    created = users.join(free.where(F.col("i") <= n_missing), "i", "inner").select(
        "user_id",
        new_id(F.lit("profile_backfill"), F.col("user_id")).alias("student_id"),
        F.coalesce(F.col("email"), F.lit("Student")).alias("name"),
        "email",
        F.lit("").alias("phone"),
        F.lit("Default").alias("college"),
        F.lit("CS").alias("department"),
        F.lit("1st").alias("year"),
        F.col("n").cast("string").alias("registration_number"),
        F.lit("approved").alias("status"),
    )
    rows = created.select(
        F.col("student_id").alias("id"), "user_id", "name", "email", "phone", "college",
        "department", "year", "registration_number",
        F.lit(None).cast("string").alias("address"), F.lit(None).cast("date").alias("date_of_birth"),
        F.lit(None).cast("string").alias("profile_photo_url"), "status",
        ts.alias("created_at"), ts.alias("updated_at"),
    )
    return created, t.students.unionByName(rows.select(*SCHEMAS["students"].names))


def profile_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    created, students = profile_backfill(Tables.from_path(spark, root))
    out = publish(spark, "profile_backfill", {"created": created, "students": students})
    return out["created"]


def profile_reconciliation(t: Tables) -> DataFrame:
    """One row: student accounts, student profiles and their difference."""
    su = t.users.agg(F.count_if(F.col("role") == "student").alias("student_users"))
    sr = t.students.agg(F.count(F.lit(1)).alias("student_records"))
    both = su.select("student_users", F.lit(0).cast("long").alias("student_records")).unionByName(
        sr.select(F.lit(0).cast("long").alias("student_users"), "student_records"))
    return both.agg(F.sum("student_users").cast("long").alias("student_users"),
                    F.sum("student_records").cast("long").alias("student_records")).select(
        "student_users", "student_records",
        (F.col("student_users") - F.col("student_records")).alias("difference"))


def profile_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_reconciliation(Tables.from_path(spark, root))


PROFILE_RECONCILIATION_SQL = """
SELECT su AS student_users, sr AS student_records, su - sr AS difference
FROM (SELECT (SELECT count(*) FROM users WHERE role = 'student')::BIGINT AS su,
             (SELECT count(*) FROM students)::BIGINT AS sr)
"""


def duplicate_profiles(t: Tables) -> DataFrame:
    """Accounts holding two or more student profiles."""
    return (
        t.students.where(F.col("user_id").isNotNull()).groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("profile_count"))
        .where(F.col("profile_count") > 1)
    )


def duplicate_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profiles(Tables.from_path(spark, root))


DUPLICATE_PROFILES_SQL = """
SELECT user_id, count(*)::BIGINT AS profile_count FROM students
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""


def profile_dedupe(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Removes profiles for which another profile of the same account is
    strictly older.  Rows tied at the oldest time all stay, and rows without
    a creation time stay and never cause a removal.
    Returns (removed rows, remaining students)."""
    oldest = t.students.where(F.col("created_at").isNotNull()).groupBy("user_id").agg(
        F.min("created_at").alias("_oldest"))
    marked = t.students.join(oldest, "user_id", "left").withColumn(
        "_drop", F.coalesce(F.col("created_at") > F.col("_oldest"), F.lit(False)))
    removed = marked.where("_drop").select(F.col("id").alias("student_id"), "user_id", "created_at")
    kept = marked.where(~F.col("_drop")).select(*SCHEMAS["students"].names)
    return removed, kept


def profile_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    removed, kept = profile_dedupe(Tables.from_path(spark, root))
    return publish(spark, "profile_dedupe", {"removed": removed, "students": kept})["removed"]


PROFILE_DEDUPE_SQL = """
SELECT s.id AS student_id, s.user_id, s.created_at
FROM students s
WHERE EXISTS (SELECT 1 FROM students o WHERE o.user_id = s.user_id AND o.created_at < s.created_at)
"""


def log_dedupe(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Removes repeated check-ins: per student, event and timestamp the
    smallest id stays.  Null timestamps are never duplicates.
    Returns (removed logs with the id kept, remaining logs)."""
    key = ["student_id", "event_id", "timestamp"]
    logs = t.attendance_logs
    kept_ids = logs.where(F.col("timestamp").isNotNull()).groupBy(*key).agg(
        F.min("id").alias("kept_id"))
    marked = logs.join(kept_ids, key, "left").withColumn(
        "_drop", F.coalesce(F.col("id") > F.col("kept_id"), F.lit(False)))
    removed = marked.where("_drop").select(F.col("id").alias("log_id"), "kept_id", *key)
    remaining = marked.where(~F.col("_drop")).select(*SCHEMAS["attendance_logs"].names)
    return removed, remaining


def log_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    removed, remaining = log_dedupe(Tables.from_path(spark, root))
    return publish(spark, "log_dedupe",
                   {"removed": removed, "attendance_logs": remaining})["removed"]


LOG_DEDUPE_SQL = """
SELECT a.id AS log_id, k.kept_id, a.student_id, a.event_id, a.timestamp
FROM attendance_logs a
JOIN (SELECT student_id, event_id, timestamp, min(id) AS kept_id FROM attendance_logs
      WHERE timestamp IS NOT NULL GROUP BY student_id, event_id, timestamp) k
  ON k.student_id = a.student_id AND k.event_id = a.event_id AND k.timestamp = a.timestamp
WHERE a.id > k.kept_id
"""


def log_retention(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = 365) -> tuple[DataFrame, DataFrame]:
    """Deletes logs strictly older than ``as_of`` minus ``days`` days; logs at
    the cutoff and logs without a timestamp stay.
    Returns (one-row report, remaining logs)."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    logs = t.attendance_logs.withColumn("_cutoff", cutoff)
    expired = F.coalesce(F.col("timestamp") < F.col("_cutoff"), F.lit(False))
    report = logs.agg(
        F.first("_cutoff").alias("cutoff"),
        F.count_if(expired).alias("deleted_count"),
        F.count_if(~expired).alias("kept_count"),
    ).select(F.coalesce("cutoff", cutoff).alias("cutoff"), "deleted_count", "kept_count")
    remaining = logs.where(~expired).select(*SCHEMAS["attendance_logs"].names)
    return report, remaining


def log_retention_job(spark: SparkSession, root: str) -> DataFrame:
    report, remaining = log_retention(Tables.from_path(spark, root))
    return publish(spark, "log_retention",
                   {"report": report, "attendance_logs": remaining})["report"]


LOG_RETENTION_SQL = f"""
SELECT TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 365 DAY AS cutoff,
       count(*) FILTER (WHERE timestamp < TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 365 DAY)::BIGINT
         AS deleted_count,
       count(*) FILTER (WHERE NOT coalesce(timestamp < TIMESTAMP '{DEFAULT_AS_OF}'
                                           - INTERVAL 365 DAY, false))::BIGINT AS kept_count
FROM attendance_logs
"""


PROFILE_BACKFILL_SQL = """
WITH missing AS (
  SELECT u.id AS user_id, u.email, row_number() OVER (ORDER BY u.id) AS i
  FROM users u
  WHERE u.role = 'student' AND NOT EXISTS (SELECT 1 FROM students s WHERE s.user_id = u.id)
), taken AS (
  SELECT DISTINCT registration_number AS r FROM students WHERE registration_number IS NOT NULL
), free AS (
  SELECT n, row_number() OVER (ORDER BY n) AS i
  FROM generate_series(100000, 100000 + (SELECT count(*) FROM missing)
                                       + (SELECT count(*) FROM taken)) g(n)
  WHERE CAST(n AS VARCHAR) NOT IN (SELECT r FROM taken)
), hashed AS (
  SELECT m.*, f.n, sha256(concat_ws(chr(1), 'profile_backfill', m.user_id)) AS h
  FROM missing m JOIN free f ON f.i = m.i
)
SELECT user_id,
       concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                 substr(h, 21, 12)) AS student_id,
       coalesce(email, 'Student') AS name, email, '' AS phone, 'Default' AS college,
       'CS' AS department, '1st' AS year, CAST(n AS VARCHAR) AS registration_number,
       'approved' AS status
FROM hashed
"""



def _audit_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        for col in cols:
            parts.append(f"SELECT '{table}' AS table_name, id AS row_id, 'not_null' AS rule, "
                         f"'{col}' AS column_name, NULL::VARCHAR AS value FROM {table} WHERE {col} IS NULL")
        for col, allowed in ALLOWED_VALUES.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', id, 'allowed_value', '{col}', CAST({col} AS VARCHAR) "
                         f"FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")
        for col, limit in MAX_LENGTH.get(table, {}).items():
            parts.append(f"SELECT '{table}', id, 'max_length', '{col}', CAST(length({col}) AS VARCHAR) "
                         f"FROM {table} WHERE length({col}) > {limit}")
        for key in UNIQUE_KEYS.get(table, []):
            cols_sql = ", ".join(key)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
            parts.append(f"SELECT '{table}', id, 'unique', '{','.join(key)}', {value} FROM {table} "
                         f"WHERE {nn} AND ({cols_sql}) IN (SELECT ({cols_sql}) FROM {table} WHERE {nn} "
                         f"GROUP BY {cols_sql} HAVING count(*) > 1)")
    for table, col, parent, _ in FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', id, 'foreign_key', '{col}', CAST({col} AS VARCHAR) FROM {table} c "
                     f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})")
    return "\nUNION ALL\n".join(parts)


# Every violation, rule by rule, as one DuckDB statement.
CONSTRAINT_AUDIT_SQL = _audit_sql()
