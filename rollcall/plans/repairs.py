"""Repairs that span tables: a copy that keeps every declared constraint, merged
profiles, and check-ins that were only half stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.appends import with_defaults
from rollcall.operators.publish import publish
from rollcall.plans.quality import row_checks
from rollcall.schemas import FOREIGN_KEYS, NOT_NULL, SCHEMAS, UNIQUE_KEYS
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables

#: Why a row is kept out of the clean copy, in the order in which reasons count.
REASONS = ["invalid", "duplicate", "orphan"]


def _all_given(columns: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def _quarantined(t: Tables, clean: dict[str, DataFrame], table: str) -> DataFrame:
    """(id, reason) of the rows of ``table`` that a clean copy can't take, given
    the clean copies of the tables that it refers to."""
    keys = [key for key in UNIQUE_KEYS[table] if key != ["id"]]
    links = [(column, parent) for child, column, parent, on_delete in FOREIGN_KEYS
             if child == table and on_delete != "set null"]
    needed = {"id", *sum(keys, []), *(column for column, _ in links)}
    rows = t.get(table).select(*sorted(needed), F.coalesce(*row_checks(table)).isNotNull().alias("broken"))
    found = [rows.where("broken").select("id", F.lit(0).alias("reason"))]
    valid = rows.where("NOT broken")
    for key in keys:
        given = valid.where(_all_given(key))
        first = given.groupBy(*key).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
        found.append(given.join(first, key).where("id > first").select("id", F.lit(1).alias("reason")))
    for column, parent in links:
        known = clean[parent].select(F.col("id").alias(column))
        found.append(valid.where(_all_given([column])).join(known, column, "left_anti").select(
            "id", F.lit(2).alias("reason")))
    reason = F.get(F.array(*map(F.lit, REASONS)), F.min("reason"))
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(reason.alias("reason"))


def _without_dangling(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with references in ``column`` set to null where no parent has the id."""
    known = parents.select(F.col("id").alias(column), F.lit(True).alias("_known"))
    given = rows.where(F.col(column).isNotNull()).join(known, column, "left").withColumn(
        column, F.when(F.col("_known"), F.col(column))).select(*rows.columns)
    return rows.where(F.col(column).isNull()).unionByName(given)


def clean_snapshot(t: Tables, path: str) -> DataFrame:
    """Writes a copy of the nine tables that breaks no declared constraint.

    A row that can't be in it goes to quarantine with the first reason that holds:
    invalid (a not-null, allowed-value or length rule), duplicate (a valid row with a
    smaller id has the same unique value) or orphan (it refers to no row of the copy).
    References that the schema sets to null on delete never make an orphan; they are
    null in the copy.  Tables are settled in the order in which they refer to each
    other, so a quarantined row takes its dependants along through any number of tables.

    The copy is stored as ``path``/clean, the rows left out, with their reason, as
    ``path``/quarantine.  Returns table_name, row_id and reason of the latter.
    """
    clean: dict[str, DataFrame] = {}
    reports = []
    for table in NOT_NULL:
        out = publish(t.spark, table, {"reasons": _quarantined(t, clean, table)}, f"{path}/reasons/{table}")["reasons"]
        kept = t.get(table).join(out, "id", "left_anti").select(*SCHEMAS[table].names)
        for child, column, parent, on_delete in FOREIGN_KEYS:
            if child == table and on_delete == "set null":
                kept = _without_dangling(kept, column, clean[parent])
        name = f"{table}.parquet"
        clean[table] = publish(t.spark, table, {name: kept}, f"{path}/clean")[name]
        left = t.get(table).join(out.withColumnRenamed("reason", "quarantine_reason"), "id")
        publish(t.spark, table, {name: left}, f"{path}/quarantine")
        reports.append(out.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, reports)


def clean_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_snapshot(Tables.from_path(spark, root), new_run_dir(spark, "clean_snapshot"))


#: Tables whose rows belong to a student profile.
PROFILE_TABLES = [table for table, column, parent, _ in FOREIGN_KEYS if column == "student_id" and parent == "students"]


def merge_profiles(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Leaves one profile per account and moves the rows of the others to it.

    The profile created first stays (one without a time counts as latest; ties go to
    the smallest id), unchanged.  Returns (one row per removed profile with the id
    that took its rows and how many there were, the six changed tables).
    """
    age = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    oldest = t.students.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by("id", age).alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    removed = publish(t.spark, "merge_profiles", {"removed": t.students.join(oldest, "user_id").where(
        "id <> kept_id").select(F.col("id").alias("student_id"), "kept_id", "user_id")})["removed"]
    moved = removed.select("student_id", "kept_id")
    tables = {"students": t.students.join(removed.select(F.col("student_id").alias("id")), "id", "left_anti").select(
        *SCHEMAS["students"].names)}
    for name in PROFILE_TABLES:
        tables[name] = t.get(name).join(moved, "student_id", "left").withColumn(
            "student_id", F.coalesce("kept_id", "student_id")).select(*SCHEMAS[name].names)
    counts = reduce(DataFrame.unionByName, [t.get(n).groupBy("student_id").agg(F.count("*").alias("n")) for n in PROFILE_TABLES])
    counts = counts.join(moved, "student_id", "left_semi").groupBy("student_id").agg(F.sum("n").alias("n"))
    report = removed.join(counts, "student_id", "left").select(
        "student_id", "kept_id", "user_id", F.coalesce("n", F.lit(0)).cast("long").alias("rows_moved"))
    return report, tables


def merge_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    report, tables = merge_profiles(Tables.from_path(spark, root))
    return publish(spark, "merge_profiles", {"merged": report, **tables})["merged"]


def repair_checkins(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Registrations that a check-in log proves but that are missing or not marked.

    Per known event and student, the latest log decides (ties: the smallest id), logs
    of absences aside: late if it is late, else attended.  A missing registration is
    added; if none of the pair's is attended or late, all of them are marked.
    Returns (one row per repaired pair, event_participants).
    """
    pair = ["event_id", "student_id"]
    newest = F.struct("timestamp", F.col("status").eqNullSafe("late").alias("late"))
    latest = t.attendance_logs.where("timestamp IS NOT NULL AND coalesce(status, '') <> 'absent'").groupBy(
        *pair, "timestamp").agg(F.min_by("status", "id").alias("status")).groupBy(*pair).agg(F.max(newest).alias("last"))
    latest = latest.join(t.campus_events.select(F.col("id").alias("event_id")), "event_id", "left_semi").join(
        t.students.select(F.col("id").alias("student_id")), "student_id", "left_semi")
    marked = F.max(F.coalesce(F.col("status").isin("attended", "late"), F.lit(False))).alias("marked")
    known = t.event_participants.groupBy(*pair).agg(marked)
    repaired = publish(t.spark, "repair_checkins", {"repaired": latest.join(known, pair, "left").where(
        "marked IS NULL OR NOT marked").select(
        *pair, F.when(F.col("marked").isNull(), "insert").otherwise("update").alias("action"),
        F.when(F.col("last.late"), "late").otherwise("attended").alias("status"),
        F.col("last.timestamp").alias("check_in_time"))})["repaired"]
    changed = repaired.where("action = 'update'").select(
        *pair, F.col("status").alias("_status"), F.col("check_in_time").alias("_time"))
    stored = t.event_participants.join(changed, pair, "left").withColumn(
        "status", F.coalesce("_status", "status")).withColumn(
        "check_in_time", F.coalesce("_time", "check_in_time")).withColumn(
        "updated_at", F.coalesce("_time", "updated_at")).select(*SCHEMAS["event_participants"].names)
    added = repaired.where("action = 'insert'").select(
        *pair, "status", "check_in_time", F.col("check_in_time").alias("ts"), F.concat_ws("/", *pair).alias("pair"))
    return repaired, stored.unionByName(with_defaults(added, "event_participants", "pair"))


def repair_checkins_job(spark: SparkSession, root: str) -> DataFrame:
    repaired, participants = repair_checkins(Tables.from_path(spark, root))
    publish(spark, "repair_checkins", {"event_participants": participants})
    return repaired
