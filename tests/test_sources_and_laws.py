"""Sources, round trips and the laws of the repair jobs."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import tables
from builders import data_root
from rollcall.plans import events, quality, urls
from rollcall.schemas import SCHEMAS
from rollcall.sources import copy_text, exports
from rollcall.sources.tables import SchemaMismatch, Tables, load_table, load_tables


@pytest.fixture(scope="module")
def odd(spark):
    return Tables.from_path(spark, data_root("odd"))


def test_typed_scan_refuses_a_changed_column(spark):
    root = tempfile.mkdtemp(prefix="rollcall-src-")
    src = pq.read_table(os.path.join(data_root("sf0.001"), "admins.parquet"))
    pq.write_table(src.drop(["phone"]), os.path.join(root, "admins.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, root, "admins")
    other = src.set_column(src.column_names.index("phone"), "phone",
                           pa.array(range(src.num_rows), pa.int64()))
    pq.write_table(other, os.path.join(root, "admins.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, root, "admins")


def test_load_tables_counts_every_row(spark, odd):
    counts = {r["table_name"]: r["row_count"] for r in load_tables(odd).collect()}
    for name, n in counts.items():
        assert n == pq.ParquetFile(os.path.join(data_root("odd"), f"{name}.parquet")).metadata.num_rows


@pytest.mark.parametrize("table", ["users", "students", "campus_events", "event_participants",
                                   "attendance_logs", "certificates"])
def test_copy_text_round_trip_is_exact(spark, odd, table):
    original = odd.get(table)
    lines = copy_text.copy_text_lines(original, table)
    rows, rejected = copy_text.parse_copy_text(lines, table)
    assert rejected.count() == 0
    assert rows.exceptAll(original).count() == 0 and original.exceptAll(rows).count() == 0


def test_copy_text_quarantines_bad_lines(spark):
    # made-up dump lines: one short, one with a bad boolean, one good with escapes
    good = "u1\ta\\tb@x.test\th\tstudent\tt\t\\N\t2024-01-01 00:00:00\t\\N"
    lines = spark.createDataFrame([("u0\tonly",), ("u2\tc@x\th\tstudent\tmaybe\t\\N\t\\N\t\\N",),
                                   (good,)], "value string")
    rows, rejected = copy_text.parse_copy_text(lines, "users")
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_value", "field_count"]
    row = rows.collect()[0]
    assert (row["email"], row["is_active"], row["last_login"]) == ("a\tb@x.test", True, None)


def test_export_json_parses_back_to_statistics(spark, odd):
    out = tempfile.mkdtemp(prefix="rollcall-json-") + "/stats"
    written = exports.export_reports_json(odd, out).collect()
    stats = {r["event_id"]: r.asDict() for r in events.event_statistics(odd).collect()}
    assert len(written) == len(stats)
    for r in written:
        parsed = json.loads(r["json"])
        want = stats[r["event_id"]]
        want["event_date"] = want["event_date"].isoformat() if want["event_date"] else None
        assert parsed == want


def test_conform_adds_defaults_and_is_idempotent(spark, odd):
    older = odd.users.drop("is_active", "last_login")
    conformed, added = exports.conform_schema(older, "users")
    assert added == ["is_active", "last_login"]
    assert [(f.name, f.dataType) for f in conformed.schema] == \
        [(f.name, f.dataType) for f in SCHEMAS["users"]]
    assert conformed.where(~F.col("is_active") | F.col("is_active").isNull()).count() == 0
    again, added_again = exports.conform_schema(conformed, "users")
    assert added_again == [] and again.exceptAll(conformed).count() == 0


def test_repairs_are_idempotent(spark, odd):
    removed, students = quality.profile_dedupe(odd)
    assert quality.profile_dedupe(odd.replace(students=students))[0].count() == 0
    removed_logs, logs = quality.log_dedupe(odd)
    assert removed_logs.count() > 0
    assert quality.log_dedupe(odd.replace(attendance_logs=logs))[0].count() == 0
    report, kept = quality.log_retention(odd, as_of="2025-03-01 00:00:00", days=180)
    assert report.first()["deleted_count"] > 0
    second, _ = quality.log_retention(odd.replace(attendance_logs=kept), as_of="2025-03-01 00:00:00",
                                      days=180)
    assert second.first()["deleted_count"] == 0
    _, repaired = urls.url_repair(odd)
    again, _ = urls.url_repair(odd.replace(**repaired))
    assert again.where(F.col("old_url") != F.col("new_url")).count() == 0


def test_backfill_second_run_creates_nothing(spark, odd):
    created, students = quality.profile_backfill(odd)
    n = created.count()
    assert n == quality.missing_profiles(odd).count() and n > 0
    numbers = [r["registration_number"] for r in created.collect()]
    assert len(set(numbers)) == n
    existing = {r["registration_number"] for r in odd.students.collect()}
    assert not existing & set(numbers)
    again, _ = quality.profile_backfill(odd.replace(students=students))
    assert again.count() == 0


def test_constraint_audit_flags_each_rule(spark):
    t = tables(
        spark,
        users=[{"id": "u1", "email": "a@x.test", "password_hash": "h", "role": "teacher",
                "is_active": True},
               {"id": "u2", "email": "a@x.test", "password_hash": "h", "role": "student",
                "is_active": True}],
        students=[{"id": "s1", "user_id": "u9", "name": "N", "email": "n@x.test", "phone": "1",
                   "college": "C", "department": "D", "year": "x" * 11, "registration_number": "R",
                   "status": None}],
        admins=[], campus_events=[], event_participants=[], attendance_logs=[], certificates=[],
        on_duty_requests=[], on_duty_attendance=[])
    found = {(r["table_name"], r["row_id"], r["rule"], r["column_name"])
             for r in quality.constraint_audit(t).collect()}
    assert ("users", "u1", "allowed_value", "role") in found
    assert ("users", "u1", "unique", "email") in found and ("users", "u2", "unique", "email") in found
    assert ("students", "s1", "max_length", "year") in found
    assert ("students", "s1", "foreign_key", "user_id") in found
    assert not any(r[2] == "allowed_value" and r[0] == "students" for r in found)
