"""Streams against their batch twins, with the input split into several
files read one per micro-batch, and with a stop and restart half way."""

import glob
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import command, data_root, day, tables, ts
from rollcall.plans.rules import registrations
from rollcall.sources.tables import Tables, table_path
from rollcall.streaming import  profiles
from rollcall.streaming import registrations as stream_reg

PARTS = 4


@pytest.fixture(scope="module")
def split_root():
    """A copy of the sf0.01 tables whose request log and check-in log are
    folders of several files in arrival order; the request log also
    repeats five commands in its last file."""
    src = data_root("sf0.01")
    root = tempfile.mkdtemp(prefix="rollcall-stream-")
    split = {"request_log": "received_at", "attendance_logs": "created_at", "users": "created_at"}
    for name in os.listdir(src):
        if name.endswith(".parquet") and name[:-len(".parquet")] not in split:
            os.symlink(os.path.join(src, name), os.path.join(root, name))
    for name, order in split.items():
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        table = table.sort_by([(order, "ascending"), (table.column_names[0], "ascending")])
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // PARTS)
        for i in range(PARTS):
            part = table.slice(i * step, step)
            if name == "request_log" and i == PARTS - 1:
                part = pa.concat_tables([part, table.slice(0, 5)])
            pq.write_table(part, os.path.join(folder, f"part-{i:02d}.parquet"))
    return root


def test_split_copy_reads_like_the_original(spark, split_root):
    assert len(os.listdir(table_path(split_root, "request_log"))) == PARTS
    assert spark.read.parquet(table_path(split_root, "request_log")).count() == \
        spark.read.parquet(table_path(data_root("sf0.01"), "request_log")).count() + 5


def test_stream_registrations_equals_arrival_order_batch(spark, split_root):
    t = Tables.from_path(spark, split_root)
    out = tempfile.mkdtemp(prefix="rollcall-out-")
    got = stream_reg.stream_registrations(t, split_root, out, max_files=1)
    want = registrations.decide_registrations(t, time_col="received_at").select(
        *registrations.OUTCOME_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_registrations_that_arrive_days_late_are_decided(spark):
    """Five files; the requests of the last two were made days before the others."""
    made = ["2024-01-08", "2024-01-08", "2024-01-09", "2024-01-05", "2024-01-05"]
    log = [dict(command(i, "event_register", f"{at} 09:0{i}:00", f"u{i}", {"event_id": "e1"}),
                received_at=ts(f"2024-01-10 09:0{i}:00")) for i, at in enumerate(made, 1)]
    t = tables(spark, request_log=log, event_participants=[],
               campus_events=[{"id": "e1", "name": "Expo", "event_date": day("2024-02-01"), "event_time": "10:00",
                               "status": "Active", "max_participants": 4}],
               students=[{"id": f"s{i}", "user_id": f"u{i}", "status": "approved"} for i in range(1, 6)])
    root, out = tempfile.mkdtemp(prefix="rollcall-late-"), tempfile.mkdtemp(prefix="rollcall-out-")
    for i in range(1, 6):
        t.request_log.where(F.col("cmd_id") == i).coalesce(1).write.mode("append").parquet(
            table_path(root, "request_log"))
        if i in (3, 5):  # the second run goes on from the first one's checkpoint
            got = stream_reg.stream_registrations(t, root, out, max_files=1)
    want = registrations.decide_registrations(t, time_col="received_at").select(*registrations.OUTCOME_COLUMNS)
    assert got.count() == 5 and got.where("accepted").count() == 4
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_new_profiles_once_per_account_in_any_cut(spark, split_root):
    t, results = Tables.from_path(spark, split_root), []
    owned = {r["user_id"] for r in t.students.select("user_id").collect()}
    want = {(r["id"], r["email"]) for r in t.users.where("role = 'student'").collect() if r["id"] not in owned}
    for max_files in (1, 3, 100):
        out = tempfile.mkdtemp(prefix="rollcall-out-")
        profiles.stream_new_profiles(t, split_root, out, max_files)
        got = profiles.stream_new_profiles(t, split_root, out, max_files).collect()  # a restart adds none
        numbers = {r["registration_number"] for r in got}
        assert want and {(r["user_id"], r["email"]) for r in got} == want and len(got) == len(want) == len(numbers)
        assert all(n.isdecimal() and len(n) >= 6 for n in numbers)
        assert not numbers & {r[0] for r in t.students.select("registration_number").collect()}
        results.append(sorted((r["user_id"], r["name"], r["college"], r["year"], r["status"]) for r in got))
    assert results[0] == results[1] == results[2]
    # With the profiles stored, a new stream finds nothing to do.
    stored = spark.read.parquet(f"{out}/students").select(*t.students.columns)
    later = t.replace(students=t.students.unionByName(stored))
    assert profiles.stream_new_profiles(later, split_root, tempfile.mkdtemp(prefix="rollcall-out-")).isEmpty()
