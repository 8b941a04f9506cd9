"""Repairs that span tables, against plain Python versions over the stored
tables with odd rows, and by the laws that a repaired copy keeps."""

from collections import Counter, defaultdict

import pytest

from builders import data_root
from rollcall.plans import repairs
from rollcall.plans.quality import constraint_audit
from rollcall.schemas import ALLOWED_VALUES, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, UNIQUE_KEYS
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(spark, request):
    t = Tables.from_path(spark, data_root(request.param))
    return t, {name: [r.asDict() for r in t.get(name).collect()] for name in NOT_NULL}


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def plain_quarantine(tables):
    """Reasons by (table, id), settled by repeating until nothing changes."""
    out = {}
    for name, rows in tables.items():
        for r in rows:
            if (any(r[c] is None for c in NOT_NULL[name])
                    or any(r[c] is not None and r[c] not in v for c, v in ALLOWED_VALUES.get(name, {}).items())
                    or any(r[c] is not None and len(r[c]) > n for c, n in MAX_LENGTH.get(name, {}).items())):
                out[name, r["id"]] = "invalid"
        for key in UNIQUE_KEYS[name][1:]:
            valid = [r for r in rows if out.get((name, r["id"])) != "invalid" and None not in [r[c] for c in key]]
            first = {}
            for r in valid:
                value = tuple(r[c] for c in key)
                first[value] = min(first.get(value, r["id"]), r["id"])
            for r in valid:
                if r["id"] > first[tuple(r[c] for c in key)]:
                    out[name, r["id"]] = "duplicate"
    while True:
        clean = {name: {r["id"] for r in rows if (name, r["id"]) not in out} for name, rows in tables.items()}
        new = {(child, r["id"]): "orphan" for child, column, parent, rule in FOREIGN_KEYS if rule != "set null"
               for r in tables[child] if (child, r["id"]) not in out and r[column] is not None
               and r[column] not in clean[parent]}
        if not new:
            return out
        out |= new


def test_clean_copy_keeps_every_constraint(spark, stored):
    t, tables = stored
    path = new_run_dir(spark, "clean-test")
    got = {(r["table_name"], r["row_id"]): r["reason"] for r in repairs.clean_snapshot(t, path).collect()}
    assert got == plain_quarantine(tables)
    assert set(got.values()) == set(repairs.REASONS)
    copy = Tables.from_path(spark, f"{path}/clean")
    assert constraint_audit(copy).isEmpty()
    for name, rows in tables.items():
        kept = {r["id"]: r for r in rows_of(copy.get(name))}
        left = rows_of(spark.read.parquet(f"{path}/quarantine/{name}.parquet"))
        assert {r["id"]: r["quarantine_reason"] for r in left} == {i: reason for (table, i), reason in got.items() if table == name}
        assert len(kept) + len(left) == len(rows)
        cleared = {c for child, c, _, rule in FOREIGN_KEYS if child == name and rule == "set null"}
        for r in rows:
            if r["id"] in kept:
                assert all(v == r[c] or (c in cleared and v is None) for c, v in kept[r["id"]].items())
    assert repairs.clean_snapshot(copy, new_run_dir(spark, "clean-test")).isEmpty()


def test_merged_profiles_keep_their_rows(stored):
    t, tables = stored
    report, changed = repairs.merge_profiles(t)
    by_user = defaultdict(list)
    for r in tables["students"]:
        by_user[r["user_id"]].append((r["created_at"] is None, str(r["created_at"]), r["id"]))
    kept = {i: min(all_of)[2] for all_of in by_user.values() for _, _, i in all_of}
    moved = Counter(r["student_id"] for n in repairs.PROFILE_TABLES for r in tables[n])
    want = {(i, k, moved[i]) for i, k in kept.items() if i != k}
    assert want and {(r["student_id"], r["kept_id"], r["rows_moved"]) for r in report.collect()} == want
    for name in repairs.PROFILE_TABLES:
        expected = [r | {"student_id": kept.get(r["student_id"], r["student_id"])} for r in tables[name]]
        assert sorted(map(str, rows_of(changed[name]))) == sorted(map(str, expected))
    assert len(rows_of(changed["students"])) == len(by_user)
    assert repairs.merge_profiles(t.replace(**changed))[0].isEmpty()


def test_repaired_checkins(stored):
    t, tables = stored
    known = {r["id"] for r in tables["campus_events"]}, {r["id"] for r in tables["students"]}
    latest, statuses = {}, defaultdict(list)
    for r in sorted(tables["attendance_logs"], key=lambda r: r["id"], reverse=True):
        if r["timestamp"] and r["status"] != "absent" and r["event_id"] in known[0] and r["student_id"] in known[1]:
            pair = r["event_id"], r["student_id"]
            if pair not in latest or r["timestamp"] >= latest[pair][0]:
                latest[pair] = r["timestamp"], "late" if r["status"] == "late" else "attended"
    for r in tables["event_participants"]:
        statuses[r["event_id"], r["student_id"]].append(r["status"])
    want = {(*pair, "update" if pair in statuses else "insert", status, time) for pair, (time, status) in latest.items()
            if not {"attended", "late"} & set(statuses[pair] if pair in statuses else [])}
    repaired, participants = repairs.repair_checkins(t)
    assert want and {tuple(r) for r in repaired.collect()} == want
    inserts = sum(r[2] == "insert" for r in want)
    assert participants.count() == len(tables["event_participants"]) + inserts
    assert repairs.repair_checkins(t.replace(event_participants=participants))[0].isEmpty()
