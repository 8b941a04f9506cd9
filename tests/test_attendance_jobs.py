"""Clashes with leave, the upload catalogue, certificates for attendance, and marking
by hand, each against a plain Python version over the stored tables with odd rows."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from builders import data_root, tables, ts
from rollcall.plans import duty, urls
from rollcall.plans.rules import certificate_requests, event_requests
from rollcall.schemas import URL_COLUMNS
from rollcall.sources.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(spark, request):
    return Tables.from_path(spark, data_root(request.param))


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def moment(date, clock):
    """A date at a clock time, or None if the time does not parse."""
    parts = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", clock or "")
    try:
        return dt.datetime.combine(date, dt.time(*(int(x or 0) for x in parts.groups())))
    except (AttributeError, TypeError, ValueError):
        return None


def test_duty_event_clashes(stored):
    by_student = defaultdict(list)
    for r in rows_of(stored.attendance_logs):
        if r["timestamp"]:
            by_student[r["student_id"]].append(r)
    want = set()
    for r in rows_of(stored.on_duty_requests):
        start, end = moment(r["start_date"], r["start_time"]), moment(r["end_date"], r["end_time"])
        if r["status"] == "approved" and start and end:
            want |= {(r["id"], log["id"], log["student_id"], log["event_id"], r["college_name"], log["timestamp"])
                     for log in by_student[r["student_id"]] if start <= log["timestamp"] <= end}
    got = duty.duty_event_clashes(stored).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_both_ends_of_a_leave_count(spark):
    leave = {"student_id": "s", "college_name": "Elsewhere", "start_date": dt.date(2024, 1, 1), "start_time": "10:00",
             "end_date": dt.date(2024, 1, 3), "end_time": "09:30:15", "status": "approved"}
    times = ["2024-01-01 09:59:59", "2024-01-01 10:00:00", "2024-01-02 00:00:00", "2024-01-03 09:30:15", "2024-01-03 09:30:16"]
    t = tables(spark, on_duty_requests=[leave | {"id": "a"}, leave | {"id": "b", "end_time": "soon"},
                                        leave | {"id": "c", "end_date": dt.date(2023, 1, 1)}, leave | {"id": "d", "status": "pending"}],
               attendance_logs=[{"id": str(i), "student_id": "s", "timestamp": ts(x)} for i, x in enumerate(times)] + [
                   {"id": "n", "student_id": "s"}])
    assert {(r["request_id"], r["log_id"]) for r in duty.duty_event_clashes(t).collect()} == {("a", "1"), ("a", "2"), ("a", "3")}
    assert duty.duty_event_clashes(tables(spark)).isEmpty()


def test_upload_catalog(spark, stored):
    named = Counter(r[c].split("/")[-1] for table, c, _ in URL_COLUMNS for r in rows_of(stored.get(table)) if r[c] is not None)
    got = {r["path"]: r for r in rows_of(urls.upload_catalog(stored))}
    files = rows_of(stored.upload_listing)
    assert len(got) == len(files)
    for r in files:
        assert got[r["path"]]["url_count"] == named[r["path"].split("/")[-1]]
        assert got[r["path"]]["length"] == r["length"]


def test_catalog_of_odd_names(spark):
    # Paths made up for this test.
    top = "file:/srv/uploads/"
    want = {f"{top}a\nb/c.PDF": ("a\nb", "application/pdf"), f"{top}x/.pdf": ("x", None), f"{top}x/pdf": ("x", None),
            f"{top}x/uploads/a.b.jpeg": ("x/uploads", "image/jpeg"), f"{top}plain.txt": ("", None), "elsewhere/y.png": (None, "image/png")}
    got = urls.upload_catalog(tables(spark, upload_listing=[{"path": p, "length": 0} for p in want]))
    assert {r["path"]: (r["folder"], r["mime_type"]) for r in got.collect()} == want
    folders = {r["folder"] for r in urls.upload_inventory(tables(spark, upload_listing=[{"path": p} for p in want])).collect()}
    assert folders == {"a\nb", "x", "x/uploads", ""}


def test_event_certificates(stored):
    completed = {r["id"]: r["name"] for r in rows_of(stored.campus_events) if r["status"] == "Completed"}
    names = {r["id"]: r["name"] for r in rows_of(stored.students)}
    held = {(r["student_id"], r["event_id"]) for r in rows_of(stored.certificates)}
    want = {(r["student_id"], r["event_id"], names[r["student_id"]], completed[r["event_id"]])
            for r in rows_of(stored.event_participants) if r["status"] in ("attended", "late")
            and r["event_id"] in completed and r["student_id"] in names} 
    want = {w for w in want if w[:2] not in held}
    issued, new = certificate_requests.event_certificates(stored)
    got = rows_of(issued)
    assert want and len(got) == len(want)
    assert {(r["student_id"], r["event_id"], r["student_name"], r["event_name"]) for r in got} == want
    assert {r["certificate_id"] for r in got} == {r["id"] for r in rows_of(new)}
    again = stored.replace(certificates=stored.certificates.unionByName(new))
    assert certificate_requests.event_certificates(again)[0].isEmpty()


def test_manual_attendance(stored):
    registered = Counter((r["event_id"], r["student_id"]) for r in rows_of(stored.event_participants))
    want, last = {}, {}
    for r in sorted(rows_of(stored.portal_requests), key=lambda r: (r["ts"], r["cmd_id"])):
        if r["kind"] == "participant_attend" and r["cmd_id"] not in want:
            try:
                body = json.loads(r["body"] or "")
                pair = body["event_id"], body["student_id"]
            except ValueError:
                want[r["cmd_id"]] = False, "bad_body", 0
                continue
            want[r["cmd_id"]] = (True, None, registered[pair]) if pair in registered else (False, "not_found", 0)
            if pair in registered:
                last[pair] = r["ts"]
    outcomes, participants = event_requests.manual_attendance(stored)
    assert last and {r[0]: tuple(r)[1:] for r in outcomes.collect()} == want
    after = {r["id"]: r for r in rows_of(participants)}
    for r in rows_of(stored.event_participants):
        at = last.get((r["event_id"], r["student_id"]))
        assert after[r["id"]] == (r | {"status": "attended", "check_in_time": at, "updated_at": at} if at else r)
