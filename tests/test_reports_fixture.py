"""Reports over one small hand-built campus (all values made up):

students s1, s2 (CS), s3 (EE), s5 (ME) approved, s4 (EE) pending; events e1
on 2024-01-10 and e2 on 2024-01-25, both Active at 10:00, e2 without
registrations; e1 registrations s1 attended, s2 late, s3 absent,
s4 registered; check-ins of e1: l1 (s1 10:05, photo+GPS), l2 (s1 10:05,
nothing), l3 (s2 10:20, latitude only), l4 (s5 10:10, photo only).
"""

from decimal import Decimal

import pytest

from builders import by_key, day, tables, ts
from rollcall.plans import events, quality

AS_OF = "2024-01-20 12:00:00"


@pytest.fixture(scope="module")
def campus(spark):
    students = [
        {"id": "s1", "user_id": "u1", "name": "Asha", "department": "CS", "status": "approved"},
        {"id": "s2", "user_id": "u2", "name": "Bala", "department": "CS", "status": "approved"},
        {"id": "s3", "user_id": "u3", "name": "Chen", "department": "EE", "status": "approved"},
        {"id": "s4", "user_id": "u4", "name": "Dara", "department": "EE", "status": "pending"},
        {"id": "s5", "user_id": "u5", "name": "Eli", "department": "ME", "status": "approved"},
    ]
    evs = [
        {"id": "e1", "name": "Expo", "event_date": day("2024-01-10"), "event_time": "10:00:00",
         "status": "Active", "venue": "Hall"},
        {"id": "e2", "name": "Fair", "event_date": day("2024-01-25"), "event_time": "10:00:00",
         "status": "Active", "venue": "Lawn"},
    ]
    parts = [
        {"id": "p1", "event_id": "e1", "student_id": "s1", "status": "attended"},
        {"id": "p2", "event_id": "e1", "student_id": "s2", "status": "late"},
        {"id": "p3", "event_id": "e1", "student_id": "s3", "status": "absent"},
        {"id": "p4", "event_id": "e1", "student_id": "s4", "status": "registered"},
    ]
    at = ts("2024-01-10 10:05:00")
    logs = [
        {"id": "l1", "student_id": "s1", "event_id": "e1", "timestamp": at,
         "proof_photo_url": "a.jpg", "latitude": 10, "longitude": 20},
        {"id": "l2", "student_id": "s1", "event_id": "e1", "timestamp": at},
        {"id": "l3", "student_id": "s2", "event_id": "e1", "timestamp": ts("2024-01-10 10:20:00"),
         "latitude": 10},
        {"id": "l4", "student_id": "s5", "event_id": "e1", "timestamp": ts("2024-01-10 10:10:00"),
         "proof_photo_url": "b.jpg"},
    ]
    for row in logs:
        for k in ("latitude", "longitude"):
            if k in row:
                row[k] = Decimal(row[k])
    return tables(spark, students=students, campus_events=evs, event_participants=parts,
                  attendance_logs=logs, users=[], certificates=[])


def test_event_statistics(campus):
    got = by_key(events.event_statistics(campus), "event_id")
    e1 = got["e1"]
    assert (e1["total_participants"], e1["attended_count"], e1["late_count"], e1["absent_count"],
            e1["registered_count"]) == (4, 1, 1, 1, 1)
    assert (e1["check_ins_count"], e1["photos_uploaded"], e1["gps_locations"],
            e1["complete_proofs"]) == (3, 2, 1, 1)
    assert all(got["e2"][c] == 0 for c in events.STATISTICS_COUNTS)


def test_attendance_rates_and_department_filter(campus):
    rates = by_key(events.event_attendance_rates(campus), "event_id")
    assert rates["e1"]["attendance_rate"] == 25.0 and rates["e2"]["attendance_rate"] == 0.0
    cs = by_key(events.event_attendance_rates(campus, department="CS"), "event_id")
    assert list(cs) == ["e1"] and cs["e1"]["attendance_rate"] == 50.0
    ordered = [r["event_id"] for r in events.event_attendance_rates(campus).collect()]
    assert ordered == ["e2", "e1"]


def test_attendance_summary_counts_late_as_present(campus):
    got = by_key(events.event_attendance_summary(campus, as_of=AS_OF), "event_id")
    assert got["e1"]["attendance_percentage"] == 50.0
    assert got["e2"]["attendance_percentage"] is None


def test_photo_compliance(campus):
    got = by_key(events.photo_compliance(campus, as_of=AS_OF), "event_id")
    assert list(got) == ["e1"]
    e1 = got["e1"]
    assert (e1["total_attended"], e1["with_photo"], e1["with_location"],
            e1["photo_compliance_percent"]) == (2, 1, 2, 50.0)


def test_log_dedupe_drops_only_the_repeat(campus):
    removed, remaining = quality.log_dedupe(campus)
    assert [(r["log_id"], r["kept_id"]) for r in removed.collect()] == [("l2", "l1")]
    assert remaining.count() == 3
