"""Boundary cases of the rules and repairs, on hand-built rows (all ids,
names, payloads and files are made up for the tests)."""

import base64
import json
from decimal import Decimal

from builders import by_key, command, day, tables, ts, upload
from rollcall.plans import quality, urls
from rollcall.plans.rules import account_requests, deletes, duty_requests, registrations
from pyspark.sql import functions as F

EVENT = {"id": "e1", "name": "Expo", "event_date": day("2024-01-10"), "event_time": "10:00",
         "status": "Active", "venue": "Hall", "grace_period_minutes": 15}
STUDENT = {"id": "s1", "user_id": "u1", "name": "Asha", "status": "approved"}


def qr_body(event_id="e1", device=None):
    return {"qr_data": json.dumps({"eventId": event_id, "type": "event_attendance"}),
            "device_info": device}


def test_seats_repeats_and_closing(spark):
    future = dict(EVENT, id="e9", event_date=day("2024-02-01"), max_participants=2)
    unlimited = dict(EVENT, id="e0", event_date=day("2024-02-01"), max_participants=0)
    students = [dict(STUDENT, id=f"s{i}", user_id=f"u{i}") for i in range(1, 6)]
    parts = [{"id": "p1", "event_id": "e9", "student_id": "s4", "status": "registered"},
             {"id": "p2", "event_id": "e9", "student_id": "s5", "status": "absent"}]
    cmds = [command(1, "event_register", "2024-01-05 09:00:00", "u1", {"event_id": "e9"}),
            command(2, "event_register", "2024-01-05 09:01:00", "u1", {"event_id": "e9"}),
            command(3, "event_register", "2024-01-05 09:02:00", "u2", {"event_id": "e9"}),
            command(4, "event_register", "2024-01-05 09:03:00", "u3", {"event_id": "e0"}),
            command(5, "event_register", "2024-02-01 10:00:00", "u3", {"event_id": "e9"}),
            command(6, "event_register", "2024-01-05 09:04:00", "u5", {"event_id": "e9"})]
    t = tables(spark, request_log=cmds, campus_events=[future, unlimited], students=students,
               event_participants=parts)
    got = by_key(registrations.decide_registrations(t), "cmd_id")
    assert [got[i]["reason"] for i in range(1, 7)] == [
        None, "already_registered", "full", None, "closed", "concluded"]


def test_signups_with_two_unique_keys(spark):
    def signup(i, email, roll):
        return command(i, "student_signup", f"2024-01-0{i} 09:00:00", None, {
            "full_name": f"N{i}", "email": email, "password_hash": "h", "phone": "1",
            "college": "C", "department": "D", "year": "1st", "roll_number": roll})
    cmds = [signup(1, "a@x.test", "R1"), signup(2, "a@x.test", "R2"), signup(3, "b@x.test", "R2")]
    t = tables(spark, request_log=cmds, users=[], students=[])
    outcomes, users, students = account_requests.student_signups(t)
    got = by_key(outcomes, "cmd_id")
    assert [got[i]["reason"] for i in (1, 2, 3)] == [None, "email_taken", None]
    assert users.count() == 2 and students.count() == 2


def test_event_delete_cascades_and_nulls_certificates(spark):
    t = tables(
        spark, campus_events=[EVENT], students=[STUDENT], users=[{"id": "u1", "role": "admin"}],
        event_participants=[{"id": "p1", "event_id": "e1", "student_id": "s1"}],
        attendance_logs=[{"id": "l1", "event_id": "e1", "student_id": "s1"}],
        certificates=[{"id": "c1", "student_id": "s1", "event_id": "e1", "title": "T"}],
        on_duty_requests=[], on_duty_attendance=[], admins=[],
        request_log=[command(1, "event_delete", "2024-01-11 09:00:00", "u1", {"id": "e1"}),
                     command(2, "event_delete", "2024-01-11 09:01:00", "u1", {"id": "e1"})])
    outcomes, out = deletes.cascade_deletes(t)
    got = by_key(outcomes, "cmd_id")
    assert (got[1]["rows_deleted"], got[1]["rows_nulled"]) == (3, 1)
    assert got[2]["reason"] == "not_found"
    assert [r["event_id"] for r in out["certificates"].collect()] == [None]
    assert out["event_participants"].count() == 0 and out["attendance_logs"].count() == 0


def test_profile_dedupe_ties_and_nulls(spark):
    base = ts("2024-01-01 00:00:00")
    rows = [dict(STUDENT, id="a", created_at=base), dict(STUDENT, id="b", created_at=base),
            dict(STUDENT, id="c", created_at=ts("2024-01-01 00:00:01")),
            dict(STUDENT, id="d", created_at=None)]
    removed, kept = quality.profile_dedupe(tables(spark, students=rows))
    assert [r["student_id"] for r in removed.collect()] == ["c"]
    again, _ = quality.profile_dedupe(tables(spark, students=[r.asDict() for r in kept.collect()]))
    assert again.count() == 0


def test_retention_keeps_cutoff_and_null(spark):
    logs = [{"id": "old", "student_id": "s", "event_id": "e", "timestamp": ts("2023-01-19 11:59:59")},
            {"id": "edge", "student_id": "s", "event_id": "e", "timestamp": ts("2023-01-20 12:00:00")},
            {"id": "none", "student_id": "s", "event_id": "e", "timestamp": None}]
    report, remaining = quality.log_retention(tables(spark, attendance_logs=logs),
                                              as_of="2024-01-20 12:00:00", days=365)
    r = report.collect()[0]
    assert (r["deleted_count"], r["kept_count"]) == (1, 2)
    assert sorted(x["id"] for x in remaining.collect()) == ["edge", "none"]


def test_url_rules(spark):
    values = ["http://localhost:3000/uploads/a.pdf", "/uploads/a.pdf", "a.pdf",
              "https://other.test/a.pdf", "httpfoo.pdf", None, "http://localhost:/x.pdf"]
    certs = [{"id": f"c{i}", "student_id": "s", "title": "T", "file_url": v} for i, v in enumerate(values)]
    t = tables(spark, certificates=certs, students=[], attendance_logs=[], on_duty_requests=[],
               on_duty_attendance=[])
    report, new_tables = urls.url_repair(t, "https://example.test")
    got = by_key(report, "row_id")
    assert got["c0"]["new_url"] == "https://example.test/uploads/a.pdf"
    assert got["c1"]["new_url"] == "https://example.test/uploads/a.pdf"
    assert got["c2"]["new_url"] == "https://example.test/uploads/certificates/a.pdf"
    assert [got[c]["rule"] for c in ("c3", "c4", "c6")] == ["kept", "kept", "kept"]
    assert "c5" not in got
    again, _ = urls.url_repair(t.replace(certificates=new_tables["certificates"]), "https://example.test")
    assert again.where(F.col("old_url") != F.col("new_url")).count() == 0


DUTY = {"id": "r1", "student_id": "s1", "college_name": "Far", "start_date": day("2024-03-10"),
        "start_time": "09:00:00", "end_date": day("2024-03-11"), "end_time": "17:00:00",
        "reason": "x", "status": "pending"}


def test_duty_edits_never_store_nulls(spark):
    patches = [{"start_date": "soon", "college_name": None}, {"end_time": "late", "reason": "y"},
               {"start_date": "2024-03-09", "end_date": "2024-03-12", "start_time": None}]
    cmds = [command(i, "duty_update", f"2024-01-10 10:0{i}:00", "u1", {"id": "r1", "patch": p})
            for i, p in enumerate(patches, 1)]
    t = tables(spark, request_log=cmds, on_duty_requests=[DUTY], students=[STUDENT])
    outcomes, requests = duty_requests.duty_request_edits(t)
    assert outcomes.where("accepted").count() == 3
    row = requests.first()
    assert (row["college_name"], row["reason"]) == ("Far", "y")
    assert (row["start_date"], row["end_date"]) == (day("2024-03-09"), day("2024-03-12"))
    assert (row["start_time"], row["end_time"]) == ("09:00:00", "17:00:00")


def test_duty_request_of_an_unknown_account(spark):
    body = {"college_name": "Far", "start_date": "2024-03-10", "start_time": "09:00", "end_date": "2024-03-11",
            "end_time": "17:00", "reason": "x"}
    cmds = [command(i, "duty_request", f"2024-01-10 10:0{i}:00", user, body)
            for i, user in enumerate([None, "nobody", "u2", "u1"], 1)]
    t = tables(spark, request_log=cmds, on_duty_requests=[], students=[STUDENT],
               users=[{"id": "u2", "email": "ben@x.test", "role": "student"}])
    outcomes, students, _, _ = duty_requests.duty_request_intake(t)
    got = by_key(outcomes, "cmd_id")
    assert [got[i]["reason"] for i in (1, 2, 3, 4)] == ["user_not_found", "user_not_found", None, None]
    assert [got[i]["created_profile"] for i in (1, 2, 3, 4)] == [False, False, True, False]
    assert sorted(r["name"] for r in students.collect()) == ["Asha", "ben"]
