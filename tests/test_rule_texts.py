"""Texts that rules must read as they are: empty ones, statuses in any case, and
backslashes in searches.  All rows are made up for these tests."""

import tempfile

import pytest

from builders import by_key, command, day, tables, ts
from rollcall.plans import urls
from rollcall.plans.rules import certificate_requests, event_requests
from rollcall.sources.tables import SchemaMismatch, Tables, table_path
from rollcall.streaming import checkins

EVENT = {"id": "e1", "name": "Expo", "event_date": day("2024-01-10"), "event_time": "10:00", "venue": "Hall", "status": "Active"}
STUDENT = {"id": "s1", "user_id": "u1", "name": "Asha"}
AT = "2024-01-10 10:05:00"


def test_stream_goes_on_after_a_batch_without_scans(spark):
    root, out = tempfile.mkdtemp(prefix="rollcall-scans-"), tempfile.mkdtemp(prefix="rollcall-out-")
    t = tables(spark, campus_events=[EVENT], students=[STUDENT], request_log=[
        command(1, "login", AT, "u1"), command(2, "qr_checkin", AT, "u1", {"qr_data": '{"eventId": "e1"}'})])
    for i in (1, 2):
        t.request_log.where(f"cmd_id = {i}").coalesce(1).write.mode("append").parquet(table_path(root, "request_log"))
    assert [r["status"] for r in checkins.stream_checkins(t, root, out, max_files=1).collect()] == ["attended"]


@pytest.mark.parametrize("status", [" completed", "ARCHIVED"])
def test_edits_close_events_that_are_over(spark, status):
    t = tables(spark, campus_events=[EVENT], event_participants=[
        {"id": "p1", "event_id": "e1", "student_id": "s1", "status": "registered"}],
        request_log=[command(1, "event_update", AT, "u9", {"event_id": "e1", "status": status, "description": "", "venue": None})])
    outcomes, events, participants, absences = event_requests.event_edits(t)
    assert outcomes.first()["status"] == status
    event = events.first()
    assert (event["status"], event["description"], event["venue"]) == (status, "", "Hall")
    assert participants.first()["status"] == "absent" and absences.count() == 1


def test_empty_texts_replace_stored_ones(spark):
    t = tables(spark, certificates=[{"id": "c1", "student_id": "s1", "title": "Old", "remarks": "old", "status": "Pending"}],
               students=[STUDENT], event_participants=[{"id": "p1", "status": "late", "notes": "old"}], request_log=[
        command(1, "certificate_review", AT, "u9", {"id": "c1", "status": "Approved", "notes": ""}),
        command(2, "certificate_update", AT, "u1", {"id": "c1", "title": "", "description": "", "category": None}),
        command(3, "participant_update", AT, "u9", {"id": "p1", "status": ""}),
        command(4, "participant_update", AT, "u9", {"id": "p1", "notes": ""})])
    assert certificate_requests.certificate_reviews(t)[1].first()["remarks"] == ""
    edited = certificate_requests.certificate_edits(t)[1].first()
    assert (edited["title"], edited["remarks"]) == ("", "old")  # an empty description is none
    outcomes, participants = event_requests.participant_edits(t)
    assert {i: r["reason"] for i, r in by_key(outcomes, "cmd_id").items()} == {3: "invalid_status", 4: None}
    assert (participants.first()["status"], participants.first()["notes"]) == ("late", "")


def test_every_stored_file_needs_the_declared_columns(spark):
    root = tempfile.mkdtemp(prefix="rollcall-files-")
    users = tables(spark, users=[{"id": "u1", "role": "student"}]).users.coalesce(1)
    users.write.parquet(table_path(root, "users"))
    assert Tables.from_path(spark, root).users.count() == 1
    other = tempfile.mkdtemp(prefix="rollcall-files-")
    users.write.parquet(table_path(other, "users"))
    users.drop("role").write.mode("append").parquet(table_path(other, "users"))
    with pytest.raises(SchemaMismatch):
        Tables.from_path(spark, other).users


def test_repaired_urls(spark):
    base = "https://new.example.test"
    stored = ["http://localhost:3000/uploads/profile-photos/a.jpg", "b.jpg", None]
    t = tables(spark, students=[{"id": str(i), "profile_photo_url": u} for i, u in enumerate(stored)])
    got = urls.url_repair(t, base)[0].collect()
    assert {r["new_url"] for r in got} == {f"{base}/uploads/profile-photos/{n}" for n in ("a.jpg", "b.jpg")}
