"""Payload, file and account jobs on hand-built rows (all values made up)."""

from collections import Counter

from pyspark.sql import functions as F

from builders import by_key, day, settings, tables, ts
from rollcall.plans import payloads, urls

AS_OF = "2024-01-10 12:00:00"


def test_event_schedule_edges(spark):
    evs = [
        {"id": "past_start", "event_date": day("2024-01-10"), "event_time": "10:00", "status": "Active"},
        {"id": "bad_time", "event_date": day("2024-01-10"), "event_time": "25:00", "status": "Active"},
        {"id": "archived", "event_date": day("2024-02-01"), "event_time": "10:00:00", "status": " Archived "},
        {"id": "future", "event_date": day("2024-02-01"), "event_time": "09:30:00", "status": "Active",
         "grace_period_minutes": 5},
        {"id": "yesterday", "event_date": day("2024-01-09"), "event_time": "23:00:00", "status": "Active"},
    ]
    got = by_key(payloads.event_schedule(tables(spark, campus_events=evs), as_of=AS_OF), "event_id")
    assert got["past_start"]["starts_at"] == ts("2024-01-10 10:00:00")
    assert got["past_start"]["registration_closed"] and not got["past_start"]["within_grace"]
    assert got["bad_time"]["starts_at"] is None and not got["bad_time"]["registration_closed"]
    assert got["bad_time"]["within_grace"] is None
    assert got["archived"]["registration_closed"]
    assert not got["future"]["registration_closed"] and got["future"]["within_grace"]
    assert got["future"]["grace_minutes"] == 5 and got["past_start"]["grace_minutes"] == 15
    assert got["yesterday"]["registration_closed"]


def test_qr_payload_shapes(spark):
    evs = [{"id": "e1", "qr_data": '{"eventId": "e1", "type": "event_attendance", "name": "Ünïcode"}'},
           {"id": "e2", "qr_data": "[1, 2]"},
           {"id": "e3", "qr_data": '{"eventId": 5}'},
           {"id": "e4", "qr_data": '{"eventId": null}'},
           {"id": "e5", "qr_data": "{broken"}]
    got = by_key(payloads.event_qr_payloads(tables(spark, campus_events=evs)), "event_id")
    assert (got["e1"]["valid"], got["e1"]["matches"], got["e1"]["qr_name"]) == (True, True, "Ünïcode")
    assert (got["e2"]["valid"], got["e2"]["qr_event_id"]) == (False, None)
    assert (got["e3"]["valid"], got["e3"]["matches"], got["e3"]["qr_event_id"]) == (True, False, "5")
    assert got["e4"]["valid"] is False and got["e5"]["valid"] is False


def test_upload_inventory_folders(spark):
    base = "file:/srv/campus/uploads"
    listing = [{"path": f"{base}/profile-photos/p{i:02d}.jpg", "modification_time": ts("2024-01-01 00:00:00"),
                "length": i} for i in range(12, 0, -1)]
    listing += [{"path": f"{base}/top.jpg", "modification_time": ts("2024-01-01 00:00:00"), "length": 0},
                {"path": "file:/elsewhere/x.jpg", "modification_time": ts("2024-01-01 00:00:00"), "length": 1}]
    got = by_key(urls.upload_inventory(tables(spark, upload_listing=listing)), "folder")
    assert set(got) == {"profile-photos", ""}
    photos = got["profile-photos"]
    assert photos["file_count"] == 12 and photos["has_more"]
    assert photos["sample_names"] == [f"p{i:02d}.jpg" for i in range(1, 11)]
    assert got[""]["file_count"] == 1 and not got[""]["has_more"]


def test_locate_files_primary_legacy_missing(spark):
    base = "file:/srv/campus/uploads"
    listing = [{"path": f"{base}/x_at_y/f.pdf", "modification_time": ts("2024-01-01 00:00:00"), "length": 1},
               {"path": f"{base}/a/b.jpg", "modification_time": ts("2024-01-01 00:00:00"), "length": 1}]
    certs = [{"id": "c1", "student_id": "s", "title": "T",
              "file_url": "https://host.test/uploads/certificates/x_at_y/f.pdf"},
             {"id": "c2", "student_id": "s", "title": "T", "file_url": "./uploads//a/../b.jpg"},
             {"id": "c3", "student_id": "s", "title": "T", "file_url": "gone.pdf"}]
    t = tables(spark, upload_listing=listing, certificates=certs, students=[], attendance_logs=[],
               on_duty_requests=[], on_duty_attendance=[])
    got = by_key(urls.locate_files(t), "row_id")
    assert (got["c1"]["location"], got["c1"]["move_to"]) == ("legacy", "uploads/certificates/x_at_y/f.pdf")
    assert (got["c2"]["rel_path"], got["c2"]["location"], got["c2"]["move_to"]) == ("a/b.jpg", "primary", None)
    assert got["c3"]["location"] == "missing"


def test_located_urls_are_spread_over_the_tasks(spark):
    students = [{"id": f"s{i}", "profile_photo_url": f"/uploads/profile-photos/p{i}.jpg"} for i in range(400)]
    listing = [{"path": f"file:/srv/uploads/profile-photos/p{i}.jpg", "length": 1,
                "modification_time": ts("2024-01-01 00:00:00")} for i in range(0, 400, 2)]
    t = tables(spark, students=students, upload_listing=listing, attendance_logs=[], certificates=[],
               on_duty_requests=[], on_duty_attendance=[])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        rows = urls.locate_files(t).withColumn("task", F.spark_partition_id()).collect()
    assert Counter(r["location"] for r in rows) == {"primary": 200, "missing": 200}
    assert max(Counter(r["task"] for r in rows).values()) < 100


def test_a_path_that_most_urls_share_is_split(spark):
    students = [{"id": f"s{i}", "profile_photo_url": "/uploads/default.jpg" if i % 10 else f"p{i}.jpg"}
                for i in range(20000)]
    listing = [{"path": "file:/srv/uploads/default.jpg", "length": 1, "modification_time": ts("2024-01-01 00:00:00")}]
    t = tables(spark, students=students, upload_listing=listing, attendance_logs=[], certificates=[],
               on_duty_requests=[], on_duty_attendance=[])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                          "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                          "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}):
        rows = urls.locate_files(t).withColumn("task", F.spark_partition_id()).collect()
    assert Counter(r["location"] for r in rows) == {"primary": 18000, "missing": 2000}
    assert max(Counter(r["task"] for r in rows).values()) < 10000


def test_url_rebase_is_a_prefix_move(spark):
    old, new = "https://old.test", "https://new.test"
    students = [{"id": "s1", "profile_photo_url": f"{old}/p/{old}.jpg"},
                {"id": "s2", "profile_photo_url": f"/x/{old}.jpg"},
                {"id": "s3", "profile_photo_url": None}]
    t = tables(spark, students=students)
    changed, table = urls.url_rebase(t, "students", "profile_photo_url", old, new)
    assert [(r["row_id"], r["new_url"]) for r in changed.collect()] == [("s1", f"{new}/p/{new}.jpg")]
    again, _ = urls.url_rebase(t.replace(students=table), "students", "profile_photo_url", old, new)
    assert again.count() == 0


def test_duty_compliance_counts_covered_days(spark):
    from rollcall.plans import duty

    reqs = [{"id": "r1", "student_id": "s", "start_date": day("2024-01-10"), "end_date": day("2024-01-12"),
             "status": "approved"},
            {"id": "r2", "student_id": "s", "start_date": day("2024-01-12"), "end_date": day("2024-01-11"),
             "status": "approved"},
            {"id": "r3", "student_id": "s", "start_date": day("2024-01-10"), "end_date": day("2024-01-10"),
             "status": "pending"}]
    marks = [{"id": "a1", "on_duty_request_id": "r1", "student_id": "s", "check_in_time": ts("2024-01-10 09:00:00")},
             {"id": "a2", "on_duty_request_id": "r1", "student_id": "s", "check_in_time": ts("2024-01-10 18:00:00")},
             {"id": "a3", "on_duty_request_id": "r1", "student_id": "s", "check_in_time": ts("2024-01-13 09:00:00")},
             {"id": "a4", "on_duty_request_id": "r1", "student_id": "s", "check_in_time": None}]
    got = by_key(duty.duty_compliance(tables(spark, on_duty_requests=reqs, on_duty_attendance=marks)),
                 "request_id")
    assert set(got) == {"r1", "r2"}
    assert (got["r1"]["days_requested"], got["r1"]["days_checked_in"], got["r1"]["days_missing"]) == (3, 1, 2)
    assert (got["r2"]["days_requested"], got["r2"]["days_missing"]) == (0, 0)


def test_attendance_funnel_narrows(spark):
    from decimal import Decimal

    from rollcall.plans import events

    evs = [{"id": "e1", "name": "Expo", "event_date": day("2024-01-10")},
           {"id": "e2", "name": "Fair", "event_date": day("2024-01-11")}]
    parts = [{"id": f"p{i}", "event_id": "e1", "student_id": f"s{i}", "status": "registered"} for i in range(3)]
    logs = [{"id": "l1", "event_id": "e1", "student_id": "s0", "proof_photo_url": "x.jpg",
             "latitude": Decimal("1"), "longitude": Decimal("2")},
            {"id": "l2", "event_id": "e1", "student_id": "s0"},
            {"id": "l3", "event_id": "e1", "student_id": "s1", "proof_photo_url": "y.jpg"},
            {"id": "l4", "event_id": "e1", "student_id": "stranger"}]
    got = by_key(events.attendance_funnel(tables(spark, campus_events=evs, event_participants=parts,
                                                 attendance_logs=logs)), "event_id")
    e1 = got["e1"]
    assert (e1["registered"], e1["checked_in"], e1["with_photo"], e1["with_full_proof"]) == (3, 2, 2, 1)
    assert (e1["checked_in_percent"], e1["full_proof_percent"]) == (66.67, 33.33)
    assert got["e2"]["registered"] == 0 and got["e2"]["checked_in_percent"] is None
