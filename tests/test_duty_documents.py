"""Replaced documents of on-duty requests against applying the portal's commands one
at a time, and the plans of rules that take uploads."""

from builders import data_root, tables, command, day, upload
from rollcall.plans import payloads
from rollcall.plans.rules import certificate_requests, duty_requests
from rollcall.sources.tables import Tables

REQUEST = {"id": "r1", "student_id": "s1", "status": "pending", "college_name": "Old", "start_date": day("2024-02-01"),
           "start_time": "10:00:00", "end_date": day("2024-02-02"), "end_time": "10:00:00", "document_url": "old.pdf"}


def scan(i, at="2024-01-01 10:00:00", body=None, name="x.pdf", mime="application/pdf", size=5, user="u1"):
    body = {"id": "r1", "patch": {}} if body is None else body
    return command(i, "duty_update", at, user, body, upload("onduty-documents", name, mime, size, bytes([i])))


def test_a_chain_of_documents(spark):
    # Commands and files made up for this test; 4 and 5 share their time with 3.
    log = [scan(1), scan(2, name="x.exe", mime="text/plain"), scan(3), scan(5, size=51 << 20),
           scan(4, body={"id": "r1", "patch": {"college_name": "New"}}), scan(6, user="u9"), scan(7, body="{"),
           scan(8, body={"id": "none"}), scan(9, body={"id": "r2"}), scan(10, "2024-01-05 10:00:00", {
               "id": "r1", "patch": {"start_date": "2024-03-02", "end_date": "2024-03-01"}}), scan(1),
           command(11, "duty_update", "2024-01-01 10:00:00", "u1", {"id": "r1", "patch": {"reason": "no file"}})]
    t = tables(spark, portal_requests=log, students=[{"id": "s1", "user_id": "u1"}],
               on_duty_requests=[REQUEST, REQUEST | {"id": "r2", "document_url": None, "college_name": "Other"}])
    outcomes, requests, files, replaced = duty_requests.duty_documents(t)
    got = {r["cmd_id"]: (r["reason"], r["request_id"], r["replaced"]) for r in outcomes.collect()}
    assert got == {1: (None, "r1", True), 2: ("bad_type", None, False), 3: (None, "r1", True), 4: (None, "r1", True),
                   5: ("too_large", None, False), 6: ("forbidden", None, False), 7: ("bad_body", None, False),
                   8: ("not_found", None, False), 9: (None, "r2", False), 10: ("bad_range", None, False)}
    stored = {r["cmd_id"]: r for r in files.collect()}
    assert {i: bytes(r["content"]) for i, r in stored.items()} == {i: bytes([i]) for i in (1, 3, 4, 9)}
    assert {r["cmd_id"]: r["replaced_url"] for r in replaced.collect()} == {
        1: "old.pdf", 3: stored[1]["url"], 4: stored[3]["url"]}
    after = {r["id"]: (r["document_url"], r["college_name"]) for r in requests.collect()}
    assert after == {"r1": (stored[4]["url"], "New"), "r2": (stored[9]["url"], "Other")}


def test_stored_tables_keep_their_rows(spark):
    t = Tables.from_path(spark, data_root("odd"))
    outcomes, requests, files, replaced = duty_requests.duty_documents(t)
    commands = {r["cmd_id"] for r in t.portal_requests.where("kind = 'duty_update' AND file IS NOT NULL").collect()}
    rows = outcomes.collect()
    assert commands and {r["cmd_id"] for r in rows} == commands and len(rows) == len(commands)
    assert any(r["accepted"] for r in rows) and files.count() == sum(r["accepted"] for r in rows)
    assert replaced.count() == sum(r["replaced"] for r in rows)
    assert requests.count() == t.on_duty_requests.count()


def test_rules_decide_without_the_uploaded_bytes(spark):
    t = Tables.from_path(spark, data_root("sf0.001"))
    for df in (payloads.screen_uploads(t), certificate_requests.load_commands(t.request_log, "certificate_upload")):
        plan = df.select("cmd_id", *[c for c in df.columns if c in ("accepted", "file")])._jdf.queryExecution().executedPlan().toString()
        assert "original_name" in plan and "content" not in plan
