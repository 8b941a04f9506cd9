"""More rule jobs against plain-Python one-command-at-a-time replays over
the stored test tables: on-duty intake, photo proof and cascading deletes."""

import base64
import binascii
import datetime as dt
import re

import pandas as pd
import pytest

from builders import data_root
from rollcall.plans.rules import deletes, duty_requests
from rollcall.sources.tables import Tables
from test_rules_replay import blank, body_of, commands, pdf, smallest_profile


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables.from_path(spark, data_root(request.param))


def moment(day_text, time_text):
    try:
        d = dt.date.fromisoformat(str(day_text))
    except ValueError:
        return None
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", str(time_text))
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime.combine(d, dt.time(h, mi, s))


def plus_year(ts):
    try:
        return ts.replace(year=ts.year + 1)
    except ValueError:
        return ts.replace(year=ts.year + 1, day=28)


def decoded_size(text):
    if text is None or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", text):
        return None
    try:
        return len(base64.b64decode(text + "=" * (-len(text) % 4)))
    except (binascii.Error, ValueError):
        return None


def test_duty_intake_matches_sequential_replay(t):
    students = pdf(t.students)
    by_user = smallest_profile(students)
    status = dict(zip(students["id"], students["status"]))
    accounts = set(pdf(t.users)["id"])
    fields = ["college_name", "start_date", "start_time", "end_date", "end_time", "reason"]
    expected = {}
    for c in commands(t, "duty_request").itertuples():
        b = body_of(c.body)
        if b is None:
            expected[c.cmd_id] = ("bad_body", False)
            continue
        g = {k: blank(v) for k, v in b.items()}
        start = moment(g.get("start_date"), g.get("start_time"))
        end = moment(g.get("end_date"), g.get("end_time"))
        if any(g.get(f) is None for f in fields) or start is None or end is None:
            expected[c.cmd_id] = ("missing_fields", False)
            continue
        created = False
        if c.user_id not in by_user and c.user_id not in accounts:
            expected[c.cmd_id] = ("user_not_found", False)
            continue
        if c.user_id not in by_user:
            by_user[c.user_id] = f"new-{c.user_id}"
            status[by_user[c.user_id]] = "approved"
            created = True
        now = pd.Timestamp(c.ts).to_pydatetime()
        doc = g.get("document_base64")
        size = decoded_size(doc) if doc is not None else None
        if status.get(by_user[c.user_id]) != "approved":
            reason = "not_approved"
        elif start < now:
            reason = "start_in_past"
        elif end <= start:
            reason = "bad_range"
        elif start > plus_year(now):
            reason = "too_far"
        elif doc is not None and (g.get("document_type") not in duty_requests.DOCUMENT_TYPES
                                  or size is None or size > 50 * 1048576):
            reason = "bad_document"
        else:
            reason = None
        expected[c.cmd_id] = (reason, created)
    outcomes = duty_requests.duty_request_intake(t)[0]
    got = {r["cmd_id"]: (r["reason"], r["created_profile"]) for r in outcomes.collect()}
    assert got == expected


def test_cascade_deletes_match_sequential_replay(t):
    users = pdf(t.users)
    role = dict(zip(users["id"], users["role"]))
    live = {
        "users": set(users["id"]),
        "students": dict(zip(pdf(t.students)["id"], pdf(t.students)["user_id"])),
        "campus_events": set(pdf(t.campus_events)["id"]),
    }
    ep = pdf(t.event_participants)[["id", "event_id", "student_id"]].values.tolist()
    lg = pdf(t.attendance_logs)[["id", "event_id", "student_id"]].values.tolist()
    certs = {r.id: [r.student_id, r.event_id] for r in pdf(t.certificates).itertuples()}
    reqs = dict(zip(pdf(t.on_duty_requests)["id"], pdf(t.on_duty_requests)["student_id"]))
    duty = pdf(t.on_duty_attendance)[["id", "on_duty_request_id", "student_id"]].values.tolist()
    all_cmds = pd.concat([commands(t, k) for k in deletes.DELETE_KINDS]).sort_values(["ts", "cmd_id"])
    expected = {}
    for c in all_cmds.itertuples():
        b = body_of(c.body)
        if b is None:
            expected[c.cmd_id] = ("bad_body", 0, 0)
            continue
        target = blank(b.get("id"))
        if c.kind == "event_delete":
            if target not in live["campus_events"]:
                expected[c.cmd_id] = ("not_found", 0, 0)
                continue
            live["campus_events"].discard(target)
            n = 1 + sum(1 for r in ep if r[1] == target) + sum(1 for r in lg if r[1] == target)
            ep = [r for r in ep if r[1] != target]
            lg = [r for r in lg if r[1] != target]
            nulled = 0
            for cert in certs.values():
                if cert[1] == target:
                    cert[1] = None
                    nulled += 1
            expected[c.cmd_id] = (None, n, nulled)
        elif c.kind == "student_delete":
            if target not in live["students"]:
                expected[c.cmd_id] = ("not_found", 0, 0)
                continue
            unit = live["students"][target]
            gone = {s for s, u in live["students"].items() if u == unit}
            n = len(gone) + (1 if unit in live["users"] else 0)
            live["users"].discard(unit)
            for s in gone:
                del live["students"][s]
            n += sum(1 for r in ep if r[2] in gone) + sum(1 for r in lg if r[2] in gone)
            ep = [r for r in ep if r[2] not in gone]
            lg = [r for r in lg if r[2] not in gone]
            dead_certs = [k for k, v in certs.items() if v[0] in gone]
            n += len(dead_certs)
            for k in dead_certs:
                del certs[k]
            dead_reqs = {k for k, v in reqs.items() if v in gone}
            n += len(dead_reqs)
            for k in dead_reqs:
                del reqs[k]
            n += sum(1 for r in duty if r[1] in dead_reqs or r[2] in gone)
            duty = [r for r in duty if not (r[1] in dead_reqs or r[2] in gone)]
            expected[c.cmd_id] = (None, n, 0)
        else:
            if target not in certs:
                expected[c.cmd_id] = ("not_found", 0, 0)
                continue
            owner = live["students"].get(certs[target][0])
            if role.get(c.user_id) != "admin" and (owner is None or owner != c.user_id):
                expected[c.cmd_id] = ("forbidden", 0, 0)
                continue
            del certs[target]
            expected[c.cmd_id] = (None, 1, 0)
    outcomes, _ = deletes.cascade_deletes(t)
    got = {r["cmd_id"]: (r["reason"], r["rows_deleted"], r["rows_nulled"]) for r in outcomes.collect()}
    assert got == expected


def test_duty_edits_match_sequential_replay(t):
    owners = dict(zip(pdf(t.students)["id"], pdf(t.students)["user_id"]))
    current = {r.id: r._asdict() for r in pdf(t.on_duty_requests).itertuples()}
    expected = {}
    for c in commands(t, "duty_update").itertuples():
        b = body_of(c.body)
        if b is None:
            expected[c.cmd_id] = "bad_body"
            continue
        req = current.get(blank(b.get("id")))
        patch = b.get("patch") if isinstance(b.get("patch"), dict) else {}
        if req is None:
            expected[c.cmd_id] = "not_found"
            continue
        if owners.get(req["student_id"]) != c.user_id or c.user_id is None:
            expected[c.cmd_id] = "forbidden"
            continue
        if req["status"] != "pending":
            expected[c.cmd_id] = "not_pending"
            continue
        reason = None
        if "start_date" in patch and "end_date" in patch:
            start = moment(patch["start_date"], patch.get("start_time", req["start_time"]))
            end = moment(patch["end_date"], patch.get("end_time", req["end_time"]))
            now = pd.Timestamp(c.ts).to_pydatetime()
            if start is not None and start < now:
                reason = "start_in_past"
            elif start is not None and end is not None and end <= start:
                reason = "bad_range"
        if reason is None:
            for k in ("college_name", "start_date", "start_time", "end_date", "end_time", "reason"):
                if k in patch:
                    req[k] = patch[k]
        expected[c.cmd_id] = reason
    outcomes, _ = duty_requests.duty_request_edits(t)
    got = {r["cmd_id"]: r["reason"] for r in outcomes.collect()}
    assert got == expected


def test_profile_edits_final_values_match_sequential_replay(t):
    from rollcall.plans.rules import account_requests

    fields = ["name", "phone", "college", "department", "year", "address"]
    current = {r.id: {f: getattr(r, f) for f in fields + ["date_of_birth"]}
               for r in pdf(t.students).itertuples()}
    for r in current.values():
        if pd.isna(r["date_of_birth"]):
            r["date_of_birth"] = None
    outcomes, students, _ = account_requests.student_profile_edits(t)
    reasons = {r["cmd_id"]: r["reason"] for r in outcomes.collect()}
    log = pd.concat([commands(t, "student_update"), commands(t, "profile_photo")]).sort_values(["ts", "cmd_id"])
    for c in log.itertuples():
        if reasons[c.cmd_id] is not None or c.kind != "student_update":
            continue
        b = body_of(c.body)
        patch = b.get("patch") or {}
        row = current[b["id"]]
        for f in fields:
            if f in patch:
                row[f] = blank(patch[f])
        key = "date_of_birth" if "date_of_birth" in patch else "dateOfBirth" if "dateOfBirth" in patch else None
        if key is not None:
            v = blank(patch[key])
            row["date_of_birth"] = dt.date.fromisoformat(v) if v else None
    got = {r["id"]: {f: r[f] for f in fields + ["date_of_birth"]} for r in students.collect()}
    assert got == current
