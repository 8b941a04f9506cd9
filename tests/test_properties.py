"""Generated campuses (all made up): seat admission never exceeds free seats
and equals applying the requests one at a time."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import command, tables
from rollcall.plans.rules import registrations

DAY = dt.date(2024, 3, 1)


@st.composite
def campus(draw):
    n_events = draw(st.integers(1, 3))
    events = [{"id": f"e{i}", "event_date": DAY, "event_time": "10:00:00", "status": "Active",
               "max_participants": draw(st.sampled_from([None, 0, 1, 2, 3]))} for i in range(n_events)]
    n_students = draw(st.integers(1, 5))
    students = [{"id": f"s{i}", "user_id": f"u{i}"} for i in range(n_students)]
    parts = []
    for e in events:
        for s in students:
            status = draw(st.sampled_from([None, None, "registered", "attended", "absent"]))
            if status:
                parts.append({"id": f"p-{e['id']}-{s['id']}", "event_id": e["id"],
                              "student_id": s["id"], "status": status})
    n_cmds = draw(st.integers(1, 12))
    cmds = []
    for i in range(n_cmds):
        e = draw(st.sampled_from(events))["id"]
        u = draw(st.sampled_from(students))["user_id"]
        minute = draw(st.integers(0, 120))
        at = dt.datetime(2024, 2, 28, 8, 0) + dt.timedelta(minutes=minute)
        cmds.append(command(i + 1, "event_register", at.isoformat(sep=" "), u, {"event_id": e}))
    return events, students, parts, cmds


def replay(events, students, parts, cmds):
    taken = {}
    rows = {}
    for p in sorted(parts, key=lambda p: p["id"]):
        rows.setdefault((p["event_id"], p["student_id"]), p["status"])
        if p["status"] in ("registered", "attended", "late"):
            taken[p["event_id"]] = taken.get(p["event_id"], 0) + 1
    limits = {e["id"]: e["max_participants"] for e in events}
    out = {}
    for c in sorted(cmds, key=lambda c: (c["ts"], c["cmd_id"])):
        e = json.loads(c["body"])["event_id"]
        s = "s" + c["user_id"][1:]
        st_ = rows.get((e, s))
        if st_ is not None:
            out[c["cmd_id"]] = ("already_checked_in" if st_ in ("attended", "late")
                                else "concluded" if st_ == "absent" else "already_registered")
        elif limits[e] and taken.get(e, 0) >= limits[e]:
            out[c["cmd_id"]] = "full"
        else:
            out[c["cmd_id"]] = None
            rows[(e, s)] = "registered"
            taken[e] = taken.get(e, 0) + 1
    return out, taken


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(campus())
def test_admissions_respect_seats_and_order(spark, world):
    events, students, parts, cmds = world
    t = tables(spark, campus_events=events, students=students, event_participants=parts,
               request_log=cmds)
    got = {r["cmd_id"]: r["reason"] for r in registrations.decide_registrations(t).collect()}
    want, taken = replay(events, students, parts, cmds)
    assert got == want
    for e in events:
        if e["max_participants"]:
            assert taken.get(e["id"], 0) <= max(e["max_participants"],
                                               sum(1 for p in parts if p["event_id"] == e["id"]))


@st.composite
def signups(draw):
    n = draw(st.integers(1, 14))
    taken_emails = draw(st.lists(st.sampled_from(["a", "b", "c", "d"]), max_size=2, unique=True))
    taken_regs = draw(st.lists(st.sampled_from(["R1", "R2", "R3", "R4"]), max_size=2, unique=True))
    cmds = []
    for i in range(n):
        body = {"full_name": f"N{i}", "email": draw(st.sampled_from(["a", "b", "c", "d", "e"])) + "@x.test",
                "password_hash": "h", "phone": draw(st.sampled_from(["1", ""])), "college": "C",
                "department": "D", "year": "1st",
                "roll_number": draw(st.sampled_from(["R1", "R2", "R3", "R4", "R5"]))}
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=draw(st.integers(0, 30)))
        cmds.append(command(i + 1, "student_signup", at.isoformat(sep=" "), None, body))
    users = [{"id": f"u-{e}", "email": f"{e}@x.test", "role": "student"} for e in taken_emails]
    students = [{"id": f"s-{r}", "user_id": "u", "registration_number": r} for r in taken_regs]
    return cmds, users, students


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(signups())
def test_signups_equal_one_at_a_time(spark, world):
    from rollcall.plans.rules import account_requests

    cmds, users, students = world
    emails = {u["email"] for u in users}
    regs = {s["registration_number"] for s in students}
    want = {}
    for c in sorted(cmds, key=lambda c: (c["ts"], c["cmd_id"])):
        b = json.loads(c["body"])
        if b["email"] in emails:
            want[c["cmd_id"]] = "email_taken"
        elif not b["phone"]:
            want[c["cmd_id"]] = "not_null"
        elif b["roll_number"] in regs:
            want[c["cmd_id"]] = "reg_taken"
        else:
            want[c["cmd_id"]] = None
            emails.add(b["email"])
            regs.add(b["roll_number"])
    t = tables(spark, request_log=cmds, users=users, students=students)
    outcomes, _, _ = account_requests.student_signups(t)
    assert {r["cmd_id"]: r["reason"] for r in outcomes.collect()} == want
