"""The rule jobs against a one-command-at-a-time replay written in plain
Python, over the stored test tables (sf0.01 and the odd-rows copy).

The replays are brute force on purpose: they walk the commands in
(ts, cmd_id) order and keep state in dicts, as the request handlers did.
"""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from builders import data_root
from rollcall.plans.rules import account_requests, registrations
from rollcall.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables.from_path(spark, data_root(request.param))


def pdf(df):
    return df.toPandas()


def commands(t, kind):
    log = pdf(t.request_log.where(f"kind = '{kind}'"))
    log = log.drop_duplicates("cmd_id").sort_values(["ts", "cmd_id"])
    return log


def body_of(text):
    if text is None:
        return None
    try:
        b = json.loads(text)
    except ValueError:
        return None
    return b if isinstance(b, dict) else None


def blank(v):
    return None if v is None or v == "" else v


def clock(event_date, event_time):
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", event_time or "")
    if not m or event_date is None:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime.combine(event_date, dt.time(h, mi, s))


def over(status):
    return status is not None and status.strip().lower() in ("completed", "archived")


def smallest_profile(students):
    out = {}
    for r in students.itertuples():
        if r.user_id is not None and (r.user_id not in out or r.id < out[r.user_id]):
            out[r.user_id] = r.id
    return out


def test_registrations_match_sequential_replay(t):
    events = {r.id: r for r in pdf(t.campus_events).itertuples()}
    students = pdf(t.students)
    by_user = smallest_profile(students)
    known = set(students["id"])
    ep = pdf(t.event_participants).sort_values("id")
    rows = {}
    taken = {}
    for r in ep.itertuples():
        rows.setdefault((r.event_id, r.student_id), r.status)
        if r.status in ("registered", "attended", "late"):
            taken[r.event_id] = taken.get(r.event_id, 0) + 1
    expected = {}
    for c in commands(t, "event_register").itertuples():
        b = body_of(c.body)
        if b is None:
            expected[c.cmd_id] = "bad_body"
            continue
        e = events.get(blank(b.get("event_id")))
        if e is None:
            expected[c.cmd_id] = "event_not_found"
            continue
        if e.status == "Cancelled":
            expected[c.cmd_id] = "cancelled"
            continue
        now = pd.Timestamp(c.ts).to_pydatetime()
        start = clock(e.event_date, e.event_time)
        if over(e.status) or e.event_date < now.date() or (
                start is not None and e.event_date == now.date() and start <= now):
            expected[c.cmd_id] = "closed"
            continue
        sid = by_user.get(c.user_id)
        if sid is None and blank(b.get("student_id")) in known:
            sid = b.get("student_id")
        if sid is None:
            expected[c.cmd_id] = "no_profile"
            continue
        st = rows.get((e.id, sid), "__none__")
        if st != "__none__":
            expected[c.cmd_id] = ("already_checked_in" if st in ("attended", "late")
                                  else "concluded" if st == "absent" else "already_registered")
            continue
        limit = e.max_participants
        if limit is not None and not pd.isna(limit) and limit > 0 and taken.get(e.id, 0) >= limit:
            expected[c.cmd_id] = "full"
            continue
        expected[c.cmd_id] = None
        rows[(e.id, sid)] = "registered"
        taken[e.id] = taken.get(e.id, 0) + 1
    got = {r["cmd_id"]: r["reason"] for r in registrations.decide_registrations(t).collect()}
    assert got == expected


def test_signups_match_sequential_replay(t):
    emails = set(pdf(t.users)["email"])
    regs = set(pdf(t.students)["registration_number"])
    expected = {}
    for c in commands(t, "student_signup").itertuples():
        b = body_of(c.body)
        if b is None:
            expected[c.cmd_id] = "bad_body"
            continue
        g = {k: blank(v) for k, v in b.items()}
        name = g.get("full_name") or g.get("name")
        phone = g.get("phone_number") or g.get("phone")
        reg = g.get("roll_number") or g.get("registration_number")
        if not (name and g.get("email") and g.get("password_hash") and reg):
            expected[c.cmd_id] = "missing_fields"
        elif g["email"] in emails:
            expected[c.cmd_id] = "email_taken"
        elif not (phone and g.get("college") and g.get("department") and g.get("year")):
            expected[c.cmd_id] = "not_null"
        elif reg in regs:
            expected[c.cmd_id] = "reg_taken"
        else:
            expected[c.cmd_id] = None
            emails.add(g["email"])
            regs.add(reg)
    outcomes, _, _ = account_requests.student_signups(t)
    got = {r["cmd_id"]: r["reason"] for r in outcomes.collect()}
    assert got == expected


def test_rows_made_by_the_rules_pass_the_audit(spark):
    """Every row the whole-log replay creates or touches keeps the declared
    not-null, allowed-value, length, uniqueness and reference rules."""
    import tempfile
    from functools import reduce

    from pyspark.sql import functions as F

    from rollcall.plans import quality, replay

    t = Tables.from_path(spark, data_root("sf0.01"))
    run = tempfile.mkdtemp(prefix="rollcall-replay-")
    counts, _ = replay.replay_request_log(t, run)
    assert counts.count() == len(replay.MUTABLE)
    final = Tables.from_frames(spark, **{n: spark.read.parquet(f"{run}/final/{n}")
                                          for n in replay.MUTABLE})
    old = reduce(lambda a, b: a.unionByName(b), [
        t.get(n).select(F.lit(n).alias("table_name"), F.col("id").alias("row_id"))
        for n in replay.MUTABLE])
    fresh = quality.constraint_audit(final).join(old, ["table_name", "row_id"], "left_anti")
    assert fresh.count() == 0, fresh.limit(5).collect()
