"""Ordering operators against brute force on generated rows, including one
hot key spread over many buckets and null values."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rollcall.operators.ranking import carry_forward, ordered_index, rank_within, string_prefix_bucket

START = dt.datetime(2024, 1, 1)


def rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        ts = START + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
        value = rnd.choice([None, None, "a", "b", "c"])
        out.append((key, ts, i, value))
    return out


def frame(spark):
    return spark.createDataFrame(rows(), "key string, ts timestamp_ntz, cmd_id long, value string")


def test_rank_within_matches_sorting(spark):
    got = {r["cmd_id"]: r["rank"] for r in rank_within(
        frame(spark), ["key"], [F.col("ts"), F.col("cmd_id")], F.date_trunc("hour", F.col("ts"))
    ).collect()}
    want = {}
    by_key = {}
    for key, ts, cmd, _ in rows():
        by_key.setdefault(key, []).append((ts, cmd))
    for items in by_key.values():
        for i, (_, cmd) in enumerate(sorted(items), 1):
            want[cmd] = i
    assert got == want


def test_carry_forward_matches_a_running_scan(spark):
    got = {r["cmd_id"]: r["last"] for r in carry_forward(
        frame(spark), ["key"], [F.col("ts"), F.col("cmd_id")], "value",
        F.date_trunc("hour", F.col("ts")), "last").collect()}
    want = {}
    by_key = {}
    for key, ts, cmd, value in rows():
        by_key.setdefault(key, []).append((ts, cmd, value))
    for items in by_key.values():
        current = None
        for _, cmd, value in sorted(items):
            if value is not None:
                current = value
            want[cmd] = current
    assert got == want


def test_ordered_index_numbers_all_rows(spark):
    df = spark.createDataFrame([(f"{random.Random(i).randint(0, 99999):05d}-{i}",) for i in range(300)],
                               "user_id string")
    got = ordered_index(df, [F.col("user_id")], string_prefix_bucket("user_id", 2), "i").collect()
    ordered = sorted(r["user_id"] for r in got)
    assert {r["user_id"]: r["i"] for r in got} == {u: i for i, u in enumerate(ordered, 1)}


def test_append_rows_fills_defaults(spark):
    from rollcall.operators.appends import append_rows
    from rollcall.schemas import SCHEMAS
    stored = spark.createDataFrame([], SCHEMAS["campus_events"])
    # made-up drafts for the test
    drafts = spark.createDataFrame([(1, "Expo", "Hall", None), (2, "Fair", "Lawn", "Cancelled")],
                                   "draft long, name string, venue string, status string")
    new, table = append_rows(stored, drafts.drop("draft").withColumn("draft", F.col("name")),
                             "campus_events", key="draft", as_of="2024-01-01 09:00:00")
    got = {r["name"]: r for r in new.collect()}
    assert got["Expo"]["status"] == "Active" and got["Fair"]["status"] == "Cancelled"
    assert got["Expo"]["grace_period_minutes"] == 15
    assert got["Expo"]["created_at"] == dt.datetime(2024, 1, 1, 9)
    assert got["Expo"]["id"] != got["Fair"]["id"] and len(got["Expo"]["id"]) == 36
    assert table.count() == 2


def test_null_keys_keep_their_rows(spark):
    df = spark.createDataFrame([(None, START, 1, "a"), (None, START, 2, None), ("k", START, 3, None)],
                               "key string, ts timestamp_ntz, cmd_id long, value string")
    order = [F.col("ts"), F.col("cmd_id")]
    bucket = F.date_trunc("hour", F.col("ts"))
    ranked = {r["cmd_id"]: r["rank"] for r in rank_within(df, ["key"], order, bucket).collect()}
    assert ranked == {1: 1, 2: 2, 3: 1}
    carried = {r["cmd_id"]: r["last"] for r in carry_forward(df, ["key"], order, "value", bucket, "last").collect()}
    assert carried == {1: "a", 2: "a", 3: None}
