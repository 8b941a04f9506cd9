"""Limits of the quality rules, on texts made up for these tests."""

import random

from rollcall.llm import quality_rules

DOC = "doc_id long, text string, lang string, source string"


def text(seed, signs=0):
    words = [f"w{random.Random(seed * 100 + i).randint(0, 10**4)}" for i in range(40)]
    return " ".join(w + "#" * signs for w in words)


def test_a_source_of_one_third_junk_does_not_pass_it(spark):
    rows = [(i, text(i, 3 if i % 3 == 0 else 0), "en", "bad") for i in range(600)]
    rows += [(i, text(i), "en", "good") for i in range(600, 1500)]
    rows += [(i, text(i, 3 if i % 3 == 0 else 0), "de", "only") for i in range(1500, 2100)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, DOC)).collect()}
    assert all(kept[i] == ("#" not in t) for i, t, *_ in rows)


def test_limits_change_little_with_one_more_row(spark):
    rows = [("en", source, 0.3, 5.0, 0.0) for source, n in (("less", 199), ("more", 200)) for _ in range(n)]
    rows += [("en", "plain", 0.0, 5.0, 0.0)] * 2000
    df = spark.createDataFrame(rows, "lang string, source string, symbol_share double, word_length double, line_copies double")
    limits = {r["of_source"]: r["symbol_share_limit"] for r in quality_rules.group_limits(df).collect()}
    assert abs(limits["less"] - limits["more"]) < 0.01 and limits["more"] > 0.3
