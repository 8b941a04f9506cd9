"""Searches and request texts with characters that mean something to SQL or JSON.
All names and texts are made up for the tests."""

from pyspark.sql import functions as F

from rollcall.functions.common import contains_pattern, lower_contains_pattern
from rollcall.functions.payloads import is_json, is_json_object


def test_search_patterns(spark):
    names = ["Ann Lee", "ANNA", "50% off", "a_b", "axb", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for search in (contains_pattern, lower_contains_pattern):
        def found(text):
            return {r["name"] for r in df.where(search("name", text)).collect()}
        assert found("ann") == {"Ann Lee", "ANNA"}
        assert found("A_B") == {"a_b", "axb"}
        assert found("5%f") == {"50% off"}
        assert found("zzz") == set()


def test_only_whole_json_counts(spark):
    cases = {'{"id": "e1"}': (True, True), '{"id": "e1"} junk': (False, False), '{"a": 1}{"b": 2}': (False, False),
             "123 abc": (False, False), "123": (True, False), '{"id": ': (False, False), "": (False, False),
             '{"a": 1}, {"b": 2}': (False, False), '{"a": 1}, "b": {}': (False, False), "[1, 2]": (True, False)}
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r["text"]: (r["v"], r["o"]) for r in df.select(
        "text", is_json(F.col("text")).alias("v"), is_json_object(F.col("text")).alias("o")).collect()}
    assert got == cases
