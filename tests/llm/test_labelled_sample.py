"""Samples of labelled texts, on rows made up for these tests."""

from rollcall.llm.common import labelled_sample


def test_labels_made_of_copies_are_sampled(spark):
    rows = [(f"rare {i % 5}", "copied") for i in range(20_000)] + [(f"text {i}", "single") for i in range(2000)]
    df = spark.createDataFrame(rows, "text string, label string")
    counts = {r["label"]: r["count"] for r in labelled_sample(df, "label", 100).groupBy("label").count().collect()}
    assert counts["copied"] == 5 and 50 <= counts["single"] <= 150
