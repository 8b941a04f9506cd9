"""Mixing with a rare domain, on texts made up for this test."""

import random

from pyspark.sql import functions as F

from rollcall.llm import mixing


def test_a_domain_at_a_tenth_of_its_target_meets_it(spark):
    words = "the house by the river was old and the people there told stories of rain".split()
    rows = [(i, " ".join(random.Random(i).choices(words, k=40)) + (" snarkle" if i % 100 == 0 else ""),
             "toxic" if i % 100 == 0 else "clean") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = mixing.mix_documents(df, df, {"clean": 0.9, "toxic": 0.1})
    tokens = F.col("rate") * F.col("n_tokens")
    whole, toxic = rates.agg(F.sum(tokens), F.sum(tokens * F.col("membership")["toxic"])).first()
    assert abs(toxic / whole - 0.1) < 0.001
