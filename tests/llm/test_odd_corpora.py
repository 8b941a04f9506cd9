"""Corpora without rows or labels, with columns of clashing names, and with texts that
are longer than an operator works on at once.  All rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from rollcall.llm import byte_bpe, jaccard_join, language_id, mixing, nearest, quality_rules, toxicity

DOC = "doc_id long, text string, lang string, source string"


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "web"), (2, None, None, None)], DOC)
    known = docs.select("text", F.lit(0).alias("junk"), F.lit(1).alias("toxic")).limit(0)
    scores = toxicity.score_chain(docs, toxicity.train_chain(known, ["junk", "toxic"]), ["junk", "toxic"]).collect()
    assert len(scores) == 2 and all(r["toxic"] < 0.01 for r in scores)


@pytest.mark.parametrize("run", [
    lambda docs: toxicity.score_chain(docs, toxicity.train_chain(docs.select("text", F.lit(0).alias("toxic")), ["toxic"]), ["toxic"]),
    lambda docs: mixing.mix_documents(docs, docs.select("text", F.col("lang").alias("domain")), {"a": 0.5, "b": 0.5}),
    lambda docs: nearest.nearest(docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
    lambda docs: language_id.predict(docs, language_id.train(docs)),
    quality_rules.apply_quality_rules,
    jaccard_join.similar_groups,
    lambda docs: byte_bpe.token_digests(docs, byte_bpe.read_ranks()),
], ids=["toxicity", "mixing", "nearest", "language", "rules", "copies", "tokens"])
def test_no_documents(spark, run):
    assert run(spark.createDataFrame([], DOC)).isEmpty()


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web", i, 7, 8) for i in range(20)] + [(50, None, "en", "web", 0, 7, 8)],
                                 DOC + ", Rate long, rated_key long, turn long")
    domains = docs.select("text", F.lit("a").alias("domain"))
    got = mixing.repeat_by_rate(docs, mixing.mix_documents(docs, domains, {"a": 1.0}))
    assert sorted(got.collect()) == sorted(docs.where("text IS NOT NULL").collect())


def test_long_texts_are_read_to_the_end(spark):
    line = "the old house by the river was cold and the people told stories of rain "
    long = line * 20_000  # over a million characters
    docs = spark.createDataFrame([(1, long, "en", "web"), (2, long + "another end of it", "en", "web"), (3, "x y z", "en", "web")], DOC)
    groups = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs).collect()}
    assert groups[3] == 3 and groups[1] == 1
    counts = {r["doc_id"]: r["n_words"] for r in quality_rules.apply_quality_rules(docs).collect()}
    assert counts[2] == len((long + "another end of it").split())
