"""The corpus operators on small rows made up for these tests, odd ones included,
against brute force, round trips or held-out accuracy."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rollcall.llm import (byte_bpe, jaccard_join, language_id, language_model, mixing, nearest, quality_rules,
                          token_counts, toxicity, url_filter)
from rollcall.session import new_run_dir

DOC = "doc_id long, text string, lang string, source string, head string"
EN = "the house by the river was old and the people there told stories of rain".split()
DE = "das haus am fluss war alt und die leute dort erzählten geschichten vom regen".split()


def prose(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(EN if i % 2 else DE, 60, i), "en" if i % 2 else "de", "web", "x") for i in range(80)]
    rows += [(100, None, None, None, None), (101, "", "en", "web", None), (None, rows[1][1], "en", None, "x"),
             (102, " \n\t ", "en", "web", "x"), (103, "123 !?", "de", None, "x"), rows[3], rows[3],
             (104, prose(EN, 30_000, 5), "en", "web", "x")]
    return spark.createDataFrame(rows, DOC)


def test_bpe_equals_tiktoken_and_round_trips(spark):
    ranks = byte_bpe.read_ranks()
    codec = byte_bpe.ByteBpe(ranks)
    known = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(3)
    parts = ["a", "th", " ", "  ", "\n", "ß", "漢", "12", "'s", "!!", "====", "\x00", "🙂", "ing", "é" * 30]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 50))) for _ in range(500)] + ["x" * 5000, "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    both = byte_bpe.round_trip(df, ranks).collect()
    assert sorted(both) == sorted(got)
    long = "word " * 500_000
    assert "".join(byte_bpe.blocks(long)) == long
    assert codec.encode(long) == known.encode_ordinary(long)


def test_jaccard_groups_equal_brute_force(spark):
    pick = random.Random(1)
    base = [f"w{pick.randint(0, 10**6)}" for _ in range(150)]
    texts = [" ".join(base)] * 3 + ["", None, "one two", "ONE  two", "three"]
    for _ in range(160):  # a group of near copies that is large enough for frequent shingles
        words = list(base)
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = f"x{pick.randint(0, 10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(base[:60] + [f"y{pick.randint(0, 10**6)}" for _ in range(60)]) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.similar_groups(df, words=4, percent=85).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(label)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and label[i] != label[j] and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_languages_of_unseen_texts(docs):
    model = language_id.train(docs.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(80))
    assert all(found[i]["lang_pred"] == "und" for i in (100, 101, 102, 103))
    nothing = language_id.predict(docs, language_id.train(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_quality_measures(spark):
    text = "a b c d e x a b c d e\nline #1\nline #1\n \n"
    df = spark.createDataFrame([(1, text, "en", "s"), (2, None, None, None), (3, "", "en", None)],
                               "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(df).collect()}
    assert got[1][1:6] == (15, 23, 2, 1, 10) and got[1]["base_failed"]
    assert got[2][1:6] == got[3][1:6] == (0, 0, 0, 0, 0) and not got[2]["kept"]


def test_url_rules(spark):
    urls = ["http://a.net/x", "HTTP://Www.Example.NET/en/1?q", "https://example.com/de", "https://example.com/de/#a",
            "https://b.org/fr/x", None, "no scheme", "://net", "http://example.net.evil.io/en/"]
    rules = spark.createDataFrame(url_filter.SITE_RULES, "host string, path string, verdict string")
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, rules).collect()}
    # "://net" has no path, which doesn't start with the rule's "/"
    assert got == {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: (None, "allow"),
                   3: ("example.com/de/", "block"), 4: ("org/fr/", "allow"), 5: (None, "allow"),
                   6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    assert url_filter.judge_urls(df, rules.limit(0)).where("rule IS NOT NULL").isEmpty()


def test_nearest_recall(spark):
    points = np.random.default_rng(0).standard_normal((600, 16))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0]), (None, rows[0][1])]
    df = spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest(df).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 600, 20)) and all(len(v) == 20 for v in found.values())
    hits = 0
    for q, ids in found.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_perplexity_tells_junk(spark, docs):
    junk = spark.createDataFrame([(200, "XQ$$ ##%% ZZ!! " * 20, "en", "web", "x")], DOC)
    labels = docs.where("doc_id < 40").select("doc_id", F.lit(1).alias("quality"))
    kept = {r["doc_id"]: r["kept"] for r in language_model.judge_texts(docs.unionByName(junk), labels).collect()}
    assert all(kept[i] for i in range(80)) and not kept[200] and not kept[100] and not kept[101]


def test_perplexity_tells_scripts_and_word_order(spark):
    # Texts made up for this test: 201 has its letters moved to another script, 202 its words in random order.
    greek = "το σπιτι στο ποταμι ηταν παλιο και οι ανθρωποι ελεγαν ιστοριες για τη βροχη "
    moved = "".join(chr(ord(c) + 960) if c.isalpha() else c for c in greek)
    line = "we go to an old inn by the sea if it is hot or we sit in on a day so wet "
    turned = " ".join(random.Random(4).sample(line.split() * 20, 20 * len(line.split())))
    rows = [(i, greek * 20 if i % 2 else line * 20, "xx") for i in range(40)] + [(201, moved * 20, "xx"), (202, turned, "xx")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = df.where("doc_id < 40").select("doc_id", F.lit(1).alias("quality"))
    kept = {r["doc_id"]: r["kept"] for r in language_model.judge_texts(df, labels).collect()}
    assert all(kept[i] for i in range(40)) and not kept[201] and not kept[202]


def test_toxic_chain_on_unseen_texts(spark):
    rows = [(i, prose(EN, 40, i) + (" grumbleworth snarkle" if i % 3 == 0 else ""), i % 2, int(i % 3 == 0))
            for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    chain = toxicity.train_chain(df.where("doc_id < 200"), ["junk", "toxic"])
    got = toxicity.score_chain(df, chain, ["junk", "toxic"]).where("doc_id >= 200").collect()
    assert all((r["toxic"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in got)


def test_mixing_meets_targets(spark):
    rows = [(i, prose(EN, 40, i) + (" snarkle" if i % 4 == 0 else ""), "toxic" if i % 4 == 0 else "clean")
            for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, domain string")
    rates = mixing.mix_documents(df, df.where("domain IS NOT NULL"), {"clean": 0.9, "toxic": 0.1})
    tokens = F.col("rate") * F.col("n_tokens")
    whole, toxic = rates.agg(F.sum(tokens), F.sum(tokens * F.col("membership")["toxic"])).first()
    assert abs(toxic / whole - 0.1) < 0.001
    assert rates.count() == 402 and rates.where("doc_id = 900 AND rate = 0").count() == 1


def test_token_totals_follow_changes(spark, docs):
    store, ranks = new_run_dir(spark, "token-test"), byte_bpe.read_ranks()
    assert token_counts.token_totals(spark, store).isEmpty()
    gone = docs.where("doc_id < 30")
    first = token_counts.signed_sums(docs.withColumn("sign", F.lit(1)), "v1", ranks)
    for _ in range(2):  # a repeated commit changes nothing
        token_counts.commit_batch(store, "one", first)
    token_counts.commit_batch(store, "two", token_counts.signed_sums(gone.withColumn("sign", F.lit(-1)), "v1", ranks))
    rest = docs.where("doc_id IS NULL OR doc_id >= 30").withColumn("sign", F.lit(1))
    want = token_counts.signed_sums(rest, "v1", ranks)
    got = token_counts.token_totals(spark, store)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    import corpus_pipeline
    root = str(tmp_path)
    docs.write.parquet(os.path.join(root, "documents.parquet"))
    docs.where("doc_id < 60").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        os.path.join(root, "labels.parquet"))
    at = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, root)
        assert at.columns == docs.columns, name
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").collect()]
    assert set(range(80)) - {1} <= set(ids) and not {100, 101, 102, 103} & set(ids)
