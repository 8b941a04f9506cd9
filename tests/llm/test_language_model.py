"""Perplexities against a plain Kneser-Ney model, on texts made up for this test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rollcall.llm import language_model as lm


def plain_bits(trusted, texts):
    """Mean bits a character of each text by interpolated modified Kneser-Ney."""
    def grams(text):
        padded = "\0" * (lm.ORDER - 1) + text
        return [padded[i:i + lm.ORDER] for i in range(len(text))]

    counts = {lm.ORDER: Counter(g for t in trusted for g in grams(t))}
    asked = {g[-1] for t in texts for g in grams(t)}
    for size in range(lm.ORDER - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    steps, totals, rests = {}, {}, {}
    for size, table in counts.items():
        seen = [sum(n == i for n in table.values()) for i in (1, 2, 3, 4)]
        if min(seen):
            share = seen[0] / (seen[0] + 2 * seen[1])
            steps[size] = [min(max(i - (i + 1) * share * seen[i] / seen[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]
        else:
            steps[size] = [0.5, 0.75, 0.9]
        totals[size], rests[size] = defaultdict(int), defaultdict(float)
        for g, n in table.items():
            totals[size][g[:-1]] += n
            rests[size][g[:-1]] += steps[size][min(n, 3) - 1]

    def chance(g):
        if not g:
            return 1 / len(asked)
        size, total = len(g), totals[len(g)][g[:-1]]
        if not total:
            return chance(g[1:])
        n = counts[size][g]
        own = (n - steps[size][min(n, 3) - 1]) / total if n else 0
        return own + rests[size][g[:-1]] / total * chance(g[1:])

    return [sum(-math.log2(chance(g)) for g in grams(t)) / len(t) for t in texts]


def test_cut_texts_have_the_same_grams(monkeypatch):
    texts = ["a long text with Ωя漢 in it " * 20, "", None, "b"]
    whole = [lm.piece_grams(held) for held in lm.pieces(texts)]
    monkeypatch.setattr(lm, "PIECE_CHARS", 100)
    cut = [lm.piece_grams(held) for held in lm.pieces(texts)]
    assert len(cut) > len(whole) == 1
    assert all(np.array_equal(np.concatenate([c[i] for c in cut]), whole[0][i]) for i in (0, 1))


def test_bits_equal_a_plain_model(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices("aab bcdé Ωя漢\n", k=pick.randint(1, 300))) for _ in range(60)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(100, "", "en"), (101, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    joined = docs.join(docs.select("doc_id").distinct(), "doc_id")
    want = plain_bits(texts[:30], texts)
    for frame in (docs, joined):
        got = {r["doc_id"]: r["bits"] for r in lm.score_texts(frame, docs.where("doc_id < 30")).collect()}
        assert all(abs(got[i] - bits) < 1e-5 for i, bits in enumerate(want))
        assert got[100] is None and got[101] is None and len(got) == 62


def test_limits_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert lm.judge_texts(docs.limit(0), labels).isEmpty()
    assert lm.judge_texts(docs, labels.limit(0)).first()["kept"]
    assert lm.judge_texts(docs, labels).first()["kept"]
