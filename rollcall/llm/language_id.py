"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  For every bit a linear classifier on
hashed character n-grams learns which side a text's language is on.  A text's
language is the codeword with the smallest loss against all bits' margins,
each bit weighted by how well its classifier separates the training texts; a
wrong bit or two are outvoted.  If the two nearest codewords are about equally
near, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import labelled_sample, rows_of, with_library

UNKNOWN = "und"
#: Hashed n-gram features; n-grams of one to three characters.
FEATURES = 4096
#: Texts to learn from: per language, and over all languages.
PER_LANGUAGE, SAMPLE = 400, 6000
#: Score below which a prediction counts as ambiguous.
CLEAR = 0.5
BLOCK_CHARS = 1 << 20


@dataclass
class LanguageModel:
    """Languages with their codewords (+1/-1), and one linear model per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_shares(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed n-grams in the whole text; None if
    it has no letter.  Characters other than letters count as one space."""
    total = np.zeros(FEATURES)
    found = False
    for start in range(0, len(text or ""), BLOCK_CHARS):
        block = text[start:start + BLOCK_CHARS].lower()
        codes = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        letters = _letters()[codes]
        found = found or bool(letters.any())
        codes = np.where(letters, codes, 32).astype(np.uint32)
        codes = codes[(codes != 32) | (np.concatenate([[0], codes[:-1]]) != 32)]
        grams = codes * np.uint32(0x9E3779B1)
        for size in (1, 2, 3):
            if size > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> 15)) * np.uint32(0x85EBCA6B) + codes[size - 1:]
            slots = (grams * np.uint32(0xC2B2AE35)) >> np.uint32(20)
            total += np.bincount(slots, minlength=FEATURES)
    return np.sqrt(total / total.sum()) if found else None


def codewords(n: int) -> np.ndarray:
    """n codewords of +1/-1, far apart: all splits of up to six languages, else
    the best of some random codes of 10 log2(n) bits."""
    if n <= 6:
        splits = range(1, max(2, 2 ** (n - 1)))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(n)])
    rng = np.random.default_rng(n)
    tries = rng.choice([-1, 1], (50, n, int(np.ceil(10 * np.log2(n)))))
    nearest = [(t @ t.T - 2 * t.shape[1] * np.eye(n)).max() for t in tries]
    return tries[int(np.argmin(nearest))]


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` distinct texts of each ``lang``
    (at most SAMPLE texts in all), which the cluster turns into features."""
    n = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang").distinct().count()
    sample = labelled_sample(docs.select("lang", "text"), "lang", min(per_language, SAMPLE // max(n, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            shares = [(r["lang"], ngram_shares(r["text"])) for r in rows]
            kept = [(lang, s.astype(np.float32).tobytes()) for lang, s in shares if s is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in kept], pa.string()), pa.array([k[1] for k in kept], pa.binary())],
                ["lang", "shares"])

    rows = sample.select("lang", "text").transform(with_library).mapInArrow(run, "lang string, shares binary").toArrow()
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        empty = np.zeros((0, 0))
        return LanguageModel([], empty, np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), np.float32).reshape(-1, FEATURES)
    codes = codewords(len(languages))
    sides = codes[[languages.index(x) for x in names]].astype(np.float32)
    weights, bias = fit_bits(shares, sides)
    trust = np.maximum(np.mean(np.tanh(sides * (shares @ weights + bias)), axis=0), 0.01)
    return LanguageModel(languages, codes, weights, bias, trust / trust.sum())


def fit_bits(x: np.ndarray, sides: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions of all bits at once, by accelerated gradient descent."""
    counts = np.maximum([(sides > 0).sum(0), (sides < 0).sum(0)], 1)
    balance = np.where(sides > 0, 0.5 / counts[0], 0.5 / counts[1]).astype(np.float32)
    weights = ahead = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    bias = np.zeros(sides.shape[1], np.float32)
    for step in range(steps):
        pull = balance * sides / (1 + np.exp(np.clip(sides * (x @ ahead + bias), -30, 30)))
        new = ahead + 4 * (x.T @ pull - 1e-5 * ahead)
        bias = bias + pull.sum(0)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights, bias


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row's whole text.

    Returns ``doc_id``, ``lang_pred`` (a learned language; ``und`` if the text
    is null or has no letter, or nothing was learned), ``score`` (0 to 1, how
    much nearer the codeword is than the others) and ``ambiguous``.  Only
    ``doc_id`` and ``text`` are read; repeated rows stay repeated.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for rows in rows_of(batches):
            named, scores = [], []
            for r in rows:
                shares = ngram_shares(r["text"]) if model.languages else None
                if shares is None:
                    named.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                margins = shares @ model.weights + model.bias
                loss = np.log1p(np.exp(-np.clip(model.codes * margins, -30, 30))) @ model.trust
                near = np.exp(4 * (loss.min() - loss))
                named.append(model.languages[int(loss.argmin())])
                scores.append(float(near.max() / near.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["doc_id"] for r in rows], pa.int64()), pa.array(named, pa.string()),
                 pa.array(scores, pa.float64()), pa.array([s < CLEAR for s in scores], pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.transform(with_library).mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out() -> Column:
    """A quarter of the documents, chosen by doc_id, that is never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def detect_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~held_out()))
    return predict(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
