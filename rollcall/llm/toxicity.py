"""Toxicity categories predicted by a chain of linear classifiers.

The categories are learned in a given order.  Each model sees a text's words
and the probabilities of the categories before it, so that a later one can use
that insults and threats, say, go together.  In training these probabilities
come from models that have not seen the text (out-of-fold), as they do in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rollcall.llm.common import labelled_sample, rows_of, small_side, staged, with_library

#: Hashed word features, and folds for out-of-fold probabilities.
FEATURES, FOLDS = 1 << 18, 3
#: Distinct labelled texts to learn from, for each combination of categories.
PER_LABEL = 3000
#: Standard errors by which a word's texts must lean to one side to count.
CERTAIN = 4.0
BLOCK_CHARS = 1 << 20

_WORD = regex.compile(r"[^\W\d_]+")


@dataclass
class Link:
    """One model of the chain: weights of words, of earlier categories, bias."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, found: np.ndarray, earlier: list[float]) -> float:
        z = self.bias + float(self.earlier @ np.array(earlier)) if earlier else self.bias
        if len(found):
            z += float(self.words[found].sum()) / np.sqrt(len(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def word_features(text: str | None) -> np.ndarray:
    """Hashes of the whole text's distinct words, in lower case."""
    words: set[str] = set()
    text = text or ""
    start = 0
    while start < len(text):
        end = start + BLOCK_CHARS
        while end < len(text) and text[end].isalpha():  # never cut a word
            end += 1
        words.update(_WORD.findall(text[start:end].lower()))
        start = end
    slots = {xxhash.xxh3_64_intdigest(w) % FEATURES for w in words}
    return np.fromiter(slots, np.int32, len(slots))


def _fit(texts: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray, steps: int = 80) -> Link:
    """Logistic regression on words weighted by their naive Bayes log ratio.  A label
    that no text has is never expected."""
    if not (truth == 1).any():
        return Link(np.zeros(FEATURES, np.float32), np.zeros(earlier.shape[1]), -30.0)
    sizes = np.array([len(t) for t in texts])
    found = np.concatenate(texts) if len(texts) else np.empty(0, np.int32)
    row = np.repeat(np.arange(len(texts)), sizes)
    yes, no = (np.bincount(found[truth[row] == side], minlength=FEATURES) for side in (1, 0))
    n_yes, n_no = max((truth == 1).sum(), 1), max((truth == 0).sum(), 1)
    ratio = np.log(((yes + 0.1) / (n_yes + 0.2)) / ((no + 0.1) / (n_no + 0.2)))
    expected = (yes + no) * n_yes / (n_yes + n_no)
    error = np.sqrt(expected * n_no / (n_yes + n_no)) + 1e-9
    ratio[np.abs(yes - expected) < CERTAIN * error] = 0  # could be chance
    used = ratio[found] != 0
    found, row = found[used], row[used]
    value = ratio[found] / np.sqrt(np.maximum(sizes, 1))[row]
    weights = ahead = np.ones(FEATURES)
    extra, bias = np.zeros(earlier.shape[1]), float(np.log(n_yes / n_no))
    for step in range(steps):
        z = np.bincount(row, value * ahead[found], len(texts)) + earlier @ extra + bias
        miss = (truth - 1 / (1 + np.exp(-np.clip(z, -30, 30)))) / max(len(texts), 1)
        new = ahead + 2 * (np.bincount(found, value * miss[row], FEATURES) - 1e-5 * ahead)
        extra, bias = extra + miss @ earlier, bias + 2 * float(miss.sum())
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return Link((weights * ratio).astype(np.float32), extra, bias)


def train_chain(labelled: DataFrame, categories: list[str], per_label: int = PER_LABEL) -> list[Link]:
    """Learn the categories (0/1 columns of ``labelled``, beside ``text``) in order.

    The sample has about ``per_label`` distinct texts of every combination of
    categories; rows with a null category or text are left out.
    """
    label = F.concat(*(F.col(c).cast("string") for c in categories))  # null if any is
    sample = labelled_sample(labelled.select("text", label.alias("label")), "label", per_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["label"] for r in rows], pa.string()), pa.array([r["key"] for r in rows], pa.int64()),
                 pa.array([word_features(r["text"]).tobytes() for r in rows], pa.binary())],
                ["label", "key", "words"])

    rows = sample.transform(with_library).mapInArrow(run, "label string, key long, words binary").toArrow().sort_by("key")
    texts = [np.frombuffer(w, np.int32) for w in rows.column("words").to_pylist()]
    truth = np.array([[int(x) for x in label] for label in rows.column("label").to_pylist()], np.int64)
    truth = truth.reshape(-1, len(categories))
    folds = np.arange(len(texts)) % FOLDS
    earlier = np.zeros((len(texts), 0))
    chain = []
    for at in range(len(categories)):
        chain.append(_fit(texts, earlier, truth[:, at]))
        if at + 1 < len(categories):
            unseen = np.zeros(len(texts))
            for fold in range(FOLDS):
                known = np.flatnonzero(folds != fold)
                link = _fit([texts[i] for i in known], earlier[known], truth[known, at])
                for i in np.flatnonzero(folds == fold):
                    unseen[i] = link.probability(texts[i], list(earlier[i]))
            earlier = np.column_stack([earlier, unseen])
    return chain


def score_chain(docs: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """``doc_id`` and a probability column for each category, for every row's
    whole text.  Null and empty texts get the probabilities of a text without
    words.  Only ``doc_id`` and ``text`` are read."""
    held = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            scores = []
            for r in rows:
                found, row = word_features(r["text"]), []
                for link in held.value:
                    row.append(link.probability(found, row))
                scores.append(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["doc_id"] for r in rows], pa.int64()),
                 *(pa.array([s[i] for s in scores], pa.float64()) for i in range(len(categories)))],
                ["doc_id", *categories])

    schema = StructType([StructField("doc_id", LongType()), *(StructField(c, DoubleType()) for c in categories)])
    return docs.select(F.col("doc_id").cast("long"), "text").transform(with_library).mapInArrow(run, schema)


def toxic_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are more likely toxic than not, with the probabilities
    of the chain: low quality first, then toxicity."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    known = docs.select("doc_id", "text").join(small_side(staged(labels, "toxic-labels")), "doc_id")
    categories = ["junk", "toxic"]
    scores = score_chain(docs, train_chain(known, categories), categories)
    return scores.where("toxic >= 0.5").select(
        "doc_id", F.lit(True).alias("is_toxic"), F.col("toxic").alias("toxic_probability"),
        F.col("junk").alias("junk_probability"))
