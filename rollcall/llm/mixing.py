"""Document rates that bring the domains of a corpus to target token weights.

Documents belong to domains softly.  A naive Bayes classifier learned from a
labelled table gives every text a probability for each domain, and projected
gradient steps find rates (how often to use a document, zero or more) whose
expected tokens per domain meet the targets in the least-squares sense.  A
step needs the domains' current totals only, so the documents stay where they
are.  All of it is DataFrame functions; the driver sees a few numbers a step.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import free_name, labelled_sample, share, small_side, staged

#: Labelled texts to learn from in each domain, and words that the model keeps.
PER_DOMAIN, FEATURES = 3000, 300
#: Standard errors, and log odds, from which a word speaks for or against a domain.
CERTAIN, STRONG = 6.0, 2.5
#: How far the evidence of a text's words sharpens its probabilities.
SHARPNESS = 4.0
#: Steps at most, and the relative miss of the targets, or gain by a step, at
#: which they end.
STEPS, CLOSE = 40, 1e-4
#: Target share of tokens by domain.
TARGETS = {"clean": 0.97, "junk": 0.02, "toxic": 0.01}


def _words(text: str | Column) -> Column:
    spaced = F.translate(F.lower(text), "\t\n\r.,!?;:\"()", " " * 12)
    return F.array_remove(F.split(spaced, " "), "")


def word_weights(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(word, w0, m0, w1, m1, ...): log odds of a word in each domain against the
    others, and what a text without it loses in the domains that it speaks for.

    ``labelled`` has ``text`` and ``domain``.  A weight is zero unless the word's
    sampled texts lean to or from the domain by CERTAIN standard errors and by
    log odds of STRONG; slight leanings of common words would add up over long texts.
    Of the words with a weight the FEATURES surest are kept: others
    mostly come from families of similar texts in the sample.
    """
    sample = staged(labelled_sample(labelled.select("text", "domain"), "domain", PER_DOMAIN), "domain-sample")
    sizes = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    whole = max(sum(sizes.values()), 1)
    words = sample.select("domain", F.explode(F.array_distinct(_words("text"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    weights, errors = [], []
    for i, d in enumerate(domains):
        inside, size = F.col(f"n{i}"), sizes.get(d, 0)
        share_in = size / whole
        odds = F.log((inside + 0.5) / (size + 1.0)) - F.log((F.col("n") - inside + 0.5) / (whole - size + 1.0))
        spread = F.sqrt(F.col("n") * share_in * (1 - share_in))
        off = F.coalesce(F.try_divide(F.abs(inside - F.col("n") * share_in), spread), F.lit(0.0))
        counted = (off >= CERTAIN) & (F.abs(odds) >= STRONG)
        weights.append(F.when(counted, odds).otherwise(0.0).alias(f"w{i}"))
        errors.append(F.when(counted, off).otherwise(0.0))
        missing = F.log(1 - inside / (size + 1.0))
        weights.append(F.when(counted & (odds > 0), missing).otherwise(0.0).alias(f"m{i}"))
    chosen = counts.select("word", F.greatest(*errors, F.lit(0.0)).alias("off"), *weights)
    return chosen.where("off > 0").orderBy(F.desc("off"), "word").limit(FEATURES).drop("off")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(text_key, n_tokens, copies, p): each distinct text's words, its rows in
    ``docs`` and its domain probabilities.

    A text without telling words has the domains' shares of such labelled texts.
    """
    known = {r["domain"]: r["n"] for r in labelled.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    weights = staged(word_weights(labelled, domains), "word-weights")
    missing = weights.agg(*(F.sum(f"m{i}") for i in range(len(domains)))).first()
    priors = [float(np.log(known.get(d, 0) + 1) + (m or 0.0)) for d, m in zip(domains, missing)]
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
    spots = texts.select("text_key", F.size("words").alias("n_tokens"), F.explode_outer("words").alias("word"))
    # At most FEATURES words: the one join side that is always small.
    sums = (
        spots.join(F.broadcast(weights), "word", "left")
        .groupBy("text_key", "n_tokens")
        .agg((F.count("*") / F.greatest("n_tokens", F.lit(1))).alias("copies"), F.count("w0").alias("known"),
             *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))))
    )
    # The copies' words were summed together; beyond a few telling words, evidence
    # grows by their square root, as the words of a text aren't independent.
    words = F.greatest(F.col("known") / F.col("copies"), F.lit(1.0))
    scale = F.least(F.lit(1.0), F.lit(SHARPNESS) / F.sqrt(words)) / F.col("copies")
    scores = [F.col(f"s{i}") * scale + prior for i, prior in enumerate(priors)]
    highest = F.greatest(*scores, F.lit(float("-inf")))
    odds = F.array(*(F.exp(score - highest) for score in scores))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return sums.select("text_key", F.col("n_tokens").cast("long"), F.round("copies").cast("long").alias("copies"),
                       odds.alias("odds")).select(
        "text_key", "n_tokens", "copies", F.transform("odds", lambda x: x / total).alias("p"))


def fit_rates(texts: DataFrame, targets: list[float]) -> Column:
    """The rate of a row of ``texts`` (``n_tokens``, ``copies``, ``p``) as a column.

    The domain with the largest target keeps its tokens, and the others are fitted
    to it.  Each step moves every rate against its domains' misses, scaled by the
    domains' overlap, and cuts it off at zero.  Rates have no upper bound, so that
    the documents of a rare domain are repeated until it meets its target.
    """
    size = range(len(targets))
    tokens = F.col("n_tokens").cast("double") * F.col("copies")

    def sums(columns: list[Column]) -> np.ndarray:
        found = texts.agg(*(F.sum(c) for c in columns)).first()
        return np.array([x or 0.0 for x in found])

    p = [F.get("p", F.lit(i)) for i in size]
    overlap = sums([tokens * p[i] * p[j] for i in size for j in size]).reshape(len(targets), -1)
    now = overlap.sum(axis=1)
    wanted = np.array(targets) / max(sum(targets), 1e-12)
    largest = int(wanted.argmax())
    goal = wanted * now[largest] / max(wanted[largest], 1e-12)
    scale = np.linalg.pinv(overlap)
    steps: list[list[float]] = []

    def rate() -> Column:
        value = F.lit(1.0)
        if steps:
            moves = F.array(*(F.array(*map(F.lit, s)) for s in steps))
            value = F.aggregate(moves, F.lit(1.0), lambda r, move: F.greatest(
                F.lit(0.0), r - sum((F.get("p", F.lit(i)) * F.get(move, F.lit(i)) for i in size), F.lit(0.0))))
        return value

    miss, before = now - goal, np.inf
    near = CLOSE * max(goal.sum(), 1.0)
    while len(steps) < STEPS and np.abs(miss).sum() > near and np.abs(miss - before).sum() > near:
        steps.append([float(x) for x in scale @ miss])
        miss, before = sums([tokens * rate() * x for x in p]) - goal, miss
    if np.abs(miss).sum() > near:
        logging.getLogger(__name__).warning("Rates miss the domains' targets by %s of %s tokens", miss.round(), goal.round())
    return rate()


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rates of all documents for the target token share of each domain.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_key`` (hash of the text), ``n_tokens`` (words), ``membership`` (domain
    -> probability) and ``rate``.  Copies of a text get the same rate.  A null
    text has no tokens, no membership and rate 0.
    """
    domains = list(targets)
    labelled = labelled.where(F.col("domain").isin(domains))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").isNull().alias("none"))
    texts = staged(domain_posteriors(docs, labelled, domains), "memberships")
    rated = texts.withColumn("rate", fit_rates(texts, list(targets.values())))
    names = F.array(*map(F.lit, domains))
    return rows.join(rated, (rows["text_key"] == rated["text_key"]) & ~F.col("none"), "left").select(
        "doc_id", rows["text_key"], F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.map_from_arrays(names, "p").alias("membership"), F.coalesce("rate", F.lit(0.0)).alias("rate"))


def quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of labelled documents with their domain: toxic, junk or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").otherwise("clean")
    known = staged(labels.where("doc_id IS NOT NULL").select("doc_id", domain.alias("domain")), "domains")
    return docs.select("doc_id", "text").join(small_side(known), "doc_id")


def mixing_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Rates of all documents for TARGETS, by domains learned from the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    known = quality_domains(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return mix_documents(docs, known, TARGETS)


def repeat_by_rate(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with every row as often as its text's rate says: the whole part
    always, one more by a hash of the row with the rest as its probability.
    ``rates`` is a result of mix_documents over the same rows.  Null texts have rate
    0 and go; repeated rows are treated alike; other columns stay as they are,
    whatever their names."""
    key, rate, turn = free_name(docs, "rated_key"), free_name(docs, "rate"), free_name(docs, "turn")
    by_text = rates.groupBy(F.col("text_key").alias(key)).agg(F.first("rate").alias(rate))
    times = F.floor(F.col(rate) + share("doc_id", "text")).cast("int")
    by_text = small_side(staged(by_text, "text-rates"))
    return (
        docs.join(by_text, F.xxhash64("text") == F.col(key))
        .where(times > 0)
        .withColumn(turn, F.explode(F.array_repeat(F.lit(0), times)))
        .drop(key, rate, turn)
    )
