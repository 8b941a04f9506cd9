"""Text quality by perplexity under a Kneser-Ney model of trusted text.

All trusted text is counted into n-grams of its characters, so that scripts, capitals,
digits and signs stay apart and n-grams run on from word to word.  Counts and
probabilities grow with the text and stay sharded by n-gram.  Joins of each order with
the order below (on the n-gram's suffix) and with its contexts (on its prefix) give
interpolated modified Kneser-Ney probabilities of all n-grams in the documents.
Documents meet them in blocks: a block asks for each n-gram that its texts hold, and so
receives those only.  A text is kept if its perplexity is within the usual range of
trusted texts in its language that the model has not seen.

An n-gram is a number of ORDER symbols, each SYMBOL_BITS wide.  Characters below U+1000
have a symbol of their own; later ones, mostly East Asian, share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import share, slices_of, small_side, staged, with_library

#: Characters of the longest n-gram, bits for each, and what stands before a text's start.
ORDER, SYMBOL_BITS, START = 5, 12, "\0"
#: Share of trusted texts that only serve to set limits.
HELD_OUT = 0.2
#: Quantile of those texts' bits in a language that a text may reach, and the room
#: above it: so many bits over the square root of its characters, as the mean of a
#: short text varies more.
QUANTILE, ROOM = 0.99, 6.0
#: Characters that are worked on at once, and about as many as a block has; n-grams
#: that a task gathers before it sends them on.
PIECE_CHARS, BLOCK_CHARS, GATHERED = 1 << 18, 1 << 25, 1 << 20


def pieces(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Lists of (position in ``texts``, piece) with a bounded number of characters.
    A piece begins with the ORDER - 1 characters before it."""
    held, size = [], 0
    for row, text in enumerate(texts):
        padded = START * (ORDER - 1) + (text or "")
        for at in range(0, len(padded) - ORDER + 1, PIECE_CHARS):
            held.append((row, padded[at:at + PIECE_CHARS + ORDER - 1]))
            size += len(held[-1][1])
            if size >= PIECE_CHARS:
                yield held
                held, size = [], 0
    if held:
        yield held


def piece_grams(held: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """For every character of some pieces, the n-gram that ends there and the position of its text."""
    symbols = np.frombuffer("".join(piece for _, piece in held).encode("utf-32-le"), np.uint32).astype(np.int64)
    far = symbols >> SYMBOL_BITS
    symbols = (symbols + far * 1021) & ((1 << SYMBOL_BITS) - 1)
    last = len(symbols) - ORDER + 1
    grams = symbols[:last]
    for i in range(1, ORDER):
        grams = (grams << SYMBOL_BITS) | symbols[i:last + i]
    sizes = np.array([len(piece) for _, piece in held])
    inside = np.ones(last, bool)  # n-grams that don't run into the next piece
    for i in range(1, ORDER):
        inside[np.cumsum(sizes)[:-1] - i] = False
    return grams[inside], np.repeat([row for row, _ in held], sizes - ORDER + 1)


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over every whole text, summed in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_of(batches, "text", PIECE_CHARS):
            for held in pieces(rows.column("text").to_pylist()):
                ids, grams = pd.factorize(piece_grams(held)[0])
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.bincount(ids))], ["gram", "n"])

    return texts.select("text").transform(with_library).mapInArrow(run, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def _discount(n: Column, steps: list[float]) -> Column:
    return F.when(n == 1, steps[0]).when(n == 2, steps[1]).otherwise(steps[2])


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more."""
    seen = counts.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first()
    if min(seen) == 0:
        return [0.5, 0.75, 0.9]
    share = seen[0] / (seen[0] + 2 * seen[1])
    raw = [i - (i + 1) * share * seen[i] / seen[i - 1] for i in (1, 2, 3)]
    return [min(max(d, 0.05), i - 0.05) for i, d in zip((1, 2, 3), raw)]


def _suffix(size: int) -> Column:
    """The last ``size`` symbols of an n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << size * SYMBOL_BITS) - 1))


def gram_bits(trusted: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, bits) of every n-gram in ``asked`` (``gram``, distinct): the bits of
    its last character after those before it, by the texts of ``trusted``."""
    counts, wanted = {ORDER: staged(count_grams(trusted), "gram-counts")}, {ORDER: asked}
    for size in range(ORDER - 1, 0, -1):  # lower orders count the characters seen before
        counts[size] = staged(counts[size + 1].groupBy(_suffix(size).alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
        wanted[size] = staged(wanted[size + 1].select(_suffix(size).alias("gram")).distinct(), "grams-asked")
    # Below the single characters, all that occur are equally likely.
    lower = F.lit(1.0 / max(wanted[1].count(), 1))
    found = None
    for size in range(1, ORDER + 1):
        steps = _discounts(counts[size])
        context = F.shiftright("gram", SYMBOL_BITS).alias("context")
        contexts = counts[size].groupBy(context).agg(
            F.sum("n").alias("total"), (F.sum(_discount(F.col("n"), steps)) / F.sum("n")).alias("rest"))
        rows = wanted[size].select("gram", context, _suffix(size - 1).alias("suffix"))
        rows = rows.join(counts[size], "gram", "left").join(contexts, "context", "left")
        if found is not None:
            rows, lower = rows.join(found.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix"), F.col("lower")
        own = F.coalesce((F.col("n") - _discount(F.col("n"), steps)) / F.col("total"), F.lit(0.0))
        found = staged(rows.select("gram", (own + F.coalesce("rest", F.lit(1.0)) * lower).alias("p")), "gram-probabilities")
    return found.select("gram", (-F.log2("p")).alias("bits"))


def _blocks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text`` and ``block``: rows read together share a block,
    so that a task meets few of them."""
    part = F.xxhash64(F.input_file_name(), F.input_file_block_start()).alias("part")
    columns = F.col("doc_id").cast("long").alias("doc_id"), "lang", "text"
    try:
        rows = docs.select(*columns, part)
    except AnalysisException:  # a joined frame has no files yet
        rows = staged(docs.select(*columns), "texts").select(*columns, part)
    sizes = rows.groupBy("part").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n"), F.sum("n")).first()
    largest, whole = (-(-(n or 0) // BLOCK_CHARS) or 1 for n in sizes)
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(largest))
    return rows.select("doc_id", "lang", "text", F.pmod(F.xxhash64("part", turn), F.lit(whole)).alias("block"))


def _by_block(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for block in pc.unique(rows.column("block")).to_pylist():
        yield block, rows.filter(pc.equal(rows.column("block"), block))


def _asked(texts: DataFrame) -> DataFrame:
    """(block, gram): the n-grams in each block's texts; a few come more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}

        def send() -> Iterator[pa.RecordBatch]:
            for block, grams in known.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block)), pa.array(np.sort(grams))], ["block", "gram"])
            known.clear()

        for part in slices_of(batches, "text", PIECE_CHARS):
            for block, rows in _by_block(part):
                for held in pieces(rows.column("text").to_pylist()):
                    new = pd.unique(piece_grams(held)[0])
                    known[block] = pd.unique(np.concatenate([known[block], new])) if block in known else new
                    if sum(map(len, known.values())) > GATHERED:
                        yield from send()
        yield from send()

    return texts.select("block", "text").transform(with_library).mapInArrow(run, "block long, gram long")


def _packed(texts: DataFrame) -> DataFrame:
    """(block, rows): the texts' rows, compressed for their way to the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for part in slices_of(batches, "text", 8 * PIECE_CHARS):
            for block, rows in _by_block(part):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], ["block", "rows"])

    return texts.transform(with_library).mapInArrow(run, "block long, rows binary")


def score_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``n_chars`` and mean ``bits`` a character of every
    row's whole text (null for a text without characters), by the texts of
    ``trusted``."""
    texts = _blocks(docs)
    asked = staged(_asked(texts), "block-grams")
    bits = gram_bits(trusted, staged(asked.select("gram").distinct(), "grams-asked"))

    def run(packs: pa.Table, values: pa.Table) -> pa.Table:
        grams, bits = values.column("gram").to_numpy(), values.column("bits").to_numpy()
        order = np.argsort(grams)
        grams, bits, out = grams[order], bits[order], []
        for pack in packs.column("rows"):
            rows = pa.ipc.open_stream(pack.as_buffer()).read_next_batch()
            texts = rows.column("text").to_pylist()
            total = np.zeros(len(texts))
            for held in pieces(texts):
                found, at = piece_grams(held)
                ids, distinct = pd.factorize(found)
                total += np.bincount(at, bits[np.searchsorted(grams, distinct)][ids], len(texts))
            sizes = np.array([len(text or "") for text in texts])
            mean = pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)
            out.append(pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("lang"), pa.array(sizes), mean], ["doc_id", "lang", "n_chars", "bits"]))
        kinds = [("doc_id", pa.int64()), ("lang", pa.string()), ("n_chars", pa.int64()), ("bits", pa.float64())]
        return pa.Table.from_batches(out, pa.schema(kinds))

    values = asked.join(bits, "gram").select("block", "gram", F.col("bits").cast("float").alias("bits"))
    return _packed(texts).groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        run, "doc_id long, lang string, n_chars long, bits double")


def judge_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text.

    ``labels`` names trusted documents (``doc_id``, ``quality`` = 1).  Returns
    ``doc_id``, ``lang``, ``perplexity`` (per character), ``limit`` and
    ``kept``.  The limit is a quantile of the held-out trusted documents of the same
    language, or of all languages where it has none, or of all trusted documents where
    none were held out; with no trusted text at all everything is kept.  Null and empty
    texts have no perplexity and are not kept.  Repeated rows stay repeated.
    """
    trusted = staged(
        labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct(), "trusted")
    good = docs.select("doc_id", "text").join(small_side(trusted), "doc_id")
    unseen = share("text") < HELD_OUT
    tests = staged(good.where(unseen).select("doc_id").distinct(), "held-out")
    scores = staged(score_texts(docs, good.where(~unseen)), "text-bits")
    highest = F.percentile_approx("bits", QUANTILE)
    known = scores.join(small_side(tests), "doc_id")
    by_lang = staged(known.groupBy(F.col("lang").alias("of_lang")).agg(highest.alias("own")), "bit-limits")
    overall = known.agg(highest).first()[0] or scores.join(small_side(trusted), "doc_id").agg(highest).first()[0]
    limit = F.coalesce("own", F.lit(overall), F.lit(float("inf"))) + F.lit(ROOM) / F.sqrt(F.greatest("n_chars", F.lit(1)))
    return scores.join(small_side(by_lang), F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "lang", F.pow(F.lit(2.0), "bits").alias("perplexity"),
        F.pow(F.lit(2.0), limit).alias("limit"),
        F.coalesce(F.col("bits") <= limit, F.lit(False)).alias("kept"))


def judge_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity verdict on every document, trusting those labelled good."""
    return judge_texts(spark.read.parquet(f"{root}/documents.parquet"),
                       spark.read.parquet(f"{root}/labels.parquet"))
