"""Quality rules whose thresholds follow the texts of each language and source.

Fixed cut-offs suit one language and style and hurt the next.  Here every
text's measures are taken once; mergeable quantile sketches (KLL) per language
and source describe how they are distributed, and a text fails if a measure
lies far outside its own group's usual range.  Small groups borrow from the
language's merged sketch.  All of it is SQL functions, without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import staged

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
#: Rows from which a group of language and source sets its thresholds alone; the
#: fewer it has, the more the whole language's count.
GROUP_ROWS = 200
#: Measure -> least distance above the group's upper quartile that can fail.
MEASURES = {"symbol_share": 0.05, "word_length": 6.0, "line_copies": 0.3}
#: Interquartile ranges above the upper quartile at which a text fails.
FENCE = 6.0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated(keys: Column) -> Column:
    """Words covered by windows whose key occurs twice or more in ``keys``."""
    def covered(pairs: Column) -> Column:
        # pairs: (key, start), sorted; a start is repeated if a neighbour has its key
        starts = F.filter(
            F.transform(pairs, lambda p, i: F.when(
                (p["key"] == F.get(pairs, i - 1)["key"]) | (p["key"] == F.get(pairs, i + 1)["key"]),
                p["start"])),
            lambda s: s.isNotNull())
        return _with(F.array_sort(starts), lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    pairs = F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("start")))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
        _with(F.sort_array(pairs), covered))


def _windows(words: Column) -> Column:
    """A hash of every window of WINDOW neighbouring words."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text; null and empty texts count zero.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts their characters, ``n_symbols`` symbols such as ``#`` and ``|``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside five-word windows that occur twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    return docs.select(
        F.col("doc_id").cast("long"), "lang", "source",
        _with(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _with(_windows(w), _repeated).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(spaced, " ", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select(
        "doc_id", "lang", "source", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
        F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)).alias("symbol_share"),
        F.coalesce(F.try_divide("word_chars", "w.n_words"), F.lit(0.0)).alias("word_length"),
        F.coalesce(F.try_divide("l.n_dup_lines", "l.n_lines"), F.lit(0.0)).alias("line_copies"),
    )


def _limit(sketch: str, whole: str, least: float) -> Column:
    """Highest usual value by a sketch: some quartile ranges above the upper one.

    Where over a quarter of a group is junk, its upper quartile is junk too.  So
    the limit is at most the group's median and as much as the lower half of the
    whole language (sketch ``whole``) allows: neither moves much until half is junk.
    """
    low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
    whole_low, whole_middle = (F.kll_sketch_get_quantile_double(whole, F.lit(q)) for q in (0.25, 0.5))
    # As far from the median as the fence, if the halves are alike.
    room = F.greatest(F.lit(2 * FENCE + 1) * (whole_middle - whole_low), F.lit(least))
    return F.least(high + F.greatest(F.lit(FENCE) * (high - low), F.lit(least)), middle + room)


def group_limits(measures: DataFrame) -> DataFrame:
    """Thresholds per language and source (nulls are a group of their own)."""
    groups = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    groups = staged(groups, "measure-sketches")
    whole = groups.groupBy(F.col("lang").alias("whole_lang")).agg(
        *(F.kll_merge_agg_double(m).alias(f"whole_{m}") for m in MEASURES))
    own = F.least(F.lit(1.0), F.col("n") / GROUP_ROWS)
    return groups.join(whole, F.col("lang").eqNullSafe(F.col("whole_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *((own * _limit(m, f"whole_{m}", least) + (1 - own) * _limit(f"whole_{m}", f"whole_{m}", least))
          .alias(f"{m}_limit") for m, least in MEASURES.items()))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns the counts of text_measures, ``base_failed`` (fewer than ten words,
    or over 20% of them in repeated windows) and ``kept``: false if the base
    failed or a measure is above its group's threshold.  Repeated rows stay
    repeated; null languages and sources form groups of their own.
    """
    measures = staged(text_measures(docs), "text-measures")
    limits = group_limits(measures)
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"{m}_limit"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measures.join(limits, same).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_quality_rules(spark.read.parquet(f"{root}/documents.parquet"))
