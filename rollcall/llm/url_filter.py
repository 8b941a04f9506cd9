"""URL rules matched through hashed host-suffix and path-prefix expressions.

A rule names a host and a path, such as ``example.net/en/``; it fits the host
and its subdomains where the URL's path starts with the rule's.  Every URL is
expanded into the expressions that a rule for it could have, these are joined
with the rules on a short prefix of their hash, and the full digest and the
path then confirm a match.  The longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The site rules in use: host, path, verdict.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for url_host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """A rule path up to its last slash: the part that expressions hold."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _expressions(sites: DataFrame, labels: int, folders: int) -> DataFrame:
    """Each distinct host and path with the expressions of rules that could fit.

    A host gives its last 1 to ``labels`` labels, a path its first 0 to
    ``folders`` folders; no rule has more of either, so longer ones can't match.
    """
    parts = sites.select(
        "host", "path",
        F.slice(F.reverse(F.split("host", r"\.")), 1, labels).alias("names"),
        F.slice(F.split("path", "/"), 1, folders).alias("steps"),
        (F.size(F.split("path", "/")) - 1).alias("slashes"),
    )
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size("names")),
        lambda n: F.array_join(F.reverse(F.slice("names", 1, n)), "."))
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.lit(folders), F.col("slashes"))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice("steps", 1, n), "/"), F.lit("/"))))
    hosts = parts.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    return hosts.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of ``rules`` (``host``, ``path``, ``verdict``) on every page's URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    longest fitting rule, the longer host first; null if none fits) and
    ``verdict`` (the rule's, else ``default``).  Of equal rules with different
    verdicts, block wins.  A null URL or one without ``://`` has an empty host
    and path and fits no rule.  Only ``page_id`` and ``url`` are read, and
    repeated rows stay repeated.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("digest", F.sha2(F.concat_ws("|", "host", _folder(F.col("path"))), 256))
    deepest = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, folders = deepest[0] or 1, deepest[1] or 0
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    sites = split.where("host <> ''").distinct()
    asked = _expressions(sites, labels, folders).select(
        F.col("host").alias("url_host"), F.col("path").alias("url_path"),
        F.sha2(F.concat_ws("|", "suffix", "prefix"), 256).alias("url_digest"))
    short = F.substring("digest", 1, PREFIX_DIGITS) == F.substring("url_digest", 1, PREFIX_DIGITS)
    length = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("verdict"))
    best = (
        asked.join(rules, short)
        .where((F.col("digest") == F.col("url_digest")) & F.startswith("url_path", "path"))
        .groupBy("url_host", "url_path").agg(F.max(length).alias("best"))
        .select(F.col("url_host").alias("host"), F.col("url_path").alias("path"), "best")
    )
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the site rules on every crawled page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
