"""Bulk loading of database dump data: tab-separated COPY text.

Format: one line per row, fields in schema order separated by tabs, no
header, ``\\N`` for null, booleans ``t``/``f``, timestamps
``YYYY-MM-DD HH:MM:SS[.ffffff]``, dates ``YYYY-MM-DD``, and the escapes
``\\t``, ``\\n``, ``\\r`` and ``\\\\`` inside text.  Lines with the wrong field
count or a value that does not convert are quarantined, never cast away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schemas import SCHEMAS

NULL_MARK = "\\N"


def unescape(field: Column) -> Column:
    """COPY text escapes undone: an escaped backslash splits the field
    first, so ``\\\\t`` stays a backslash followed by ``t``."""
    pieces = F.split(field, r"\\\\")
    undone = F.transform(pieces, lambda p: F.replace(F.replace(F.replace(
        p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(undone, "\\")


def escape(value: Column) -> Column:
    """The inverse of ``unescape`` for writing COPY text."""
    v = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit("\t"), F.lit("\\t"))
    v = F.replace(v, F.lit("\n"), F.lit("\\n"))
    return F.replace(v, F.lit("\r"), F.lit("\\r"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "t", F.lit(True)).when(text == "f", F.lit(False))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def parse_copy_text(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines from a ``value`` column of COPY text.
    Returns (rows with the table's schema, rejected lines with a reason)."""
    schema = SCHEMAS[table]
    n = len(schema.fields)
    parts = lines.select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("f"))
    raw = [F.get(F.col("f"), i) for i in range(n)]
    texts = [F.when(r == NULL_MARK, F.lit(None)).otherwise(unescape(r)) for r in raw]
    typed = [_typed(txt, f.dataType).alias(f.name) for txt, f in zip(texts, schema.fields)]
    bad_value = F.lit(False)
    for txt, f in zip(texts, schema.fields):
        if not isinstance(f.dataType, T.StringType):
            bad_value = bad_value | (txt.isNotNull() & _typed(txt, f.dataType).isNull())
    checked = parts.select(
        "line", *typed,
        F.when(F.size("f") != n, F.lit("field_count")).when(bad_value, F.lit("bad_value")).alias("_reject"),
    )
    rows = checked.where(F.col("_reject").isNull()).select(*schema.names)
    rejected = checked.where(F.col("_reject").isNotNull()).select("line", F.col("_reject").alias("reason"))
    return rows, rejected


def copy_text_lines(df: DataFrame, table: str) -> DataFrame:
    """A table as COPY text lines (the ``value`` column), for dumps."""
    fields = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            txt = F.when(c, F.lit("t")).otherwise(F.lit("f"))
        elif isinstance(f.dataType, T.TimestampNTZType):
            txt = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.StringType):
            txt = escape(c)
        else:
            txt = c.cast("string")
        fields.append(F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(txt))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def load_copy_text(spark: SparkSession, path: str, table: str, out_dir: str) -> DataFrame:
    """Loads one table's COPY text from ``path``, writes the typed rows and
    the quarantined lines under ``out_dir`` and reports both counts."""
    lines = spark.read.option("lineSep", "\n").text(path)
    rows, rejected = parse_copy_text(lines, table)
    rows.write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/{table}_rejected")
    loaded = spark.read.parquet(f"{out_dir}/{table}").select(
        F.lit(1).alias("ok"), F.lit(0).alias("bad"))
    bad = spark.read.parquet(f"{out_dir}/{table}_rejected").select(
        F.lit(0).alias("ok"), F.lit(1).alias("bad"))
    return loaded.unionByName(bad).agg(
        F.coalesce(F.sum("ok"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("rows_rejected"),
    ).select(F.lit(table).alias("table_name"), "rows_loaded", "rows_rejected")
