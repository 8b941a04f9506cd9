"""JSON-lines export of reports, and conforming tables written under older
schemas to the current one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.events import EVENT_STATISTICS_SQL, STATISTICS_COUNTS, event_statistics
from rollcall.schemas import SCHEMAS
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables

# Text forms of dates and timestamps in exported JSON.
JSON_DATE_FORMAT = "yyyy-MM-dd"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def export_json(df: DataFrame, path: str) -> None:
    """Writes rows as JSON lines: dates and times as plain text, nulls kept
    as JSON null, non-ASCII text unescaped."""
    (df.write.mode("errorifexists")
     .option("dateFormat", JSON_DATE_FORMAT)
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false")
     .json(path))


def read_json_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The written lines as (key, json) rows."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("json"))


def export_reports_json(t: Tables, path: str) -> DataFrame:
    """Writes event_statistics as JSON lines under ``path`` and returns the
    written lines keyed by event id."""
    export_json(event_statistics(t), path)
    return read_json_lines(t.spark, path, "event_id").select("event_id", "json")


def export_reports_json_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "export_reports_json")
    return export_reports_json(Tables.from_path(spark, root), f"{out}/event_statistics")


# Values that migrations give to columns added to older tables; any other
# added column is null.
MIGRATION_DEFAULTS = {
    ("users", "is_active"): True,
    ("campus_events", "grace_period_minutes"): 15,
}


def conform_schema(df: DataFrame, table: str) -> tuple[DataFrame, list[str]]:
    """Adds every declared column the frame lacks, with its declared type and
    migration default; present columns keep their values, even nulls.
    Returns (frame in the current column order, names added)."""
    declared = SCHEMAS[table]
    have = set(df.columns)
    added = sorted(f.name for f in declared.fields if f.name not in have)
    cols = []
    for f in declared.fields:
        if f.name in have:
            cols.append(F.col(f.name))
        else:
            default = MIGRATION_DEFAULTS.get((table, f.name))
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols), added


def schema_conform(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Conforms each frame to its table's current schema, writes it to
    ``out_dir/<table>`` and reports rows and added columns per table."""
    rows = []
    for table, df in frames.items():
        conformed, added = conform_schema(df, table)
        path = f"{out_dir}/{table}"
        conformed.write.mode("errorifexists").parquet(path)
        rows.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count",
                F.array(*[F.lit(a) for a in added]).cast("array<string>").alias("added_columns")))
    return reduce(DataFrame.unionByName, rows)


# The exported lines as DuckDB writes the same rows: one compact JSON object
# per event, keys in column order, dates as text.
EXPORT_REPORTS_JSON_SQL = f"""
SELECT event_id, CAST(to_json(struct_pack(event_id, name, event_date, status,
                                          {", ".join(STATISTICS_COUNTS)})) AS VARCHAR) AS json
FROM ({EVENT_STATISTICS_SQL}) s
"""
