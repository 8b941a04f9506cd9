"""Stored file URLs and the upload folders: repair, rebase, coverage, spot
checks, locating each file and summarising each folder.

URL work is per row and needs no shuffle: the five URL columns are projected
into one (table_name, column_name, row_id, url) feed with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.publish import publish
from rollcall.plans.defaults import DEFAULT_BASE_URL
from rollcall.schemas import SCHEMAS, URL_COLUMNS
from rollcall.sources.tables import Tables

# Hosts of the current and the older public API, for the rebase job.
OLD_API_HOST = "https://campus-attend-api.example.test"
NEW_API_HOST = "https://attend.campus.example.test"


def url_feed(t: Tables) -> DataFrame:
    """Every non-null stored URL with its table, column and row id."""
    parts = [
        t.get(table).where(F.col(col).isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("id").alias("row_id"), F.col(col).alias("url"))
        for table, col, _ in URL_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


# --- repair ------------------------------------------------------------------------

LOCALHOST_PREFIX = "^http://localhost:[0-9]+"


def repaired_url(url: Column, base_url: str, folder: str) -> tuple[Column, Column]:
    """(new value, rule) for one stored URL; first matching rule wins."""
    prefix = F.regexp_extract(url, LOCALHOST_PREFIX, 0)
    is_local = url.startswith("http://localhost:")
    has_port = url.rlike(LOCALHOST_PREFIX)
    base = F.lit(base_url)
    new = (
        F.when(is_local & has_port, F.replace(url, prefix, base))
        .when(is_local, url)
        .when(url.startswith("/uploads/"), F.concat(base, url))
        .when(~url.startswith("http"), F.concat(base, F.lit(f"/uploads/{folder}/"), url))
        .otherwise(url)
    )
    rule = (
        F.when(is_local & has_port, "localhost")
        .when(is_local, "kept")
        .when(url.startswith("/uploads/"), "relative")
        .when(~url.startswith("http"), "bare")
        .otherwise("kept")
    )
    return new, rule


def url_repair(t: Tables, base_url: str = DEFAULT_BASE_URL) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rewrites stored URLs onto ``base_url`` in the five URL columns.
    Returns (one row per non-null value with old and new URL and the rule,
    the five tables with rewritten URLs)."""
    report_parts, tables = [], {}
    for table, col, folder in URL_COLUMNS:
        df = t.get(table)
        new, rule = repaired_url(F.col(col), base_url, folder)
        tables[table] = df.withColumn(col, F.when(F.col(col).isNull(), None).otherwise(new))
        report_parts.append(df.where(F.col(col).isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("id").alias("row_id"), F.col(col).alias("old_url"), new.alias("new_url"),
            rule.alias("rule")))
    return reduce(DataFrame.unionByName, report_parts), tables


def url_repair_counts(report: DataFrame) -> DataFrame:
    """Per column: values matched by a rewrite rule and values changed."""
    return report.groupBy("table_name", "column_name").agg(
        F.count_if(F.col("rule") != "kept").alias("matched"),
        F.count_if(F.col("old_url") != F.col("new_url")).alias("changed"),
    )


def url_repair_job(spark: SparkSession, root: str) -> DataFrame:
    report, tables = url_repair(Tables.from_path(spark, root))
    out = publish(spark, "url_repair", {"report": report, **tables})
    publish(spark, "url_repair_counts", {"counts": url_repair_counts(out["report"])})
    return out["report"]


def url_rebase(t: Tables, table: str, column: str, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """In values of one URL column starting with ``old``, replaces every
    occurrence of ``old`` by ``new``.  Returns (changed values, new table)."""
    if (table, column) not in {(tb, c) for tb, c, _ in URL_COLUMNS}:
        raise ValueError(f"{table}.{column} is not a URL column")
    df = t.get(table)
    c = F.col(column)
    moved = F.when(c.startswith(old), F.replace(c, F.lit(old), F.lit(new))).otherwise(c)
    changed = df.select(F.col("id").alias("row_id"), c.alias("old_url"), moved.alias("new_url")).where(
        F.col("old_url") != F.col("new_url"))
    return changed, df.withColumn(column, moved)


def url_rebase_job(spark: SparkSession, root: str) -> DataFrame:
    """Moves profile photo URLs from the older API host to the current one."""
    changed, table = url_rebase(Tables.from_path(spark, root), "students", "profile_photo_url",
                                OLD_API_HOST, NEW_API_HOST)
    return publish(spark, "url_rebase", {"changed": changed, "students": table})["changed"]


URL_REBASE_SQL = f"""
SELECT id AS row_id, profile_photo_url AS old_url,
       replace(profile_photo_url, '{OLD_API_HOST}', '{NEW_API_HOST}') AS new_url
FROM students
WHERE starts_with(profile_photo_url, '{OLD_API_HOST}')
  AND replace(profile_photo_url, '{OLD_API_HOST}', '{NEW_API_HOST}') <> profile_photo_url
"""


def url_coverage(t: Tables) -> DataFrame:
    """Per URL-bearing table: rows and rows with a URL (empty text counts)."""
    parts = [
        t.get(table).agg(F.count(F.lit(1)).alias("total_records"),
                         F.count(col).alias("records_with_url"))
        .select(F.lit(table).alias("table_name"), "total_records", "records_with_url")
        for table, col, _ in URL_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


def url_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return url_coverage(Tables.from_path(spark, root))


URL_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*)::BIGINT AS total_records, "
    f"count({col})::BIGINT AS records_with_url FROM {table}"
    for table, col, _ in URL_COLUMNS
)


# Time column that orders each URL column for spot checks.
URL_TIME_COLUMN = {
    "students": "created_at",
    "attendance_logs": "created_at",
    "certificates": "uploaded_at",
    "on_duty_requests": "created_at",
    "on_duty_attendance": "created_at",
}


def latest_file_urls(t: Tables, k: int = 3) -> DataFrame:
    """The newest k non-null URLs of each URL column (top-k per table)."""
    parts = []
    for table, col, _ in URL_COLUMNS:
        order = [F.col(URL_TIME_COLUMN[table]).desc_nulls_first(), F.col("id").asc()]
        top = t.get(table).where(F.col(col).isNotNull()).orderBy(*order).limit(k)
        parts.append(top.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.row_number().over(Window.orderBy(*order)).alias("rank"),
            F.col("id").alias("row_id"), F.col(col).alias("url")))
    return reduce(DataFrame.unionByName, parts)


def latest_file_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_file_urls(Tables.from_path(spark, root))


LATEST_FILE_URLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{table}' AS table_name, '{col}' AS column_name,
         row_number() OVER (ORDER BY {URL_TIME_COLUMN[table]} DESC NULLS FIRST, id)::INTEGER AS rank,
         id AS row_id, {col} AS url
  FROM {table} WHERE {col} IS NOT NULL) WHERE rank <= 3"""
    for table, col, _ in URL_COLUMNS
)


# --- upload folders ----------------------------------------------------------------

def listed_relative_path(path: Column) -> Column:
    """The text after the first ``/uploads/`` of a listed path, else null."""
    pos = F.instr(path, "/uploads/")
    return F.when(pos > 0, F.substr(path, pos + F.lit(len("/uploads/"))))


def upload_folder(relative: Column) -> Column:
    """A relative path without its last segment; empty for files at the top."""
    return F.regexp_extract(relative, r"(?s)^(.*)/[^/]*$", 1)


def relative_path(url: Column) -> Column:
    """A stored URL reduced to its path under the upload root: scheme and
    host dropped, empty, '.' and '..' segments dropped, a leading 'uploads'
    segment dropped."""
    no_host = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")
    segs = F.filter(F.split(no_host, "/"), lambda s: ~s.isin("", ".", ".."))
    segs = F.when(F.get(segs, 0) == "uploads", F.slice(segs, 2, 1 << 30)).otherwise(segs)
    return F.array_join(segs, "/")


LEGACY_PREFIX = "certificates/"


def listed_places(listing: DataFrame) -> DataFrame:
    """Every relative path under which a listed file may be stored in a URL, once,
    with its location: its own path (primary), or that with the ``certificates/``
    folder before it (legacy).  A path that is both is primary.

    Rows are grouped by a path and its length, so that a join by path deals them
    out anew: adaptive execution can then split a path that most URLs share.
    """
    rel = F.col("rel")
    places = F.array(
        F.struct(rel.alias("rel_path"), F.lit("primary").alias("location")),
        F.struct(F.concat(F.lit(LEGACY_PREFIX), rel).alias("rel_path"), F.lit("legacy").alias("location")))
    return listing.select(listed_relative_path(F.col("path")).alias("rel")).where(
        rel.isNotNull()).select(F.inline(places)).groupBy(
        "rel_path", F.length("rel_path").alias("_length")).agg(F.max("location").alias("location")).drop("_length")


def locate_files(t: Tables) -> DataFrame:
    """Where each stored URL points in the upload folders: primary place,
    legacy place (certificates without the ``certificates/`` folder), or
    missing; legacy rows carry the path they should move to."""
    feed = url_feed(t).withColumn("rel_path", relative_path(F.col("url")))
    location = F.coalesce("location", F.lit("missing"))
    return feed.join(listed_places(t.upload_listing), "rel_path", "left").select(
        "table_name", "column_name", "row_id", "url", "rel_path", location.alias("location"),
        F.when(location == "legacy", F.concat(F.lit("uploads/"), F.col("rel_path"))).alias("move_to"),
    )


def locate_files_job(spark: SparkSession, root: str) -> DataFrame:
    return locate_files(Tables.from_path(spark, root))


LOCATE_FILES_SQL = "WITH feed AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, id AS row_id, {col} AS url "
    f"FROM {table} WHERE {col} IS NOT NULL"
    for table, col, _ in URL_COLUMNS
) + r"""
), segs AS (
  SELECT *, list_filter(string_split(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '/'),
                        lambda x: x NOT IN ('', '.', '..')) AS s
  FROM feed
), rel AS (
  SELECT table_name, column_name, row_id, url,
         array_to_string(CASE WHEN s[1] = 'uploads' THEN s[2:] ELSE s END, '/') AS rel_path
  FROM segs
), listed AS (
  SELECT DISTINCT substr(path, strpos(path, '/uploads/') + 9) AS rel FROM upload_listing
  WHERE strpos(path, '/uploads/') > 0
)
SELECT table_name, column_name, row_id, url, rel_path,
       CASE WHEN rel_path IN (SELECT rel FROM listed) THEN 'primary'
            WHEN starts_with(rel_path, 'certificates/')
                 AND substr(rel_path, 14) IN (SELECT rel FROM listed) THEN 'legacy'
            ELSE 'missing' END AS location,
       CASE WHEN rel_path NOT IN (SELECT rel FROM listed) AND starts_with(rel_path, 'certificates/')
                 AND substr(rel_path, 14) IN (SELECT rel FROM listed)
            THEN 'uploads/' || rel_path END AS move_to
FROM rel
"""


# Names shown per folder by the inventory.
SAMPLE_NAMES = 10


def upload_inventory(t: Tables, sample: int = SAMPLE_NAMES) -> DataFrame:
    """Per upload folder: files directly in it, the ten smallest names in
    binary order and whether there are more.

    The per-folder sample is a row_number limit, which Spark applies
    partially before the shuffle, so a folder holding most files never sends
    them all to one task.
    """
    rel = t.upload_listing.select(listed_relative_path(F.col("path")).alias("rel")).where(
        F.col("rel").isNotNull())
    parts = rel.select(
        upload_folder(F.col("rel")).alias("folder"),
        F.regexp_extract("rel", r"([^/]*)$", 1).alias("name"),
    )
    counts = parts.groupBy("folder").agg(F.count(F.lit(1)).alias("file_count"))
    w = Window.partitionBy("folder").orderBy(F.col("name"))
    firsts = (
        parts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= sample)
        .groupBy("folder").agg(
            F.array_sort(F.collect_list("name")).alias("sample_names"))
    )
    return counts.join(firsts, "folder", "left").select(
        "folder", "file_count", "sample_names",
        (F.col("file_count") > sample).alias("has_more"))


def upload_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return upload_inventory(Tables.from_path(spark, root))


UPLOAD_INVENTORY_SQL = """
WITH rel AS (
  SELECT substr(path, strpos(path, '/uploads/') + 9) AS rel FROM upload_listing
  WHERE strpos(path, '/uploads/') > 0
), parts AS (
  SELECT regexp_extract(rel, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(rel, '([^/]*)$', 1) AS name
  FROM rel
)
SELECT folder, count(*)::BIGINT AS file_count,
       list_sort(list(name ORDER BY name))[1:10] AS sample_names,
       count(*) > 10 AS has_more
FROM parts GROUP BY folder
"""


# MIME types by file extension; files of other kinds have none.
MIME_TYPES = {
    "pdf": "application/pdf", "jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png",
    "webp": "image/webp", "gif": "image/gif", "doc": "application/msword",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
}


def upload_catalog(t: Tables) -> DataFrame:
    """Every uploaded file with its MIME type and how many stored URLs end in its
    name; a file that none names is an orphan.

    URLs are counted by name before they meet the files, so a name that most URLs
    share is one row by then.
    """
    named = url_feed(t).groupBy(F.substring_index("url", "/", -1).alias("name")).agg(F.count("*").alias("url_count"))
    files = t.upload_listing.select(
        "path", upload_folder(listed_relative_path(F.col("path"))).alias("folder"), "length",
        F.substring_index("path", "/", -1).alias("name"))
    extension = F.lower(F.regexp_extract("name", r"(?s)^.+\.([^.]*)$", 1))
    mime = F.create_map(*[F.lit(text) for pair in MIME_TYPES.items() for text in pair])
    return files.join(named, "name", "left").select(
        "path", "folder", F.try_element_at(mime, extension).alias("mime_type"), "length",
        F.coalesce("url_count", F.lit(0)).cast("long").alias("url_count"))


def upload_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return upload_catalog(Tables.from_path(spark, root))
