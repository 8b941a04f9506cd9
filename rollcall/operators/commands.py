"""Commands from the request log, and the order they are applied in.

A rule job turns one kind of request into a table of commands, decides each
command's outcome and publishes the changed tables.  The result must equal
applying the commands one at a time in (ts, cmd_id) order; the jobs get there
with set operations rather than a loop:

* checks that depend only on the command and the stored tables are plain
  column expressions and joins;
* "the first command per key wins" is a minimum of (ts, cmd_id) per key,
  aggregated map-side and joined back, so one hot key is never a single
  task;
* "the last command per key sets the value" is ``max_by`` over (ts, cmd_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.common import blank_to_null
from rollcall.functions.payloads import file_facts, is_json_object


def order_key(time_col: str = "ts") -> Column:
    """The application order of a command as one comparable value: its
    time (``ts`` by default, ``received_at`` for arrival order), then id."""
    return F.struct(F.col(time_col).alias("ts"), F.col("cmd_id"))


def load_commands(log: DataFrame, kinds: list[str] | str,
                  body_schema: T.StructType | None = None, keep_empty: tuple[str, ...] = ()) -> DataFrame:
    """Request-log rows of ``kinds``, one per cmd_id (copies dropped), with the
    facts of an uploaded file but not its bytes.

    With a body schema the result carries the parsed body (see ``with_body``).
    """
    if isinstance(kinds, str):
        kinds = [kinds]
    cmds = log.where(F.col("kind").isin(*kinds)).withColumn("file", file_facts()).dropDuplicates(["cmd_id"])
    return cmds if body_schema is None else with_body(cmds, body_schema, keep_empty)


def with_body(cmds: DataFrame, body_schema: T.StructType, keep_empty: tuple[str, ...] = ()) -> DataFrame:
    """Commands with ``body_ok`` (the body is a JSON object) and the parsed fields
    under ``b``; empty texts count as missing, but for the fields in ``keep_empty``."""
    parsed = F.from_json(F.col("body"), body_schema)
    fields = []
    for f in body_schema.fields:
        v = parsed[f.name]
        if isinstance(f.dataType, T.StringType) and f.name not in keep_empty:
            v = blank_to_null(v)
        fields.append(v.alias(f.name))
    ok = is_json_object(F.col("body"))
    return cmds.select(
        "*", ok.alias("body_ok"),
        F.when(ok, F.struct(*fields)).alias("b"),
    )


def look_up(cmds: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Commands left-joined to ``stored`` by ``key``; those that name none are
    dealt out by cmd_id, as they would otherwise all meet in one task."""
    dealt = F.xxhash64(F.when(F.col(key).isNotNull(), F.col(key)).otherwise(F.col("cmd_id").cast("string")))
    return cmds.withColumn("_dealt", dealt).join(
        stored.withColumn("_dealt", F.xxhash64(key)), [key, "_dealt"], "left").drop("_dealt")


def body_schema(*names: str, **typed: T.DataType) -> T.StructType:
    """A body schema of text fields plus explicitly typed ones."""
    fields = [T.StructField(n, T.StringType()) for n in names]
    fields += [T.StructField(n, t) for n, t in typed.items()]
    return T.StructType(fields)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def first_per_key(df: DataFrame, keys: list[str], flag: str = "_first",
                  where: Column | None = None, time_col: str = "ts") -> DataFrame:
    """Mark the earliest command per key (among rows passing ``where``)."""
    cand = df if where is None else df.where(where)
    firsts = cand.groupBy(*keys).agg(F.min(order_key(time_col)).alias("_min_order"))
    out = df.join(firsts, keys, "left")
    hit = F.coalesce(order_key(time_col) == F.col("_min_order"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    return out.withColumn(flag, hit).drop("_min_order")



def acting_student(students: DataFrame) -> DataFrame:
    """Per account, the smallest id among its student profiles."""
    return students.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("id").alias("acting_student_id"))


def commands_sql(kind: str, *fields: str, keep_empty: tuple[str, ...] = ()) -> str:
    """DuckDB text of a request kind's commands, one per cmd_id, with
    ``ok`` (the body is a JSON object) and each named body field as text,
    empty text as null unless in ``keep_empty``.  Used by the SQL statements of rule results."""
    cols = ",\n       ".join(
        f"json_extract_string(CASE WHEN ok THEN body END, '$.{f}') AS {f}" if f in keep_empty else
        f"nullif(json_extract_string(CASE WHEN ok THEN body END, '$.{f}'), '') AS {f}" for f in fields)
    sep = ",\n       " if fields else ""
    return f"""(
  SELECT cmd_id, ts, received_at, user_id, body, ok{sep}{cols}
  FROM (SELECT DISTINCT ON (cmd_id) *,
               coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok
        FROM request_log WHERE kind = '{kind}')
)"""


def new_id_sql(tag: str, key_sql: str) -> str:
    """DuckDB text of ``new_id(tag, key)``: the same UUID-shaped hash."""
    h = f"sha256(concat_ws(chr(1), '{tag}', CAST({key_sql} AS VARCHAR)))"
    return (f"concat_ws('-', {h}[1:8], {h}[9:12], {h}[13:16], {h}[17:20], {h}[21:32])")


# Per account, the smallest id among its student profiles.
ACTING_STUDENT_SQL = """(
  SELECT user_id, min(id) AS acting_student_id FROM students WHERE user_id IS NOT NULL GROUP BY user_id
)"""


def base64_size_sql(col: str) -> str:
    """DuckDB text of the decoded size of base64 text as Spark decodes it:
    n characters before the padding give 3n/4 bytes; a lone trailing
    character, or padding that does not complete a quantum, cannot be
    decoded (null)."""
    n = f"length(rtrim({col}, '='))"
    p = f"(length({col}) - length(rtrim({col}, '=')))"
    return (f"CASE WHEN {col} <> '' AND regexp_full_match({col}, '[A-Za-z0-9+/]*={{0,2}}') "
            f"AND {n} % 4 <> 1 AND ({p} = 0 OR ({n} + {p}) % 4 = 0) THEN ({n} * 3) // 4 END")
