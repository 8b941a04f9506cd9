"""Inserting rows with the tables' column defaults, and applying changed rows.

New rows get what the schema would fill in: an id (a hash of the caller's
key, so a retried insert produces the same id), created and updated times
(the ``as_of`` moment, or the row's own ``ts``), the default status and the
other declared defaults.  Missing columns are null; extra columns are an
error.  The result is the stored table plus the new rows.

A job that touches few rows of a large table writes only these, whole groups of
a key at a time; ``with_changes`` puts them into the stored table when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.common import new_id
from rollcall.schemas import SCHEMAS

# Declared column defaults other than ids and timestamps.
COLUMN_DEFAULTS = {
    ("users", "is_active"): True,
    ("students", "status"): "pending",
    ("campus_events", "status"): "Active",
    ("campus_events", "grace_period_minutes"): 15,
    ("event_participants", "status"): "registered",
    ("attendance_logs", "status"): "attended",
    ("certificates", "status"): "Pending",
    ("on_duty_requests", "status"): "pending",
}

# Timestamp columns that default to the insert time.
INSERT_TIME_COLUMNS = {"created_at", "updated_at", "timestamp", "uploaded_at"}


def with_defaults(rows: DataFrame, table: str, key: str, as_of: str | None = None) -> DataFrame:
    """``rows`` completed to the table's schema with its defaults.

    ``key`` names the column whose value seeds the new id.  The insert time
    is the row's ``ts`` column if it has one, else ``as_of``.
    """
    schema = SCHEMAS[table]
    extra = set(rows.columns) - set(schema.names) - {"ts", key}
    if extra:
        raise ValueError(f"{table} has no columns {sorted(extra)}")
    now = F.col("ts") if "ts" in rows.columns else F.lit(as_of).cast("timestamp_ntz")
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            value = F.col(f.name)
        else:
            value = F.lit(None)
        if f.name == "id":
            value = F.coalesce(value.cast("string"), new_id(F.lit(table), F.col(key)))
        elif f.name in INSERT_TIME_COLUMNS:
            value = F.coalesce(value.cast(f.dataType), now)
        elif (table, f.name) in COLUMN_DEFAULTS:
            value = F.coalesce(value.cast(f.dataType), F.lit(COLUMN_DEFAULTS[(table, f.name)]))
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def append_rows(stored: DataFrame, rows: DataFrame, table: str, key: str,
                as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns (the new rows as stored, the table with them appended)."""
    new = with_defaults(rows, table, key, as_of)
    return new, stored.select(*SCHEMAS[table].names).unionByName(new)


def with_changes(stored: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """``stored`` with all rows of the keys in ``changed`` replaced by the rows there.

    Keys that ``stored`` lacks are added.  Stored rows with a null in their key stay.
    """
    kept = stored.join(changed.select(*key), key, "left_anti")
    return kept.select(*stored.columns).unionByName(changed)
