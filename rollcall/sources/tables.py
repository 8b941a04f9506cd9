"""Typed scans of the stored tables and the bundle that operators take.

A table is read with its declared schema, never an inferred one.  The files'
own schema is checked first: a declared column that is missing, or stored
with another type, fails the job instead of being cast or filled with nulls.
Extra stored columns are ignored, and the scan prunes to the declared ones.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """Stored files do not carry a declared column with its declared type."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([
            T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields
        ])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType),
                         _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Files whose schemas are read at once.
FOOTER_READERS = 16

# Stored tables already checked in a session.  Table versions are written once
# into fresh folders and never changed in place, so a path checked once stays
# valid for the life of the session.
_CHECKED: set[tuple[str, str]] = set()


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one stored table under ``root``."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path)
    if key not in _CHECKED:
        stored = spark.read.parquet(path)
        files = stored.inputFiles()
        if len(files) < 2:
            check_schema(name, stored.schema, declared)
        else:  # each file has a schema of its own, and a missing column would read as nulls
            with ThreadPool(FOOTER_READERS) as pool:
                for schema in pool.imap_unordered(lambda file: spark.read.parquet(file).schema, files):
                    check_schema(name, schema, declared)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """An immutable bundle of named DataFrames, loaded on first use.

    Operators read tables as attributes (``t.students``).  A bundle comes from
    a folder of stored tables (``from_path``) or from DataFrames built in
    memory (``from_frames``); ``replace`` gives a new bundle with some tables
    swapped, which is how rule jobs hand their results on.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        # Stored times carry no zone and are read as UTC wall clock; day
        # windows and epoch arithmetic assume the session agrees.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                if name in SCHEMAS:
                    self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
                else:
                    raise KeyError(name)
            else:
                self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, root=self.root, frames=merged)

    def register_views(self, names=None) -> None:
        for name in names or TABLE_NAMES:
            self.get(name).createOrReplaceTempView(name)


def load_tables(t: Tables) -> DataFrame:
    """Row count of every stored table after a typed, checked scan.

    Each table is also registered as a temporary view under its name, so SQL
    over the session sees the same typed tables.
    """
    counts = []
    for name in TABLE_NAMES:
        df = t.get(name)
        df.createOrReplaceTempView(name)
        counts.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def load_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(Tables.from_path(spark, root))


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for name in TABLE_NAMES
)
