"""Small tables built in memory for tests.  Every name, id and value here is
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from contextlib import contextmanager

from rollcall.schemas import SCHEMAS
from rollcall.sources.tables import Tables


def data_root(sf: str) -> str:
    """The folder of stored tables at one size."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    unknown = {k for r in rows for k in r} - set(schema.names)
    assert not unknown, f"{table}: unknown columns {unknown}"
    data = [tuple(r.get(n) for n in schema.names) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows_by_table) -> Tables:
    return Tables.from_frames(spark, **{name: frame(spark, name, rows)
                                        for name, rows in rows_by_table.items()})


def command(cmd_id: int, kind: str, at: str, user_id=None, body=None, file=None,
            received_at: str | None = None) -> dict:
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return {"cmd_id": cmd_id, "received_at": ts(received_at or at), "ts": ts(at),
            "user_id": user_id, "kind": kind, "body": text, "file": file}


def upload(kind: str, name: str, mime: str, size: int, content: bytes = b"x") -> dict:
    return {"kind": kind, "original_name": name, "mime_type": mime, "size": size,
            "content": bytearray(content)}


def by_key(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


@contextmanager
def settings(spark, values: dict[str, str]):
    """The session with other settings for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
