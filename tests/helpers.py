"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def normalise(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("cell_images", "image_scores", "training_history", "training_runs", "model_weights"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return rows_of(con.execute(sql).fetchall())
