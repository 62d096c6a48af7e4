"""Compare a Spark result with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

from souk.sources.tables import ALL_TABLES, table_path


def norm(v, places: int = 6):
    """Engine-neutral form of one value: structs become dicts, floats are rounded."""
    if isinstance(v, Row):
        return {k: norm(x, places) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return {k: norm(x, places) for k, x in zip(v["key"], v["value"])}
        return {k: norm(x, places) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x, places) for x in v]
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df: DataFrame, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(sql: str, base: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(norm(x, places) for x in r) for r in cur.fetchall()), key=_sort_key)
    return cols, rows


def assert_same(df: DataFrame, sql: str, base: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(sql, base, places)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df, places)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
