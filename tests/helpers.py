"""Comparing Spark results with DuckDB results, and building small tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("ride_feed", "deployment_feed", "pickup_feed", "bucket_objects", "qr_lookups")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    return value


def spark_rows(df, digits: int = 6) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c], digits) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, df.columns, digits)
    in_got, in_want = set(got), set(want)
    missing = [r for r in want if r not in in_got]
    extra = [r for r in got if r not in in_want]
    assert len(got) == len(want) and not missing and not extra, (
        f"rows {len(got)} vs {len(want)}; missing {missing[:5]}; extra {extra[:5]}")
