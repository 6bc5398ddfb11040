"""Comparison of a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("roster_rows", "metric_rows", "note_rows", "model_replies")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same rows (as a multiset), else a short report."""
    a = spark_rows(spark_df)
    cols, b = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"rows spark={sum(a.values())} sql={sum(b.values())}; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
