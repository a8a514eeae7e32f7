"""Compare a DataFrame with DuckDB SQL over the same raw tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW = ("creature_fetches", "generation_fetches", "listing_fetches", "crawl_log")


def connect(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return ("num", float(v))
    if isinstance(v, float):
        return None if math.isnan(v) else ("num", round(v, 6))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, columns: list[str] | None = None) -> tuple[Counter, Counter]:
    """Rows only in the DataFrame and rows only in the SQL result."""
    got = rows_of_df(df.select(*columns) if columns else df)
    want = rows_of_sql(con, sql if columns is None else f"SELECT {', '.join(columns)} FROM ({sql})")
    return got - want, want - got
