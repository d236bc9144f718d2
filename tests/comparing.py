"""Comparison of job results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in Path(folder).glob("*.parquet"):
        con.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values (an order-insensitive multiset)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = canon(df.collect())
    want = canon(con.sql(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    missing = [r for r in want if r not in set(got)][:3]
    assert got == want, f"rows differ, e.g. expected {missing}"
