"""Comparison of a Spark result with a DuckDB result, row multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "trade_feed news_feed news_responses vendor_frames minute_bars market_alerts watchlist lexicon"
).split()


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # a zone other than UTC, so that the SQL must state its own UTC conversions
    con.execute("SET TimeZone = 'America/New_York'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert the Spark result and the SQL result hold the same rows; return the row count."""
    cols, got = spark_rows(spark_df)
    expected_pdf = con.execute(sql).df()
    assert sorted(expected_pdf.columns) == sorted(cols), (list(expected_pdf.columns), cols)
    keep = [c for c in cols if c not in ignore]
    idx = [cols.index(c) for c in keep]
    got = sorted((tuple(r[i] for i in idx) for r in got), key=_key)
    want = sorted(_rows(expected_pdf, keep), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (keep, g, w)
    return len(got)
