"""Comparing a Spark result with a DuckDB statement over the same stored feeds."""

from __future__ import annotations

import math
import os
from datetime import date
from decimal import Decimal

import duckdb
import pandas as pd

from bridgeledger.sources.schemas import FEEDS


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, date):
        return v
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, date) and isinstance(b, date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, key) -> None:
    """Assert both results hold the same rows (same columns; doubles to 1e-6 relative)."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    left = spark_df.toPandas()
    assert len(left) == len(duck_df), f"row count {len(left)} != {len(duck_df)}"
    kidx = [columns.index(k) for k in key]
    lrows = sorted(_rows(left, columns), key=lambda r: _key([r[i] for i in kidx]))
    rrows = sorted(_rows(duck_df, columns), key=lambda r: _key([r[i] for i in kidx]))
    bad = []
    for lr, rr in zip(lrows, rrows):
        if not all(_close(a, b) for a, b in zip(lr, rr)):
            bad.append((lr, rr))
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}; columns={columns}"
