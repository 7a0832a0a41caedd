"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty when the two row multisets are equal, else a short description of the difference."""
    from collections import Counter
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())
    missing = list((w - g).elements())
    extra.sort(key=_key)
    missing.sort(key=_key)
    return (f"{len(got)} rows vs {len(want)} expected; {len(extra)} unexpected, {len(missing)} missing\n"
            f"unexpected: {extra[:limit]}\nmissing: {missing[:limit]}")
