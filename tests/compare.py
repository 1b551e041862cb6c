"""Compare a Spark DataFrame with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}") if v else 0.0
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def assert_matches_sql(df, con, sql: str, digits: int = 9) -> None:
    assert_same_rows(spark_rows(df, digits), duck_rows(con, sql, digits))
