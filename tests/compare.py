"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in cur.fetchall()], [d[0] for d in cur.description]


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    got = sorted(rows_of_spark(spark_df), key=_key)
    want, cols = rows_of_duck(con, sql)
    want = sorted(want, key=_key)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(close(x, y, rel) for x, y in zip(g, w)), (g, w)
