"""Compare results with DuckDB or with rows written by hand, independent of row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from shelfspark.schemas import TABLE_NAMES


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())


def assert_same(df, folder: str, sql: str) -> None:
    cols, want = duck_rows(folder, sql)
    got = rows_of(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert got == want, (f"extra={list((got - want).items())[:5]} "
                         f"missing={list((want - got).items())[:5]}")
