"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.0001")), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    got_rows = [tuple(r) for r in df.collect()]
    want_rows = sql_rows(data_dir, sql)
    got, want = norm_rows(got_rows), norm_rows(want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got_rows)} vs sql {len(want_rows)}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [
            tuple(_norm(v) for v in r) for r in want_rows
        ]
