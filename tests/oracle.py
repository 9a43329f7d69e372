"""Run DuckDB SQL over the Parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[str]:
    return sorted(repr(tuple(_norm(v) for v in row)) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    actual = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diff = [x for x, y in zip(a, e) if x != y]
    assert not diff, f"first differing rows: {diff[:3]} vs {[y for x, y in zip(a, e) if x != y][:3]}"
