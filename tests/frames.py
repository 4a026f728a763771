"""Helpers for comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from gbhours.sources.tables import TABLE_NAMES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, float):
        return ("num", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    return ("v", value)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return abs(a[1] - b[1]) <= 1e-6 * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def sort_key(row):
    return tuple((k, "" if v is None else repr(v) if k != "num" else f"{v:+030.6f}") for k, v in row)


def assert_same_rows(spark_rows: list[tuple], oracle_rows: list[tuple], ordered: bool = False, label: str = ""):
    left = [tuple(normalise(v) for v in r) for r in spark_rows]
    right = [tuple(normalise(v) for v in r) for r in oracle_rows]
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} expected"
    if not ordered:
        left.sort(key=sort_key)
        right.sort(key=sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{label}: row widths differ"
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs:\n spark  {a}\n oracle {b}")


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
