"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from farebox.sources.schemas import SCHEMAS


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Assert that a Spark DataFrame and a DuckDB query return the same
    columns and the same rows (as a multiset unless ``ordered``)."""
    rel = con.sql(sql)
    assert spark_df.columns == list(rel.columns), (spark_df.columns, rel.columns)
    got = [tuple(r) for r in spark_df.collect()]
    want = rel.fetchall()
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalized(got), normalized(want)
    for a, b in zip(g, w):
        assert a == b, (a, b)
