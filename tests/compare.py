"""Comparing a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("customers", "merchants", "campaigns", "bank_transactions", "campaign_interactions", "defect_log")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int,)):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, pd.Timestamp):
        return ("ts", v.to_pydatetime().replace(tzinfo=None))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, dict):
        return ("struct", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("str", str(v))


def _num_key(v):
    """Decimals and numbers compare as numbers."""
    if v is not None and v[0] == "dec":
        return ("num", float(decimal.Decimal(v[1])))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_num_key(_norm(x)) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_num_key(_norm(x)) for x in r) for r in rel.fetchall()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "num" and b[0] == "num":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """The Spark result and the reference query hold the same rows (and columns)."""
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(cols), f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} vs reference {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        ok = all(_close(a, b, rel) for a, b in zip(g, e))
        assert ok, f"row {i} differs:\n  spark     {g}\n  reference {e}"
