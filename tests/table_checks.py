"""Helpers of the tests: the tables folder, DuckDB views over the raw tables, row comparison.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

AT = datetime(2026, 4, 30, tzinfo=timezone.utc)
AT_SQL = "TIMESTAMPTZ '2026-04-30 00:00:00+00'"
RAW = ["locations", "country_records", "forecast_docs", "news_responses", "coin_quotes", "landed_objects"]


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    if name == "odd":
        return str(Path(root) / "odd")
    return str(Path(root) / name)


def duck(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(f"{float(v):.6g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    return v


def rows_of(records):
    out = Counter()
    for rec in records:
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, sql: str, source_dir: str):
    """The Spark result and the reference SQL hold the same rows (as multisets)."""
    columns = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    cur = duck(source_dir).execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == columns, (ref_cols, columns)
    want = rows_of(cur.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
