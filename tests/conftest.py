"""Shared fixtures: one local Spark session, the test tables, and DuckDB check queries."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from ledgerlake.session import build_session, checkpoint_dir, ensure_checkpoint_dir

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
LEDGER_TABLES = ("posting_type", "cost_centre", "journal_entry", "journal_entry_update")


def data_dir(name: str) -> str:
    """A test-data folder by name (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(DATA_DIR / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerlake-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the ledger tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else f"{v:.5g}"
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(_coarse(v))) for v in row)


def normalised(rows) -> list[tuple]:
    """Rows as tuples (decimals as floats, UTC-naive timestamps), sorted."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_bags(got_rows, want_rows) -> None:
    got, want = normalised(got_rows), normalised(want_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def assert_same_rows(df, con, sql: str, *, check_columns: bool = True) -> None:
    """The DataFrame holds the same bag of rows (and columns) as the DuckDB query."""
    rel = con.sql(sql)
    if check_columns:
        assert df.columns == rel.columns
    assert_same_bags(df.collect(), rel.fetchall())
