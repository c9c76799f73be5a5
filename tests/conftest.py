"""Shared fixtures: one local Spark session and the landed test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ledgerpanel.session import local_session

TABLES = [
    "filing_sub", "filing_num", "filing_pre", "filing_tag", "std_balance", "std_income", "std_cashflow",
    "cap_sheet", "price_bars", "vendor_payloads", "score_requests", "macro_obs",
]


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="ledgerpanel-tests")
    session.conf.set("ledgerpanel.output.dir", tempfile.mkdtemp(prefix="ledgerpanel-tests-"))
    yield session


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19] if hasattr(v, "hour") else v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x)[:60]) for x in row)


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return (isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-7):
    """The Spark result equals the SQL result as a multiset of rows, floats within ``rel``."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\nspark: {g}\nsql:   {w}"
