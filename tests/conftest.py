"""Shared fixtures: one local Spark session and a DuckDB connection over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from stratum.plans.context import forget
from stratum.session import build_session

TABLES = ["accounts", "subscriptions", "revenue_txns", "cloud_usage", "support_tickets", "copilot_questions",
          "products", "datacenters", "countries", "market_regions", "api_payloads"]


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stratum-tests-")
    session = build_session("local[4]", "stratum-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "4g"})
    yield session
    forget(session)


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_tiny():
    return data_root("sf0.001")


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        x, y = _norm(x), _norm(y)
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_rows, duck_rows, columns, key_cols=None, tol=1e-6):
    """Compare two result sets as multisets, floats within ``tol``."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    idx = [columns.index(k) for k in key_cols] if key_cols else list(range(len(columns)))
    left.sort(key=lambda r: _key([r[i] for i in idx]))
    right.sort(key=lambda r: _key([r[i] for i in idx]))
    bad = [(x, y) for x, y in zip(left, right) if not rows_equal(x, y, abs_tol=tol)]
    if bad:
        x, y = bad[0]
        diff = [(c, a, b) for c, a, b in zip(columns, x, y) if not rows_equal((a,), (b,), abs_tol=tol)]
        raise AssertionError(f"{len(bad)} rows differ; first: {diff}")
