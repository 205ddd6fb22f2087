"""Every view with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from stratum.plans import reference_sql
from stratum.plans.catalog import VIEWS
from tests.conftest import assert_same_rows, duck_over

KEYS = {}


@pytest.mark.parametrize("name", reference_sql.available())
def test_view_matches_reference_sql(spark, root_small, name):
    df = VIEWS[name](spark, root_small)
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck_over(root_small)
    res = con.execute(reference_sql.statement(name))
    duck_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert duck_cols == cols, f"columns differ: {cols} vs {duck_cols}"
    assert_same_rows(got, want, cols, tol=0.011)
