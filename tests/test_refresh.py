"""A whole refresh writes its layers in order, can be repeated and stops at the first failure."""

from __future__ import annotations

import numpy as np
import pytest
from stratum.plans.customer import customer_360
from stratum.plans.external import macroeconomic_revenue
from stratum.plans.refresh import AUDIT, refresh
from tests.conftest import duck_over


def test_refresh_is_idempotent_and_stops_at_failures(spark, root_tiny, tmp_path):
    out = f"file://{tmp_path}/warehouse"
    first = refresh(spark, root_tiny, out, {"customer_360": customer_360}).collect()
    assert [r.step_number for r in first] == list(range(1, len(first) + 1))
    assert {r.status for r in first} == {"SUCCESS"} and first[-1].step == "view customer_360"
    assert all(r.rows_read == r.rows_inserted + r.rows_rejected for r in first if r.step.startswith(("staging", "fact")))
    customers = spark.read.parquet(f"{out}/views/customer_360").count()
    assert next(r.rows_inserted for r in first if r.step == "customer dimension") == customers > 0
    fact = sorted(spark.read.parquet(f"{out}/facts/fact_revenue").select("transaction_id", "customer_key").collect())

    def broken(spark, root):
        raise ValueError("made-up failure")

    with pytest.raises(ValueError):
        refresh(spark, root_tiny, out, {"broken": broken, "never": customer_360})
    audit = spark.read.schema(AUDIT).parquet(f"{out}/audit/refresh").where(f"run_id <> '{first[0].run_id}'").collect()
    steps = {r.step: r for r in audit}
    assert steps["view broken"].status == "FAILED" and "made-up" in steps["view broken"].error_message
    assert "view never" not in steps
    assert all(r.rows_inserted == 0 for r in audit if r.step.startswith("raw"))
    again = sorted(spark.read.parquet(f"{out}/facts/fact_revenue").select("transaction_id", "customer_key").collect())
    assert again == fact


def test_macroeconomic_revenue_sums_each_country(spark, root_small):
    """Revenue and customers of a country, worked out from the profile's SQL-checked inputs."""
    profile = customer_360(spark, root_small).toPandas()
    want = profile.groupby("country_code").agg(
        customers=("customer_id", "size"), txns=("transactions", "sum"), buyers=("transactions", lambda n: int((n > 0).sum())),
        net=("lifetime_revenue_usd", "sum"))
    got = macroeconomic_revenue(spark, root_small).collect()
    active = duck_over(root_small).execute("select count(*) from countries where active_flag").fetchone()[0]
    assert len(got) == active
    for r in got:
        w = want.loc[r.country_code] if r.country_code in want.index else dict(customers=0, txns=0, buyers=0, net=0)
        assert (r.total_customers, r.transaction_count, r.revenue_customers) == (w["customers"], w["txns"], w["buyers"])
        assert abs(float(r.net_revenue_usd) - float(w["net"])) < 0.01
