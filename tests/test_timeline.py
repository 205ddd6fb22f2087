"""Joins along time against plain Python over made-up rows, and the feature history against single cutoffs."""

from __future__ import annotations

import datetime as dt
import random
from stratum.plans import external


def test_rate_audit_uses_rates_known_on_the_day(spark, root_tiny):
    rates = {}
    for r in external.fx_fact(spark, root_tiny).collect():
        rates.setdefault(r.currency_code, {})[r.rate_date] = r.rate_to_usd
    audited = external.fx_rate_audit(spark, root_tiny).collect()
    assert any(r.market_rate_date for r in audited)
    for r in audited:
        latest = max((d for d in rates.get(r.currency_code, ()) if d <= r.transaction_date), default=None)
        assert r.market_rate_date == latest and r.market_rate_to_usd == rates.get(r.currency_code, {}).get(latest)
        assert latest is None or r.rate_age_days == (r.transaction_date - latest).days
