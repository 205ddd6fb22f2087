"""Joins and customer sums stay parallel when one key holds most rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from stratum.operators.spread import spread_join
from stratum.plans import warehouse as warehouse_layers
from stratum.plans.context import forget
from stratum.plans.customer import customer_360, customer_activity
from stratum.plans.dashboard import market_executive_picks
from stratum.plans.ingest import load_revenue_fact, merge_revenue_corrections
from stratum.plans.revenue import star_monthly_rollup
from stratum.sources.files import content


def test_spread_join_equals_plain_join(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 < 8, 1).when(F.col("id") % 10 == 8, F.col("id")).alias("k"))
    keyed = spark.range(0, 2000, 3).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")).union(
        spark.createDataFrame([(1, 5)], "k long, v long"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        got, want = spread_join(rows, keyed, "k", "id", how), rows.join(keyed, "k", how)
        assert got.columns == want.columns
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_spread_join_never_broadcasts_the_copies(spark):
    rows, keyed = spark.range(100).withColumn("k", F.col("id") % 7), spark.range(7).withColumnRenamed("id", "k")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plan = spread_join(rows, keyed, "k", "id", how)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_customer_sums_combine_partial_results(spark, root_tiny):
    """Without broadcasts the facts are joined by customer and part, then dealt anew for the sums."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = customer_activity(spark, root_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, _part#\d+", plan)) >= 4
    assert not re.search(r"Join \[customer_id#\d+\], \[customer_id#\d+\], LeftSemi", plan)


def test_tasks_follow_the_size_of_the_table(spark, root_tiny, monkeypatch):
    """More stored bytes mean more tasks for every sort of the rows, whatever the session's shuffles have."""
    wanted = sorted(load_revenue_fact(spark, root_tiny).collect())
    stored = content(spark, f"{root_tiny}/revenue_txns.parquet")[1]
    monkeypatch.setattr(warehouse_layers, "TASK_BYTES", stored / 9)
    forget(spark)
    try:
        loaded = load_revenue_fact(spark, root_tiny)
        plan = loaded._jdf.queryExecution().executedPlan().toString()
        assert sorted(loaded.collect()) == wanted
    finally:
        forget(spark)
    assert re.search(r"hashpartitioning\(transaction_id#\d+, 9\)", plan)
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, _part#\d+, 9\)", plan)) >= 4


def test_corrections_are_merged_in_as_many_tasks_as_the_table_needs(spark, root_tiny, monkeypatch):
    monkeypatch.setattr(warehouse_layers, "TASK_BYTES", content(spark, f"{root_tiny}/revenue_txns.parquet")[1] / 9)
    forget(spark)
    try:
        plan = merge_revenue_corrections(spark, root_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        forget(spark)
    for keys in (r"src_file#\d+, src_line#\d+L?", r"transaction_id#\d+"):
        assert set(re.findall(rf"hashpartitioning\({keys}, (\d+)\)", plan)) >= {"9"}


def test_account_rows_are_dealt_by_key_before_they_are_sorted(spark, root_tiny):
    """Else the task that reads a file sorts all accounts in it."""
    plan = warehouse_layers.Warehouse(spark, root_tiny).customers._jdf.queryExecution().executedPlan().toString()
    for keys in (r"src_file#\d+, src_line#\d+L?", r"customer_id#\d+"):
        assert re.search(rf"hashpartitioning\({keys}, \d+\), REPARTITION_BY_COL", plan)
