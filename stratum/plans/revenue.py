"""Revenue views: monthly trend, year-over-year, rolling windows, rankings, Pareto, regions, anomalies.

Month-, day-, product- and region-grain windows run after aggregation, on at
most a few thousand rows, so a window without PARTITION BY is cheap there.
Customer-grain orderings use the distributed helpers of ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import band, dbl, month_start, ratio, rnd
from stratum.operators.ranking import global_order
from stratum.plans.context import warehouse

MONEY = ["net_revenue_usd", "estimated_cost_usd", "gross_profit_usd"]


def _monthly_sums(spark: SparkSession, root: str) -> DataFrame:
    r = warehouse(spark, root).fact_revenue
    return (r.groupBy(month_start("transaction_date").alias("revenue_month"))
            .agg(F.sum("net_revenue_usd").alias("net"),
                 F.sum("estimated_cost_usd").alias("cost"),
                 F.sum("gross_profit_usd").alias("profit"),
                 # transaction_id is unique in the fact, so a row count is its distinct count
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct("product_code").alias("active_products")))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, cost, profit, activity counts, MoM growth, margin and cumulative revenue."""
    m = _monthly_sums(spark, root)
    w = Window.orderBy("revenue_month")
    prev = F.lag("net").over(w)
    cum = F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (m.withColumn("prev", prev).withColumn("cum", cum)
            .select("revenue_month",
                    rnd("net").alias("net_revenue_usd"),
                    rnd("cost").alias("estimated_cost_usd"),
                    rnd("profit").alias("gross_profit_usd"),
                    F.col("transaction_count").cast("long"),
                    F.col("active_customers").cast("long"),
                    F.col("active_products").cast("long"),
                    rnd("prev").alias("previous_month_revenue"),
                    F.round(ratio(F.col("net") - F.col("prev"), "prev", 100.0), 2).alias("mom_growth_pct"),
                    F.round(ratio("net", "active_customers"), 2).alias("revenue_per_active_customer"),
                    F.round(ratio("profit", "net", 100.0), 2).alias("gross_margin_pct"),
                    rnd("cum").alias("cumulative_revenue_usd")))


def yoy_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (year, month) against the same month of the previous available year."""
    r = warehouse(spark, root).fact_revenue
    m = (r.groupBy(F.year("transaction_date").alias("year_number"),
                   F.month("transaction_date").alias("month_number"))
         .agg(F.sum("net_revenue_usd").alias("net"), F.sum("gross_profit_usd").alias("profit"),
              F.count(F.lit(1)).alias("transactions")))
    prev = F.lag("net").over(Window.partitionBy("month_number").orderBy("year_number"))
    return (m.withColumn("prev", prev)
            .select(F.col("year_number").cast("int"), F.col("month_number").cast("int"),
                    rnd("net").alias("net_revenue_usd"), rnd("profit").alias("gross_profit_usd"),
                    F.col("transactions").cast("long"),
                    rnd("prev").alias("previous_year_revenue"),
                    F.round(ratio(F.col("net") - F.col("prev"), "prev", 100.0), 2).alias("yoy_growth_pct")))


def rolling_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with trailing 3/6-month averages, 12-month totals and 6-month volatility."""
    m = _monthly_sums(spark, root)
    w = Window.orderBy("revenue_month")

    def last(k):
        return w.rowsBetween(-(k - 1), Window.currentRow)

    net = dbl("net")
    return m.select(
        "revenue_month",
        rnd("net").alias("net_revenue_usd"),
        rnd("profit").alias("gross_profit_usd"),
        F.round(F.avg(net).over(last(3)), 2).alias("rolling_3m_avg_revenue"),
        F.round(F.avg(net).over(last(6)), 2).alias("rolling_6m_avg_revenue"),
        rnd(F.sum("net").over(last(12))).alias("rolling_12m_revenue"),
        rnd(F.sum("profit").over(last(12))).alias("rolling_12m_profit"),
        F.round(F.stddev_samp(net).over(last(6)), 2).alias("rolling_6m_revenue_stddev"))


def product_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by revenue with profit, reach and share of total revenue."""
    wh = warehouse(spark, root)
    p = (wh.fact_revenue.groupBy("product_code")
         .agg(F.sum("net_revenue_usd").alias("rev"), F.sum("gross_profit_usd").alias("profit"),
              F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("transactions")))
    total = F.sum("rev").over(Window.partitionBy())
    return (p.join(wh.products.select("product_code", "product_name", "product_family", "is_ai_service"),
                   "product_code", "left")
            .select("product_code", "product_name", "product_family", "is_ai_service",
                    rnd("rev").alias("revenue_usd"), rnd("profit").alias("gross_profit_usd"),
                    F.col("customers").cast("long"), F.col("transactions").cast("long"),
                    F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("revenue_rank"),
                    F.round(ratio("rev", total, 100.0), 2).alias("revenue_share_pct")))


def _customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    r = warehouse(spark, root).fact_revenue
    return r.groupBy("customer_id").agg(F.sum("net_revenue_usd").alias("rev"),
                                        F.sum("gross_profit_usd").alias("profit"))


def customer_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Pareto curve of customers by revenue and membership of the top-80% revenue group."""
    wh = warehouse(spark, root)
    cr = _customer_revenue(spark, root).withColumn("cents", (F.col("rev") * 100).cast("long"))
    ranked, n = global_order(cr, [F.col("rev").desc(), F.col("customer_id").asc()],
                             sum_cols=["cents"], rn="customer_rank")
    total_cents = ranked.agg(F.sum("cents").alias("t"))
    cum = F.col("cum_cents")
    t = F.col("t")
    return (ranked.crossJoin(F.broadcast(total_cents))
            .join(wh.customers.select("customer_id", "customer_name", "customer_segment").hint("merge"), "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment",
                    rnd("rev").alias("revenue_usd"),
                    F.col("customer_rank").cast("long"),
                    rnd((cum.cast("decimal(38,0)") / 100).cast("decimal(38,2)")).alias("cumulative_revenue_usd"),
                    F.round(F.col("customer_rank") / F.lit(float(n)) * 100, 2).alias("cumulative_customer_pct"),
                    F.round(ratio(cum, t, 100.0), 2).alias("cumulative_revenue_pct"),
                    F.when((t != 0) & (cum * 100 <= t * 80), "Top 80% Revenue Group")
                    .otherwise("Remaining Revenue Group").alias("pareto_group")))


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit, reach, rank and global share per sales region."""
    wh = warehouse(spark, root)
    g = (wh.fact_revenue.groupBy("region_code")
         .agg(F.sum("net_revenue_usd").alias("rev"), F.sum("estimated_cost_usd").alias("cost"),
              F.sum("gross_profit_usd").alias("profit"), F.count_distinct("customer_id").alias("customers"),
              F.count_distinct("product_code").alias("products"), F.count(F.lit(1)).alias("transactions")))
    total = F.sum("rev").over(Window.partitionBy())
    return (g.join(wh.regions.select("region_code", "region_name", "geography_group"), "region_code", "inner")
            .select("region_code", "region_name", "geography_group",
                    rnd("rev").alias("revenue_usd"), rnd("cost").alias("estimated_cost_usd"),
                    rnd("profit").alias("gross_profit_usd"),
                    F.col("customers").cast("long"), F.col("products").cast("long"),
                    F.col("transactions").cast("long"),
                    F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("regional_rank"),
                    F.round(ratio("rev", total, 100.0), 2).alias("global_revenue_share_pct"),
                    F.round(ratio("rev", "customers"), 2).alias("revenue_per_customer"),
                    F.round(ratio("profit", "rev", 100.0), 2).alias("gross_margin_pct")))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded revenue and transactions per transaction date."""
    r = warehouse(spark, root).fact_revenue
    return (r.groupBy("transaction_date")
            .agg(F.sum("net_revenue_usd").alias("daily"), F.count(F.lit(1)).alias("transactions")))


def revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue lies two or three sample standard deviations from the daily mean."""
    d = daily_revenue(spark, root).withColumn("dd", dbl("daily"))
    stats = d.agg(F.avg("dd").alias("mean"), F.stddev_samp("dd").alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("dd") - F.col("mean")) / F.col("sd"))
    return (d.crossJoin(F.broadcast(stats)).withColumn("z", z)
            .select("transaction_date", rnd("daily").alias("daily_revenue"),
                    F.col("transactions").cast("long"),
                    F.round("mean", 2).alias("mean_revenue"), F.round("sd", 2).alias("revenue_stddev"),
                    F.round("z", 3).alias("z_score"),
                    band(F.coalesce(F.abs("z"), F.lit(0.0)),
                         [(3.0, "Critical Anomaly"), (2.0, "Potential Anomaly")], "Normal").alias("anomaly_status")))


def star_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by year, month, region, product family, product and customer segment."""
    wh = warehouse(spark, root)
    date = F.col("transaction_date")
    r = (wh.fact_revenue
         .groupBy("customer_id", "region_code", "product_code", F.year(date).cast("int").alias("year_number"),
                  F.month(date).cast("int").alias("month_number"))
         .agg(*[F.sum(c).alias(c) for c in MONEY], F.count(F.lit(1)).alias("transactions"))
         .join(wh.small(wh.regions.select("region_code", "region_name"), "regions_names"), "region_code", "inner")
         .join(wh.small(wh.products.select("product_code", "product_family", "product_name"), "product_names"),
               "product_code", "inner")
         .join(wh.customers.select("customer_id", "customer_segment").hint("merge"), "customer_id", "inner"))
    return (r.groupBy("year_number", "month_number", "region_name", "product_family", "product_name", "customer_segment")
            .agg(*[rnd(F.sum(c)).alias(c) for c in MONEY], F.sum("transactions").cast("long").alias("transactions"),
                 F.count_distinct("customer_id").cast("long").alias("customers")))


def customer_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with first and last purchase, lifetime revenue and distinct products."""
    wh = warehouse(spark, root)
    g = (wh.fact_revenue.groupBy("customer_id")
         .agg(F.min("transaction_date").alias("first_purchase_date"),
              F.max("transaction_date").alias("last_purchase_date"),
              F.sum("net_revenue_usd").alias("rev"), F.count(F.lit(1)).alias("transactions"),
              F.count_distinct("product_code").alias("distinct_products")))
    return (wh.customers.select("customer_id", "customer_name", "customer_segment", "signup_date")
            .join(g.hint("merge"), "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment", "signup_date",
                    "first_purchase_date", "last_purchase_date",
                    rnd(F.coalesce("rev", F.lit(0).cast("decimal(28,2)"))).alias("lifetime_revenue_usd"),
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products")))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with HyperLogLog estimates of distinct customers and products (1% target error)."""
    r = warehouse(spark, root).fact_revenue
    return (r.groupBy(month_start("transaction_date").alias("revenue_month"))
            .agg(rnd(F.sum("net_revenue_usd")).alias("net_revenue_usd"),
                 F.approx_count_distinct("customer_id", 0.01).cast("long").alias("approx_active_customers"),
                 F.approx_count_distinct("product_code", 0.01).cast("long").alias("approx_active_products")))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue with all subtotals by quarter, geography and product; columns that a level leaves out read 'All'.

    Rows are first summed per customer and finest combination.  One grouping over all levels keeps the
    customer in its key, so that counting its rows counts each customer once a level.
    """
    wh = warehouse(spark, root)
    quarter = F.concat(F.year("transaction_date"), F.lit("-Q"), F.quarter("transaction_date")).alias("quarter")
    finest = (wh.fact_revenue.groupBy(quarter, "region_code", "product_code", "customer_id")
              .agg(F.sum("net_revenue_usd").alias("net"), F.sum("gross_profit_usd").alias("profit"), F.count("*").alias("rows"))
              .join(wh.small(wh.regions.select("region_code", "geography_group"), "regions"), "region_code")
              .join(wh.small(wh.products.select("product_code", "product_family"), "products"), "product_code"))
    places = (["geography_group", "region_code"], ["geography_group"], [])
    goods = (["product_family", "product_code"], ["product_family"], [])
    keys = ["quarter", "geography_group", "region_code", "product_family", "product_code"]
    levels = [[*when, *where, *what, "customer_id"] for when in (["quarter"], []) for where in places for what in goods]
    named = [F.when(F.grouping(k) == 1, "All").otherwise(F.col(k)).alias(f"{k}_or_all") for k in keys]
    each = finest.groupingSets([[F.col(c) for c in level] for level in levels], *keys, "customer_id").agg(
        *named, F.sum("net").alias("net"), F.sum("profit").alias("profit"), F.sum("rows").alias("rows"))
    none = F.lit(0).cast("decimal(28,2)")
    return each.groupBy(*[F.col(f"{k}_or_all").alias(k) for k in keys]).agg(
        F.coalesce(F.sum("net"), none).cast("decimal(28,2)").alias("net_revenue_usd"),
        F.coalesce(F.sum("profit"), none).cast("decimal(28,2)").alias("gross_profit_usd"),
        F.sum("rows").alias("transactions"), F.count("*").alias("customers"))
