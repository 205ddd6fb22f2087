"""Subscription, support and cloud operations views.

Product-, severity- and datacenter-grain results hold at most a few dozen rows,
so their rank windows run on the aggregated rows.  Customer-grain efficiency
quintiles use the distributed NTILE helper.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import band, dbl, ratio, rnd
from stratum.operators.ranking import with_ntile
from stratum.plans.context import warehouse


def zero2():
    return F.lit(0).cast("decimal(28,2)")


def zero4():
    return F.lit(0).cast("decimal(28,4)")


# ----------------------------------------------------------------- subscriptions
def subscription_health(spark: SparkSession, root: str) -> DataFrame:
    """Per product: total, active and auto-renewing subscriptions, value, seats and shares."""
    wh = warehouse(spark, root)
    active = F.col("subscription_status") == "Active"
    g = (wh.fact_subscription.groupBy("product_code")
         .agg(F.count(F.lit(1)).alias("total"), F.count(F.when(active, 1)).alias("active"),
              F.count(F.when(F.col("auto_renew") == F.lit(True), 1)).alias("auto"),
              F.sum("contract_value_usd").alias("value"),
              F.sum(F.when(active, F.col("contract_value_usd"))).alias("active_value"),
              F.sum(F.when(active, F.col("seats"))).alias("active_seats")))
    return (g.join(wh.products.select("product_code", "product_name", "product_family", "service_category",
                                      "is_ai_service"), "product_code", "left")
            .select("product_code", "product_name", "product_family", "service_category", "is_ai_service",
                    F.col("total").cast("long").alias("total_subscriptions"),
                    F.col("active").cast("long").alias("active_subscriptions"),
                    F.col("auto").cast("long").alias("auto_renew_subscriptions"),
                    rnd("value").alias("total_contract_value_usd"),
                    rnd("active_value").alias("active_contract_value_usd"),
                    F.col("active_seats").cast("long"),
                    F.round(ratio("active", "total", 100.0), 2).alias("active_subscription_pct"),
                    F.round(ratio("auto", "total", 100.0), 2).alias("auto_renew_pct")))


def renewal_risk_score(as_of, with_status: bool = True) -> F.Column:
    """Rule score: 35 no auto-renew, 30 not active, 20 ends within 90 days, 5 small seat count.

    The status is today's, so a score for a past date leaves it out.
    """
    end = F.col("end_date")
    return ((F.when(F.col("auto_renew") == F.lit(False), 35).otherwise(0))
            + F.when(F.lit(with_status) & F.col("subscription_status").isNotNull() & (F.col("subscription_status") != "Active"), 30)
            .otherwise(0)
            + F.when(end.isNotNull() & (end >= as_of) & (end <= F.date_add(as_of, 90)), 20).otherwise(0)
            + F.when(F.col("seats") <= 10, 5).otherwise(0)).cast("int")


def subscription_renewal_risk(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Rule-based renewal risk score and band of every subscription as of a date.

    ``as_of`` defaults to the latest subscription start date, so the result does
    not depend on the day the job runs.
    """
    s = warehouse(spark, root).fact_subscription
    if as_of is None:
        ref = s.agg(F.max("start_date").alias("_as_of"))
        s = s.crossJoin(F.broadcast(ref))
        as_of_col = F.col("_as_of")
    else:
        as_of_col = F.lit(as_of).cast("date")
    score = renewal_risk_score(as_of_col)
    return (s.withColumn("renewal_risk_score", score)
            .select("subscription_id", "customer_id", "product_code",
                    F.col("start_date").alias("subscription_start_date"),
                    F.col("end_date").alias("subscription_end_date"),
                    rnd("contract_value_usd").alias("contract_value_usd"), "seats", "subscription_status",
                    "auto_renew", "renewal_risk_score",
                    band(F.col("renewal_risk_score"), [(60, "Critical"), (35, "High"), (20, "Medium")], "Low")
                    .alias("renewal_risk_band")))


# ----------------------------------------------------------------------- support
def support_sla_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per severity: volumes, SLA met and breached, reopen rate, averages and compliance rank."""
    t = warehouse(spark, root).fact_tickets
    g = (t.groupBy("severity")
         .agg(F.count(F.lit(1)).alias("total"),
              F.count(F.when(F.col("sla_met") == F.lit(True), 1)).alias("met"),
              F.count(F.when(F.col("sla_met") == F.lit(False), 1)).alias("breached"),
              F.count(F.when(F.col("reopened") == F.lit(True), 1)).alias("reopened"),
              F.avg(dbl("resolution_hours")).alias("avg_res"), F.avg(dbl("sla_target_hours")).alias("avg_target"),
              F.avg(dbl("customer_satisfaction")).alias("avg_csat")))
    comp = ratio("met", "total", 100.0)
    return (g.withColumn("comp", comp)
            .select("severity", F.col("total").cast("long").alias("total_tickets"),
                    F.col("met").cast("long").alias("sla_met_tickets"),
                    F.col("breached").cast("long").alias("sla_breached_tickets"),
                    F.col("reopened").cast("long").alias("reopened_tickets"),
                    F.round("avg_res", 2).alias("avg_resolution_hours"),
                    F.round("avg_target", 2).alias("avg_sla_target_hours"),
                    F.round("avg_csat", 2).alias("avg_customer_satisfaction"),
                    F.round("comp", 2).alias("sla_compliance_pct"),
                    F.round(ratio("reopened", "total", 100.0), 2).alias("reopen_rate_pct"),
                    F.rank().over(Window.orderBy(F.col("comp").desc_nulls_last())).cast("int")
                    .alias("sla_performance_rank")))


def support_resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated 50/75/90/95th percentiles of resolution hours per severity.

    ``percentile`` keeps a value→count map per group, so memory grows with the
    distinct resolution values (two-decimal hours), not with the ticket count.
    """
    t = warehouse(spark, root).fact_tickets.where(F.col("resolution_hours").isNotNull())
    g = (t.groupBy("severity")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile(dbl("resolution_hours"), F.array(*[F.lit(q) for q in (0.5, 0.75, 0.9, 0.95)]))
              .alias("p"), F.avg(dbl("resolution_hours")).alias("avg")))
    return g.select("severity", F.col("n").cast("long").alias("resolved_tickets"),
                    *[F.round(F.col("p")[i], 2).alias(f"p{q}_resolution_hours") for i, q in enumerate((50, 75, 90, 95))],
                    F.round("avg", 2).alias("avg_resolution_hours"))


def approx_resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate resolution percentiles per severity (rank error at most 1/10,000 of n)."""
    t = warehouse(spark, root).fact_tickets.where(F.col("resolution_hours").isNotNull())
    g = (t.groupBy("severity")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx(dbl("resolution_hours"), [0.5, 0.75, 0.9, 0.95], 10000).alias("p")))
    return g.select("severity", F.col("n").cast("long").alias("resolved_tickets"),
                    *[F.col("p")[i].alias(f"p{q}_resolution_hours") for i, q in enumerate((50, 75, 90, 95))])


# ------------------------------------------------------------------------- cloud
USAGE_SUMS = ["compute_hours", "storage_gb", "network_gb", "ai_tokens_million", "requests_count",
              "failed_requests", "estimated_cost_usd", "carbon_estimate_kg"]


def cloud_finops(spark: SparkSession, root: str) -> DataFrame:
    """Per product: usage, cost, reliability, carbon, unit costs and cost rank."""
    wh = warehouse(spark, root)
    g = (wh.fact_usage.groupBy("product_code")
         .agg(F.count_distinct("customer_id").alias("active_customers"), *[F.sum(c).alias(c) for c in USAGE_SUMS]))
    return (g.join(wh.products.select("product_code", "product_name", "is_ai_service"), "product_code", "left")
            .select("product_code", "product_name", "is_ai_service",
                    F.col("active_customers").cast("long"),
                    rnd("compute_hours").alias("compute_hours"), rnd("storage_gb").alias("storage_gb"),
                    rnd("network_gb").alias("network_gb"), rnd("ai_tokens_million").alias("ai_tokens_million"),
                    F.col("requests_count").cast("long"), F.col("failed_requests").cast("long"),
                    rnd("estimated_cost_usd").alias("estimated_cost_usd"),
                    rnd("carbon_estimate_kg").alias("carbon_estimate_kg"),
                    F.round(ratio("estimated_cost_usd", "compute_hours"), 4).alias("cost_per_compute_hour_usd"),
                    F.round(ratio("estimated_cost_usd", "requests_count", 1e6), 4)
                    .alias("cost_per_million_requests_usd"),
                    F.round(ratio("failed_requests", "requests_count", 100.0), 4).alias("request_failure_rate_pct"),
                    F.round(ratio("carbon_estimate_kg", "compute_hours"), 6).alias("carbon_kg_per_compute_hour"),
                    F.rank().over(Window.orderBy(F.col("estimated_cost_usd").desc_nulls_last())).cast("int")
                    .alias("cloud_cost_rank")))


def customer_cloud_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per dollar of cloud cost for every customer, in five efficiency bands."""
    wh = warehouse(spark, root)
    rev = (wh.fact_revenue.groupBy("customer_id")
           .agg(F.sum("net_revenue_usd").alias("rev"), F.sum("gross_profit_usd").alias("profit")))
    use = (wh.fact_usage.groupBy("customer_id")
           .agg(F.sum("estimated_cost_usd").alias("cost"), F.sum("compute_hours").alias("compute"),
                F.sum("requests_count").alias("req"), F.sum("failed_requests").alias("failed"),
                F.sum("carbon_estimate_kg").alias("carbon")))
    c = (wh.customers.select("customer_id", "customer_segment").join(rev.hint("merge"), "customer_id", "left")
         .join(use.hint("merge"), "customer_id", "left")
         .select("customer_id", "customer_segment",
                 F.coalesce("rev", zero2()).alias("rev"), F.coalesce("profit", zero2()).alias("profit"),
                 F.coalesce("cost", zero2()).alias("cost"), F.coalesce("compute", zero4()).alias("compute"),
                 F.coalesce("req", F.lit(0)).alias("req"), F.coalesce("failed", F.lit(0)).alias("failed"),
                 F.coalesce("carbon", zero4()).alias("carbon"))
         .withColumn("ratio", ratio("rev", "cost")))
    c = with_ntile(c, [F.col("ratio").asc_nulls_last(), F.col("customer_id").asc()], 5, "efficiency_quintile")
    q = F.col("efficiency_quintile")
    bands = (F.when(q == 5, "Highly Efficient").when(q == 4, "Efficient").when(q == 3, "Average")
             .when(q == 2, "Cost Heavy").otherwise("Optimization Priority"))
    return c.select("customer_id", "customer_segment", rnd("rev").alias("revenue_usd"),
                    rnd("profit").alias("gross_profit_usd"), rnd("cost").alias("cloud_cost_usd"),
                    rnd("compute").alias("compute_hours"), F.col("req").cast("long").alias("requests_count"),
                    F.col("failed").cast("long").alias("failed_requests"),
                    rnd("carbon").alias("carbon_estimate_kg"),
                    F.round("ratio", 4).alias("revenue_to_cloud_cost_ratio"),
                    F.round(ratio("cost", "rev", 100.0), 2).alias("cloud_cost_to_revenue_pct"),
                    q.cast("int").alias("efficiency_quintile"), bands.alias("cloud_efficiency_band"))


def _datacenter_usage(spark: SparkSession, root: str) -> DataFrame:
    u = warehouse(spark, root).fact_usage.where(F.col("datacenter_code").isNotNull())
    return (u.groupBy("datacenter_code")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("product_code").alias("products"),
                 *[F.sum(c).alias(c) for c in ["compute_hours", "storage_gb", "network_gb", "requests_count",
                                               "failed_requests", "estimated_cost_usd", "carbon_estimate_kg"]]))


def datacenter_operations(spark: SparkSession, root: str) -> DataFrame:
    """Every datacenter's workload, cost, reliability and carbon, normalised by capacity, with ranks."""
    wh = warehouse(spark, root)
    d = (wh.datacenters.join(wh.regions.select("region_code", "region_name"), "region_code", "left")
         .join(_datacenter_usage(spark, root), "datacenter_code", "left"))
    return d.select(
        "datacenter_code", "datacenter_name", "region_name",
        dbl("capacity_mw").alias("capacity_mw"), dbl("renewable_energy_pct").alias("renewable_energy_pct"),
        "active_flag",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        rnd("compute_hours").alias("compute_hours"), rnd("storage_gb").alias("storage_gb"),
        rnd("network_gb").alias("network_gb"), F.col("requests_count").cast("long"),
        F.col("failed_requests").cast("long"), rnd("estimated_cost_usd").alias("estimated_cost_usd"),
        rnd("carbon_estimate_kg").alias("carbon_estimate_kg"),
        F.round(ratio("compute_hours", "capacity_mw"), 2).alias("compute_hours_per_capacity_mw"),
        F.round(ratio("requests_count", "capacity_mw"), 2).alias("requests_per_capacity_mw"),
        F.round(ratio("estimated_cost_usd", "compute_hours"), 4).alias("cost_per_compute_hour_usd"),
        F.round(ratio("failed_requests", "requests_count", 100.0), 4).alias("request_failure_rate_pct"),
        F.rank().over(Window.orderBy(F.col("compute_hours").desc_nulls_first())).cast("int").alias("workload_rank"),
        F.rank().over(Window.orderBy(F.col("carbon_estimate_kg").asc_nulls_last())).cast("int")
        .alias("carbon_efficiency_rank"))


def cloud_sustainability(spark: SparkSession, root: str) -> DataFrame:
    """Carbon intensity and renewable standing of each active datacenter, with bands and ranks."""
    wh = warehouse(spark, root)
    d = (wh.datacenters.where(F.col("active_flag") == F.lit(True))
         .join(_datacenter_usage(spark, root), "datacenter_code", "left"))

    def z(c, zero):
        return F.coalesce(F.col(c), zero)

    d = d.select("datacenter_code", "renewable_energy_pct",
                 z("customers", F.lit(0)).alias("customers"), z("products", F.lit(0)).alias("products"),
                 z("compute_hours", zero4()).alias("compute"), z("requests_count", F.lit(0)).alias("req"),
                 z("failed_requests", F.lit(0)).alias("failed"), z("estimated_cost_usd", zero2()).alias("cost"),
                 z("carbon_estimate_kg", zero4()).alias("carbon"))
    intensity = ratio("carbon", "compute")
    pct = dbl("renewable_energy_pct")
    return (d.withColumn("intensity", intensity)
            .select("datacenter_code", F.lit("UNK").alias("country_code"), F.lit("Unknown").alias("country_name"),
                    pct.alias("renewable_energy_pct"),
                    F.col("customers").cast("long").alias("active_customers"),
                    F.col("products").cast("long").alias("active_products"),
                    rnd("compute").alias("compute_hours"), F.col("req").cast("long").alias("requests_count"),
                    F.col("failed").cast("long").alias("failed_requests"),
                    rnd("cost").alias("estimated_cost_usd"), rnd("carbon").alias("carbon_estimate_kg"),
                    F.round("intensity", 6).alias("carbon_kg_per_compute_hour"),
                    F.round(ratio("carbon", "req", 1e6), 6).alias("carbon_kg_per_million_requests"),
                    F.round(ratio("cost", "compute"), 4).alias("cost_per_compute_hour_usd"),
                    F.round(ratio("failed", "req", 100.0), 4).alias("request_failure_rate_pct"),
                    band(pct, [(80, "Renewable Leader"), (60, "Strong Renewable Mix"), (40, "Transitioning")],
                         "Renewable Improvement Priority").alias("renewable_energy_band"),
                    F.rank().over(Window.orderBy(F.col("intensity").asc_nulls_last())).cast("int")
                    .alias("carbon_intensity_rank"),
                    F.rank().over(Window.orderBy(pct.desc_nulls_last())).cast("int").alias("renewable_energy_rank"),
                    F.rank().over(Window.orderBy(F.col("compute").desc_nulls_last())).cast("int")
                    .alias("workload_rank")))
