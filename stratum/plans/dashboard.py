"""Dashboard and report summaries derived from the views.

These read the rounded view outputs a dashboard shows.  Each is a small
aggregate or a top-k over a view; top-k uses ``orderBy().limit()``, which Spark
runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import dbl, ratio_or_zero
from stratum.plans.advanced import revenue_at_risk_scores
from stratum.plans.context import warehouse
from stratum.plans.customer import ai_adoption, customer_360
from stratum.plans.external import fx_exposure, macroeconomic_revenue, market_opportunity, weather_cloud_correlation
from stratum.plans.operations import cloud_sustainability, customer_cloud_efficiency, subscription_renewal_risk
from stratum.plans.revenue import customer_purchase_span, monthly_revenue


def cloud_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row cloud scorecard with failure rate and capacity-weighted renewable share."""
    wh = warehouse(spark, root)
    u = wh.fact_usage.agg(F.sum("estimated_cost_usd").alias("cost"), F.sum("compute_hours").alias("compute"),
                          F.sum("requests_count").alias("req"), F.sum("failed_requests").alias("failed"),
                          F.sum("carbon_estimate_kg").alias("carbon"))
    d = (wh.datacenters.where(F.col("active_flag") == F.lit(True))
         .agg(F.sum(F.col("renewable_energy_pct") * F.col("capacity_mw")).alias("wsum"),
              F.sum("capacity_mw").alias("cap")))
    return u.crossJoin(d).select(
        F.round(F.coalesce(dbl("cost"), F.lit(0.0)), 2).alias("total_cost_usd"),
        F.round(F.coalesce(dbl("compute"), F.lit(0.0)), 2).alias("total_compute_hours"),
        F.coalesce("req", F.lit(0)).cast("long").alias("total_requests"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("total_failed_requests"),
        F.round(F.coalesce(dbl("carbon"), F.lit(0.0)), 2).alias("total_carbon_kg"),
        F.round(ratio_or_zero("failed", "req", 100.0), 4).alias("request_failure_rate_pct"),
        F.round(ratio_or_zero("wsum", "cap"), 2).alias("weighted_renewable_pct"))


def efficiency_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers, revenue and cloud cost per cloud-efficiency band."""
    e = customer_cloud_efficiency(spark, root)
    return (e.groupBy("cloud_efficiency_band")
            .agg(F.count_distinct("customer_id").cast("long").alias("customers"),
                 F.round(F.sum("revenue_usd"), 2).alias("revenue_usd"),
                 F.round(F.sum("cloud_cost_usd"), 2).alias("cloud_cost_usd")))


def sustainability_relative_band(spark: SparkSession, root: str) -> DataFrame:
    """Relative band of each active datacenter from its renewable and carbon-intensity ranks."""
    s = cloud_sustainability(spark, root).select(
        "datacenter_code",
        ((F.col("renewable_energy_rank") + F.col("carbon_intensity_rank")) / 2).cast("double").alias("score"))
    w_all = Window.partitionBy()
    n = F.count(F.lit(1)).over(w_all)
    # average rank of tied scores: rank + (ties - 1) / 2
    ties = F.count(F.lit(1)).over(Window.partitionBy("score"))
    avg_rank = F.rank().over(Window.orderBy("score")) + (ties - 1) / 2
    pct = avg_rank / n
    band = (F.when(n < 3, "Balanced").when(pct <= 1 / 3, "Leading").when(pct <= 2 / 3, "Balanced")
            .otherwise("Needs Attention"))
    return s.select("datacenter_code", "score", pct.cast("double").alias("percentile"),
                    band.alias("sustainability_band"))


CORR_COLUMNS = ["temperature_compute_corr", "temperature_cost_corr", "temperature_carbon_corr",
                "max_temperature_failure_corr", "precipitation_failure_corr", "wind_failure_corr"]


def weather_correlation_long(spark: SparkSession, root: str) -> DataFrame:
    """Weather correlations in long form with direction and strength labels, strongest first."""
    w = weather_cloud_correlation(spark, root).select("datacenter_code", *CORR_COLUMNS)
    long = w.unpivot(["datacenter_code"], CORR_COLUMNS, "metric", "correlation")
    r = F.col("correlation")
    a = F.abs(r)
    direction = (F.when(r.isNull(), "Unavailable").when(r > 0, "Positive").when(r < 0, "Negative")
                 .otherwise("Neutral"))
    strength = (F.when(r.isNull(), "Unavailable").when(a < 0.10, "Very weak").when(a < 0.30, "Weak")
                .when(a < 0.50, "Moderate").when(a < 0.70, "Strong").otherwise("Very strong"))
    return long.select("datacenter_code", "metric", "correlation", a.alias("abs_correlation"),
                       direction.alias("direction"), strength.alias("strength")).orderBy(
        F.col("abs_correlation").desc_nulls_last(), "datacenter_code", "metric")


def _pick(df: DataFrame, label: str, value: str, largest: bool = True) -> DataFrame:
    """One row: (label, value) of the greatest (or smallest) value, ties by label ascending; nulls if none."""
    v = F.col(value)
    key = F.struct(-v if largest else v, F.col(label))
    return df.where(v.isNotNull()).agg(F.min_by(F.struct(label, value), key).alias("p")).select("p.*")


def market_executive_picks(spark: SparkSession, root: str) -> DataFrame:
    """Largest exposure and risk currencies, top revenue and opportunity countries, lowest AI adoption."""
    fx = fx_exposure(spark, root)
    macro = macroeconomic_revenue(spark, root)
    opp = market_opportunity(spark, root)
    picks = [
        _pick(fx, "currency_code", "net_revenue_usd").toDF("largest_exposure_currency", "largest_exposure_usd"),
        _pick(fx, "currency_code", "fx_risk_score").toDF("highest_risk_currency", "highest_fx_risk_score"),
        _pick(macro, "country_code", "net_revenue_usd").toDF("top_revenue_country", "top_country_revenue_usd"),
        _pick(opp, "country_code", "market_opportunity_score").toDF("top_opportunity_country", "top_opportunity_score"),
        _pick(macro.where(F.col("total_customers") > 0), "country_code", "ai_customer_adoption_pct", largest=False)
        .toDF("lowest_ai_adoption_country", "lowest_ai_adoption_pct"),
    ]
    out = picks[0]
    for p in picks[1:]:
        out = out.crossJoin(p)
    return out


def top_revenue_risk_customers(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The customers with the most revenue at risk (account-management worklist)."""
    r = revenue_at_risk_scores(spark, root)
    order = [F.col("revenue_at_risk_usd").desc(), F.col("customer_id").asc()]
    top = r.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "customer_id", "customer_segment", "lifetime_revenue_usd", "composite_risk_score",
                      "revenue_at_risk_usd", "revenue_risk_band")


def top_renewal_risk_subscriptions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The subscriptions most at risk of not renewing (renewals worklist)."""
    s = subscription_renewal_risk(spark, root)
    order = [F.col("renewal_risk_score").desc(), F.col("contract_value_usd").desc_nulls_last(),
             F.col("subscription_id").asc()]
    top = s.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "subscription_id", "customer_id", "product_code", "subscription_end_date",
                      "contract_value_usd", "renewal_risk_score", "renewal_risk_band")


def customer_portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row portfolio scorecard: customers, AI adoption, revenue at risk and top-ten concentration."""
    c = customer_360(spark, root).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_ai_customer") == F.lit(True), 1)).alias("ai_customers"))
    r = revenue_at_risk_scores(spark, root)
    total = r.agg(F.sum("revenue_at_risk_usd").alias("total"))
    top10 = (r.select("revenue_at_risk_usd").orderBy(F.col("revenue_at_risk_usd").desc()).limit(10)
             .agg(F.sum("revenue_at_risk_usd").alias("top10")))
    return c.crossJoin(total).crossJoin(top10).select(
        F.col("customers").cast("long"), F.col("ai_customers").cast("long"),
        F.round(ratio_or_zero("ai_customers", "customers", 100.0), 2).alias("ai_adoption_pct"),
        F.round(F.coalesce("total", F.lit(0.0)), 2).alias("total_revenue_at_risk_usd"),
        F.round(F.when(F.col("total") != 0, F.col("top10") / F.col("total") * 100).otherwise(F.lit(0.0)), 2)
        .alias("top10_risk_share_pct"))


def revenue_headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row revenue headline: totals, weighted margin and the latest available MoM growth."""
    m = monthly_revenue(spark, root)
    return m.agg(
        F.sum("net_revenue_usd").alias("rev"), F.sum("gross_profit_usd").alias("profit"),
        F.count(F.lit(1)).alias("months"), F.max("revenue_month").alias("latest_month"),
        F.max_by("mom_growth_pct", F.when(F.col("mom_growth_pct").isNotNull(), F.col("revenue_month")))
        .alias("latest_mom")).select(
        F.round(F.coalesce("rev", F.lit(0.0)), 2).alias("total_revenue_usd"),
        F.round(F.coalesce("profit", F.lit(0.0)), 2).alias("total_gross_profit_usd"),
        F.round(F.when(F.col("rev") != 0, F.col("profit") / F.col("rev") * 100).otherwise(F.lit(0.0)), 2)
        .alias("weighted_margin_pct"),
        F.col("months").cast("long"), "latest_month", F.round("latest_mom", 2).alias("latest_mom_growth_pct"))


def ai_expansion_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, AI adoption and the non-AI customers and revenue that form the upsell opportunity."""
    a = ai_adoption(spark, root)
    g = a.groupBy("customer_segment").agg(
        F.sum("customers").alias("customers"), F.sum("ai_customers").alias("ai_customers"),
        F.sum("non_ai_revenue_usd").alias("non_ai"), F.sum("total_revenue_usd").alias("total"))
    return g.select(
        "customer_segment", F.col("customers").cast("long"), F.col("ai_customers").cast("long"),
        F.greatest(F.col("customers") - F.col("ai_customers"), F.lit(0)).cast("long").alias("non_ai_customers"),
        F.round(ratio_or_zero("ai_customers", "customers", 100.0), 2).alias("ai_adoption_pct"),
        F.round("total", 2).alias("total_revenue_usd"), F.round("non_ai", 2).alias("non_ai_revenue_usd"),
        F.round(F.when(F.col("total") > 0, F.col("non_ai") / F.col("total") * 100).otherwise(F.lit(0.0)), 2)
        .alias("non_ai_revenue_share_pct"))


def risk_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue at risk per revenue-risk band with share of the total."""
    r = revenue_at_risk_scores(spark, root)
    g = r.groupBy("revenue_risk_band").agg(F.count(F.lit(1)).alias("customers"),
                                           F.round(F.sum("revenue_at_risk_usd"), 2).alias("at_risk"))
    total = F.sum("at_risk").over(Window.partitionBy())
    return g.select("revenue_risk_band", F.col("customers").cast("long"),
                    F.col("at_risk").alias("revenue_at_risk_usd"),
                    F.round(F.when(total != 0, F.col("at_risk") / total * 100).otherwise(F.lit(0.0)), 2)
                    .alias("share_pct")).orderBy(F.desc("revenue_at_risk_usd"), "revenue_risk_band")


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, total and average lifetime revenue per customer segment."""
    c = customer_360(spark, root)
    return c.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.round(F.sum("lifetime_revenue_usd"), 2).alias("total_revenue_usd"),
        F.round(F.avg("lifetime_revenue_usd"), 2).alias("avg_revenue_usd"))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of total revenue earned by the top 10% and top 20% of customers.

    The customer ranking runs on many tasks (range partitioning with offsets),
    so no single task holds all customers.
    """
    from stratum.operators.ranking import global_order

    s = customer_purchase_span(spark, root).select(
        "customer_id", (F.col("lifetime_revenue_usd") * 100).cast("decimal(38,0)").cast("long").alias("cents"))
    ranked, n = global_order(s, [F.col("cents").desc(), F.col("customer_id").asc()], rn="rk")
    k10, k20 = max(1, n // 10), n // 5
    g = ranked.agg(F.sum("cents").alias("total"),
                   F.sum(F.when(F.col("rk") <= k10, F.col("cents"))).alias("top10"),
                   F.sum(F.when(F.col("rk") <= k20, F.col("cents"))).alias("top20"))

    def share(col, k):
        return F.round(F.when((F.col("total") > 0) & F.lit(k > 0),
                              F.coalesce(dbl(col), F.lit(0.0)) / dbl("total") * 100).otherwise(F.lit(0.0)), 2)

    return g.select(F.lit(n).cast("long").alias("customers"),
                    F.round(F.coalesce(dbl("total"), F.lit(0.0)) / 100, 2).alias("total_revenue_usd"),
                    F.lit(k10).cast("long").alias("top10_customers"), share("top10", k10).alias("top10_share_pct"),
                    F.lit(k20).cast("long").alias("top20_customers"), share("top20", k20).alias("top20_share_pct"))
