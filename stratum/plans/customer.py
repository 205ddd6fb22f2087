"""Customer views: RFM, value tiers, cohorts, the 360 profile, AI adoption and product penetration.

Every customer-grain aggregate is computed on the fact first and then joined to
the dimension.  Facts reach these aggregates spread over tasks by transaction, so
even a customer with a large share of all rows is summed up in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import ratio, rnd
from stratum.operators.ranking import with_ntile
from stratum.plans.context import warehouse


def zero2():
    return F.lit(0).cast("decimal(28,2)")


def zero4():
    return F.lit(0).cast("decimal(28,4)")


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores, RFM code and segment per purchasing customer."""
    r = warehouse(spark, root).fact_revenue
    analysis = r.agg(F.max("transaction_date").alias("analysis_date"))
    c = (r.groupBy("customer_id")
         .agg(F.max("transaction_date").alias("last_purchase_date"),
              F.count(F.lit(1)).alias("purchase_frequency"),
              F.sum("net_revenue_usd").alias("money"), F.sum("gross_profit_usd").alias("profit"))
         .crossJoin(F.broadcast(analysis))
         .withColumn("recency_days", F.datediff("analysis_date", "last_purchase_date")))
    cid = F.col("customer_id").asc()
    c = with_ntile(c, [F.col("recency_days").desc(), cid], 5, "recency_score")
    c = with_ntile(c, [F.col("purchase_frequency").asc(), cid], 5, "frequency_score")
    c = with_ntile(c, [F.col("money").asc(), cid], 5, "monetary_score")
    R, Fq, M = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (F.when((R >= 4) & (Fq >= 4) & (M >= 4), "Champions")
               .when((R >= 3) & (Fq >= 4), "Loyal Customers")
               .when((R >= 4) & (Fq <= 2), "Promising")
               .when((R <= 2) & (Fq >= 4) & (M >= 4), "At Risk High Value")
               .when((R <= 2) & (Fq <= 2), "Hibernating")
               .otherwise("Regular Customers"))
    return c.select("customer_id", "analysis_date", "last_purchase_date",
                    F.col("recency_days").cast("int"), F.col("purchase_frequency").cast("long"),
                    rnd("money").alias("monetary_value"), rnd("profit").alias("gross_profit_value"),
                    R, Fq, M, (R + Fq + M).cast("int").alias("rfm_total_score"),
                    F.concat(R.cast("string"), Fq.cast("string"), M.cast("string")).alias("rfm_code"),
                    segment.alias("rfm_segment"))


def customer_value_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per purchasing customer and its quartile tier."""
    wh = warehouse(spark, root)
    c = (wh.fact_revenue.groupBy("customer_id")
         .agg(F.sum("net_revenue_usd").alias("rev"), F.sum("gross_profit_usd").alias("profit"),
              F.count_distinct("product_code").alias("distinct_products"),
              F.count(F.lit(1)).alias("transactions")))
    c = with_ntile(c, [F.col("rev").desc(), F.col("customer_id").asc()], 4, "value_quartile")
    tier = (F.when(F.col("value_quartile") == 1, "Platinum").when(F.col("value_quartile") == 2, "Gold")
            .when(F.col("value_quartile") == 3, "Silver").otherwise("Bronze"))
    return (c.join(wh.customers.select("customer_id", "customer_name", "customer_segment").hint("merge"), "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment",
                    rnd("rev").alias("lifetime_revenue_usd"), rnd("profit").alias("lifetime_gross_profit_usd"),
                    F.col("distinct_products").cast("long"), F.col("transactions").cast("long"),
                    F.round(ratio("profit", "rev", 100.0), 2).alias("gross_margin_pct"),
                    F.col("value_quartile").cast("int"), tier.alias("value_tier")))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Signup-month cohorts and the customers of each purchasing in every later month."""
    wh = warehouse(spark, root)
    c = (wh.customers.where(F.col("signup_date").isNotNull())
         .select("customer_id", F.trunc("signup_date", "month").alias("cohort_month")))
    sizes = c.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (wh.fact_revenue.select("customer_id", F.trunc("transaction_date", "month").alias("activity_month"))
              .distinct())
    months = ((F.year("activity_month") - F.year("cohort_month")) * 12
              + F.month("activity_month") - F.month("cohort_month"))
    a = (active.join(c.hint("merge"), "customer_id", "inner")
         .where(F.col("activity_month") >= F.col("cohort_month"))
         .groupBy("cohort_month", months.cast("int").alias("months_since_signup"))
         .agg(F.count(F.lit(1)).alias("active_customers")))
    return (a.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since_signup", F.col("cohort_customers").cast("long"),
                    F.col("active_customers").cast("long"),
                    F.round(ratio("active_customers", "cohort_customers", 100.0), 2).alias("retention_pct")))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer revenue, subscription, support and usage aggregates (unrounded, nulls kept)."""
    wh = warehouse(spark, root)
    rev = (wh.fact_revenue.groupBy("customer_id")
           .agg(F.sum("net_revenue_usd").alias("rev"), F.sum("gross_profit_usd").alias("profit"),
                F.count(F.lit(1)).alias("transactions"),
                F.count_distinct("product_code").alias("purchased_products")))
    active = F.col("subscription_status") == "Active"
    sub = (wh.fact_subscription.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("subscriptions"),
                F.count(F.when(active, 1)).alias("active_subscriptions"),
                F.sum(F.when(active, F.col("contract_value_usd"))).alias("active_value")))
    tic = (wh.fact_tickets.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("support_tickets"),
                F.count(F.when(F.col("sla_met") == F.lit(False), 1)).alias("sla_breaches"),
                F.count(F.when(F.col("reopened") == F.lit(True), 1)).alias("reopened_tickets"),
                F.count(F.when(F.col("sla_met") == F.lit(True), 1)).alias("sla_met_tickets"),
                F.avg(F.col("resolution_hours").cast("double")).alias("avg_res"),
                F.avg(F.col("customer_satisfaction").cast("double")).alias("avg_csat")))
    use = (wh.fact_usage.groupBy("customer_id")
           .agg(*[F.sum(c).alias(c) for c in ["compute_hours", "storage_gb", "network_gb", "ai_tokens_million",
                                              "requests_count", "failed_requests", "estimated_cost_usd",
                                              "carbon_estimate_kg"]]))
    return (wh.customers.join(rev.hint("merge"), "customer_id", "left").join(sub.hint("merge"), "customer_id", "left")
            .join(tic.hint("merge"), "customer_id", "left").join(use.hint("merge"), "customer_id", "left"))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer across revenue, subscriptions, support and cloud usage."""
    a = customer_activity(spark, root)

    def z(c, zero=F.lit(0)):
        return F.coalesce(F.col(c), zero)

    return a.select(
        "customer_id", "customer_name", "customer_segment", "industry", "country_code", "region_code",
        "customer_status", "is_ai_customer", "signup_date",
        rnd(z("rev", zero2())).alias("lifetime_revenue_usd"),
        rnd(z("profit", zero2())).alias("lifetime_gross_profit_usd"),
        z("transactions").cast("long").alias("transactions"),
        z("purchased_products").cast("long").alias("purchased_products"),
        z("subscriptions").cast("long").alias("subscriptions"),
        z("active_subscriptions").cast("long").alias("active_subscriptions"),
        rnd(z("active_value", zero2())).alias("active_contract_value_usd"),
        z("support_tickets").cast("long").alias("support_tickets"),
        z("sla_breaches").cast("long").alias("sla_breaches"),
        z("reopened_tickets").cast("long").alias("reopened_tickets"),
        F.round(z("avg_res", F.lit(0.0)), 2).alias("avg_resolution_hours"),
        F.round(z("avg_csat", F.lit(0.0)), 2).alias("avg_customer_satisfaction"),
        rnd(z("compute_hours", zero4())).alias("compute_hours"),
        rnd(z("storage_gb", zero4())).alias("storage_gb"),
        rnd(z("network_gb", zero4())).alias("network_gb"),
        rnd(z("ai_tokens_million", zero4())).alias("ai_tokens_million"),
        z("requests_count").cast("long").alias("requests_count"),
        z("failed_requests").cast("long").alias("failed_requests"),
        F.round(ratio(z("failed_requests"), z("requests_count"), 100.0), 4).alias("request_failure_rate_pct"),
        rnd(z("estimated_cost_usd", zero2())).alias("cloud_cost_usd"))


def ai_adoption(spark: SparkSession, root: str) -> DataFrame:
    """AI adoption and AI versus non-AI customer revenue per segment and industry."""
    wh = warehouse(spark, root)
    rev = wh.fact_revenue.groupBy("customer_id").agg(F.sum("net_revenue_usd").alias("rev"))
    c = (wh.customers.select("customer_id", "customer_segment", "industry", "is_ai_customer")
         .join(rev.hint("merge"), "customer_id", "left").withColumn("rev", F.coalesce("rev", zero2())))
    ai = F.col("is_ai_customer") == F.lit(True)
    not_ai = ~F.coalesce(ai, F.lit(False))
    g = (c.groupBy("customer_segment", "industry")
         .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(ai, 1)).alias("ai_customers"),
              F.sum("rev").alias("total"), F.sum(F.when(ai, F.col("rev"))).alias("ai_rev"),
              F.sum(F.when(not_ai, F.col("rev"))).alias("non_ai_rev"),
              F.avg(F.when(ai, F.col("rev").cast("double"))).alias("avg_ai"),
              F.avg(F.when(not_ai, F.col("rev").cast("double"))).alias("avg_non_ai")))
    return g.select("customer_segment", "industry", F.col("customers").cast("long"),
                    F.col("ai_customers").cast("long"),
                    F.round(ratio("ai_customers", "customers", 100.0), 2).alias("ai_adoption_pct"),
                    rnd("total").alias("total_revenue_usd"),
                    rnd(F.coalesce("ai_rev", zero2())).alias("ai_revenue_usd"),
                    rnd(F.coalesce("non_ai_rev", zero2())).alias("non_ai_revenue_usd"),
                    F.round("avg_ai", 2).alias("avg_ai_customer_revenue"),
                    F.round("avg_non_ai", 2).alias("avg_non_ai_customer_revenue"))


def product_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of all customers buying each product, with revenue and penetration rank."""
    wh = warehouse(spark, root)
    total = wh.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    p = (wh.fact_revenue.groupBy("product_code")
         .agg(F.count_distinct("customer_id").alias("customers"), F.sum("net_revenue_usd").alias("rev")))
    return (p.crossJoin(F.broadcast(total))
            .join(wh.products.select("product_code", "product_name", "product_family"), "product_code", "left")
            .select("product_code", "product_name", "product_family", F.col("customers").cast("long"),
                    F.col("total_customers").cast("long"),
                    F.round(ratio("customers", "total_customers", 100.0), 2).alias("penetration_pct"),
                    rnd("rev").alias("revenue_usd"),
                    F.rank().over(Window.orderBy(F.col("customers").desc())).cast("int").alias("penetration_rank")))
