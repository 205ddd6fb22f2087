"""External intelligence: parsed API payloads, their facts and the market, FX and weather views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import band, dbl, ratio, record_hash, rnd
from stratum.operators.timeline import as_of_join
from stratum.plans.context import warehouse
from stratum.plans.ingest import publish_version, read_current
from stratum.sources import payloads as P

DATE_FIRST, DATE_LAST = dt.date(2018, 1, 1), dt.date(2030, 12, 31)

# Indicator codes of the five economic series and the output column each feeds.
INDICATORS = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "SP.POP.TOTL": "population",
    "NY.GDP.PCAP.CD": "gdp_per_capita_usd",
    "IT.NET.USER.ZS": "internet_users_pct",
    "FP.CPI.TOTL.ZG": "inflation_pct",
}
INDICATOR_SCALE = {"gdp_usd": 2, "population": 0, "gdp_per_capita_usd": 2, "internet_users_pct": 4,
                   "inflation_pct": 4}


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).reference("api_payloads")


def parse_world_bank_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed World Bank indicator rows, one per country, indicator and year."""
    return P.parse_world_bank(_payloads(spark, root))


def parse_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily weather rows, one per datacenter and day."""
    return P.parse_weather(_payloads(spark, root))


def payload_problems(spark: SparkSession, root: str) -> DataFrame:
    """API payloads that yield no rows, with the reason."""
    return P.payload_problems(_payloads(spark, root))


def parse_fx_payloads(spark: SparkSession, root: str) -> DataFrame:
    """USD exchange rates, one per currency and business day."""
    return P.parse_fx(_payloads(spark, root))


def write_external_raw(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Store the parsed payload rows with a record hash, as Parquet and as a CSV copy; returns the new versions."""
    parsed = {"world_bank": parse_world_bank_payloads(spark, root), "weather": parse_weather_payloads(spark, root),
              "fx": parse_fx_payloads(spark, root)}
    versions = {}
    for name, rows in parsed.items():
        hashed = rows.withColumn("record_hash", record_hash(rows.columns))
        versions[name] = publish_version(hashed, f"{out_dir}/{name}")
        read_current(spark, f"{out_dir}/{name}").write.option("header", True).csv(f"{out_dir}/{name}_csv/{versions[name]}")
    return versions


def indicator_fact(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of known countries at fact precision, keyed by (country, indicator, year)."""
    wh = warehouse(spark, root)
    codes = wh.countries.select(F.col("world_bank_code").alias("country_code"), F.col("country_code").alias("iso"))
    return (parse_world_bank_payloads(spark, root).join(F.broadcast(codes), "country_code", "inner")
            .select(F.col("iso").alias("country_code"), "indicator_code", "year_number",
                    F.col("indicator_value").cast("decimal(30,8)").alias("indicator_value")))


def weather_fact(spark: SparkSession, root: str) -> DataFrame:
    """Weather of known datacenters on dates of the calendar, values at decimal(6,2)."""
    wh = warehouse(spark, root)
    w = parse_weather_payloads(spark, root)
    return (w.join(F.broadcast(wh.datacenters.select("datacenter_code")), "datacenter_code", "left_semi")
            .where(F.col("weather_date").between(F.lit(DATE_FIRST), F.lit(DATE_LAST)))
            .select("datacenter_code", "weather_date",
                    *[F.col(c).cast("decimal(6,2)").alias(c) for c in
                      ["mean_temperature_c", "max_temperature_c", "min_temperature_c", "precipitation_mm",
                       "wind_speed_kmh"]]))


def fx_fact(spark: SparkSession, root: str) -> DataFrame:
    """USD rates of known currencies on dates of the calendar, rate at decimal(18,8)."""
    wh = warehouse(spark, root)
    fx = parse_fx_payloads(spark, root)
    return (fx.join(F.broadcast(wh.currencies), "currency_code", "left_semi")
            .where(F.col("rate_date").between(F.lit(DATE_FIRST), F.lit(DATE_LAST)))
            .select("rate_date", "currency_code", "base_currency",
                    F.col("rate_to_usd").cast("decimal(18,8)").alias("rate_to_usd")))


def load_external_facts(spark: SparkSession, root: str) -> DataFrame:
    """Rows parsed, loaded and dropped for the indicator, weather and exchange-rate facts."""
    parts = [
        ("economic_indicator", parse_world_bank_payloads(spark, root), indicator_fact(spark, root)),
        ("weather", parse_weather_payloads(spark, root), weather_fact(spark, root)),
        ("fx_rate", parse_fx_payloads(spark, root), fx_fact(spark, root)),
    ]
    rows = None
    for name, parsed, loaded in parts:
        one = (parsed.agg(F.count(F.lit(1)).alias("rows_parsed"))
               .crossJoin(loaded.agg(F.count(F.lit(1)).alias("rows_loaded")))
               .select(F.lit(name).alias("fact_name"), F.col("rows_parsed").cast("long"),
                       F.col("rows_loaded").cast("long"),
                       (F.col("rows_parsed") - F.col("rows_loaded")).cast("long").alias("rows_dropped")))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def fx_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Revenue exposure and exchange-rate volatility per billing currency, with risk score and ranks."""
    wh = warehouse(spark, root)
    rev = (wh.fact_revenue.groupBy("currency_code")
           .agg(F.count(F.lit(1)).alias("txns"), F.count_distinct("customer_id").alias("custs"),
                F.sum("net_revenue_local").alias("local"), F.sum("net_revenue_usd").alias("usd"),
                F.avg(dbl("fx_rate_to_usd")).alias("avg_txn_rate")))
    rate = dbl("rate_to_usd")
    fx = (fx_fact(spark, root).groupBy("currency_code")
          .agg(F.count(F.lit(1)).alias("obs"), F.avg(rate).alias("avg_rate"), F.min(rate).alias("min_rate"),
               F.max(rate).alias("max_rate"), F.stddev_pop(rate).alias("vol")))
    c = (wh.currencies.join(rev, "currency_code", "left").join(fx, "currency_code", "left")
         .withColumn("usd", F.coalesce("usd", F.lit(0).cast("decimal(28,2)")))
         .withColumn("local", F.coalesce("local", F.lit(0).cast("decimal(28,2)"))))
    total = F.sum("usd").over(Window.partitionBy())
    c = (c.withColumn("cv", F.when(F.abs("avg_rate") != 0, F.col("vol") / F.abs("avg_rate") * 100))
         .withColumn("exposure", ratio("usd", total, 100.0)))
    score = (F.lit(0.6) * F.coalesce("exposure", F.lit(0.0))
             + F.lit(0.4) * F.coalesce(F.least(F.col("cv"), F.lit(100.0)), F.lit(0.0)))
    c = c.withColumn("score", score)
    return c.select(
        "currency_code", F.coalesce("txns", F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce("custs", F.lit(0)).cast("long").alias("customer_count"),
        rnd("local").alias("net_revenue_local"), rnd("usd").alias("net_revenue_usd"),
        F.round("avg_txn_rate", 6).alias("average_transaction_fx_rate"),
        F.coalesce("obs", F.lit(0)).cast("long").alias("fx_observation_count"),
        F.round("avg_rate", 6).alias("average_market_fx_rate"), F.round("min_rate", 6).alias("minimum_fx_rate"),
        F.round("max_rate", 6).alias("maximum_fx_rate"), F.round("vol", 6).alias("fx_volatility"),
        F.round("cv", 4).alias("fx_coefficient_variation_pct"), F.round("exposure", 4).alias("revenue_exposure_pct"),
        F.round("score", 4).alias("fx_risk_score"),
        band(F.col("score"), [(40, "Critical"), (25, "High"), (10, "Medium")], "Low").alias("fx_risk_band"),
        F.rank().over(Window.orderBy(F.col("usd").desc())).cast("int").alias("revenue_exposure_rank"),
        F.rank().over(Window.orderBy(F.col("score").desc())).cast("int").alias("fx_risk_rank"))


def fx_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's exchange rate against the latest market rate on or before its date, and the revenue between them."""
    rates = fx_fact(spark, root).select(
        "currency_code", F.col("rate_date").alias("market_rate_date"), F.col("rate_to_usd").alias("market_rate_to_usd"))
    sold = warehouse(spark, root).fact_revenue.select(
        "transaction_id", "transaction_date", "currency_code", "fx_rate_to_usd", "net_revenue_local")
    used, market = dbl("fx_rate_to_usd"), dbl("market_rate_to_usd")
    return as_of_join(sold, rates, "currency_code", "transaction_date", "market_rate_date", "transaction_id").select(
        "transaction_id", "transaction_date", "currency_code", "fx_rate_to_usd", "market_rate_date", "market_rate_to_usd",
        F.datediff("transaction_date", "market_rate_date").alias("rate_age_days"),
        F.when(market != 0, (used - market) / market * 100).alias("deviation_pct"),
        (dbl("net_revenue_local") * dbl(F.col("fx_rate_to_usd") - F.col("market_rate_to_usd"))).alias("revenue_effect_usd"))


def macroeconomic_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per active country: latest economic indicators next to customers and revenue."""
    wh = warehouse(spark, root)
    ind = indicator_fact(spark, root).where(F.col("indicator_value").isNotNull()
                                            & F.col("indicator_code").isin(*INDICATORS))
    latest = (ind.groupBy("country_code", "indicator_code")
              .agg(F.max_by(F.struct("indicator_value", "year_number"), "year_number").alias("v")))
    wide = latest.groupBy("country_code").agg(
        *[F.max(F.when(F.col("indicator_code") == code, F.col("v.indicator_value"))).alias(name)
          for code, name in INDICATORS.items()],
        F.max("v.year_number").alias("latest_economic_year"))
    cust = (wh.customers.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.count(F.when(F.col("is_ai_customer") == F.lit(True), 1)).alias("ai_customers")))
    spent = (wh.fact_revenue.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("txns"), F.sum("net_revenue_usd").alias("net"), F.sum("gross_profit_usd").alias("profit")))
    rev = (spent.join(wh.customers.select("customer_id", "country_code").hint("merge"), "customer_id").groupBy("country_code")
           .agg(F.sum("txns").alias("txns"), F.count(F.lit(1)).alias("rev_custs"), F.sum("net").alias("net"),
                F.sum("profit").alias("profit")))
    c = (wh.countries.where(F.col("active_flag") == F.lit(True)).select("country_code", "country_name")
         .join(cust, "country_code", "left").join(rev, "country_code", "left").join(wide, "country_code", "left"))
    z2 = F.lit(0).cast("decimal(28,2)")
    net = F.coalesce("net", z2)
    return c.select(
        "country_code", "country_name",
        F.coalesce("total_customers", F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce("ai_customers", F.lit(0)).cast("long").alias("ai_customers"),
        F.coalesce("txns", F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce("rev_custs", F.lit(0)).cast("long").alias("revenue_customers"),
        rnd(net).alias("net_revenue_usd"), rnd(F.coalesce("profit", z2)).alias("gross_profit_usd"),
        F.col("latest_economic_year").cast("int"),
        *[rnd(name, INDICATOR_SCALE[name]).alias(name) for name in INDICATORS.values()],
        F.round(ratio(net, "gdp_usd", 1e6), 6).alias("revenue_per_million_gdp"),
        F.round(ratio(net, "population"), 6).alias("revenue_per_capita_usd"),
        F.round(ratio(F.coalesce("ai_customers", F.lit(0)), F.coalesce("total_customers", F.lit(0)), 100.0), 4)
        .alias("ai_customer_adoption_pct"))


def market_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Market opportunity score per country from size, wealth, digital readiness and whitespace."""
    m = macroeconomic_revenue(spark, root).where(
        F.col("gdp_usd").isNotNull() & F.col("population").isNotNull()
        & F.col("gdp_per_capita_usd").isNotNull() & F.col("internet_users_pct").isNotNull())

    def pr(c):
        return F.percent_rank().over(Window.orderBy(F.col(c).asc()))

    s = m.select("country_code", "country_name", "net_revenue_usd", "total_customers",
                 (pr("gdp_usd") * 100).alias("gdp"), (pr("gdp_per_capita_usd") * 100).alias("wealth"),
                 (pr("internet_users_pct") * 100).alias("digital"),
                 ((1 - pr("net_revenue_usd")) * 100).alias("white"),
                 ((1 - pr("total_customers")) * 100).alias("cwhite"))
    score = (F.lit(0.25) * F.col("gdp") + F.lit(0.15) * F.col("wealth") + F.lit(0.20) * F.col("digital")
             + F.lit(0.25) * F.col("white") + F.lit(0.15) * F.col("cwhite"))
    s = s.withColumn("score", score)
    return s.select(
        "country_code", "country_name", "net_revenue_usd", "total_customers",
        F.round("gdp", 2).alias("gdp_score"), F.round("wealth", 2).alias("wealth_score"),
        F.round("digital", 2).alias("digital_score"), F.round("white", 2).alias("whitespace_score"),
        F.round("cwhite", 2).alias("customer_whitespace_score"), F.round("score", 2).alias("market_opportunity_score"),
        band(F.col("score"), [(75, "Strategic Priority"), (60, "High Opportunity"), (40, "Selective Expansion")],
             "Mature / Lower Priority").alias("opportunity_band"),
        F.rank().over(Window.orderBy(F.col("score").desc())).cast("int").alias("opportunity_rank"))


CORRELATIONS = [
    ("temperature_compute_corr", "mean_temperature_c", "compute"),
    ("temperature_cost_corr", "mean_temperature_c", "cost"),
    ("temperature_carbon_corr", "mean_temperature_c", "carbon"),
    ("max_temperature_failure_corr", "max_temperature_c", "failed"),
    ("precipitation_failure_corr", "precipitation_mm", "failed"),
    ("wind_failure_corr", "wind_speed_kmh", "failed"),
]


def weather_cloud_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per datacenter, Pearson correlations between daily weather and daily cloud workload."""
    wh = warehouse(spark, root)
    daily = (wh.fact_usage.where(F.col("datacenter_code").isNotNull())
             .groupBy("datacenter_code", F.col("usage_date").alias("weather_date"))
             .agg(F.sum("compute_hours").alias("compute"), F.sum("estimated_cost_usd").alias("cost"),
                  F.sum("carbon_estimate_kg").alias("carbon"), F.sum("requests_count").alias("req"),
                  F.sum("failed_requests").alias("failed")))
    j = daily.join(weather_fact(spark, root), ["datacenter_code", "weather_date"], "inner")

    def corr(x, y):
        r = F.corr(dbl(x), dbl(y))
        return F.when(~F.isnan(r), r)

    g = j.groupBy("datacenter_code").agg(
        F.count(F.lit(1)).alias("days"), F.sum("compute").alias("compute"), F.sum("cost").alias("cost"),
        F.sum("carbon").alias("carbon"), F.sum("req").alias("req"), F.sum("failed").alias("failed_sum"),
        *[corr(x, y).alias(name) for name, x, y in CORRELATIONS])
    return g.select("datacenter_code", F.col("days").cast("long").alias("observation_days"),
                    rnd("compute").alias("compute_hours"), rnd("cost").alias("estimated_cost_usd"),
                    rnd("carbon").alias("carbon_estimate_kg"), F.col("req").cast("long").alias("requests_count"),
                    F.col("failed_sum").cast("long").alias("failed_requests"),
                    *[F.round(name, 4).alias(name) for name, _, _ in CORRELATIONS])
