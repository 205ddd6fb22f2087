"""Parsers of raw API payloads: World Bank indicators, daily weather and exchange rates.

Bodies are JSON text as received.  Parsing is done with Spark's JSON functions
on the executors; every source keeps, per natural key, the record from the
latest fetch (greatest fetched_at, then payload_id), so re-fetches with revised
values replace earlier ones.  Bodies that are truncated, error responses or lack
the expected block yield no rows and are listed by ``payload_problems``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WB_RECORD = ("array<struct<indicator:struct<id:string,value:string>,country:struct<id:string,value:string>,"
             "countryiso3code:string,date:string,value:string>>")
WEATHER_BODY = ("struct<daily:struct<time:array<string>,temperature_2m_mean:array<string>,"
                "temperature_2m_max:array<string>,temperature_2m_min:array<string>,"
                "precipitation_sum:array<string>,wind_speed_10m_max:array<string>>>")
FX_BODY = "array<struct<base:string,quote:string,rate:string,date:string>>"

# JSON parsing is lenient about truncated bodies only in failing them as a whole.
JSON_OPTS = {"mode": "PERMISSIVE"}


def _latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def world_bank_records(payloads: DataFrame) -> DataFrame:
    """Every indicator record of successful World Bank payloads (before picking the latest)."""
    wb = payloads.where((F.col("source") == "worldbank") & (F.col("http_status") == 200))
    records = F.from_json(F.get_json_object("body", "$[1]"), WB_RECORD, JSON_OPTS)
    exploded = wb.select("payload_id", "fetched_at", F.posexplode_outer(records).alias("pos", "r"))
    name = F.col("r.indicator.value")
    return exploded.where(F.col("r").isNotNull()).select(
        F.col("r.countryiso3code").alias("country_code"),
        F.col("r.country.value").alias("country_name"),
        F.col("r.indicator.id").alias("indicator_code"),
        F.when(name.isNull() | (F.trim(name) == ""), F.col("r.indicator.id")).otherwise(name).alias("indicator_name"),
        F.expr("try_cast(r.date AS INT)").alias("year_number"),
        F.expr("try_cast(r.value AS DECIMAL(30,8))").alias("indicator_value"),
        "payload_id", "fetched_at", "pos")


def parse_world_bank(payloads: DataFrame) -> DataFrame:
    """One row per (country_code, indicator_code, year_number), latest fetch winning."""
    recs = world_bank_records(payloads).where(F.col("country_code").isNotNull()
                                              & F.col("indicator_code").isNotNull()
                                              & F.col("year_number").isNotNull())
    latest = _latest(recs, ["country_code", "indicator_code", "year_number"],
                     [F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("pos").desc()])
    return latest.select("country_code", "country_name", "indicator_code", "indicator_name",
                         F.col("year_number").cast("int"), "indicator_value", F.col("payload_id").cast("long"))


def weather_days(payloads: DataFrame) -> DataFrame:
    """Every day of successful weather payloads (before picking the latest)."""
    w = payloads.where((F.col("source") == "weather") & (F.col("http_status") == 200))
    parsed = w.select("payload_id", "fetched_at",
                      F.split("request_key", "/").getItem(1).alias("datacenter_code"),
                      F.from_json("body", WEATHER_BODY, JSON_OPTS).alias("b"))
    d = parsed.where(F.col("b.daily").isNotNull() & F.col("b.daily.time").isNotNull())
    zipped = F.arrays_zip(
        F.col("b.daily.time").alias("t"), F.col("b.daily.temperature_2m_mean").alias("mean"),
        F.col("b.daily.temperature_2m_max").alias("mx"), F.col("b.daily.temperature_2m_min").alias("mn"),
        F.col("b.daily.precipitation_sum").alias("pr"), F.col("b.daily.wind_speed_10m_max").alias("wd"))
    days = d.select("payload_id", "fetched_at", "datacenter_code", F.explode(zipped).alias("x"))

    def num(c, p, s):
        return F.expr(f"try_cast(x.{c} AS DECIMAL({p},{s}))")

    return days.select(
        "datacenter_code", F.expr("try_cast(x.t AS DATE)").alias("weather_date"),
        num("mean", 8, 3).alias("mean_temperature_c"), num("mx", 8, 3).alias("max_temperature_c"),
        num("mn", 8, 3).alias("min_temperature_c"), num("pr", 12, 3).alias("precipitation_mm"),
        num("wd", 12, 3).alias("wind_speed_kmh"), "payload_id", "fetched_at")


def parse_weather(payloads: DataFrame) -> DataFrame:
    """One row per (datacenter_code, weather_date), latest successful fetch winning."""
    days = weather_days(payloads).where(F.col("weather_date").isNotNull() & F.col("datacenter_code").isNotNull())
    latest = _latest(days, ["datacenter_code", "weather_date"],
                     [F.col("fetched_at").desc(), F.col("payload_id").desc()])
    return latest.select("datacenter_code", "weather_date", "mean_temperature_c", "max_temperature_c",
                         "min_temperature_c", "precipitation_mm", "wind_speed_kmh")


def parse_fx(payloads: DataFrame) -> DataFrame:
    """One USD rate per (rate_date, currency_code); latest fetch, then later position, wins."""
    fx = payloads.where((F.col("source") == "fx") & (F.col("http_status") == 200))
    items = fx.select("payload_id", "fetched_at",
                      F.posexplode(F.from_json("body", FX_BODY, JSON_OPTS)).alias("pos", "x"))
    rate = F.expr("try_cast(x.rate AS DECIMAL(30,12))")
    one = F.lit(1).cast("decimal(1,0)")
    norm = items.select(
        "payload_id", "fetched_at", "pos",
        F.expr("try_cast(x.date AS DATE)").alias("rate_date"),
        F.when(F.col("x.base") == "USD", F.col("x.quote")).when(F.col("x.quote") == "USD", F.col("x.base"))
        .alias("currency_code"),
        F.when(F.col("x.base") == "USD", F.when(rate != 0, one / rate))
        .when(F.col("x.quote") == "USD", rate).cast("decimal(18,10)").alias("rate_to_usd"))
    norm = norm.where(F.col("currency_code").isNotNull() & F.col("rate_date").isNotNull())
    latest = _latest(norm, ["rate_date", "currency_code"],
                     [F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("pos").desc()])
    return latest.select("rate_date", "currency_code", F.lit("USD").alias("base_currency"), "rate_to_usd")


def payload_problems(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no rows, with the first reason that applies."""
    body = F.try_parse_json("body")
    kind = lambda path: F.schema_of_variant(F.try_variant_get(body, path, "variant"))
    items = lambda path: F.try_variant_get(body, path, "array<variant>")
    block = {"worldbank": "$[1]", "weather": "$.daily", "fx": "$"}
    usable = {
        "worldbank": F.exists(items("$[1]"), lambda v: F.schema_of_variant(v).startswith("OBJECT")),
        "weather": F.size(F.coalesce(items("$.daily.time"), F.array().cast("array<variant>"))) > 0,
        "fx": F.exists(items("$"), lambda v: F.coalesce(
            (F.try_variant_get(v, "$.base", "string") == "USD") | (F.try_variant_get(v, "$.quote", "string") == "USD"),
            F.lit(False)))}
    per_source = lambda checks: reduce(lambda other, s: F.when(F.col("source") == s, F.coalesce(
        checks[s], F.lit(False))).otherwise(other), checks, F.lit(False))
    there = {s: kind(path).startswith("OBJECT" if s == "weather" else "ARRAY") for s, path in block.items()}
    reason = (F.when(~F.col("source").isin(*block), "unknown source").when(F.col("http_status") != 200, "error status")
              .when(body.isNull(), "truncated body").when(~per_source(there), "missing record block")
              .when(~per_source(usable), "no records"))
    return (payloads.select("payload_id", "source", "request_key", "fetched_at", "http_status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
