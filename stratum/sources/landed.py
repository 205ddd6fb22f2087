"""Declared schemas of the landed extracts and reference tables, and their readers.

Each landed extract is a table of business columns followed by three lineage
columns: ``src_file`` (landing file name), ``src_line`` (line in that file) and
``landed_at`` (arrival time of the file).  Reading a table checks its column
list against the declaration and casts every column to its declared type, so a
renamed, missing or extra column fails the job before any row is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, B, TS, I = T.StringType(), T.DateType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.IntegerType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


LINEAGE = [("src_file", S), ("src_line", L), ("landed_at", TS)]
LINEAGE_COLUMNS = [name for name, _ in LINEAGE]

# Business columns of the five landed extracts, in file order.
BUSINESS = {
    "accounts": [
        ("customer_id", S), ("customer_name", S), ("industry", S), ("customer_segment", S),
        ("country_code", S), ("region_code", S), ("employee_band", S), ("annual_revenue_band", S),
        ("acquisition_channel", S), ("signup_date", D), ("customer_status", S), ("is_ai_customer", S),
    ],
    "subscriptions": [
        ("subscription_id", S), ("customer_id", S), ("product_code", S), ("start_date", D),
        ("end_date", D), ("billing_frequency", S), ("contract_value_usd", dec(18, 2)), ("seats", L),
        ("subscription_status", S), ("auto_renew", S),
    ],
    "revenue_txns": [
        ("transaction_id", S), ("transaction_date", D), ("customer_id", S), ("product_code", S),
        ("region_code", S), ("currency_code", S), ("quantity", dec(18, 4)),
        ("gross_revenue_local", dec(18, 2)), ("discount_local", dec(18, 2)),
        ("net_revenue_local", dec(18, 2)), ("fx_rate_to_usd", dec(18, 8)),
        ("net_revenue_usd", dec(18, 2)), ("estimated_cost_usd", dec(18, 2)),
        ("gross_profit_usd", dec(18, 2)), ("revenue_type", S),
    ],
    "cloud_usage": [
        ("usage_id", S), ("usage_date", D), ("customer_id", S), ("product_code", S),
        ("region_code", S), ("datacenter_code", S), ("compute_hours", dec(18, 4)),
        ("storage_gb", dec(18, 4)), ("network_gb", dec(18, 4)), ("ai_tokens_million", dec(18, 4)),
        ("requests_count", L), ("failed_requests", L), ("estimated_cost_usd", dec(18, 2)),
        ("carbon_estimate_kg", dec(18, 4)),
    ],
    "support_tickets": [
        ("ticket_id", S), ("customer_id", S), ("product_code", S), ("opened_date", D),
        ("closed_date", D), ("severity", S), ("category", S), ("resolution_hours", dec(12, 2)),
        ("sla_target_hours", dec(12, 2)), ("sla_met", B), ("reopened", B),
        ("customer_satisfaction", dec(3, 2)),
    ],
}

# Business key of each landed extract.
KEYS = {
    "accounts": "customer_id",
    "subscriptions": "subscription_id",
    "revenue_txns": "transaction_id",
    "cloud_usage": "usage_id",
    "support_tickets": "ticket_id",
}

LANDED_TABLES = list(BUSINESS)

REFERENCE = {
    "products": [
        ("product_code", S), ("product_name", S), ("product_family", S), ("service_category", S),
        ("pricing_model", S), ("unit_of_measure", S), ("is_ai_service", B), ("active_flag", B),
    ],
    "datacenters": [
        ("datacenter_code", S), ("datacenter_name", S), ("city", S), ("region_code", S),
        ("latitude", dec(9, 6)), ("longitude", dec(9, 6)), ("capacity_mw", dec(12, 2)),
        ("renewable_energy_pct", dec(5, 2)), ("operational_since", D), ("active_flag", B),
    ],
    "countries": [
        ("country_code", S), ("country_name", S), ("world_bank_code", S), ("currency_code", S),
        ("continent", S), ("income_group", S), ("active_flag", B),
    ],
    "market_regions": [
        ("region_code", S), ("region_name", S), ("geography_group", S), ("active_flag", B),
    ],
    "api_payloads": [
        ("payload_id", L), ("source", S), ("request_key", S), ("fetched_at", TS),
        ("http_status", I), ("body", S),
    ],
    "copilot_questions": [
        ("question_id", L), ("asked_at", TS), ("user_ref", S), ("page", S), ("question", S),
    ],
}


class SchemaMismatch(ValueError):
    """A source does not carry exactly its declared columns."""


def declared_columns(name: str) -> list[tuple[str, T.DataType]]:
    if name in BUSINESS:
        return BUSINESS[name] + LINEAGE
    return REFERENCE[name]


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in declared_columns(name)])


def check_columns(df: DataFrame, name: str) -> None:
    """Fail when a source misses a declared column or carries an extra one."""
    declared = [c for c, _ in declared_columns(name)]
    present = df.columns
    missing = [c for c in declared if c not in present]
    extra = [c for c in present if c not in declared]
    if missing or extra:
        raise SchemaMismatch(f"{name}: missing columns {missing}, unexpected columns {extra}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check the column list and cast every column to its declared type, in declared order."""
    check_columns(df, name)
    return df.select([F.col(c).cast(t).alias(c) for c, t in declared_columns(name)])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed or reference table from ``root`` with its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)
