"""Raw, staging and star-schema layers built lazily from the landed extracts.

Layer rules:

* raw: per business key, the earliest landed row by (landed_at, src_file,
  src_line).  Later copies, re-sends and corrections never replace it.
* staging: raw rows passing the source rules; every failing row is kept in a
  quarantine frame with the first rule it breaks.
* customer dimension: accepted account rows (valid name, segment, known country
  and region) merged per customer: attributes of the latest accepted row,
  signup date of the earliest, surrogate key in order of first acceptance.
* facts: staged rows whose dimension references resolve by exact match.  Views
  read them without surrogate keys; ``keyed`` adds these for the stored facts.

All frames are lazy; a ``Warehouse`` caches each frame object so a query that
uses a layer twice shares one plan (and Spark may reuse its exchanges).
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import SEGMENTS, SEVERITIES, first_failing, parse_flag
from stratum.operators.ranking import global_order
from stratum.operators.spread import by_key, spread_join
from stratum.sources.files import content
from stratum.sources.landed import BUSINESS, KEYS, LINEAGE_COLUMNS, read_table, table_path

LANDING_ORDER = ["landed_at", "src_file", "src_line"]

# Reference tables are broadcast to the fact side only below this many rows.
SMALL_ROWS = 100_000

# Stored bytes of a landed table for each task that sorts its rows; in memory they take about 13 times as much.
TASK_BYTES = 24 * 2**20


def landing_order() -> list[Column]:
    return [F.col(c).asc() for c in LANDING_ORDER]


def earliest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Earliest landed row of each key (null keys dropped)."""
    w = Window.partitionBy(key).orderBy(*landing_order())
    return (df.filter(F.col(key).isNotNull())
            .withColumn("_first", F.row_number().over(w))
            .filter(F.col("_first") == 1).drop("_first"))


def staging_rules(table: str) -> list[tuple[Column, str]]:
    """Ordered (failure condition, reason) rules of the staging layer."""
    c = F.col

    def missing(name):
        return (c(name).isNull(), f"missing {name}")

    def not_negative(name):
        return (c(name).isNull() | (c(name) < 0), f"invalid {name}")

    if table == "accounts":
        return [missing("customer_name"),
                (~F.coalesce(c("customer_segment").isin(*SEGMENTS), F.lit(False)), "invalid customer_segment")]
    if table == "subscriptions":
        return [missing("customer_id"), missing("product_code"), not_negative("contract_value_usd")]
    if table == "revenue_txns":
        return [missing("transaction_date"), missing("customer_id"), not_negative("net_revenue_usd")]
    if table == "cloud_usage":
        return [missing("usage_date"), missing("customer_id"), not_negative("compute_hours"),
                not_negative("storage_gb"), not_negative("network_gb")]
    if table == "support_tickets":
        return [missing("customer_id"),
                (~F.coalesce(c("severity").isin(*SEVERITIES), F.lit(False)), "invalid severity")]
    raise KeyError(table)


def passes_staging(table: str) -> Column:
    return first_failing(staging_rules(table)).isNull()


class Warehouse:
    """Lazy layers of the warehouse over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._small_ok: dict[str, bool] = {}
        self._tasks: dict[str, int] = {}

    # ---------------------------------------------------------------- sources
    def landed(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def reference(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def small(self, df: DataFrame, name: str) -> DataFrame:
        """Broadcast a reference frame only after checking it holds few rows."""
        if name not in self._small_ok:
            self._small_ok[name] = df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
        return F.broadcast(df) if self._small_ok[name] else df

    @cached_property
    def products(self) -> DataFrame:
        return self.reference("products")

    @cached_property
    def regions(self) -> DataFrame:
        return self.reference("market_regions")

    @cached_property
    def countries(self) -> DataFrame:
        return self.reference("countries")

    @cached_property
    def datacenters(self) -> DataFrame:
        return self.reference("datacenters")

    @cached_property
    def currencies(self) -> DataFrame:
        return self.countries.select("currency_code").where(F.col("currency_code").isNotNull()).distinct()

    def tasks(self, table: str) -> int:
        """Tasks that a landed table needs so that each one's memory stays the same as the table grows."""
        if table not in self._tasks:
            self._tasks[table] = math.ceil(content(self.spark, table_path(self.root, table))[1] / TASK_BYTES)
        return self._tasks[table]

    # -------------------------------------------------------------------- raw
    def raw(self, table: str) -> DataFrame:
        """Earliest landed row per business key (accounts: every distinct landed row)."""
        return self._raw[table]

    @cached_property
    def _raw(self) -> dict:
        out = {}
        for table in BUSINESS:
            df = self.landed(table)
            if table == "accounts":
                out[table] = by_key(df, "src_file", "src_line", tasks=self.tasks(table)).dropDuplicates(["src_file", "src_line"])
            else:
                out[table] = earliest_per_key(by_key(df, KEYS[table], tasks=self.tasks(table)), KEYS[table])
        return out

    # ---------------------------------------------------------------- staging
    def staged(self, table: str) -> DataFrame:
        return self.raw(table).filter(passes_staging(table))

    def quarantine(self, table: str) -> DataFrame:
        """Raw rows failing staging with the first rule they break."""
        return (self.raw(table)
                .withColumn("reason", first_failing(staging_rules(table)))
                .filter(F.col("reason").isNotNull()))

    # -------------------------------------------------------------- dimension
    @cached_property
    def accepted_accounts(self) -> DataFrame:
        codes_c = self.countries.select("country_code").distinct()
        codes_r = self.regions.select("region_code").distinct()
        return (self.staged("accounts")
                .join(self.small(codes_c, "countries"), "country_code", "left_semi")
                .join(self.small(codes_r, "regions"), "region_code", "left_semi"))

    @cached_property
    def _merged_customers(self) -> DataFrame:
        attrs = ["customer_name", "industry", "customer_segment", "country_code", "region_code",
                 "employee_band", "annual_revenue_band", "acquisition_channel", "customer_status",
                 "is_ai_customer"]
        order = F.struct(*[F.col(c) for c in LANDING_ORDER])
        merged = (by_key(self.accepted_accounts, "customer_id", tasks=self.tasks("accounts"))
                  .groupBy("customer_id")
                  .agg(F.min_by(F.struct("signup_date", "landed_at", "src_file", "src_line"), order).alias("first"),
                       F.max_by(F.struct(*attrs, "landed_at"), order).alias("last")))
        return merged.select(
            "customer_id",
            *[F.col("last." + c).alias(c) for c in attrs if c != "is_ai_customer"],
            F.col("first.signup_date").alias("signup_date"),
            parse_flag(F.col("last.is_ai_customer")).alias("is_ai_customer"),
            F.col("first.landed_at").alias("first_loaded_at"),
            F.col("last.landed_at").alias("updated_at"),
            F.col("first.src_file").alias("_first_file"),
            F.col("first.src_line").alias("_first_line"),
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Customer dimension without surrogate key: one row per customer with an accepted account row."""
        return self._merged_customers.drop("_first_file", "_first_line")

    @cached_property
    def numbered_customers(self) -> DataFrame:
        """Customer dimension with its surrogate key; numbering sorts all customers."""
        numbered, _ = global_order(self._merged_customers, [
            F.col("first_loaded_at").asc(), F.col("_first_file").asc(), F.col("_first_line").asc()], rn="customer_key")
        return numbered.select(
            F.col("customer_key").cast("long"), "customer_id", "customer_name", "industry", "customer_segment",
            "country_code", "region_code", "employee_band", "annual_revenue_band", "acquisition_channel",
            "signup_date", "customer_status", "is_ai_customer", "first_loaded_at", "updated_at")

    # ------------------------------------------------------------------ facts
    def _of_known_customers(self, table: str) -> DataFrame:
        return self.with_customers(table, self.staged(table), self.customers.select("customer_id"), "left_semi")

    def with_customers(self, table: str, rows: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
        """Rows of a landed table joined with customers."""
        return spread_join(rows, customers, "customer_id", KEYS[table], how, self.tasks(table))

    def keyed(self, fact: DataFrame, place: int, customers: DataFrame | None = None) -> DataFrame:
        """``fact`` with surrogate keys of the stored (or else of a new) customer dimension as column number ``place``."""
        keys = (self.numbered_customers if customers is None else customers).select("customer_id", "customer_key")
        table = next(t for t, key in KEYS.items() if key == fact.columns[0])
        return self.with_customers(table, fact, keys).select(
            *fact.columns[:place], "customer_key", *fact.columns[place:])

    @cached_property
    def fact_revenue(self) -> DataFrame:
        cols = [c for c, _ in BUSINESS["revenue_txns"]]
        fact = (self._of_known_customers("revenue_txns")
                .join(self.small(self.products.select("product_code"), "products"), "product_code", "left_semi")
                .join(self.small(self.regions.select("region_code"), "regions"), "region_code", "left_semi")
                .join(self.small(self.currencies, "currencies"), "currency_code", "left_semi"))
        return fact.select(*cols)

    @cached_property
    def fact_subscription(self) -> DataFrame:
        fact = (self._of_known_customers("subscriptions")
                .join(self.small(self.products.select("product_code"), "products"), "product_code", "left_semi"))
        return fact.select("subscription_id", "customer_id", "product_code", "start_date",
                           "end_date", "billing_frequency", "contract_value_usd", "seats",
                           "subscription_status", parse_flag("auto_renew").alias("auto_renew"))

    @cached_property
    def fact_usage(self) -> DataFrame:
        cols = [c for c, _ in BUSINESS["cloud_usage"]]
        dcs = self.datacenters.select(F.col("datacenter_code").alias("_dc"))
        fact = (self._of_known_customers("cloud_usage")
                .join(self.small(self.products.select("product_code"), "products"), "product_code", "left_semi")
                .join(self.small(self.regions.select("region_code"), "regions"), "region_code", "left_semi")
                .join(self.small(dcs, "datacenters"), F.col("datacenter_code") == F.col("_dc"), "left")
                .withColumn("datacenter_code", F.col("_dc")).drop("_dc"))
        return fact.select(*cols)

    @cached_property
    def fact_tickets(self) -> DataFrame:
        cols = [c for c, _ in BUSINESS["support_tickets"]]
        prods = self.products.select(F.col("product_code").alias("_pc"))
        fact = (self._of_known_customers("support_tickets")
                .join(self.small(prods, "products"), F.col("product_code") == F.col("_pc"), "left")
                .withColumn("product_code", F.col("_pc")).drop("_pc"))
        return fact.select(*cols)


def lineage_free(table: str) -> list[str]:
    """Business columns of a landed table (lineage columns excluded)."""
    return [c for c, _ in BUSINESS[table] if c not in LINEAGE_COLUMNS]
