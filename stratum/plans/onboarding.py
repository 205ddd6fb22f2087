"""Taking over the data of a second source system whose ids clash with the ones in use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.ranking import global_order
from stratum.operators.spread import spread_join
from stratum.plans.ingest import business_columns, publish_version
from stratum.sources.landed import KEYS, SchemaMismatch

#: Prefix and least number of digits of each table's ids.
ID_FORMATS = {"accounts": ("CUST-", 8), "subscriptions": ("SUB-", 10), "revenue_txns": ("TXN-", 12),
              "cloud_usage": ("USE-", 12), "support_tickets": ("TKT-", 11)}


class UnmappedReference(ValueError):
    """A delivered row refers to a customer that was not delivered."""


def check_delivered(df: DataFrame, table: str) -> None:
    """Fail when a delivered extract misses a declared column or has others."""
    declared = business_columns(table)
    missing, extra = [c for c in declared if c not in df.columns], [c for c in df.columns if c not in declared]
    if missing or extra:
        raise SchemaMismatch(f"{table}: missing columns {missing}, unexpected columns {extra}")


def formatted_id(number: Column, prefix: str, width: int) -> Column:
    digits = number.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits))


def continued_ids(delivered: DataFrame, in_use: DataFrame, table: str) -> DataFrame:
    """(old_id, new_id) of every delivered row: numbers after the greatest in use, in the order of the old ids."""
    key = KEYS[table]
    number = F.regexp_replace(key, r"\D", "").try_cast("decimal(38,0)")
    greatest = in_use.agg(F.coalesce(F.max(number), F.lit(0))).first()[0]
    ordered, _ = global_order(delivered.select(F.col(key).alias("old_id")), [F.col("old_id").asc()], rn="place")
    new = F.col("place").cast("decimal(38,0)") + F.lit(int(greatest)).cast("decimal(38,0)")
    return ordered.select("old_id", formatted_id(new, *ID_FORMATS[table]).alias("new_id"))


def onboarded(delivered: dict[str, DataFrame], in_use: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The delivered extracts with ids that continue those in use, and every customer reference carried along.

    Each frame keeps its columns and gains ``old_id``.  Fails on undeclared columns and on
    references to customers that were not delivered.
    """
    for table, df in delivered.items():
        check_delivered(df, table)
    customers = continued_ids(delivered["accounts"], in_use["accounts"], "accounts")
    found = {}
    for table, df in delivered.items():
        key = KEYS[table]
        ids = customers if table == "accounts" else continued_ids(df, in_use[table], table)
        renamed = df.join(ids.withColumnRenamed("old_id", key), key).withColumnsRenamed({key: "old_id", "new_id": key})
        if table != "accounts":
            mapping = customers.select(F.col("old_id").alias("customer_id"), F.col("new_id").alias("_customer"))
            renamed = spread_join(renamed, mapping, "customer_id", key, "left")
            lost = renamed.where("_customer is null").select("customer_id").limit(5).collect()
            if lost:
                raise UnmappedReference(f"{table} refers to customers without a new id, e.g. {[r[0] for r in lost]}")
            renamed = renamed.drop("customer_id").withColumnRenamed("_customer", "customer_id")
        found[table] = renamed.select("old_id", *df.columns)
    return found


def id_mapping(remapped: dict[str, DataFrame]) -> DataFrame:
    """Old and new id of every remapped row, and the new id of the customer it refers to."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("source_table"), "old_id", F.col(KEYS[table]).alias("new_id"),
                  F.col("customer_id").alias("new_customer_id")) for table, df in remapped.items()])


def write_onboarded(delivered: dict[str, DataFrame], in_use: dict[str, DataFrame], out_dir: str) -> None:
    """Store the remapped extracts with all other columns unchanged."""
    for table, df in onboarded(delivered, in_use).items():
        publish_version(df.drop("old_id"), f"{out_dir}/{table}")
