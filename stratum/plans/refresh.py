"""One run of the whole warehouse: raw, staging, dimension, facts, external facts, views.

Every step writes its layer below the target folder before the next one starts and
adds a record to the audit table.  A failing step is recorded and ends the run.  A
second run over the same files appends nothing and leaves every layer as it was.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.plans import external, ingest
from stratum.plans.context import warehouse
from stratum.sources.landed import LANDED_TABLES

AUDIT = ("run_id string, step_number int, step string, status string, rows_read long, rows_inserted long, "
         "rows_rejected long, error_message string, finished_at timestamp")

#: What a step reports: rows read, inserted and rejected.
Counts = tuple[int, int, int]


def _raw(spark: SparkSession, root: str, out_dir: str, table: str) -> Counts:
    read = warehouse(spark, root).landed(table).count()
    inserted = ingest.append_raw(spark, root, os.path.join(out_dir, "raw"), table)["inserted"]
    return read, inserted, 0


def _staging(spark: SparkSession, root: str, out_dir: str) -> Counts:
    rejected = ingest.write_staging(spark, root, out_dir).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    passed = sum(spark.read.parquet(os.path.join(out_dir, "staging", t)).count() for t in LANDED_TABLES)
    return passed + rejected, passed, rejected


def _customers(spark: SparkSession, root: str, out_dir: str) -> Counts:
    merged = ingest.merge_customer_dimension(spark, root, os.path.join(out_dir, "customers"))
    lost = merged["rows_lost_to_unknown_country_or_region"]
    return spark.read.parquet(os.path.join(out_dir, "staging", "accounts")).count(), merged["rows"], lost


def _fact(spark: SparkSession, root: str, out_dir: str, table: str, fact: str, place: int) -> Counts:
    wh = warehouse(spark, root)
    customers = ingest.read_current(spark, os.path.join(out_dir, "customers"))
    read = spark.read.parquet(os.path.join(out_dir, "staging", table)).count()
    loaded = _written(wh.keyed(getattr(wh, fact), place, customers), os.path.join(out_dir, "facts", fact))
    return read, loaded, read - loaded


def _external(spark: SparkSession, root: str, out_dir: str, name: str, parse: Callable, load: Callable) -> Counts:
    read = parse(spark, root).count()
    loaded = _written(load(spark, root), os.path.join(out_dir, "facts", name))
    return read, loaded, read - loaded


def _view(spark: SparkSession, root: str, out_dir: str, name: str, view: Callable) -> Counts:
    rows = _written(view(spark, root), os.path.join(out_dir, "views", name))
    return rows, rows, 0


def _written(df: DataFrame, path: str) -> int:
    """Write a layer and return its rows, counted while they are written."""
    counted = Observation()
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return counted.get["rows"]


def refresh(spark: SparkSession, root: str, out_dir: str,
            views: dict[str, Callable[[SparkSession, str], DataFrame]]) -> DataFrame:
    """Run all steps in order and return the audit records of this run.

    ``views`` maps names to functions of (spark, root); they run last.  The first
    error is written to the audit table and raised again.
    """
    steps: list[tuple[str, Callable[..., Counts], tuple]] = [(f"raw {t}", _raw, (t,)) for t in LANDED_TABLES]
    steps += [("staging", _staging, ()), ("customer dimension", _customers, ())]
    steps += [(f"{fact}", _fact, (table, fact, place)) for table, fact, place in (
        ("revenue_txns", "fact_revenue", 2), ("subscriptions", "fact_subscription", 1),
        ("cloud_usage", "fact_usage", 2), ("support_tickets", "fact_tickets", 1))]
    steps += [(name, _external, (name, parse, load)) for name, parse, load in (
        ("fact_indicator", external.parse_world_bank_payloads, external.indicator_fact),
        ("fact_weather", external.parse_weather_payloads, external.weather_fact),
        ("fact_fx_rate", external.parse_fx_payloads, external.fx_fact))]
    steps += [(f"view {name}", _view, (name, view)) for name, view in views.items()]

    run_id, audit = uuid.uuid4().hex, os.path.join(out_dir, "audit", "refresh")
    for number, (name, step, arguments) in enumerate(steps, 1):
        def record(status: str, counts: tuple, error: str | None = None) -> None:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            spark.createDataFrame([(run_id, number, name, status, *counts, error, now)], AUDIT).coalesce(1).write.mode(
                "append").parquet(audit)

        try:
            counts = step(spark, root, out_dir, *arguments)
        except Exception as error:
            record("FAILED", (None, None, None), str(error)[:ingest.ERROR_TEXT_LIMIT])
            raise
        record("SUCCESS", counts)
    return spark.read.schema(AUDIT).parquet(audit).where(F.col("run_id") == run_id).orderBy("step_number")
