"""Landing, raw append, staging, dimension merge, fact loads and the gated rebuild.

Each job has a query form, returning the rows that describe its outcome, and
where the job changes stored tables a writer form that takes the output folder
as an argument.  Writers build a new version folder and switch a small pointer
file to it only after the version validates, so a failed or interrupted run
leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import flag_is_valid, parse_flag, record_hash
from stratum.operators.ranking import global_order
from stratum.operators.spread import by_key
from stratum.plans.context import warehouse
from stratum.plans.warehouse import LANDING_ORDER, passes_staging
from stratum.sources.files import exists, read_text, write_text
from stratum.sources.landed import BUSINESS, KEYS, LANDED_TABLES
from stratum.sources.merging import merge_into

FLAG_COLUMNS = {"accounts": "is_ai_customer", "subscriptions": "auto_renew"}
ERROR_TEXT_LIMIT = 2000


def business_columns(table: str) -> list[str]:
    return [c for c, _ in BUSINESS[table]]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------- landing
def ingest_landed_batches(spark: SparkSession, root: str) -> DataFrame:
    """One status row per landed file of the five sources: rows read and unparseable flags."""
    wh = warehouse(spark, root)
    frames = []
    for table in LANDED_TABLES:
        df = wh.landed(table)
        flag = FLAG_COLUMNS.get(table)
        bad = F.count(F.when(~flag_is_valid(flag), 1)) if flag else F.lit(0)
        frames.append(df.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_read"), bad.alias("invalid_flags"))
                      .select(F.lit(table).alias("source_table"), "src_file",
                              F.col("rows_read").cast("long"), F.col("invalid_flags").cast("long"),
                              F.when(F.col("invalid_flags") > 0, "REJECTED").otherwise("LOADED").alias("status")))
    return _union(frames)


def typed_raw(df: DataFrame, table: str, run_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Landed rows with flags as booleans and lineage columns (source file, run, time, record hash)."""
    cols = business_columns(table)
    flag = FLAG_COLUMNS.get(table)
    out = df.withColumn("_record_hash", record_hash(cols))
    if flag:
        out = out.withColumn(flag, parse_flag(flag))
    return out.select(*cols, "src_file", "src_line", "landed_at",
                      F.col("src_file").alias("_source_file"), F.lit(run_id).alias("_run_id"),
                      F.lit(ingested_at).cast("timestamp").alias("_ingested_at"), "_record_hash")


def land_batches(spark: SparkSession, root: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Write the raw layer of every loaded file, and an audit record per source, under ``out_dir``.

    A file with any unparseable flag is rejected whole; the audit record carries
    the count and five example values.  A repeated run replaces the raw layer and
    adds its own audit records.  Returns the per-file status rows.
    """
    wh = warehouse(spark, root)
    run_id = run_id or uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status = ingest_landed_batches(spark, root)
    audits = []
    for table in LANDED_TABLES:
        df = wh.landed(table)
        rejected = status.where((F.col("source_table") == table) & (F.col("status") == "REJECTED")).select("src_file")
        loaded = df.join(rejected, "src_file", "left_anti")
        typed_raw(loaded, table, run_id, now).write.mode("overwrite").parquet(os.path.join(out_dir, "raw", table))
        flag = FLAG_COLUMNS.get(table)
        examples = ([r[0] for r in df.where(~flag_is_valid(flag)).select(flag).distinct().limit(5).collect()]
                    if flag else [])
        counts = status.where(F.col("source_table") == table).agg(
            F.sum("rows_read").alias("read"),
            F.sum(F.when(F.col("status") == "LOADED", F.col("rows_read"))).alias("inserted"),
            F.sum(F.when(F.col("status") == "REJECTED", F.col("rows_read"))).alias("rejected")).first()
        error = (f"unparseable flag values, e.g. {examples}" if examples else None)
        audits.append((run_id, table, "FAILED" if counts["rejected"] else "SUCCESS", int(counts["read"] or 0),
                       int(counts["inserted"] or 0), int(counts["rejected"] or 0),
                       error[:ERROR_TEXT_LIMIT] if error else None, now))
    audit = spark.createDataFrame(audits, "run_id string, source_table string, status string, rows_read long, "
                                          "rows_inserted long, rows_rejected long, error_message string, "
                                          "finished_at timestamp")
    audit.write.mode("append").parquet(os.path.join(out_dir, "audit", "pipeline_run"))
    return status


def raw_record_hash(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 fingerprint of the business columns of every landed revenue row."""
    df = warehouse(spark, root).landed("revenue_txns").dropDuplicates(["src_file", "src_line"])
    return df.select("transaction_id", "src_file", "src_line",
                     record_hash(business_columns("revenue_txns")).alias("record_hash"))


def flag_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw flag spelling of accounts and subscriptions with how it coerces and how often."""
    wh = warehouse(spark, root)
    frames = []
    for table, column in FLAG_COLUMNS.items():
        frames.append(wh.landed(table).groupBy(F.col(column).alias("raw_value"))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), "raw_value",
                              parse_flag("raw_value").alias("parsed"), flag_is_valid("raw_value").alias("valid"),
                              F.col("row_count").cast("long")))
    return _union(frames)


# ------------------------------------------------------------------ raw append
def append_plan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Per landed (src_file, src_line): copies, and how many are inserted or skipped and why.

    The first row of every key is found with a partial aggregate (a hot key
    collapses map-side) and joined back, so no key's rows meet in one window.
    """
    key = KEYS[table]
    df = warehouse(spark, root).landed(table)
    rows = df.groupBy(key, "landed_at", "src_file", "src_line").agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy(key).agg(F.min(F.struct(*LANDING_ORDER)).alias("f"))
    j = rows.join(first, key, "inner")
    is_first = ((F.col("landed_at") == F.col("f.landed_at")) & (F.col("src_file") == F.col("f.src_file"))
                & (F.col("src_line") == F.col("f.src_line")))
    same_file = (F.col("landed_at") == F.col("f.landed_at")) & (F.col("src_file") == F.col("f.src_file"))
    ins = F.when(is_first, 1).otherwise(0)
    return j.select(key, "landed_at", "src_file", "src_line", "copies", ins.alias("inserted"),
                    F.when(same_file, F.col("copies") - ins).otherwise(0).alias("skipped_in_file"),
                    F.when(same_file, 0).otherwise(F.col("copies")).alias("skipped_existing"))


def incremental_append_raw(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, inserted and skipped (inside a file / already loaded) per source table."""
    frames = []
    for table in LANDED_TABLES:
        p = append_plan(spark, root, table)
        frames.append(p.agg(F.sum("copies").alias("rows_read"), F.sum("inserted").alias("rows_inserted"),
                            F.sum("skipped_in_file").alias("skipped_in_file"),
                            F.sum("skipped_existing").alias("skipped_existing"))
                      .select(F.lit(table).alias("source_table"),
                              *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ["rows_read", "rows_inserted", "skipped_in_file", "skipped_existing"]]))
    return _union(frames)


def append_raw(spark: SparkSession, root: str, raw_dir: str, table: str) -> dict:
    """Append the earliest row of every key not yet in ``raw_dir/table``; idempotent on re-run.

    Returns before / inserted / after counts and fails when after != before + inserted.
    """
    key = KEYS[table]
    path = os.path.join(raw_dir, table)
    wh = warehouse(spark, root)
    candidates = wh.raw(table) if table != "accounts" else wh.landed(table).transform(
        lambda d: d.join(append_plan(spark, root, table).where(F.col("inserted") == 1)
                         .select("src_file", "src_line"), ["src_file", "src_line"], "left_semi")
        .dropDuplicates(["src_file", "src_line"]))
    existing = spark.read.parquet(path) if exists(spark, path) else None
    before = existing.count() if existing is not None else 0
    new = candidates if existing is None else candidates.join(existing.select(key).distinct(), key, "left_anti")
    new = new.select(*business_columns(table), "src_file", "src_line", "landed_at").persist()
    inserted = new.count()
    if inserted:
        new.write.mode("append").parquet(path)
    _audit_files(wh.landed(table), new, table, os.path.join(raw_dir, "_audit"))
    new.unpersist()
    after = spark.read.parquet(path).count() if exists(spark, path) else 0
    if after != before + inserted:
        raise RuntimeError(f"{table}: {after} rows after append, expected {before} + {inserted}")
    return {"table": table, "before": before, "inserted": inserted, "after": after}


def _audit_files(landed: DataFrame, new: DataFrame, table: str, audit_dir: str) -> None:
    """Add an audit record for each file that this run took rows from, or that no run has seen yet."""
    spark = landed.sparkSession
    counts = (landed.groupBy("src_file").agg(F.count("*").alias("rows_read"))
              .join(new.groupBy("src_file").agg(F.count("*").alias("rows_inserted")), "src_file", "left"))
    if exists(spark, audit_dir):
        seen = spark.read.parquet(audit_dir).where(F.col("source_table") == table).select("src_file").distinct()
        counts = (counts.join(seen.withColumn("seen", F.lit(True)), "src_file", "left")
                  .where("rows_inserted is not null or seen is null").drop("seen"))
    counts.select(F.lit(table).alias("source_table"), "src_file", "rows_read", F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
                  F.current_timestamp().alias("finished_at")).coalesce(1).write.mode("append").parquet(audit_dir)


# --------------------------------------------------------------------- staging
def stage_and_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row rejected by staging with the first rule it breaks."""
    wh = warehouse(spark, root)
    frames = []
    for table in LANDED_TABLES:
        q = wh.quarantine(table)
        frames.append(q.select(F.lit(table).alias("source_table"), F.col(KEYS[table]).alias("record_key"),
                               "src_file", "src_line", "reason"))
    return _union(frames)


def write_staging(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write staging tables (passing rows, raw columns) and the quarantine; return counts per reason."""
    wh = warehouse(spark, root)
    for table in LANDED_TABLES:
        wh.staged(table).write.mode("overwrite").parquet(os.path.join(out_dir, "staging", table))
    q = stage_and_quarantine(spark, root)
    q.write.mode("overwrite").parquet(os.path.join(out_dir, "staging", "quarantine"))
    return q.groupBy("source_table", "reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))


# ------------------------------------------------------------------- dimension
def upsert_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension from every accepted account row (fresh build, keys 1..n)."""
    return warehouse(spark, root).numbered_customers


def _publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make a written version the current one."""
    write_text(spark, f"{folder}/_CURRENT", version)


def publish_version(df: DataFrame, folder: str, *partition_by: str, options: dict[str, str] | None = None) -> str:
    """Write a frame as a new version of a stored table and switch to it; older versions stay readable."""
    version = f"v-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(f"{folder}/{version}")
    _publish(df.sparkSession, folder, version)
    return version


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of a stored table, or None before the first."""
    version = read_text(spark, f"{folder}/_CURRENT")
    return spark.read.parquet(f"{folder}/{version}") if version else None


def merge_customer_dimension(spark: SparkSession, root: str, dim_dir: str) -> dict:
    """Merge accepted customers into the stored dimension as a new version, then switch to it.

    Existing customers keep their surrogate key and signup date; attributes are
    replaced by the latest accepted row (an update to null sticks); new
    customers get keys after the current maximum, in order of first acceptance.
    """
    wh = warehouse(spark, root)
    incoming = wh.numbered_customers
    existing = read_current(spark, dim_dir)
    if existing is None:
        merged = incoming
    else:
        old = existing.select("customer_id", F.col("customer_key").alias("_old_key"),
                              F.col("signup_date").alias("_old_signup"),
                              F.col("first_loaded_at").alias("_old_first"), F.lit(True).alias("_exists"))
        max_key = existing.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
        j = incoming.join(old, "customer_id", "left")
        fresh, _ = global_order(j.where(F.col("_exists").isNull()), [F.col("customer_key").asc()], rn="_new_rank")
        j = (j.where(F.col("_exists").isNotNull()).withColumn("_new_key", F.lit(None).cast("long"))
             .unionByName(fresh.withColumn("_new_key", F.col("_new_rank") + F.lit(max_key)).drop("_new_rank")))
        updated = j.select(
            F.coalesce("_old_key", "_new_key").cast("long").alias("customer_key"), "customer_id", "customer_name",
            "industry", "customer_segment", "country_code", "region_code", "employee_band", "annual_revenue_band",
            "acquisition_channel",
            F.when(F.col("_exists"), F.col("_old_signup")).otherwise(F.col("signup_date")).alias("signup_date"),
            "customer_status", "is_ai_customer",
            F.when(F.col("_exists"), F.col("_old_first")).otherwise(F.col("first_loaded_at")).alias("first_loaded_at"),
            "updated_at")
        kept = existing.join(incoming.select("customer_id"), "customer_id", "left_anti").select(*updated.columns)
        merged = updated.unionByName(kept)
    version = f"v-{uuid.uuid4().hex}"
    merged.write.parquet(os.path.join(dim_dir, version))
    written = spark.read.parquet(os.path.join(dim_dir, version))
    dupes = written.groupBy("customer_id").count().where(F.col("count") > 1).count()
    if dupes:
        raise RuntimeError(f"customer dimension version {version} has {dupes} repeated customers")
    _publish(spark, dim_dir, version)
    lost = (wh.staged("accounts").join(wh.accepted_accounts.select("src_file", "src_line"),
                                       ["src_file", "src_line"], "left_anti").count())
    return {"version": version, "rows": written.count(), "rows_lost_to_unknown_country_or_region": lost}


# ----------------------------------------------------------------------- facts
def load_revenue_fact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue fact: staged transactions with resolved customer, product, region and currency."""
    wh = warehouse(spark, root)
    return wh.keyed(wh.fact_revenue, 2)


def load_subscription_fact(spark: SparkSession, root: str) -> DataFrame:
    """Subscription fact: staged contracts with resolved customer and product, flag parsed."""
    wh = warehouse(spark, root)
    return wh.keyed(wh.fact_subscription, 1)


def load_cloud_usage_fact(spark: SparkSession, root: str) -> DataFrame:
    """Usage fact: staged usage with resolved customer, product, region and (where known) datacenter."""
    wh = warehouse(spark, root)
    return wh.keyed(wh.fact_usage, 2)


def load_support_ticket_fact(spark: SparkSession, root: str) -> DataFrame:
    """Ticket fact: staged tickets with resolved customer and (where known) product."""
    wh = warehouse(spark, root)
    return wh.keyed(wh.fact_tickets, 1)


def write_facts(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write the four facts; revenue and usage partitioned by month of their date."""
    wh = warehouse(spark, root)
    out = {}
    specs = [("fact_revenue", load_revenue_fact, "transaction_date"), ("fact_cloud_usage", load_cloud_usage_fact, "usage_date"),
             ("fact_subscription", load_subscription_fact, None), ("fact_support_ticket", load_support_ticket_fact, None)]
    for name, load, date_col in specs:
        w = df = load(spark, root)
        writer = None
        if date_col:
            w = df.withColumn("month", F.date_format(date_col, "yyyy-MM"))
            writer = w.hint("rebalance", "month").write.partitionBy("month")
        else:
            writer = w.write
        writer.mode("overwrite").parquet(os.path.join(out_dir, "warehouse", name))
        out[name] = spark.read.parquet(os.path.join(out_dir, "warehouse", name)).count()
    return out


MONEY = ["net_revenue_usd", "estimated_cost_usd", "gross_profit_usd"]


def merged_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All columns of every transaction after its corrections in landing order; only the money columns change."""
    wh = warehouse(spark, root)
    tasks = wh.tasks("revenue_txns")
    rows = (by_key(wh.landed("revenue_txns"), "src_file", "src_line", tasks=tasks).dropDuplicates(["src_file", "src_line"])
            .where(passes_staging("revenue_txns")))
    rows = (wh.with_customers("revenue_txns", rows, wh.customers.select("customer_id"), "left_semi")
            .join(wh.small(wh.products.select("product_code"), "products"), "product_code", "left_semi")
            .join(wh.small(wh.regions.select("region_code"), "regions"), "region_code", "left_semi")
            .join(wh.small(wh.currencies, "currencies"), "currency_code", "left_semi"))
    order = F.struct(*[F.col(c) for c in LANDING_ORDER])
    columns = business_columns("revenue_txns")
    g = by_key(rows, "transaction_id", tasks=tasks).groupBy("transaction_id").agg(
        F.min_by(F.struct(*[c for c in columns[1:] if c not in MONEY]), order).alias("first"),
        F.max_by(F.struct(*MONEY), order).alias("last"), F.count(F.lit(1)).alias("versions"))
    return g.select("transaction_id", *[F.col(f"{'last' if c in MONEY else 'first'}.{c}") for c in columns[1:]], "versions")


def merge_revenue_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with the money columns of their last valid record."""
    return merged_revenue(spark, root).select("transaction_id", "transaction_date", "customer_id", "product_code", *MONEY, "versions")


def write_merged_revenue(spark: SparkSession, root: str, fact_dir: str) -> dict:
    """Merge all corrected transactions into the stored revenue fact; a repeated run changes nothing.

    Two different rows for one transaction inside one file are an error.
    """
    df = warehouse(spark, root).landed("revenue_txns").dropDuplicates(["src_file", "src_line"])
    clash = (df.groupBy("transaction_id", "src_file")
             .agg(F.count_distinct(record_hash(business_columns("revenue_txns"))).alias("n"))
             .where(F.col("n") > 1).count())
    if clash:
        raise RuntimeError(f"{clash} transactions have two different rows inside one file")
    return merge_into(spark, fact_dir, merged_revenue(spark, root), ["transaction_id"])


def rebuild_gates(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts of a from-scratch rebuild of the usage fact."""
    wh = warehouse(spark, root)
    landed = wh.landed("cloud_usage").agg(F.count(F.lit(1)).alias("landed_rows"),
                                          F.count(F.when(F.col("usage_id").isNull(), 1)).alias("null_keys"))
    raw = wh.raw("cloud_usage").agg(F.count(F.lit(1)).alias("source_rows"),
                                    F.count(F.when(passes_staging("cloud_usage"), 1)).alias("staged_rows"))
    fact = wh.fact_usage.agg(F.count(F.lit(1)).alias("fact_rows"),
                             F.count_distinct("usage_id").alias("fact_distinct_keys"))
    row = landed.crossJoin(raw).crossJoin(fact)
    ok = ((F.col("source_rows") > 0) & (F.col("null_keys") == 0) & (F.col("staged_rows") == F.col("source_rows"))
          & (F.col("fact_rows") == F.col("staged_rows")) & (F.col("fact_rows") == F.col("fact_distinct_keys")))
    return row.select(*[F.col(c).cast("long") for c in ["landed_rows", "source_rows", "null_keys", "staged_rows",
                                                         "fact_rows", "fact_distinct_keys"]],
                      ok.alias("published"))


def rebuild_cloud_fact_gated(spark: SparkSession, root: str) -> DataFrame:
    """One row of rebuild gates and whether the rebuilt usage fact would be published."""
    return rebuild_gates(spark, root)


def publish_cloud_fact(spark: SparkSession, root: str, fact_dir: str) -> dict:
    """Build the usage fact as a new version; switch to it only when every gate passes."""
    gates = rebuild_gates(spark, root).first().asDict()
    version = f"v-{uuid.uuid4().hex}"
    path = os.path.join(fact_dir, version)
    load_cloud_usage_fact(spark, root).write.parquet(path)
    written = spark.read.parquet(path)
    recheck = written.count() == gates["fact_rows"] == written.select("usage_id").distinct().count()
    published = bool(gates["published"]) and recheck
    if published:
        previous = read_text(spark, f"{fact_dir}/_CURRENT")
        _publish(spark, fact_dir, version)
        if read_current(spark, fact_dir).count() != gates["fact_rows"]:
            write_text(spark, f"{fact_dir}/_CURRENT", previous or "")
            raise RuntimeError(f"{fact_dir}: rows are missing after the switch; the previous version is current again")
    write_text(spark, f"{fact_dir}/{version}.gates.json",
               json.dumps({**gates, "published": published, "recheck": recheck}))
    return {**gates, "published": published, "version": version if published else None}


# ------------------------------------------------------------------ refresh
def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Row propagation per entity from landed rows to raw, staging, warehouse and the 360 view."""
    from stratum.plans.customer import customer_360

    wh = warehouse(spark, root)
    entities = [("customers", "accounts", wh.customers), ("subscriptions", "subscriptions", wh.fact_subscription),
                ("revenue", "revenue_txns", wh.fact_revenue), ("cloud_usage", "cloud_usage", wh.fact_usage),
                ("support_tickets", "support_tickets", wh.fact_tickets)]
    frames = []
    for entity, table, fact in entities:
        key = KEYS[table]
        landed = wh.landed(table).agg(F.count(F.lit(1)).alias("landed_rows"),
                                      F.count_distinct(key).alias("raw_rows"))
        staged = wh.staged(table).agg(F.count_distinct(key).alias("staged_rows"))
        whs = fact.agg(F.count(F.lit(1)).alias("warehouse_rows"))
        if entity == "customers":
            c360 = customer_360(spark, root).agg(F.count(F.lit(1)).alias("customer_360_rows"))
        else:
            c360 = spark.range(1).select(F.lit(None).cast("long").alias("customer_360_rows"))
        row = landed.crossJoin(staged).crossJoin(whs).crossJoin(c360)
        ok = ((F.col("raw_rows") == F.col("staged_rows")) & (F.col("staged_rows") == F.col("warehouse_rows"))
              & (F.col("customer_360_rows").isNull() | (F.col("customer_360_rows") == F.col("warehouse_rows"))))
        frames.append(row.select(F.lit(entity).alias("entity"),
                                 *[F.col(c).cast("long") for c in ["landed_rows", "raw_rows", "staged_rows",
                                                                    "warehouse_rows", "customer_360_rows"]],
                                 F.coalesce(ok, F.lit(False)).alias("propagation_ok")))
    return _union(frames)
