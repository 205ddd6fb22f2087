"""Stored tables that change by copy-on-write merges.

A table is kept in buckets of neighbouring keys, each in a folder of its own.  A merge
compares the incoming rows with the stored ones, writes only the buckets that hold
new or changed rows to new folders, and then replaces the small file that lists the
current folder of each bucket.  Records are mostly corrected soon after they arrive
and their ids grow with time, so most buckets of a large table stay as they are.
Readers see the old or the new version, never a mixture, and an interrupted merge
leaves the old one in place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.files import read_text, write_text

CURRENT = "_BUCKETS"


class MergeFailed(RuntimeError):
    """The incoming rows or the written version break the table's key."""


def _manifest(spark: SparkSession, folder: str) -> dict | None:
    text = read_text(spark, f"{folder}/{CURRENT}")
    return json.loads(text) if text else None


def _read(spark: SparkSession, folder: str, manifest: dict, buckets: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(manifest["schema"])
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{manifest['buckets'][b]}/_bucket={b}" for b in buckets])


def stored_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of a stored table, or None before the first merge."""
    manifest = _manifest(spark, folder)
    return None if manifest is None else _read(spark, folder, manifest, list(manifest["buckets"]))


def bucket_of(key: str, digits: int) -> Column:
    """A folder name shared by all keys that differ in their last ``digits`` characters only."""
    text = F.col(key).cast("string")
    return F.hex(F.xxhash64(F.substr(text, F.lit(1), F.greatest(F.length(text) - digits, F.lit(0)))))


def merge_into(spark: SparkSession, folder: str, rows: DataFrame, keys: list[str], digits: int = 6) -> dict:
    """Insert or replace ``rows`` in the table below ``folder`` and switch to the new version.

    ``keys`` together tell rows apart; the first decides the bucket.  Stored rows whose
    keys don't come in again stay.  Returns the numbers of inserted, updated and
    all rows, and of buckets rewritten.  Rows equal to the stored ones change nothing: if
    there are no others, no version is written.  Columns may not change between merges.
    """
    known = _manifest(spark, folder)
    if known and known["schema"] != json.loads(rows.schema.json()):
        raise MergeFailed(f"{folder}: the columns differ from the stored ones")
    manifest = known or {"schema": json.loads(rows.schema.json()), "buckets": {}}
    columns = rows.columns
    bucketed = rows.withColumn("_bucket", bucket_of(keys[0], digits))
    before = _read(spark, folder, manifest, list(manifest["buckets"]))
    digest = F.xxhash64(*[c for c in columns if c not in keys]).alias("_digest")
    compared = bucketed.withColumn("_new", digest).join(before.select(*keys, digest), keys, "left")
    changed = compared.where(~F.col("_new").eqNullSafe(F.col("_digest")))
    version = f"v-{uuid.uuid4().hex}"
    changed = changed.select(*columns, "_bucket", F.col("_digest").isNull().alias("_inserted"))
    changed.write.parquet(f"{folder}/{version}/changes")
    changed = spark.read.schema(changed.schema).parquet(f"{folder}/{version}/changes")

    touched = {r["_bucket"]: r for r in changed.groupBy("_bucket").agg(
        F.count("*").alias("rows"), F.count_if("_inserted").alias("inserted")).collect()}
    inserted, updated = (sum(r["inserted"] for r in touched.values()), sum(r["rows"] - r["inserted"] for r in touched.values()))
    if touched:
        old = _read(spark, folder, manifest, [b for b in touched if b in manifest["buckets"]])
        kept = old.join(changed.select(*keys), keys, "left_anti").withColumn("_bucket", bucket_of(keys[0], digits))
        (changed.drop("_inserted").unionByName(kept).repartition("_bucket", *keys).write.partitionBy("_bucket")
         .parquet(f"{folder}/{version}/table"))
        manifest["buckets"] |= {b: f"{version}/table" for b in touched}
        written = _read(spark, folder, manifest, list(touched))
        repeated = written.groupBy(*keys).count().where("count > 1").count()
        if repeated or written.count() != old.count() + inserted:
            raise MergeFailed(f"{folder}: {repeated} repeated keys, or rows are lost; the stored version stays current")
        write_text(spark, f"{folder}/{CURRENT}", json.dumps(manifest))
    return {"inserted": inserted, "updated": updated, "buckets_rewritten": len(touched),
            "rows": _read(spark, folder, manifest, list(manifest["buckets"])).count()}
