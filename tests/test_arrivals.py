"""Files that land while a session runs, and micro-batches that are replayed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stratum.plans.catalog import VIEWS
from stratum.plans.ingest import append_raw
from stratum.sources.files import content, read_text, write_text
from stratum.sources.landed import LANDED_TABLES

LANDED_UNTIL = "2025-01-01"


@pytest.fixture
def two_waves(spark, root_tiny):
    """A folder with the rows landed before 2025, and a function that lands the others."""
    root = tempfile.mkdtemp(prefix="stratum-waves-")
    for name in os.listdir(root_tiny):
        if name.endswith(".parquet"):
            df = spark.read.parquet(os.path.join(root_tiny, name))
            early = F.col("landed_at") < LANDED_UNTIL if name[:-8] in LANDED_TABLES else F.lit(True)
            df.where(early).write.parquet(os.path.join(root, name))

    def land():
        for table in LANDED_TABLES:
            df = spark.read.parquet(os.path.join(root_tiny, f"{table}.parquet"))
            df.where(F.col("landed_at") >= LANDED_UNTIL).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))

    return root, land


def test_layers_see_files_that_land_later(spark, root_tiny, two_waves):
    root, land = two_waves
    raw = "file://" + tempfile.mkdtemp(prefix="stratum-raw-")
    counts = lambda folder: [VIEWS[v](spark, folder).count() for v in ("load_revenue_fact", "upsert_customer_dimension")]
    before, first = counts(root), append_raw(spark, root, raw, "revenue_txns")
    land()
    after, second = counts(root), append_raw(spark, root, raw, "revenue_txns")
    assert all(a > b for a, b in zip(after, before)) and after == counts(root_tiny)
    assert second["before"] == first["inserted"] and second["inserted"] > 0
    assert append_raw(spark, root, raw, "revenue_txns")["inserted"] == 0


def test_layers_see_a_replaced_file_of_equal_size(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("a")
    os.utime(path, (1_000_000_000, 1_000_000_000))
    before = content(spark, str(tmp_path))
    path.write_text("b")
    after = content(spark, str(tmp_path))
    assert before[:2] == after[:2] and before != after and content(spark, str(tmp_path / "none")) == (0, 0, 0)


def test_small_files_round_trip(spark):
    path = "file://" + tempfile.mkdtemp(prefix="stratum-files-") + "/a/_CURRENT"
    assert read_text(spark, path) is None
    for text in ("v-1", "é v-2"):
        write_text(spark, path, text)
        assert read_text(spark, path) == text
