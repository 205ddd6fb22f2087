"""Copy-on-write merges, splits of small classes and saved models."""

from __future__ import annotations

import pytest
from stratum.sources.merging import MergeFailed, merge_into, stored_table


def test_merge_rewrites_only_buckets_with_changes(spark, tmp_path):
    folder, schema = str(tmp_path / "t"), "id string, n int, note string"
    rows = [(f"K-{i:04d}", i, None) for i in range(400)]
    assert stored_table(spark, folder) is None
    first = merge_into(spark, folder, spark.createDataFrame(rows, schema), ["id"], digits=2)
    assert first == {"inserted": 400, "updated": 0, "buckets_rewritten": 4, "rows": 400}
    assert merge_into(spark, folder, spark.createDataFrame(rows, schema), ["id"], digits=2)["buckets_rewritten"] == 0
    news = [("K-0105", None, "gone"), ("K-0106", 106, None), ("K-0999", 1, "new")]
    later = merge_into(spark, folder, spark.createDataFrame(news, schema), ["id"], digits=2)
    assert later == {"inserted": 1, "updated": 1, "buckets_rewritten": 2, "rows": 401}
    want = {r[0]: r for r in rows} | {r[0]: r for r in news}
    assert sorted(tuple(r) for r in stored_table(spark, folder).collect()) == sorted(want.values())
    with pytest.raises(MergeFailed):
        merge_into(spark, folder, spark.createDataFrame([("K-1", 1, None), ("K-1", 2, None)], schema), ["id"], digits=2)
    with pytest.raises(MergeFailed):
        merge_into(spark, folder, spark.createDataFrame([("K-1", 1)], "id string, n int"), ["id"])
    assert stored_table(spark, folder).count() == 401
