"""Distributed ordering, percentile, rank and Kendall helpers against brute-force equivalents."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from stratum.operators.ranking import global_order, ntile_from_rn, with_ntile, with_rank


def _rows(n=257, seed=3):
    rnd = random.Random(seed)
    # ties, nulls and a hot value included on purpose
    return [(i, rnd.choice([None, 0.0, 0.0, 0.0, 1.5, rnd.random() * 100]), rnd.randint(0, 3)) for i in range(n)]


def test_global_order_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, v double, g int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours, n = global_order(df.withColumn("c", F.col("g").cast("long")), order, sum_cols=["c"], rn="rn",
                           num_partitions=5)
    w = Window.orderBy(*order)
    ref = df.withColumn("rn_ref", F.row_number().over(w)).withColumn(
        "cum_ref", F.sum("g").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    j = ours.join(ref, "id").collect()
    assert n == 257
    assert all(r["rn"] == r["rn_ref"] and r["cum_c"] == r["cum_ref"] for r in j)


def test_global_order_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, v double")
    out, n = global_order(df, [F.col("v").asc()], rn="rn", num_partitions=3)
    assert n == 0 and out.count() == 0


def test_ntile_matches_builtin(spark):
    for n in (1, 2, 3, 7, 10, 101):
        df = spark.createDataFrame([(i,) for i in range(n)], "id long")
        for k in (4, 5):
            ours = with_ntile(df, [F.col("id").asc()], k, "q", num_partitions=3)
            ref = df.withColumn("q_ref", F.ntile(k).over(Window.orderBy("id")))
            assert all(r["q"] == r["q_ref"] for r in ours.join(ref, "id").collect())


def test_ntile_formula_small_case(spark):
    rows = spark.range(3).select(ntile_from_rn(F.col("id") + 1, 3, 2).alias("q")).collect()
    assert [r.q for r in rows] == [1, 1, 2]


def test_rank_with_ties_and_nulls(spark):
    df = spark.createDataFrame(_rows(), "id long, v double, g int")
    for desc, nulls_first in [(True, False), (True, True), (False, False)]:
        ours = with_rank(df, "v", "rk", descending=desc, nulls_first=nulls_first, num_partitions=4)
        col = F.col("v")
        o = (col.desc_nulls_first() if nulls_first else col.desc_nulls_last()) if desc else col.asc_nulls_last()
        ref = df.withColumn("rk_ref", F.rank().over(Window.orderBy(o)))
        assert all(r["rk"] == r["rk_ref"] for r in ours.join(ref, "id").collect())


def _kendall_brute(xs, ys):
    pts = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    nc = nd = tx = ty = 0
    for (x1, y1), (x2, y2) in itertools.combinations(pts, 2):
        dx, dy = x1 - x2, y1 - y2
        if dx == 0 and dy == 0:
            continue
        if dx == 0:
            tx += 1
        elif dy == 0:
            ty += 1
        elif dx * dy > 0:
            nc += 1
        else:
            nd += 1
    den = math.sqrt((nc + nd + tx) * (nc + nd + ty))
    return len(pts), ((nc - nd) / den if den else None)
