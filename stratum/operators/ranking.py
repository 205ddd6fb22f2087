"""Global orderings without a single-task window.

A window with no PARTITION BY sends every row to one task.  The helpers here
number rows in a global order on many tasks instead:

1. range-partition the rows on the ordering and sort inside each partition;
2. one pass over each sorted partition (Arrow batches) gives local row numbers
   and local running sums;
3. the per-partition totals (one small row per partition) become offsets that
   are added back as a literal map lookup, without another shuffle.

The ranged frame is materialised (checkpoint in the cluster's shared folder
when one is configured) so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import checkpoint_dir

PART, LOCAL = "_part", "_local"


def materialize(df: DataFrame) -> DataFrame:
    """Pin the frame's partitions: reliable checkpoint if configured, else a persisted copy."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    pinned = df.persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned


def _num_partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def _local_scan(sum_cols: Sequence[str]):
    def scan(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seen = 0
        running = {c: 0 for c in sum_cols}
        for pdf in batches:
            n = len(pdf)
            pdf[PART] = part
            pdf[LOCAL] = pd.RangeIndex(seen + 1, seen + n + 1).to_numpy(dtype="int64")
            seen += n
            for c in sum_cols:
                vals = pdf[c].fillna(0).astype("int64")
                pdf["_cum_" + c] = vals.cumsum().to_numpy() + running[c]
                if n:
                    running[c] = int(pdf["_cum_" + c].iloc[-1])
            yield pdf

    return scan


def global_order(df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str] = (),
                 rn: str = "rn", num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows 1..n in ``order`` and add inclusive running sums of ``sum_cols``.

    ``order`` must be a total order (add a unique tiebreak column) for the
    numbering to be deterministic.  ``sum_cols`` must be integral (for money,
    pass whole cents).  Returns the frame (columns ``rn`` and ``cum_<c>``) and n.
    """
    parts = _num_partitions(df, num_partitions)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    fields = list(ranged.schema.fields) + [T.StructField(PART, T.IntegerType()),
                                           T.StructField(LOCAL, T.LongType())]
    fields += [T.StructField("_cum_" + c, T.LongType()) for c in sum_cols]
    scanned = materialize(ranged.mapInPandas(_local_scan(list(sum_cols)), T.StructType(fields)))
    aggs = [F.count(F.lit(1)).alias("cnt")] + [F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(c)
                                               for c in sum_cols]
    totals = sorted(scanned.groupBy(PART).agg(*aggs).collect(), key=lambda r: r[PART])
    row_off, sum_off = {}, {c: {} for c in sum_cols}
    acc_rows, acc_sums = 0, {c: 0 for c in sum_cols}
    for r in totals:
        row_off[r[PART]] = acc_rows
        acc_rows += r["cnt"]
        for c in sum_cols:
            sum_off[c][r[PART]] = acc_sums[c]
            acc_sums[c] += int(r[c] or 0)

    def lookup(offsets: dict) -> Column:
        if not offsets:
            return F.lit(0).cast("long")
        pairs = []
        for k, v in offsets.items():
            pairs += [F.lit(k), F.lit(v).cast("long")]
        return F.coalesce(F.element_at(F.create_map(*pairs), F.col(PART)), F.lit(0).cast("long"))

    out = scanned.withColumn(rn, F.col(LOCAL) + lookup(row_off))
    for c in sum_cols:
        out = out.withColumn("cum_" + c, F.col("_cum_" + c) + lookup(sum_off[c]))
    drop = [PART, LOCAL] + ["_cum_" + c for c in sum_cols]
    return out.drop(*drop), acc_rows


def ntile_from_rn(rn: Column, n: int, k: int) -> Column:
    """NTILE(k) of row number ``rn`` among ``n`` rows: sizes differ by one, larger groups first."""
    if n <= 0:
        return F.lit(None).cast("int")
    q, r = divmod(n, k)
    if q == 0:
        return rn.cast("int")
    big = r * (q + 1)
    return (F.when(rn <= big, F.ceil(rn / F.lit(q + 1)))
            .otherwise(F.lit(r) + F.ceil((rn - F.lit(big)) / F.lit(q)))).cast("int")


def with_ntile(df: DataFrame, order: Sequence[Column], k: int, name: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add NTILE(k) over a total ``order`` computed on many tasks."""
    ranked, n = global_order(df, order, rn="_ntile_rn", num_partitions=num_partitions)
    return ranked.withColumn(name, ntile_from_rn(F.col("_ntile_rn"), n, k)).drop("_ntile_rn")


def with_rank(df: DataFrame, value: str, name: str, descending: bool = True,
              nulls_first: bool = False, num_partitions: int | None = None) -> DataFrame:
    """RANK (ties share a rank, gaps after) of ``value`` over all rows.

    Rows are first collapsed to one row per distinct value with its count
    (partial aggregation, so a hot value costs nothing), the distinct values are
    numbered with running counts, and the ranks are joined back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    v = F.col(value)
    if descending:
        o = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        o = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    ordered, _ = global_order(counts, [o], sum_cols=["_ties"], rn="_vrn", num_partitions=num_partitions)
    ranks = ordered.select(F.col(value).alias("_rank_value"),
                           (F.col("cum__ties") - F.col("_ties") + 1).cast("int").alias(name))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left")
    return joined.drop("_rank_value")
