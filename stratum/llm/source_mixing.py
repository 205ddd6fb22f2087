"""Mixing of sources so that every prefix of the result holds them by target weight.

Each source's text is cut into blocks.  Block i of a source with weight w may run
from slot floor(i / w) on and must have run by slot ceil((i + 1) / w).  In every
slot the released block with the earliest deadline runs, which keeps each source
within one block of its share at all times.  The schedule repeats after a fixed
number of slots, so only one short period is worked out from the weights; the
blocks find their slots by a join.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PERIOD = 1024
BLOCK_CHARS = 1 << 18
#: Blocks and documents that one task puts in order, about; a larger source is spread over several lanes.
LANE_BLOCKS, LANE_DOCS = 64, 1 << 12


def quotas(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Slots of each source in a period, by largest remainder, at least one each."""
    period = max(period, 4 * len(weights))
    total = sum(weights.values())
    exact = {s: (period - len(weights)) * w / total for s, w in weights.items()}
    slots = {s: 1 + int(x) for s, x in exact.items()}
    spare = period - sum(slots.values())
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:spare]:
        slots[s] += 1
    return slots


def schedule(slots: dict[str, int]) -> dict[str, list[int]]:
    """The slots in which each source's blocks run during one period."""
    period = sum(slots.values())
    waiting = [(0, -(-period // n), s, 0) for s, n in slots.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    placed: dict[str, list[int]] = {s: [] for s in slots}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, i = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, i))
        _, source, i = heapq.heappop(ready)
        placed[source].append(slot)
        n = slots[source]
        if i + 1 < n:
            heapq.heappush(waiting, ((i + 1) * period // n, -(-(i + 2) * period // n), source, i + 1))
    return placed


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with block, slot and place: ordered by slot and place, the sources are mixed by weight.

    ``weights`` maps sources to positive numbers; without it, and for sources that
    it lacks, a source weighs the square root of its characters (scaled to the
    given weights' sum where there are any).  No row is dropped or repeated: when a
    source ends, the others go on in their own slots.  A text longer than a block
    takes the slots it fills from its source.  A null source counts as "", null
    texts have no length, repeated rows are each placed.  Existing columns named
    block, slot or place are replaced.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("doc.source").cast("string"), F.lit(""))
    names = [c for c in docs.columns if c not in ("block", "slot", "place")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc")).select(
        "doc", source.alias("source"), F.coalesce(F.length("doc.text"), F.lit(0)).cast("long").alias("chars"))
    held = rows.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("docs")).collect()
    sizes = {r["source"]: r["chars"] for r in held}
    lanes = {r["source"]: 1 + max(r["chars"] // (block_chars * LANE_BLOCKS), r["docs"] // LANE_DOCS) for r in held}
    found = {s: max(1, n) ** 0.5 for s, n in sizes.items()}
    scale = sum(weights.values()) / sum(found.values()) if weights and found else 1.0
    wanted = {s: (weights or {}).get(s, found[s] * scale) for s in sizes}
    slots = schedule(quotas(wanted)) if wanted else {}
    period = sum(map(len, slots.values()))
    plan = F.broadcast(spark.createDataFrame(
        [(s, lanes[s], at) for s, at in slots.items()],
        "source string, lanes long, slots array<int>"))

    lane = F.pmod(F.xxhash64("doc.doc_id", "doc.text"), "lanes")
    rows = rows.join(plan, "source").withColumn("lane", lane)
    before = rows.groupBy("source", "lane").agg(F.sum("chars").alias("held")).select(
        "source", "lane", (F.sum("held").over(Window.partitionBy("source").orderBy("lane")) - F.col("held"))
        .alias("before"))
    order = Window.partitionBy("source", "lane").orderBy(F.xxhash64("doc.doc_id"), "doc.doc_id", "doc.text")
    place = (F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars"))
    block = F.floor((F.col("local") + F.col("before")) / block_chars)
    return (rows.withColumn("local", place).join(before, ["source", "lane"]).withColumn("block", block)
            .select("doc.*", "block",
                    (F.floor(F.col("block") / F.size("slots")) * period
                     + F.get("slots", (F.col("block") % F.size("slots")).cast("int"))).alias("slot"),
                    (F.col("local") + F.col("before")).alias("place")))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixed(docs).select("doc_id", "source", "block", "slot", "place")
