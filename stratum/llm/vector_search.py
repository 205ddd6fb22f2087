"""Nearest neighbours of vectors by multi-index hashing over learned binary codes.

A rotation learned from a sample turns each vector into 64 bits, so that close vectors
differ in few of them.  The rows are dealt into blocks, and each block indexes its codes
eight times, by each byte.  Codes within ``r`` bits of a query agree with it in some byte up to
``r / 8`` bits (the pigeonhole principle), so probing the byte values that near retrieves every
code within the radius.  What is retrieved is ranked by the true distance.

The radius is learned too: the neighbours of a few queries are searched among all rows with
the widest radius, and the radius is what holds nearly all of them.  A query
that finds fewer than the wanted neighbours in a block widens its radius there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored

BITS, BYTES = 64, 8
#: Vectors that the rotation is learned from, at most; the choice is by hash of the id.
SAMPLE = 10_000
ROUNDS = 30
#: Queries whose exact neighbours set the radius, and the share of these neighbours it holds.
JUDGES, HELD = 200, 0.98
#: Expected rows and queries of a block.
BLOCK = 8192
WIDEN = 4

_ONES = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)
#: Differing bits of every two bytes.
_APART = _ONES[np.arange(256)[:, None] ^ np.arange(256)[None, :]]


def learned_rotation(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation (dimensions x bits) whose signs lose the least of the sample.

    Where vectors have fewer dimensions than there are bits, more rotations follow from other starts.
    """
    centre = sample.mean(axis=0)
    rows, parts, width = sample - centre, [], sample.shape[1]
    _, axes = np.linalg.eigh(rows.T @ rows)
    for start in range(-(-BITS // width)):
        kept = axes[:, ::-1][:, :min(width, BITS - start * width)]
        flat = rows @ kept
        turn, _ = np.linalg.qr(np.random.default_rng(start).normal(size=(kept.shape[1],) * 2))
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = left @ right
        parts.append(kept @ turn)
    return centre, np.hstack(parts)


def codes(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The code of each vector as eight bytes."""
    return np.packbits((vectors - centre) @ rotation > 0, axis=1)


class ByteIndexes:
    """One index for each byte of a block's codes: which rows hold which value."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable").T
        self.ends = np.stack([np.cumsum(np.bincount(column, minlength=256)) for column in rows.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        near, spare = divmod(radius, BYTES)
        hit = np.zeros(len(self.rows), dtype=bool)
        for k, value in enumerate(code):
            for probed in np.flatnonzero(_APART[value] <= (near if k <= spare else near - 1)):
                begin = self.ends[k, probed - 1] if probed else 0
                hit[self.order[k, begin:self.ends[k, probed]]] = True
        found = np.flatnonzero(hit)
        return found[_ONES[self.rows[found] ^ code].sum(axis=1) <= radius]


def _searched(k: int, radius: int, centre: np.ndarray, rotation: np.ndarray):
    """A function that finds the nearest rows of one block for each of its queries."""
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        flat = pa.concat_arrays(table.column("vector").chunks).flatten().to_numpy()
        vectors = flat.reshape(len(ids), -1)
        bits = codes(vectors, centre, rotation)
        rows, row_ids, index = vectors[~asks], ids[~asks], ByteIndexes(bits[~asks])
        found = []
        for query, vector, code in zip(ids[asks], vectors[asks], bits[asks]):
            reach = radius
            at = index.within(code, reach)
            while len(at) <= k and reach < BITS:
                reach = min(BITS, reach + WIDEN)
                at = index.within(code, reach)
            at = at[row_ids[at] != query]
            far = np.sqrt(((rows[at] - vector) ** 2).sum(axis=1))
            best = np.lexsort((row_ids[at], far))[:k]
            found.append((np.full(len(best), query), row_ids[at][best], far[best], _ONES[index.rows[at][best] ^ code].sum(axis=1)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score", "bits"])

    return search


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and not all are 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds.

    ``vectors`` has columns vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score, the Euclidean distance; equal distances are ordered by vec_id.  The search is
    approximate: it may miss a neighbour whose code lies outside the radius.  Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id and vectors of another length than most.  Rows that repeat an id count once.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                            F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    usable = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    sizes = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"))
    most = sizes.orderBy(F.desc("n"), "width").first()
    if most is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == most["width"])
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).toArrow()
    sample = pa.concat_arrays(chosen.column("vector").chunks).flatten().to_numpy().reshape(-1, most["width"])
    model = learned_rotation(sample)

    blocks = -(-most["n"] // BLOCK)
    placed = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def ask(asking: DataFrame, count: int, radius: int) -> DataFrame:
        groups = max(1, -(-count // BLOCK))
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        asked = asking.select("vec_id", "vector", F.lit(True).alias("asks"), everywhere,
                              F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group"))
        rows = placed.select("vec_id", "vector", F.lit(False).alias("asks"), "block",
                             F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        found = rows.unionByName(asked).groupBy("block", "group").applyInArrow(
            _searched(k, radius, *model), "query_id long, vec_id long, score double, bits int")
        order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return found.withColumn("rank", order).where(F.col("rank") <= k)

    judges = usable.where("asks").orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(JUDGES)
    radius = ask(judges, JUDGES, BITS).agg(F.percentile("bits", F.lit(HELD))).first()[0]
    return (ask(usable.where("asks"), most["asked"], BITS if radius is None else int(np.ceil(radius)))
            .select("query_id", "rank", "vec_id", "score"))


def document_vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
