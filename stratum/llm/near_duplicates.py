"""Near-duplicate documents by HyperMinHash banding and exact verification.

A document is the set of its distinct five-word shingles.  Equal sets are joined
first.  Each remaining set is summarised in 128 registers: its shingle hashes
fall into buckets, and a register keeps the leading-zero count and ten mantissa
bits of the smallest hash in its bucket.  Four registers form a band of exactly
64 bits; documents with an equal band are candidates.  Sets with fewer than 64
shingles use their smallest hashes instead, as many as any similar set must
share, so nothing is left to chance there.

Candidates are compared with the smallest document of their band, first by the
registers, then on the full sets.  Where a band still holds documents that are
not connected, those are compared with all its other members in blocks of
bounded size.  Large groups of copies therefore cost one comparison a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.storage import stored
from stratum.llm.textarrays import grams, mix, slices, words_of

WORDS = 5
#: Shared shingles as a percentage of all shingles of two linked documents.
SIMILARITY = 75
REGISTERS, BAND = 128, 4
#: Smallest set of each level; a level hashes every shingle with so many functions.
LEVELS, FUNCTIONS = (0, 64, 256, 1024), (0, 16, 4, 1)
MANTISSA = 10
#: Two different minima share an octave in about three of ten cases, then one of 2**MANTISSA steps.
COLLISION = 0.3 / 2**MANTISSA
#: The estimate from 128 registers has a standard error of 0.04; pairs five of them below the threshold are dropped.
LEAST_ESTIMATE = SIMILARITY / 100 - 0.2
BLOCK = 512


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of one document's word hashes."""
    return np.unique(grams(hashes, min(WORDS, len(hashes)))) if len(hashes) else hashes


def level_of(n: int) -> int:
    return sum(n >= x for x in LEVELS) - 1


def registers(found: np.ndarray, level: int) -> np.ndarray:
    """The compressed minima of a set; 0 marks an empty bucket."""
    count = FUNCTIONS[level]
    seeds = np.arange(count, dtype=np.uint64)[:, None]
    bits = np.uint64(count.bit_length() - 1)
    hashes = mix(found[None, :] + seeds * np.uint64(0xA0761D6478BD642F)) >> bits
    if count > 1:
        hashes |= seeds << (np.uint64(64) - bits)
    hashes = np.sort(hashes, axis=None)
    width = np.uint64(64 - (REGISTERS.bit_length() - 1))
    edges = np.arange(REGISTERS, dtype=np.uint64) << width
    at = np.searchsorted(hashes, edges)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (least >> width == edges >> width)
    part, power = np.frexp((least & ((np.uint64(1) << width) - np.uint64(1))).astype(np.float64))
    zeros = int(width) - power
    steps = np.clip((part - 0.5) * 2 * 2**MANTISSA, 0, 2**MANTISSA - 1).astype(np.int64)
    return np.where(filled, zeros * 2**MANTISSA + steps + 1, 0).astype(np.uint16)


def minima(found: np.ndarray, level: int) -> np.ndarray:
    """Values of which two similar sets share at least one: the smallest hashes, or bands of packed registers."""
    if level == 0:
        n = len(found)
        return found[:n - -(-n * SIMILARITY // 100) + 1]
    return registers(found, level).view(np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.struct([("level", pa.int32()), ("minima", pa.list_(pa.int64()))])
    for batch in slices(batches):
        words, out = words_of(batch.column("text")), []
        for a, b in zip(words.rows[:-1], words.rows[1:]):
            found = shingles(words.hashes[a:b])
            n = len(found)
            levels = [{"level": level, "minima": minima(found, level).view(np.int64)}
                      for level in sorted({level_of(n), level_of(n * 100 // SIMILARITY)}) if n]
            out.append((n, found.sum(dtype=np.uint64).view(np.int64) if n else 0,
                        np.bitwise_xor.reduce(mix(found)).view(np.int64) if n else 0, levels))
        n, total, crossed, levels = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(total, pa.int64()),
             pa.array(crossed, pa.int64()), pa.array(levels, pa.list_(kinds))],
            names=["doc_id", "n_shingles", "set_sum", "set_xor", "levels"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        found = [shingles(words.hashes[a:b]).view(np.int64) for a, b in zip(words.rows[:-1], words.rows[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))],
                                         names=["doc_id", "shingles"])


def linked(table: pa.Table) -> pa.Table:
    """Edges that connect the similar documents of one block.

    Rows with ``asks`` are compared with all rows that are not yet connected with them.
    """
    ids = table.column("doc_id").to_numpy()
    asks = table.column("asks").to_numpy()
    group = {c: c for c in table.column("component").to_pylist()}
    component = table.column("component").to_numpy()
    lists = table.column("shingles").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    begins = np.r_[0, np.cumsum(sizes)]
    _, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    marks = np.zeros(len(codes) + 1, dtype=np.int32)

    def root(c: int) -> int:
        while group[c] != c:
            c = group[c]
        return c

    edges = []
    for i in np.flatnonzero(asks):
        own = codes[begins[i]:begins[i + 1]]
        marks[own] = 1
        shared = np.add.reduceat(marks[codes], begins[:-1])
        marks[own] = 0
        for j in np.flatnonzero(shared * (100 + SIMILARITY) >= SIMILARITY * (sizes + sizes[i])):
            p, q = root(component[i]), root(component[j])
            if p != q:
                group[max(p, q)] = min(p, q)
                edges.append((ids[i], ids[j]))
    a, b = zip(*edges) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked where at least 75 % of their joint shingles are shared;
    ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    that document.  With fewer than five words the whole text is one shingle.
    Null, empty and blank texts have no shingles and stand alone.  Rows that
    repeat a doc_id count as one document.  A row without doc_id gets a null
    component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = stored(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_sum long, set_xor long, "
                     "levels array<struct<level: int, minima: array<long>>>"))
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(signatures.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.min_by("levels", "doc_id").alias("levels")))
    sketches = classes.where("first is not null").select(F.col("first").alias("doc_id"), F.inline("levels"))
    bands = _bands(sketches)

    buckets = bands.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("members > 1")
    distinct = buckets.groupBy("leader", "members", "who").agg(F.min("key").alias("key")).drop("who")
    members = stored(bands.join(distinct, "key"))
    involved = stored(members.select("doc_id").distinct())

    pairs = (members.where("doc_id <> leader").groupBy("doc_id", "leader")
             .agg(F.max("level").alias("level"), F.max("members").alias("members")))
    close = stored(_estimated(pairs, sketches.join(involved, "doc_id", "left_semi")))
    sets = stored(texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"))

    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") * 4 / BLOCK)).alias("block")
    stars = close.select("doc_id", "leader", block)
    asked = stars.select(F.col("leader").alias("doc_id"), "leader", "block", F.lit(True).alias("asks")).distinct()
    stars = stars.withColumn("asks", F.lit(False)).unionByName(asked).withColumn("component", F.col("doc_id"))
    edges = stored(_verified(stars, sets, ["leader", "block"]))
    components = stored(connected_components(edges))

    edges = edges.unionByName(_verified(_unsettled(members, components), sets, ["key", "row", "column"]))
    components = connected_components(edges)
    members_of = classes.join(components, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    return (signatures.drop("levels").join(members_of, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))))


def _bands(sketches: DataFrame) -> DataFrame:
    """One key for each band with a filled register, and for each of the smallest hashes of a small set."""
    each = sketches.select("doc_id", "level", F.posexplode("minima").alias("band", "value"))
    key = F.when(F.col("level") == 0, F.col("value")).otherwise(F.xxhash64("level", "band", "value"))
    return each.where("level = 0 or value <> 0").select("doc_id", "level", key.alias("key"))


def _registers(packed: str) -> Column:
    """The 16-bit registers of packed bands."""
    parts = lambda band: F.array(*(F.shiftrightunsigned(band, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(BAND)))
    return F.flatten(F.transform(packed, parts))


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs whose registers allow the wanted similarity; sets without registers pass."""
    left = sketches.select("doc_id", "level", F.col("minima").alias("our_minima"))
    right = sketches.select(F.col("doc_id").alias("leader"), "level", F.col("minima").alias("their_minima"))
    both = pairs.join(left, ["doc_id", "level"]).join(right, ["leader", "level"]).select(
        "doc_id", "leader", "members", "level", _registers("our_minima").alias("ours"),
        _registers("their_minima").alias("theirs"))
    used = F.size(F.filter(F.zip_with("ours", "theirs", lambda x, y: x + y), lambda s: s > 0))
    equal = F.size(F.filter(F.zip_with("ours", "theirs", lambda x, y: (x == y) & (x > 0)), lambda e: e))
    estimate = (equal / used - COLLISION) / (1 - COLLISION)
    return both.where((F.col("level") == 0) | (estimate >= LEAST_ESTIMATE)).select("doc_id", "leader", "members")


def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks of bands whose documents are not all connected.

    Documents outside the leader's component (rows) meet all members (columns) but
    the leader, with which they were compared before.
    """
    lead = components.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    known = (members.where("members > 2").join(components, F.col("doc_id") == F.col("node"), "left").drop("node")
             .join(lead, "leader", "left")
             .where("doc_id <> leader")
             .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                     F.coalesce("main", "leader").alias("main")))
    sizes = known.groupBy("key").agg(F.count("*").alias("all"), F.count_if(F.col("component") != F.col("main"))
                                     .alias("apart")).where("apart > 0")
    rows, columns = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("apart", "all"))
    placed = known.join(sizes, "key").withColumn("hash", F.xxhash64("doc_id")).select(
        "key", "doc_id", "component", "main", rows.alias("rows"), columns.alias("columns"), "hash")
    asking = placed.where("component <> main").select(
        "key", "doc_id", "component", F.pmod("hash", "rows").cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), F.lit(True).alias("asks"))
    asked = placed.select(
        "key", "doc_id", "component", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
        F.pmod("hash", "columns").cast("int").alias("column"), F.lit(False).alias("asks"))
    return asking.unionByName(asked)


def _verified(blocks: DataFrame, sets: DataFrame, by: list[str]) -> DataFrame:
    return (blocks.join(sets, "doc_id").select(*by, "doc_id", "component", "asks", "shingles")
            .groupBy(*by).applyInArrow(linked, "a long, b long"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
