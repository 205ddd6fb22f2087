"""Repeated passages by a sparse suffix array over all texts.

A suffix is kept only where its first 39 words hash to the smallest value among
twelve neighbouring positions.  Equal passages keep suffixes at the same places,
and a passage of 50 words keeps at least one.  The suffixes are range-sorted over
many tasks and each is compared with its neighbour; equal neighbours are gathered
into matches, which are then extended word by word to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.llm.storage import stored
from stratum.llm.textarrays import mix, slices, words_of

PREFIX, SPREAD = 39, 12


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` neighbouring words, from runs of doubled length and one overlap."""
    length = 1
    while length < size:
        step = min(length, size - length)
        hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        length += step
    return hashes


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` neighbours."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = pick(values[:-step], values[step:])
        length += step
    return values


def kept_suffixes(prefixes: np.ndarray) -> np.ndarray:
    """Positions that hold the smallest prefix hash of a window."""
    size = min(SPREAD, len(prefixes))
    least = np.pad(sliding(prefixes, size, np.minimum), size - 1)
    return np.flatnonzero(sliding(least, size, np.maximum) == prefixes)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        rows, places, found = [], [], []
        for row in np.flatnonzero(np.diff(words.rows) >= PREFIX):
            prefixes = runs(words.hashes[words.rows[row]:words.rows[row + 1]], PREFIX)
            at = kept_suffixes(prefixes)
            rows.append(np.full(len(at), row))
            places.append(at)
            found.append(prefixes[at])
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                 pa.array(np.concatenate(places).astype(np.int32))], names=["prefix", "doc_id", "at"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of equal neighbours in sorted order; the partition's first and last suffix come as ``edge`` 0 and 1."""
    from pyspark import TaskContext

    part, last = TaskContext.get().partitionId(), None

    def rows(prefix, doc, at, other, other_at, edge):
        n = len(doc)
        return pa.RecordBatch.from_arrays(
            [pa.array(prefix, pa.int64()), pa.array(doc, pa.int64()), pa.array(at, pa.int32()),
             pa.array(other, pa.int64()), pa.array(other_at, pa.int32()), pa.array([part] * n, pa.int32()),
             pa.array([edge] * n, pa.int32())],
            names=["prefix", "doc_id", "at", "other_id", "other_at", "part", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, doc, at = (batch.column(c).to_numpy() for c in ("prefix", "doc_id", "at"))
        if last is None:
            yield rows(prefix[:1], doc[:1], at[:1], [None], [None], 0)
        else:
            prefix, doc, at = (np.r_[x, y] for x, y in zip(last, (prefix, doc, at)))
        same = np.flatnonzero(prefix[1:] == prefix[:-1])
        yield rows(prefix[same], doc[same + 1], at[same + 1], doc[same], at[same], None)
        last = prefix[-1:], doc[-1:], at[-1:]
    if last is not None:
        yield rows(*last, [None], [None], 1)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each wanted place: those before it, nearest first, and those after its prefix."""
    reach = SPREAD - 1
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        ids, out = batch.column("doc_id").to_pylist(), []
        for row, places in enumerate(batch.column("places").to_pylist()):
            own = words.hashes[words.rows[row]:words.rows[row + 1]].view(np.int64)
            out += [(ids[row], at, own[max(0, at - reach):at][::-1], own[at + PREFIX:at + PREFIX + reach])
                    for at in places if at + PREFIX <= len(own)]
        if out:
            doc, at, before, after = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(at, pa.int32()), pa.array(before, pa.list_(pa.int64())),
                 pa.array(after, pa.list_(pa.int64()))], names=["doc_id", "at", "before", "after"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each passage of a document that occurs elsewhere too, in any document.

    Columns: doc_id, first_word and end_word (word numbers, the end excluded),
    n_words, and seen_before (an earlier place has it: smaller doc_id, then smaller
    word number).  Every repeat of 50 or more words is found, one of 39 to 49 words
    may be; an end can fall short by up to eleven words where a third text shares
    only the middle.  A-Z and a-z are equal, white space doesn't matter.  Overlapping
    passages of a document are joined.  Documents without repeats, null and short
    texts have no row; rows without doc_id are left out; repeated rows count once.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = ["prefix", "doc_id", "at"]
    suffixes = stored(texts.mapInArrow(_suffixes, "prefix long, doc_id long, at int"))
    compared = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, "prefix long, doc_id long, at int, other_id long, other_at int, part int, edge int"))
    line = Window.orderBy("part", "edge")
    seams = compared.where("edge is not null").select(
        "edge", "doc_id", "at", F.lag("doc_id").over(line).alias("other_id"), F.lag("at").over(line).alias("other_at"),
        (F.lag("prefix").over(line) == F.col("prefix")).alias("same")).where("edge = 0 and same")
    pairs = compared.where("edge is null").select("doc_id", "at", "other_id", "other_at").unionByName(
        seams.drop("edge", "same")).where("doc_id <> other_id or at <> other_at")
    matches = stored(pairs.groupBy("doc_id", "other_id", (F.col("at") - F.col("other_at")).alias("shift"),
                                   F.floor(F.col("at") / PREFIX).alias("stretch"))
                     .agg(F.min("at").alias("begin"), F.max("at").alias("end")))

    ends = lambda doc, moved: matches.select(F.col(doc).alias("doc_id"), F.explode(
        F.array(F.col("begin") - moved, F.col("end") - moved)).alias("at"))
    places = ends("doc_id", F.lit(0)).unionByName(ends("other_id", F.col("shift"))).groupBy("doc_id").agg(
        F.collect_set("at").alias("places"))
    around = stored(texts.join(places, "doc_id").mapInArrow(
        _contexts, "doc_id long, at int, before array<long>, after array<long>").dropDuplicates(["doc_id", "at"]))

    def beside(rows: DataFrame, doc: str, at: Column, column: str, name: str) -> DataFrame:
        side = around.select(F.col("doc_id").alias("d"), F.col("at").alias("a"), F.col(column).alias(name))
        return rows.join(side, (F.col(doc) == F.col("d")) & (at == F.col("a"))).drop("d", "a")

    for end, column in (("begin", "before"), ("end", "after")):
        matches = beside(matches, "doc_id", F.col(end), column, f"our_{column}")
        matches = beside(matches, "other_id", F.col(end) - F.col("shift"), column, f"their_{column}")
    longer = lambda column: _common(f"our_{column}", f"their_{column}")
    spans = matches.select("doc_id", "other_id", "shift", (F.col("begin") - longer("before")).alias("first"),
                           (F.col("end") + PREFIX + longer("after")).alias("last"))
    both = F.explode(F.array(
        F.struct("doc_id", "first", "last", F.lit(True).alias("later")),
        F.struct(F.col("other_id").alias("doc_id"), (F.col("first") - F.col("shift")).alias("first"),
                 (F.col("last") - F.col("shift")).alias("last"), F.lit(False).alias("later"))))
    own = Window.partitionBy("doc_id").orderBy("first", "last")
    before = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.select(both.alias("s")).select("s.*").distinct().withColumn(
        "new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    return (starts.withColumn("passage", F.sum("new").over(own)).groupBy("doc_id", "passage")
            .agg(F.min("first").alias("first_word"), F.max("last").alias("end_word"), F.max("later").alias("seen_before"))
            .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"),
                    "seen_before"))


def _common(ours: str, theirs: str) -> Column:
    """Number of equal words at the start of two arrays."""
    different = F.array_position(F.zip_with(ours, theirs, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(different > 0, different - 1).otherwise(F.greatest(F.size(ours), F.size(theirs))).cast("int")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
