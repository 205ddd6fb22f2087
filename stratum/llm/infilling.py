"""Fill-in-the-middle training examples: texts whose middle part moves to the end.

A text is cut at two ranks of its units (runs of letters and single other
characters).  Each text gets an indexable skip list: the lowest lane holds every
unit, each express lane above holds every ``STRIDE``-th node of the lane below, and
every node carries how many units and how many code points it spans.  Descending by
accumulated widths reaches a rank in a few steps, at any text length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.textarrays import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
STRIDE = 16
#: Percentage of texts to transform, and the percentage of these with the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20


class UnitList:
    """Skip list over the units of one text; its lanes hold (units, code points) spanned by each node."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        letter = ((points | 32) - np.uint32(97)) < 26
        begins = np.flatnonzero(~(letter & np.r_[False, letter[:-1]]))
        self.units = len(begins)
        lane = (np.ones(len(begins), dtype=np.int64), np.diff(np.r_[begins, len(points)]))
        self.lanes = [lane]
        while len(lane[0]) > STRIDE:
            heads = np.arange(0, len(lane[0]), STRIDE)
            lane = tuple(np.add.reduceat(widths, heads) for widths in lane)
            self.lanes.append(lane)

    def offset(self, rank: int) -> int:
        """Code points before the unit of this rank."""
        node = units = points = 0
        for spans, widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(spans) and units + spans[node] <= rank:
                units += int(spans[node])
                points += int(widths[node])
                node += 1
        return points


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def rearranged(text: str, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the example of one text."""
    units = UnitList(text)
    if not text or draws[2] % 100 >= TRANSFORMED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units.units, "plain", None, None, text
    first, second = (units.offset(rank) for rank in sorted(d % (units.units + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < SUFFIX_FIRST:
        form, example = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, example = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return units.units, form, first, second - first, example


def infilling_examples(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per row of ``docs``: doc_id, n (units), form, prefix_chars, middle_chars and the example ``output``.

    The cuts and the form follow from ``seed`` and doc_id.  Null and empty texts and
    texts that already hold a marker stay as they are, in the form ``plain`` with null
    lengths; a null text gives an empty output.  Repeated rows each give the same
    example, and a null doc_id counts as an empty one.  Other columns are ignored.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [rearranged(text or "", _draws(seed, doc_id))
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
            n, form, before, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    begin = F.length(F.lit(PREFIX)) + 1

    def between(opening: str, closing: str) -> Column:
        start = F.locate(opening, output) + F.length(F.lit(opening))
        return F.substr(output, start, F.locate(closing, output) - start)

    middle = F.substr(output, F.locate(MIDDLE, output) + begin - 1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the fill-in-the-middle examples of all documents, and of the texts restored from them."""
    examples = infilling_examples(spark.read.parquet(f"{root}/documents.parquet"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
