"""Deletion of repeated runs of lines across and inside documents.

Lines are hashed.  In every window of three lines the smallest hash is selected,
so two places that share three or more lines in a row always share a selected
line.  A long line is a window of its own, so long passages and boilerplate on one or
two lines are found too.  Documents with a selected line that occurs elsewhere are
compared window by window with each other; matching windows that touch extend a match
both ways.  The first occurrence stays whole, also where a repeat overlaps it; the lines
of later ones are deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.arrays import BLANKS, let, windows
from stratum.llm.storage import stored

WINDOW = 3
#: A line of so many characters counts as a repeat by itself; shorter ones, such as headings and greetings, don't.
LONG_LINE = 40


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of long lines, and of runs of three or more lines, cut from ``text``.

    Adds n_lines and removed_lines (replacing columns of these names).  Lines
    are compared without surrounding white space; blank lines don't count and
    stay.  First is the place with the smallest doc_id (null last), then the
    smallest line number.  Rows that repeat doc_id and text are treated alike.
    Null texts stay null.
    """
    lines = F.split("doc.text", "\n")
    row = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.coalesce("doc.doc_id", F.lit(0)).alias("doc_id"),
                   F.xxhash64("doc.text").alias("text"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    packed = packed.select("doc", row.alias("row"))
    seen = F.filter(F.transform(lines, lambda x, i: F.struct(
        i.alias("line"), F.btrim(x, F.lit(BLANKS)).alias("text"))), lambda s: s["text"] != "")
    hashed = stored(packed.where(F.col("doc.text").isNotNull()).select("row", F.transform(seen, lambda s: F.struct(
        s["line"].alias("line"), F.xxhash64(s["text"]).alias("hash"), (F.length(s["text"]) >= LONG_LINE).alias("long")))
        .alias("lines")).where((F.size("lines") >= WINDOW) | F.exists("lines", lambda s: s["long"])).distinct())

    numbered = F.transform("lines", lambda s, i: F.struct(s["hash"].alias("hash"), i.alias("at"), s["long"].alias("long")))
    long = F.filter(numbered, lambda s: s["long"])
    starts = F.filter(F.transform("lines", lambda s, i: i), lambda i: (i <= F.size("lines") - WINDOW) & ~reduce(
        Column.__and__, [F.get("lines", i + k)["long"] for k in range(WINDOW)]))
    minima = F.transform(starts, lambda i: F.least(*[F.get("numbered", i + k) for k in range(WINDOW)]))
    selected = (hashed.select("row", "lines", numbered.alias("numbered"))
                .select("row", F.explode(F.array_union(minima, long)).alias("m")).select("row", "m.hash"))
    shared = selected.groupBy("hash").count().where("count > 1")
    suspects = hashed.join(selected.join(shared, "hash").select("row").distinct(), "row", "left_semi")

    window = lambda run, at, size: F.struct(run.alias("run"), at.alias("at"), F.lit(size).alias("size"))
    runs = let(windows(F.transform("lines", lambda s: s["hash"]), WINDOW), lambda h: F.transform(
        starts, lambda i: window(F.get(h, i), i, WINDOW)))
    places = stored(suspects.select("row", "lines", F.inline(F.concat(
        runs, F.transform(long, lambda s: window(s["hash"], s["at"], 1))))).select(
        "run", "size", F.struct("row", "at").alias("place"),
        F.transform(F.slice("lines", F.col("at") + 1, F.col("size")), lambda s: s["line"]).alias("covers")))
    first = places.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    overlap = F.when(F.col("place.row") == F.col("first.row"), F.greatest(
        F.col("first.at") + F.col("size") - F.col("place.at"), F.lit(0)))
    later = F.slice("covers", F.coalesce(overlap, F.lit(0)) + 1, F.lit(WINDOW))
    repeated = (places.join(first, "run").where("place <> first")
                .select("place.row", F.explode(later).alias("line")).groupBy("row")
                .agg(F.collect_set("line").alias("gone")))

    kept = let(F.coalesce("gone", F.array().cast("array<int>")), lambda gone: F.filter(
        lines, lambda x, i: ~F.array_contains(gone, i)))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    names = [c for c in docs.columns if c not in ("text", "n_lines", "removed_lines")]
    return packed.join(repeated, "row", "left").select(
        *[F.col(f"doc.`{c}`") for c in names], text.alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents after line deduplication."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text"))
