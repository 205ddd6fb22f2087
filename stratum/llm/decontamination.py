"""Benchmark questions in training text, also where their numbers, names or units were changed.

Texts and benchmark items are written as templates: numbers, names inside a
sentence and units after a number become placeholders, punctuation and case go.
Windows of eight template words are hash-joined.  Matches of one item at one
offset are gathered, and a match that covers half of the item counts if its
placeholders were filled consistently: one value of the item always became the
same value of the text.  An item that is copied almost word for word counts
whatever became of its numbers.

The text gives every fourth window, the item all of them, so no common run of
eleven words is missed; matches are then compared word by word.  Shorter items are
looked up whole, at every word of the text.  Windows of nothing but placeholders, as
in tables of numbers, are joined by their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.arrays import let, words
from stratum.llm.storage import stored

WINDOW, STRIDE = 8, 4
#: Items of fewer words are ordinary phrases and not looked for.
LEAST_WORDS = 5
LEAST_SHARE = 0.5
#: An item counts as copied, consistent or not, if so much of it stands in the text word for word.
VERBATIM_SHARE = 0.8
#: Tables of at most so many rows (some 50 MB) are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Private characters stand for a number, a name and a unit.
NUMBER, NAME, UNIT = "\ue001", "\ue002", "\ue003"
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "inch", "inches", "feet", "ft", "yards",
         "miles", "ounces", "oz", "pounds", "lb", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "meters", "metres", "kilometers", "grams", "kilograms", "liters", "litres", "dollars", "cents", "euros",
         "percent", "degrees"]


def template_words(text: Column, filled: bool = False) -> Column:
    """Words of the template; ``filled`` keeps the values in place of the placeholders."""
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    if not filled:
        text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;]\s.)[\p{L}'’-]*", NAME)
        text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    text = F.lower(text)
    if not filled:
        text = F.regexp_replace(text, rf"{NUMBER}(\s?)(?:{units})(?!\p{{L}})", f"{NUMBER}$1{UNIT}")
    return words(F.regexp_replace(text, r"[\p{P}\p{S}]+", ""))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table if its row count is within the limit."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _windows(rows: DataFrame, key: str, size: int, stride: int) -> DataFrame:
    """Hashed template windows of ``size`` words at every ``stride``-th word."""
    split = rows.select(key, "text", template_words(F.col("text")).alias("words")).where(F.size("words") >= size)
    starts = F.sequence(F.lit(0), F.size("words") - size, F.lit(stride))
    # Single elements are read in place, whereas a slice inside a lambda copies the whole array each time.
    window = lambda column, i: [F.get(column, i + k) for k in range(size)]
    hashed = lambda column, i: F.xxhash64(*window(column, i))
    literal = lambda i: reduce(Column.__or__, [(w < NUMBER) | (w >= chr(ord(UNIT) + 1)) for w in window("words", i)])
    by_value = let(template_words(F.col("text"), True), lambda values: F.transform(
        starts, lambda i: F.when(literal(i), hashed("words", i)).otherwise(hashed(values, i))))
    hashes = F.when(F.forall(starts, literal), F.transform(starts, lambda i: hashed("words", i))).otherwise(by_value)
    return split.select(key, F.posexplode(hashes).alias("at", "window")).withColumn("at", F.col("at") * stride)


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Offsets at which documents and items share a window."""
    def shared(items: DataFrame, size: int, stride: int) -> DataFrame:
        known = stored(_windows(items, "item_id", size, 1).withColumnRenamed("at", "item_at"))
        return _windows(docs, "doc_id", size, stride).join(_small(known), "window").select(
            "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))

    length = F.size(template_words(F.col("text")))
    short = items.select(length.alias("n")).where(F.col("n").between(LEAST_WORDS, WINDOW + STRIDE - 2)).distinct()
    found = shared(items, WINDOW, STRIDE)
    for (n,) in short.collect():
        found = found.unionByName(shared(items.where(length == n), n, 1))
    return found.where("doc_id is not null").groupBy("doc_id", "item_id").agg(F.collect_set("shift").alias("shifts"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: doc_id, item_id, first_word (template word of the text where the item
    begins), matched_words (of the item), share (of its words) and changed_slots
    (placeholders whose value differs).  Clean documents have no row.  Null texts
    hold nothing, rows without doc_id cannot be named and are left out, repeated
    rows are reported once.  Items of fewer than five words are not looked for.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs, items = docs.select("doc_id", text.alias("text")), benchmark.select("item_id", text.alias("text")).distinct()
    found = stored(_candidates(docs, items))

    both = lambda rows, key, side: rows.select(
        key, template_words(F.col("text")).alias(f"{side}_template"), template_words(F.col("text"), True)
        .alias(f"{side}_words"))
    texts = both(docs.join(_small(stored(found.select("doc_id").distinct())), "doc_id", "left_semi"), "doc_id", "doc")
    there = lambda column, i: F.get(column, (i + F.col("shift")).cast("int"))
    equal = F.filter(F.sequence(F.lit(0), F.size("item_template") - 1), lambda i: (
        F.get("item_template", i) == there("doc_template", i)))
    beside = lambda i: F.array_contains("equal", i - 1) | F.array_contains("equal", i + 1)
    slots = F.array_distinct(F.transform(
        F.filter("equal", lambda i: F.get("item_template", i).rlike(f"[{NUMBER}-{UNIT}]") & beside(i)),
        lambda i: F.struct(F.get("item_words", i).alias("ours"), there("doc_words", i).alias("theirs"))))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["ours"])))
    verbatim = F.size(F.filter("equal", lambda i: F.get("item_words", i) == there("doc_words", i)))
    return (found.join(both(items, "item_id", "item"), "item_id").join(texts, "doc_id")
            .select("*", F.explode("shifts").alias("shift")).drop("shifts")
            .withColumn("equal", equal).withColumn("share", F.size("equal") / F.size("item_template"))
            .where(F.col("share") >= LEAST_SHARE).withColumn("slots", slots)
            .where(consistent | (verbatim >= VERBATIM_SHARE * F.size("item_template")))
            .groupBy("doc_id", "item_id").agg(F.max_by(F.struct(
                F.col("shift").alias("first_word"), F.size("equal").alias("matched_words"), "share",
                F.size(F.filter("slots", lambda s: s["ours"] != s["theirs"])).alias("changed_slots")),
                F.struct("share", -F.col("shift"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"),
                        spark.read.parquet(f"{root}/benchmark.parquet"))
