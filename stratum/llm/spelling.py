"""Spelling variants: words that differ by one letter, found by walking a trie level by level.

The vocabulary forms two tries, one of the words and one of the reversed words, each
stored as a table of edges (level, node, label, child).  A state is a word, the
position reached in it, a node, and whether its one edit is spent.  At each level all
unspent states are joined with the edges of their node, where a label that differs
from the word's own letters spends the edit; spent states must find an edge with
exactly their next letters.  Edges know by 64 bits which two letters can follow, so most
dead ends are never stored.  Spent states that end together with a word of the trie are
neighbours.

An edit leaves one half of a word untouched, so every word starts at the node of its
first half, where few labels branch off: in one trie for edits towards the end, in the
other for edits towards the beginning.  Labels are single letters at first and grow with
the depth, so the number of levels grows with the logarithm of the longest word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.storage import stored

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST_COUNT = 2
#: A word is a variant of a neighbour that occurs so many times as often.
DOMINANCE = 10
#: One in so many words of a document loses a letter before counting.
DROPPED = 31
#: Not a letter; ends every word in the tries, so that no word is the beginning of another.
END = "."
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_with_dropped_letters(docs: DataFrame) -> DataFrame:
    """One row ``word`` for each run of at least ``SHORTEST`` letters; one in ``DROPPED`` loses a letter.

    Which words and letters depends on doc_id and the word only, so typing errors are
    the same in every run.  Only A-Z are lower-cased.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0)))
    plain = F.octet_length("run") == F.length("run")
    lowered = docs.select("doc_id", run.alias("run")).select(
        "doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word"))
    drawn = lowered.select("word", F.crc32(key.cast("binary")).alias("h"))
    at = (F.col("h") % F.length("word")).cast("int")
    shorter = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
    return drawn.select(F.when(F.col("h") % DROPPED == 0, shorter).otherwise(F.col("word")).alias("word"))


def _levels(longest: int) -> list[tuple[int, int]]:
    """Depth and label length of each trie level for words up to this length."""
    found, depth = [], SHORTEST // 2
    while depth <= longest:
        found.append((depth, max(1, depth // 4)))
        depth += found[-1][1]
    return found


def _paths(words: DataFrame, levels: list[tuple[int, int]]) -> DataFrame:
    """Every word's way through both tries: (backwards, spelt, level, at, node, label, child, open).

    ``open`` marks the levels from the middle of the word on, where its edit may be spent.
    """
    first = levels[0][0]
    steps = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(d).alias("at"), F.lit(w).alias("width"))
                      for i, (d, w) in enumerate(levels)])
    ways = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), "word").select(
        "backwards", F.concat(F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")), F.lit(END)).alias("spelt"))
    top = F.xxhash64("backwards", F.substr("spelt", F.lit(1), F.lit(first)))

    def extended(done: Column, step: Column) -> Column:
        node = F.coalesce(F.get(done, F.size(done) - 1)["child"], top)
        label = F.substr("spelt", step["at"] + 1, step["width"])
        return F.concat(done, F.array(F.struct(step["level"].alias("level"), step["at"].alias("at"), node.alias("node"),
                                               label.alias("label"), F.xxhash64(node, label).alias("child"))))

    empty = F.array().cast("array<struct<level: int, at: int, node: bigint, label: string, child: bigint>>")
    way = F.aggregate(F.filter(steps, lambda s: s["at"] < F.length("spelt")), empty, extended)
    half = F.floor((F.length("spelt") - 1) / 2)
    width = F.element_at(F.array(*[F.lit(w) for _, w in levels]), F.col("level") + 1)
    return (ways.select("backwards", "spelt", F.inline(way))
            .withColumn("open", F.col("at") + width > half))


def _following(spelt: Column, at: Column) -> Column:
    """One of 64 bits for the two letters after a position."""
    bit = F.pmod(F.xxhash64(F.substr(spelt, at + 1, F.lit(2))), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _one_edit(label: Column, own: Column, width: int) -> tuple[Column, Column]:
    """Whether a label that differs from the word's ``own`` letters does so by one replaced or by one inserted letter."""
    if width == 1:
        return label > own, F.lit(True)
    size = F.length(label)
    return ((size == F.length(own)) & (label > own) & (F.levenshtein(label, own, 1) == 1),
            F.levenshtein(label, F.substr(own, F.lit(1), size - 1), 1) == 1)


def neighbours(words: DataFrame, longest: int) -> DataFrame:
    """(word, near) for all pairs of different words that differ by one inserted, deleted or replaced character.

    ``words`` has a distinct column ``word`` of at least ``SHORTEST`` characters, none over ``longest``.
    """
    levels = _levels(longest)
    paths = stored(_paths(words, levels).sortWithinPartitions("level"))
    spent, ended = None, []
    spelt, at = F.col("spelt"), F.col("at")
    for level, (_, width) in enumerate(levels):
        here = paths.where(F.col("level") == level).repartition("node")
        found = F.when(F.col("label").endswith(END), spelt).alias("found")
        edges = here.groupBy("node", "label", "child", found).agg(
            F.bit_or(_following(spelt, at + width)).alias("following"))
        goes_on = F.when(F.col("found").isNull(), F.col("following").bitwiseAND(_following(spelt, at)) != 0).otherwise(
            at == F.length(spelt))
        free = here.where("open").select("backwards", "spelt", F.col("at").alias("from"), "node", F.col("label").alias("own"))
        replaced, inserted = _one_edit(F.col("label"), F.col("own"), width)
        size = F.length("label")
        states = (free.join(edges, "node").where("label <> own")
                  .select("backwards", "spelt", F.col("child").alias("node"), "found", "following", F.explode(F.array(
                      F.when(replaced, F.col("from") + size), F.when(inserted, F.col("from") + size - 1))).alias("at"))
                  .where(at.isNotNull() & goes_on))
        if spent is not None:
            own = F.substr(spelt, at + 1, F.lit(width))
            ahead = spent.select("backwards", "spelt", F.xxhash64("node", own).alias("node"), (at + F.length(own)).alias("at"))
            states = states.unionByName(
                ahead.join(edges.select(F.col("child").alias("node"), "found", "following"), "node").where(goes_on))
        states = stored(states.drop("following"))
        ended.append(states.where("found is not null"))
        spent = states.where("found is null").drop("found")

    def word(spelt: str) -> Column:
        bare = F.substr(spelt, F.lit(1), F.length(spelt) - 1)
        return F.when(F.col("backwards"), F.reverse(bare)).otherwise(bare)

    found = reduce(DataFrame.unionByName, ended).select(word("spelt").alias("word"), word("found").alias("near"))
    return (found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()
            .where(F.levenshtein("word", "near", 1) == 1))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings of ``words`` (one row ``word`` per occurrence).

    One row per distinct word of at least ``SHORTEST`` characters that occurs at least
    ``LEAST_COUNT`` times: word, form, root, n, n_near and form_n.  ``form`` is the most frequent
    word (the first in code-point order on a tie) that differs by one character, if it
    occurs ``DOMINANCE`` times as often, else null; ``root`` is the end of the chain of forms,
    the word itself without one.  Null words don't count, and no words give no rows.
    """
    counts = stored(words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= LEAST_COUNT))
    longest, highest = counts.agg(F.max(F.length("word")), F.max("n")).first()
    near = stored(neighbours(counts.select("word"), longest or SHORTEST)
                  .join(counts.select(F.col("word").alias("near"), F.col("n").alias("form_n")), "near"))
    most = near.groupBy("word").agg(F.count("*").alias("n_near"), F.max("form_n").alias("form_n"))
    takes = F.col("form_n") >= DOMINANCE * F.col("n")
    joined = stored(counts.join(most, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, F.col("form_n")).alias("form_n")))
    forms = (near.join(joined.where("form_n is not null").select("word", "form_n"), ["word", "form_n"])
             .groupBy("word").agg(F.min("near").alias("form")))
    grouped = stored(joined.join(forms, "word", "left"))
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    longest_chain = max(1.0, math.log(highest or 1, DOMINANCE))
    for _ in range(math.ceil(math.log2(longest_chain)) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(words_with_dropped_letters(spark.read.parquet(f"{root}/documents.parquet")))
