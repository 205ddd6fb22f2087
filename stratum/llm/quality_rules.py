"""Quality rules learned from labelled documents as an ordered decision list.

Each text gets a row of plain statistics.  Sequential covering then learns rules
for bad text: a rule grows one threshold condition at a time on two thirds of the
labelled rows, keeping the condition with the best information gain, and is
pruned on the last third.  Rows that an accepted rule covers are set aside before
the next rule grows.  The list becomes one Spark ``CASE WHEN`` expression.

All counts come from grouped Spark queries over the whole labelled table; only
per-threshold sums reach the caller.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.arrays import let, windows, words
from stratum.llm.storage import stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Measures that conditions may use, from the statistics of a text.
MEASURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_word": "n_capitals / n_words",
    "marks_per_word": "n_marks / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "words": "n_words",
}
STEPS = 40
MOST_CONDITIONS, MOST_RULES = 3, 12
LEAST_PRECISION = 0.9
LEAST_ROWS = 5


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that rules read; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("different")))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        counted.alias("lines"), repeated_words(F.col("words")).alias("n_repeat_words"),
        without(r"\p{Lu}+").cast("long").alias("n_capitals"), without("[!?]+").cast("long").alias("n_marks"),
    ).select("doc_id", "n_words", "word_chars", "n_symbols",
             (F.col("lines.all") - F.col("lines.different")).cast("long").alias("n_dup_lines"), "n_repeat_words",
             "n_capitals", "n_marks", F.col("lines.all").cast("long").alias("n_lines"))


def repeated_words(tokens: Column) -> Column:
    """Words inside eight-word windows that occur at least twice in the text."""
    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.transform(F.filter(o, lambda e, k: (
            (e["h"] == F.get(o, k - 1)["h"]) | (e["h"] == F.get(o, k + 1)["h"]))), lambda e: e["i"]))
        reach = let(F.array_sort(twice), lambda p: F.transform(
            p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))))
        total = F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.when(F.size(F.array_distinct(found)) < F.size(found), total).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(let(hashes, lambda h: windows(h, WINDOW)), covered)


def measured(counts: DataFrame) -> DataFrame:
    """Add the measures; 0 where a text has no words or lines."""
    return counts.withColumns({name: F.coalesce(F.try_divide(*[F.col(c) for c in rule.split(" / ")])
                                                if " / " in rule else F.col(rule).cast("double"), F.lit(0.0))
                               for name, rule in MEASURES.items()})


def learn(labelled: DataFrame) -> list[list[Condition]]:
    """Rules for bad rows.  ``labelled`` has the measures, doc_id and boolean ``bad``.

    A rule is kept if at least 90 % of the held-back rows that it covers are bad.
    No labelled rows, or none that are bad, give no rules.
    """
    shares = [i / STEPS for i in range(1, STEPS)]
    cuts = labelled.agg(*[F.percentile_approx(m, shares, 1000).alias(m) for m in MEASURES]).first().asDict()
    if cuts["words"] is None:
        return []
    cuts = {m: sorted(set(c)) for m, c in cuts.items()}
    steps = {m: sum([(F.col(m) > c).cast("int") for c in cuts[m]], F.lit(0)) for m in MEASURES}
    rows = stored(labelled.select(F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part"), "bad", *[
        steps[m].alias(m) for m in MEASURES]).groupBy("part", *MEASURES).agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    rules: list[list[Condition]] = []
    covered = F.lit(False)
    while len(rules) < MOST_RULES:
        left = rows.where(~covered)
        rule = _pruned(left.where("part = 0"), _grown(left.where("part > 0"), cuts))
        if not rule:
            break
        covered |= reduce(Column.__and__, [c.column() for c in rule])
        rules.append(rule)
    return [[Condition(c.measure, c.above, cuts[c.measure][int(c.threshold)]) for c in rule] for rule in rules]


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Conditions over step numbers, added while they gain and good rows are still covered."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        inside = reduce(Column.__and__, [c.column() for c in rule], F.lit(True))
        pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("step")) for m in MEASURES]))
        sums = (rows.where(inside).select(pairs.alias("p"), "bad", "good").groupBy("p.m", "p.step")
                .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect())
        bad = sum(r["bad"] for r in sums if r["m"] == "words")
        good = sum(r["good"] for r in sums if r["m"] == "words")
        if not bad or not good:
            break
        best, gain = None, 0.0
        for m in MEASURES:
            for cut in range(len(cuts[m])):
                for above in (True, False):
                    part = [r for r in sums if r["m"] == m and (r["step"] > cut) == above]
                    p, n = sum(r["bad"] for r in part), sum(r["good"] for r in part)
                    if p >= LEAST_ROWS:
                        found = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                        if found > gain + 1e-9:
                            best, gain = Condition(m, above, cut), found
        if best is None:
            break
        rule.append(best)
    return rule


def _pruned(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The leading conditions that separate the held-back rows best, or none if they don't hold there."""
    if not rule:
        return []
    heads = [reduce(Column.__and__, [c.column() for c in rule[:k + 1]]) for k in range(len(rule))]
    found = rows.agg(*[F.coalesce(F.sum(F.when(h, F.col(c))), F.lit(0)).alias(f"{c}{k}")
                       for k, h in enumerate(heads) for c in ("bad", "good")]).first()
    scored = [((found[f"bad{k}"] - found[f"good{k}"]) / max(1, found[f"bad{k}"] + found[f"good{k}"]), -k)
              for k in range(len(rule))]
    k = -max(scored)[1]
    total = found[f"bad{k}"] + found[f"good{k}"]
    return rule[:k + 1] if total and found[f"bad{k}"] >= LEAST_PRECISION * total else []


def verdict(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that a row meets, from 1; null if it meets none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(Column.__and__, [c.column() for c in rule]), F.lit(number)).otherwise(found)
    return found


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every text, ``base_failed``, the first learned rule it meets, and ``kept``.

    A text fails the base check with fewer than 20 words or more than 30 % of its
    words in repeated windows.  ``labels`` has doc_id and quality (0 is bad; rows
    with a null are left out).  Repeated rows of ``docs`` each get their own row.
    """
    counts = stored(statistics(docs))
    base = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    known = measured(counts).where(~base).join(
        labels.select("doc_id", (F.col("quality") == 0).alias("bad")).where("bad is not null"), "doc_id")
    ruled = measured(counts).select("*", base.alias("base_failed"), verdict(learn(known)).alias("rule"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule verdicts on all documents, learned from all labels."""
    return quality_rules(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
