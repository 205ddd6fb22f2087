"""Quality classifier: perplexity under a model of trusted text, and likeness to toxic text.

The model is an interpolated modified Kneser-Ney trigram model.  Its symbols are
the words that trusted text uses often, and for all others their shape: letters,
capitals, digits and each other character, with repeats collapsed.  So ordinary
unseen words cost little, while odd spelling, tables and stray symbols cost much.

A second model of the same kind learns from toxic text, whose words are symbols too.
A few insults hardly change a text's perplexity, so both models are compared word by
word: toxicity is the log likelihood ratio of a text that takes a small share of its
words from the toxic model to one that takes none.

A model is written as additive corrections: every n-gram has a value, and a word's
log probability is the sum of the values of the n-grams that end with it and of the
back-off weights of the contexts before it.
Counts, discounts and values are computed by Spark over all n-grams of the training
sample.  ``TRAINING_CHARS`` bounds that sample and so the value table, which is
split into shards by hash; each task joins the n-grams of its texts shard by shard,
so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored
from stratum.llm.textarrays import Words, mix, slices, words_of

#: Trusted documents that the model learns from and their characters, at most; the choice is by hash of doc_id.
TRAINING_DOCS, TRAINING_CHARS = 2000, 8_000_000
#: Words that are symbols of their own: the most frequent, if seen so often in trusted or in toxic texts.
OWN_SYMBOLS, OWN_SYMBOL, TOXIC_SYMBOL = 20_000, 20, 5
#: Share of a toxic text's words that come from the toxic model.
TOXIC_SHARE = 0.005
#: The highest toxicity that can be the threshold.
TOXICITIES = 200
SHARD_BITS = 5
#: The share of a language's trusted documents that lies within the threshold.
QUANTILE = 0.99
#: The threshold lies so many spreads (quantile less median) above the median.
SLACK = 1.5

_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[128:] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
#: The symbol before the first and after the last word.
EDGE = np.uint64(1)


def shapes(words: Words) -> np.ndarray:
    """Hash of each word's shape."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    begins = np.cumsum(lengths) - lengths
    kinds = _KIND[words.data[np.arange(lengths.sum()) + np.repeat(words.starts - begins, lengths)]]
    changed = np.r_[True, kinds[1:] != kinds[:-1]]
    changed[begins] = True
    order = np.cumsum(changed)
    place = np.minimum(order - np.repeat(order[begins], lengths), 63)
    return mix(np.add.reduceat(mix(kinds.astype(np.uint64) * np.uint64(64) + place.astype(np.uint64)) * changed, begins))


def symbols(words: Words, own: np.ndarray) -> np.ndarray:
    """Two edges, the symbols of a text's words and one more edge, for all texts in turn."""
    at = np.minimum(np.searchsorted(own, words.hashes), max(0, len(own) - 1))
    known = own[at] == words.hashes if len(own) else np.zeros(len(words.hashes), dtype=bool)
    found = np.where(known, words.hashes, shapes(words))
    n = len(words.rows) - 1
    out = np.full(len(found) + 3 * n, EDGE, dtype=np.uint64)
    out[np.arange(len(found)) + 3 * np.repeat(np.arange(n), np.diff(words.rows)) + 2] = found
    return out


def ngram_keys(*parts: np.ndarray) -> np.ndarray:
    """Hash of an n-gram from the symbols in their order."""
    key = np.full(len(parts[0]), len(parts), dtype=np.uint64)
    for part in parts:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key


def by_model(values: dict[int, float]) -> Column:
    """The value that belongs to a row's model."""
    return F.coalesce(*[F.when(F.col("model") == m, F.lit(v)) for m, v in values.items()])


def discounted(rows: DataFrame) -> Column:
    """What each row's count ``n`` gives up: for each model one amount each for counts of 1, 2 and at least 3."""
    less: list[dict[int, float]] = [{}, {}, {}]
    for found in rows.groupBy("model").agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).collect():
        n = [max(1, x) for x in found[1:]]
        y = n[0] / (n[0] + 2 * n[1])
        for k in (1, 2, 3):
            less[k - 1][found["model"]] = min(k, max(0.05, k - (k + 1) * y * n[k] / n[k - 1]))
    return F.when(F.col("n") == 1, by_model(less[0])).when(F.col("n") == 2, by_model(less[1])).otherwise(by_model(less[2]))


def interpolated(rows: DataFrame, context: list[str], lower: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their probability ``p`` after the context, and the back-off ``weight`` of each context."""
    rows = rows.withColumn("less", discounted(rows))
    contexts = rows.groupBy("model", *context).agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("weight"))
    return (rows.join(contexts, ["model", *context])
            .withColumn("p", (F.col("n") - F.col("less")) / F.col("total") + F.col("weight") * F.col(lower))
            .drop("less", "total")), contexts.drop("total")


def fitted(trigrams: DataFrame, models: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted n-gram keys, their values and back-off weights for each model, and each model's log probability of an unseen symbol.

    ``trigrams`` has columns model, u, v, w and n; all models are fitted at once.
    """
    pairs = stored(trigrams.groupBy("model", "v", "w").agg(F.count("*").alias("n")))
    singles = stored(pairs.groupBy("model", "w").agg(F.count("*").alias("n")))
    uniform = {r["model"]: 1 / (r["count"] + 1) for r in singles.groupBy("model").count().collect()}
    if not uniform:
        return np.zeros(0, np.uint64), np.zeros((0, 2 * models), np.float32), np.zeros(models)
    singles, rest = interpolated(singles.withColumn("p0", by_model(uniform)), [], "p0")
    unseen = {r["model"]: float(np.log(max(1e-12, r["weight"] * uniform[r["model"]]))) for r in rest.collect()}
    pairs, after_one = interpolated(pairs.join(singles.select("model", "w", F.col("p").alias("p1")), ["model", "w"]), ["v"], "p1")
    pairs = stored(pairs)
    trigrams, after_two = interpolated(
        trigrams.join(pairs.select("model", "v", "w", F.col("p").alias("p2")), ["model", "v", "w"]), ["u", "v"], "p2")

    def valued(rows: DataFrame, symbols: str, value: Column) -> DataFrame:
        return rows.select("model", F.array(*symbols).alias("ngram"), value.alias("value"), F.lit(0.0).alias("weight"))

    def weighted(rows: DataFrame, symbols: str) -> DataFrame:
        return rows.select("model", F.array(*symbols).alias("ngram"), F.lit(0.0).alias("value"), F.log("weight").alias("weight"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = batch.column("ngram")
            sizes = pa.compute.list_value_length(ngrams).to_numpy()
            for size in np.unique(sizes):
                chosen = pa.array(sizes == size)
                parts = ngrams.filter(chosen).flatten().to_numpy().view(np.uint64).reshape(-1, size).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ngram_keys(*parts).view(np.int64)), *[batch.column(c).filter(chosen) for c in ("model", "value", "weight")]],
                    names=["key", "model", "value", "weight"])

    columns = [F.sum(F.when(F.col("model") == m, F.col(c))).cast("float").alias(f"{c}{m}") for m in range(models) for c in ("value", "weight")]
    table = (valued(singles, "w", F.log("p") - by_model(unseen)).unionByName(weighted(after_one, "v"))
             .unionByName(valued(pairs, "vw", F.log(F.col("p") / F.col("weight") / F.col("p1"))))
             .unionByName(weighted(after_two, "uv"))
             .unionByName(valued(trigrams, "uvw", F.log(F.col("p") / F.col("weight") / F.col("p2"))))
             .mapInArrow(keyed, "key long, model int, value double, weight double").groupBy("key").agg(*columns)
             .fillna(0.0).toArrow())
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = np.empty((len(keys), 2 * models), np.float32)
    for k, name in enumerate(table.column_names[1:]):
        values[:, k] = table.column(name).to_numpy()[order]
    return keys[order], values, np.array([unseen.get(m, 0.0) for m in range(models)])


def joined(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values of each key, 0 where the table lacks it, shard by shard."""
    out = np.zeros((len(keys), values.shape[1]), dtype=values.dtype)
    shard = keys >> np.uint64(64 - SHARD_BITS)
    bounds = np.searchsorted(table, np.arange(2**SHARD_BITS, dtype=np.uint64) << np.uint64(64 - SHARD_BITS))
    for number, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(table)])):
        at = np.flatnonzero(shard == number)
        if a < b and len(at):
            place = np.minimum(np.searchsorted(table[a:b], keys[at]), b - a - 1)
            found = table[a:b][place] == keys[at]
            out[at[found]] = values[a:b][place[found]]
    return out


def log_probabilities(s: np.ndarray, models: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Log probability of each symbol from the third on, given the two before it; one row for each model."""
    table, values, unseen = models
    one, two, three = (joined(ngram_keys(*x), table, values) for x in ((s,), (s[:-1], s[1:]), (s[:-2], s[1:-1], s[2:])))
    return (unseen + one[2:, ::2] + two[1:, ::2] + three[:, ::2] + one[1:-1, 1::2] + two[:-1, 1::2]).T


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """Hashes of the most frequent words, in their order."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, n = np.unique(words_of(batch.column("text"), lower=False).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    frequent = (texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(OWN_SYMBOLS))
    return np.sort(frequent.toPandas()["word"].to_numpy(dtype=np.int64).view(np.uint64))


def _trained(samples: list[DataFrame], own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One model for each sample of training texts."""
    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), lower=False)
            s = symbols(words, own).view(np.int64)
            model = np.repeat(batch.column("model").to_numpy(), np.diff(words.rows) + 3)[:-2]
            whole = (s[1:-1] != 1) | (s[:-2] == 1)
            yield pa.RecordBatch.from_arrays([pa.array(x[whole]) for x in (model, s[:-2], s[1:-1], s[2:])], names=["model", "u", "v", "w"])

    texts = reduce(DataFrame.unionByName, [t.withColumn("model", F.lit(m)) for m, t in enumerate(samples)])
    return fitted(stored(texts.mapInArrow(grouped, "model int, u long, v long, w long")
                         .groupBy("model", "u", "v", "w").agg(F.count("*").alias("n"))), len(samples))


def training_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """A bounded sample of the ``chosen`` documents; single texts over a tenth of the bound are left out."""
    some = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    found = stored(docs.where(F.length("text") <= TRAINING_CHARS // 10).join(F.broadcast(some), "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.min("text").alias("text")))
    so_far = F.sum(F.length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    within = found.select("doc_id", so_far.alias("chars")).where(F.col("chars") <= TRAINING_CHARS)
    return stored(found.join(F.broadcast(within), "doc_id", "left_semi").select("text"))


def likelihoods(docs: DataFrame, trusted: DataFrame, toxic: DataFrame) -> DataFrame:
    """doc_id, lang, n_words, perplexity and toxicity of every text under models of the ``trusted`` and ``toxic`` texts."""
    own = np.union1d(_frequent(trusted, OWN_SYMBOL), _frequent(toxic, TOXIC_SYMBOL))
    held = docs.sparkSession.sparkContext.broadcast((own, _trained([trusted, toxic], own)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, models = held.value
        for batch in slices(batches):
            words = words_of(batch.column("text"), lower=False)
            s = symbols(words, own)
            n = np.diff(words.rows)
            first = np.cumsum(n + 3) - n - 3

            def summed(each: np.ndarray) -> np.ndarray:
                each = np.r_[0.0, 0.0, each]
                each[first], each[first + 1] = 0, 0
                return np.add.reduceat(each, first)

            logs, toxic_logs = log_probabilities(s, models)
            ratio = np.exp(np.minimum(toxic_logs - logs, 50))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(n.astype(np.int64)),
                 pa.array(np.exp(np.minimum(-summed(logs) / (n + 1), 50))),
                 pa.array(summed(np.log1p(TOXIC_SHARE * (ratio - 1))))],
                names=["doc_id", "lang", "n_words", "perplexity", "toxicity"])

    texts = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(score, f"doc_id {kind}, lang string, n_words long, perplexity double, toxicity double"))
    held.destroy()
    return scored


def toxicity_threshold(judged: DataFrame) -> int | None:
    """The toxicity from which on rejecting makes the fewest errors on ``judged`` (toxicity, toxic); null if none helps."""
    level = F.least(F.floor("toxicity"), F.lit(TOXICITIES)).cast("int")
    rows = (judged.where("toxicity >= 1").groupBy(level.alias("level"))
            .agg(F.sum(F.when(F.col("toxic"), 1).otherwise(-1)).alias("gain")).orderBy(F.desc("level")).collect())
    gains = np.cumsum([r["gain"] for r in rows])
    return rows[int(gains.argmax())]["level"] if len(rows) and gains.max() > 0 else None


def quality_by_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, perplexity, threshold, toxicity, toxicity_threshold and kept.

    Trusted are documents with quality 1 that aren't marked toxic.  Two thirds of
    them, up to a bound, train the model; all of the last third set each language's
    threshold.  Languages without trusted documents, and null, take the threshold
    over all languages.  Texts without words are rejected.  Without any trusted
    document there is no threshold and every other text is kept.

    Documents marked toxic are split alike: two thirds train the toxic model, and the
    last thirds of both kinds set the toxicity from which on texts are rejected.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    scored = likelihoods(docs, training_texts(texts, trusted.where(~third)), training_texts(texts, toxic.where(~third)))

    median, high = (F.percentile_approx("perplexity", F.lit(q), F.lit(10_000)) for q in (0.5, QUANTILE))
    limit = (median + (high - median) * SLACK).alias("threshold")
    judged = scored.where("n_words > 0").join(trusted.where(third), "doc_id", "left_semi")
    by_lang = F.broadcast(judged.where("lang is not null").groupBy("lang").agg(limit))
    overall = judged.agg(limit).first()["threshold"]
    marked = trusted.withColumn("toxic", F.lit(False)).unionByName(toxic.withColumn("toxic", F.lit(True)))
    highest = F.lit(toxicity_threshold(scored.join(marked.where(third), "doc_id"))).cast("double")
    usual = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return (scored.join(by_lang, "lang", "left")
            .select("doc_id", "n_words", "perplexity", F.coalesce("threshold", F.lit(overall).cast("double")).alias("threshold"),
                    "toxicity", highest.alias("toxicity_threshold"))
            .withColumn("kept", (F.col("n_words") > 0) & usual & F.coalesce(
                F.col("toxicity") < F.col("toxicity_threshold"), F.lit(True))))


def document_quality_by_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and toxicity verdicts on all documents."""
    return quality_by_perplexity(spark.read.parquet(f"{root}/documents.parquet"),
                                 spark.read.parquet(f"{root}/labels.parquet"))
