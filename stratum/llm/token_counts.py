"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens.  All pre-tokens of a batch that were not seen
before are merged together as ragged numpy arrays: in each step every sequence
applies its own lowest-ranked pair at all places at once, until no pair is left.
The surviving symbols are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.textarrays import slices, text_lengths

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
LONG = 256


class PairRanks:
    """The vocabulary's merges: symbol pairs, their ranks and the symbols they become."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        self.first = np.array([vocab[c] for c in byte_characters()], dtype=np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Rank of each pair key; the number of merges where there is none."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], len(self.keys))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def merged_lengths(words: list[bytes], table: PairRanks) -> np.ndarray:
    """Number of symbols left of each byte string after all merges."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    symbols = table.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    left = lengths.copy()
    none = len(table.keys)
    while len(symbols) > 1:
        rank = table.of(symbols[:-1] * table.size + symbols[1:])
        rank[owner[:-1] != owner[1:]] = none
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lowest = np.minimum.reduceat(np.r_[rank, none], begins)
        sizes = np.diff(np.r_[begins, len(owner)])
        active = np.repeat(lowest < none, sizes)
        at = np.flatnonzero((rank == np.repeat(lowest, sizes)[:-1]) & (rank < none))
        if not len(at):
            break
        run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        symbols[at] = table.made[rank[at]]
        active[at + 1] = False
        np.subtract.at(left, owner[at], 1)
        symbols, owner = symbols[active], owner[active]
    return left


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE file, read by the caller's
    process only.  Its added tokens count as one token where a text holds them.
    Null and empty texts have no tokens; repeated rows each keep their own row.
    """
    table = PairRanks(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PRE_TOKEN).findall
        known: dict[str, int] = {}
        for batch in slices(batches):
            found, specials = [], []
            for text in batch.column("text").to_pylist():
                text, special = text or "", 0
                parts = [text]
                for mark in table.special:
                    if mark in text:
                        parts = [p for part in parts for p in part.split(mark)]
                special = len(parts) - 1
                found.append([t for p in parts for t in find(p)] if special else find(text))
                specials.append(special)
            if len(known) > REMEMBERED:
                known.clear()
            fresh = list(set().union(*found).difference(known))
            long = [t for t in fresh if len(t) > LONG]
            short = [t for t in fresh if len(t) <= LONG]
            for group in [short, *([t] for t in long)]:
                if group:
                    known.update(zip(group, merged_lengths([t.encode() for t in group], table).tolist()))
            counts = np.array([sum(map(known.__getitem__, f)) for f in found], dtype=np.int64) + specials
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_lengths(batch.column("text"))), pa.array(counts),
                 pa.array(counts > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), path)
