"""Column helpers for arrays inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than blank and the control characters from tab to carriage return."""
    return (F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+"))
            .otherwise(F.array().cast("array<string>")))


def windows(hashes: Column, size: int) -> Column:
    """One hash for every run of ``size`` neighbours in an array of hashes; none if it is shorter.

    Neighbouring runs are joined to runs of twice the length, the last time with an overlap.
    """
    def joined(runs: Column, length: int) -> Column:
        if length == size:
            return F.slice(runs, F.lit(1), F.greatest(F.size(runs) - size + 1, F.lit(0)))
        step = min(length, size - length)
        return let(runs, lambda r: joined(F.zip_with(
            r, F.slice(r, F.lit(step + 1), F.size(r)), lambda a, b: F.xxhash64(a, b)), length + step))

    return joined(hashes, 1)
