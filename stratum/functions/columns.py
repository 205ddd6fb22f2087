"""Column expressions shared by the jobs: rounding, safe ratios, flags, hashes, bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings accepted by the sources (compared after trimming and lower-casing).
FLAG_TRUE = ("true", "t", "1", "yes", "y")
FLAG_FALSE = ("false", "f", "0", "no", "n")

# Customer segments and support severities accepted by staging (exact match).
SEGMENTS = ("SMB", "Mid-Market", "Enterprise", "Strategic")
SEVERITIES = ("SEV1", "SEV2", "SEV3", "SEV4")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c: str | Column) -> Column:
    """Raw flag text to boolean; unknown spellings and nulls give null."""
    t = F.lower(F.trim(col(c)))
    return F.when(t.isin(*FLAG_TRUE), F.lit(True)).when(t.isin(*FLAG_FALSE), F.lit(False))


def flag_is_valid(c: str | Column) -> Column:
    """True when the flag text is null or one of the accepted spellings."""
    return col(c).isNull() | parse_flag(c).isNotNull()


def rnd(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero and return a double.

    Decimal inputs (exact sums) are rounded as decimals before the cast, so a
    value ending in exactly half a cent rounds the same on every engine.
    """
    return F.round(col(c), scale).cast("double")


def dbl(c: str | Column) -> Column:
    return col(c).cast("double")


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den * scale as a double, null when den is null or zero."""
    d = dbl(den)
    return F.when(d != 0, dbl(num) / d * F.lit(scale))


def ratio_or_zero(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den * scale as a double, 0 when den is null or not positive."""
    d = dbl(den)
    return F.when(d > 0, dbl(num) / d * F.lit(scale)).otherwise(F.lit(0.0))


def clamp(c: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def band(c: Column, thresholds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose threshold the value reaches (>=), else ``otherwise``."""
    expr = None
    for limit, label in thresholds:
        expr = (F.when(c >= F.lit(limit), F.lit(label)) if expr is None
                else expr.when(c >= F.lit(limit), F.lit(label)))
    return expr.otherwise(F.lit(otherwise))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def text_of(c: str | Column) -> Column:
    """Value rendered as text for hashing: trimmed, null as the empty string.

    Dates render as yyyy-MM-dd and decimals as plain digits with their scale.
    """
    return F.coalesce(F.trim(col(c).cast("string")), F.lit(""))


def record_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the '|'-joined text of the given columns."""
    return F.sha2(F.concat_ws("|", *[text_of(c) for c in columns]), 256)


def first_failing(rules: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first rule whose failure condition holds, null when none does."""
    return F.coalesce(*[F.when(fail, F.lit(reason)) for fail, reason in rules])
