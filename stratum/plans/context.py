"""One ``Warehouse`` per session, folder and state of its files, so composed views reuse layer plans.

When files in the folder are added or replaced the next call builds new layers over all of them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stratum.plans.warehouse import Warehouse
from stratum.sources.files import content

_CACHE: dict[tuple[int, str], tuple[tuple[int, int, int], Warehouse]] = {}


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    key, found = (id(spark), root), content(spark, root)
    state, wh = _CACHE.get(key, (None, None))
    if wh is None or wh.spark is not spark or state != found:
        wh = Warehouse(spark, root)
        _CACHE[key] = found, wh
    return wh


def forget(spark: SparkSession | None = None) -> None:
    """Drop cached layers (all sessions, or one)."""
    for key in list(_CACHE):
        if spark is None or key[0] == id(spark):
            del _CACHE[key]
