"""Joins of large tables in which a few keys hold a large share of all rows.

Frames with a row for every customer are joined with ``hint("merge")``: Spark judges their size by the
compressed files and would else send them through its driver to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are dealt.
SPREAD = 16


def _usual_tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_key(rows: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Rows that agree in ``keys`` together in one task, for a later sort or grouping by them.

    Dealing rows out first saves sorting whole file splits before the shuffle.  ``tasks`` is the
    number that the rows need; where the session's shuffles have as many, Spark may merge small ones.
    """
    return rows.repartition(tasks, *keys) if tasks > _usual_tasks(rows) else rows.repartition(*keys)


def spread_join(rows: DataFrame, keyed: DataFrame, on: str, row_key: str, how: str = "inner", tasks: int = 0) -> DataFrame:
    """Join ``rows`` with ``keyed`` on column ``on``, the rows of every key dealt over several tasks.

    ``row_key`` tells rows apart and decides their task.  ``keyed`` is copied once
    for each task, so it should be narrow and hold a key once.  A later grouping by
    ``on`` combines partial results instead of reading a frequent key in one task.
    The join merges sorted rows: Spark takes the copies for no larger than ``keyed``
    and would else send all of them through the driver to every executor.  ``tasks`` is the
    number that the rows need, if the session's shuffles may have fewer.
    """
    part = F.pmod(F.xxhash64(row_key), F.lit(SPREAD)).cast("int")
    copies = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.withColumn("_part", part)
    if tasks > _usual_tasks(rows):
        rows, copies = (df.repartition(tasks, on, "_part") for df in (rows, copies))
    return rows.join(copies.hint("merge"), [on, "_part"], how).drop("_part")
