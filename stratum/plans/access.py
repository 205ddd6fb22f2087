"""Safe access to the catalogue of views for pages and notebooks: loading, probing, filtering and free queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

View = Callable[[SparkSession, str], DataFrame]

#: Texts that stand for a missing value in option lists.
PLACEHOLDERS = ("", "none", "nan", "unknown", "unk")


class UnknownView(KeyError):
    """A requested view is not in the catalogue."""


class NotReadOnly(ValueError):
    """A free query would do something other than read."""


def load_view(spark: SparkSession, root: str, views: Mapping[str, View], name: str, limit: int | None = None) -> DataFrame:
    """One view, or its first ``limit`` rows."""
    if limit is not None and (isinstance(limit, bool) or not isinstance(limit, int) or limit <= 0):
        raise ValueError(f"the limit must be a positive whole number, not {limit!r}")
    return load_many(spark, root, views, [name])[name].transform(lambda df: df if limit is None else df.limit(limit))


def load_many(spark: SparkSession, root: str, views: Mapping[str, View], names: Iterable[str]) -> dict[str, DataFrame]:
    """Several views by name; names that the catalogue lacks are all reported at once."""
    if isinstance(names, str):
        raise TypeError("give a list of names, not a single text")
    names = list(names)
    unknown = [n for n in names if n not in views]
    if unknown:
        raise UnknownView(f"unknown views: {unknown}")
    return {n: views[n](spark, root) for n in names}


def probe_views(spark: SparkSession, root: str, views: Mapping[str, View], names: Iterable[str]) -> DataFrame:
    """One row for each view: whether it answers, its number of columns, and the error if it doesn't."""
    found = []
    for name, build in ((n, views.get(n)) for n in names):
        try:
            if build is None:
                raise UnknownView(name)
            df = build(spark, root)
            df.limit(5).collect()
            found.append((name, "Online", len(df.columns), None))
        except (PySparkException, ValueError, KeyError) as error:
            found.append((name, "Error", None, str(error)[:500]))
    return spark.createDataFrame(found, "view_name string, status string, column_count int, error_message string")


def read_only_query(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run one SELECT over the given tables, which only this query sees under their names.

    Wrapped as a subquery, a statement that changes anything doesn't parse.
    """
    if query.upper().split()[:1] not in (["SELECT"], ["WITH"]):
        raise NotReadOnly("a query begins with SELECT or WITH")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(f"SELECT * FROM (\n{query}\n)")
    except ParseException as error:
        raise NotReadOnly(f"only a single SELECT is allowed: {error}") from error
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def selected(df: DataFrame, choices: Mapping[str, Iterable | None], at_least: Mapping[str, float] | None = None) -> DataFrame:
    """Rows whose columns hold one of the chosen values and reach the given minima; no choice means all."""
    for column, values in choices.items():
        values = list(values or ())
        df = df.where(F.col(column).isin(values)) if values else df
    for column, least in (at_least or {}).items():
        df = df.where(F.col(column) >= least)
    return df


def options(df: DataFrame, column: str) -> DataFrame:
    """The values to choose from in a column, trimmed and sorted, without placeholders for missing ones."""
    value: Column = F.trim(F.col(column).cast("string"))
    return (df.select(value.alias("value")).where(F.col("value").isNotNull() & ~F.lower("value").isin(*PLACEHOLDERS))
            .distinct().orderBy("value"))
