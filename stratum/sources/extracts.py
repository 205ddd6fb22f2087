"""Intake of daily text extracts: typed rows where a line is sound, a report of what is wrong elsewhere.

An extract holds comma-separated records of the line number and the business columns of
its table.  One scan types every value and notes each problem; a line with
problems is kept out of the typed table and reported with its file and line, so
that the source can mend it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import flag_is_valid, parse_flag
from stratum.sources.landed import BUSINESS

#: Columns of flag texts in many spellings.
FLAGS = {"is_ai_customer", "auto_renew"}
CSV = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
EXAMPLES = 5


class EmptyExtract(ValueError):
    """An extract file holds no records."""


def _layout(table: str) -> T.StructType:
    names = ["src_line", *[c for c, _ in BUSINESS[table]], "_broken"]
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def records_of(lines: DataFrame, table: str) -> DataFrame:
    """Fields, as text, of records given as rows of (src_file, record)."""
    return lines.select("src_file", F.from_csv("record", _layout(table).simpleString()[7:-1].replace(":", " "), CSV).alias("r")).select(
        "src_file", "r.*")


def read_extracts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Fields, as text, of all records in the files of a folder; a file without records fails the job."""
    scan = spark.read.schema(_layout(table)).options(**CSV, multiLine="true").csv(folder)
    found = scan.select(F.col("_metadata.file_name").alias("src_file"), "*")
    files = spark.createDataFrame([(unquote(path.rsplit("/", 1)[-1]),) for path in scan.inputFiles()], "src_file string")
    filled = found.select("src_file").distinct()
    empty = [r[0] for r in files.join(filled, "src_file", "left_anti").limit(EXAMPLES).collect()]
    if empty:
        raise EmptyExtract(f"{table}: files without records, e.g. {empty}")
    return found


def _typed(column: str, kind: T.DataType) -> tuple[Column, Column, str]:
    """The typed value, whether the text is wrong, and how the problem is called."""
    text = F.col(column)
    if column in FLAGS:
        return parse_flag(column), ~flag_is_valid(column), "invalid flag"
    if isinstance(kind, T.StringType):
        return text, F.lit(False), ""
    value = text.try_cast(kind)
    reason = {T.DateType: "invalid date", T.LongType: "invalid integer", T.BooleanType: "invalid flag"}.get(type(kind), "invalid number")
    return value, text.isNotNull() & value.isNull(), reason


def checked(records: DataFrame, table: str) -> DataFrame:
    """Typed values of every record, with its ``problems`` as (column_name, value, reason).

    An empty field is null and no problem.  A record with too few fields has the single
    problem 'malformed line'.
    """
    typed = {c: _typed(c, kind) for c, kind in BUSINESS[table]}
    wrong = [F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(reason).alias("reason")))
             for c, (_, bad, reason) in typed.items()]
    broken = F.array(F.struct(F.lit("*").alias("column_name"), F.lit(None).cast("string").alias("value"),
                              F.lit("malformed line").alias("reason")))
    return records.select("src_file", F.col("src_line").cast("long").alias("src_line"), *[v.alias(c) for c, (v, _, _) in typed.items()],
                          F.when(F.col("_broken").isNotNull(), broken).otherwise(F.array_compact(F.array(*wrong))).alias("problems"))


def problems_of(rows: DataFrame, table: str) -> DataFrame:
    """One row for each problem of the checked records.

    Sound records are dropped after the unfolding.  A plain ``inline`` makes Spark filter
    them before it, which parses each record again for every field.
    """
    return (rows.select(F.lit(table).alias("source_table"), "src_file", "src_line", F.inline_outer("problems"))
            .where(F.col("reason").isNotNull()))


def problem_report(problems: DataFrame) -> DataFrame:
    """Bad values per table, column and reason, with up to five different examples."""
    keys = ["source_table", "column_name", "reason"]
    values = problems.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "value"))
    examples = values.withColumn("place", place).where(F.col("place") <= EXAMPLES).groupBy(*keys).agg(
        F.array_sort(F.collect_list("value")).alias("examples"))
    return values.groupBy(*keys).agg(F.sum("n").alias("bad_values")).join(examples, keys)


def take_in(records: DataFrame, table: str, out_dir: str) -> DataFrame:
    """Write the sound rows of one table and its problems in one pass; returns the report of the problems.

    ``out_dir`` must not hold an earlier intake of the table.
    """
    folder = f"{out_dir}/{table}"
    checked(records, table).withColumn("sound", F.size("problems") == 0).write.partitionBy("sound").parquet(folder)
    return problem_report(problems_of(records.sparkSession.read.parquet(folder).where("sound = 'false'"), table))


def sound_rows(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """The typed rows without problems that an intake has written."""
    return spark.read.parquet(f"{out_dir}/{table}").where("sound = 'true'").drop("problems", "sound")
