"""Small files and existence checks on any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _open(spark, path)
    return system.exists(where)


def content(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files below a folder, their total length and the last change of its entries; zeros if it does not exist."""
    system, where = _open(spark, path)
    if not system.exists(where):
        return 0, 0, 0
    summary = system.getContentSummary(where)
    latest = max((entry.getModificationTime() for entry in system.listStatus(where)), default=0)
    return summary.getFileCount(), summary.getLength(), latest


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small file; its folders are made."""
    system, where = _open(spark, path)
    out = system.create(where, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small file, or None if it does not exist."""
    system, where = _open(spark, path)
    if not system.exists(where):
        return None
    source = system.open(where)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(source)).decode()
    finally:
        source.close()
