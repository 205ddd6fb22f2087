"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame

from stratum.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write the frame once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage, survives lost executors and can be scanned again
    without repeating the work.  Where the session names no checkpoint folder
    (one machine, tests) a new temporary one is set.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-checkpoints-"))
    folder = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
