"""Fitted pipelines stored with their metadata on any file system that Spark reaches.

Each save makes a new version folder and then switches ``_CURRENT`` to it, so that a
reader never meets a half-written model and earlier versions can still be loaded.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stratum.sources.files import read_text, write_text


def save_model(spark: SparkSession, model: PipelineModel, folder: str, metadata: dict) -> str:
    """Store a fitted pipeline and make it the current version; returns the version's name."""
    version = f"v-{uuid.uuid4().hex}"
    model.save(f"{folder}/{version}/pipeline")
    write_text(spark, f"{folder}/{version}/metadata.json", json.dumps(metadata))
    write_text(spark, f"{folder}/_CURRENT", version)
    return version


def load_model(spark: SparkSession, folder: str, version: str | None = None) -> tuple[PipelineModel, dict]:
    """The current (or a given) version of a stored pipeline and its metadata, with the version's name added."""
    version = version or read_text(spark, f"{folder}/_CURRENT")
    if not version:
        raise FileNotFoundError(f"{folder} holds no saved model")
    metadata = json.loads(read_text(spark, f"{folder}/{version}/metadata.json"))
    return PipelineModel.load(f"{folder}/{version}/pipeline"), metadata | {"version": version}
