"""Folders for what a job writes, on storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Stores a step's rows under a name and returns them as stored.
Keep = Callable[[DataFrame, str], DataFrame]


def not_kept(rows: DataFrame, name: str) -> DataFrame:
    """Leave a step as a plan that every result computes for itself."""
    return rows


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run, below the session's checkpoint folder.

    The checkpoint folder comes from ``spark.checkpoint.dir``. Only a session that runs in
    one process may leave it unset; it then gets a temporary folder."""
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back, which cuts its lineage."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def kept_in(folder: str) -> Keep:
    """Write the steps of a job below ``folder`` and go on from what was written."""
    return lambda rows, name: written(rows, f"{folder}/steps/{name}")
