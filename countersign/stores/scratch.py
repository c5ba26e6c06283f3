"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from countersign.errors import SetupError
from countersign.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    return (
        f"{_get_shared_dir(spark).rstrip('/')}/countersign/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result is computed once, survives executor loss, and gives the optimizer size statistics.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, prefix)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise SetupError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_fallback_dir()


@cache
def _get_local_fallback_dir() -> str:
    """Return the temporary directory used in local mode when no checkpoint directory is set."""
    return Path(tempfile.mkdtemp(prefix="countersign-")).as_uri()
