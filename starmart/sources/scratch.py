"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local_mode


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starmart-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Slower to write than ``checkpoint``, but allows column pruning downstream and gives the planner
    accurate size statistics. Iterative jobs need those, as size estimates multiply with every join.
    """
    path = new_scratch_path(df.sparkSession, "spool")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
