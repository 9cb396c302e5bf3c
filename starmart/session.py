"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning for skew, repeated plans and scratch space. These settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "starmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and sizing are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share this machine's memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` concurrently for a small number of items so that small jobs share the cluster.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_all(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument jobs concurrently. See ``run_concurrently``."""
    return run_concurrently(spark, lambda job: job(), jobs)
