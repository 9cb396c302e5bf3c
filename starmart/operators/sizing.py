"""Partition counts that scale with data volume to keep per-task memory bounded.

AQE coalesces small partitions, but never splits those of a sort or an aggregation.
"""

from math import ceil

from pyspark.sql import DataFrame

_ROWS_PER_TASK_SETTING = "spark.starmart.rowsPerTask"
_ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, raised if needed to limit rows per task.

    This triggers a count, so ``df`` should be materialized.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(_ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
    return max(spark._jconf.numShufflePartitions(), ceil(df.count() / rows_per_task))
