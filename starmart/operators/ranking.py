"""Top-N and mode per group, and row numbers for small results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from starmart.operators.ordered import Order


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    Spark also applies limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000)
    before the shuffle, so a skewed group shuffles at most ``limit`` rows per input partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("position", position).filter(col("position") <= limit)
    return top_df.withColumn("position", col("position").cast("bigint"))


def mode_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's mode, counting nulls. Ties resolve to the lowest value, nulls last."""
    counts = df.groupBy(*keys, value_col).count()
    sort_key = struct(-col("count"), col(value_col).isNull(), value_col)
    return counts.groupBy(*keys).agg(F.min(sort_key)[value_col].alias(value_col))


def global_row_number(*order: Column | str) -> Column:
    """Return a 1-based row number for a fixed-size result, such as the twelve months.

    This runs in a single task. Use ``ordered.number_rows`` for results that grow with the data.
    """
    return row_number().over(Window.orderBy(*order)).cast("bigint")
