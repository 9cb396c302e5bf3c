"""Row numbers and running aggregates that never put a whole table, or a whole key, in one task.

A window processes each of its partitions in a single task. These operators instead range-partition
the rows into roughly equal sorted partitions, splitting hot keys and runs of ties as needed. Each
partition is processed independently, and per-partition summaries carry the result across partition
boundaries. The number of partitions grows with the data, so their size stays bounded.

The sorted partitions are checkpointed because range partitioning samples its boundaries: summaries
and rows must see the same boundaries, even after an executor is lost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from starmart.operators.lookups import fits_broadcast
from starmart.operators.sizing import estimate_num_partitions
from starmart.sources.scratch import checkpoint, materialize_to_parquet

Order = Sequence[Column | str]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def _sort_into_partitions(rows: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Return the rows in sorted range partitions, and an upper bound on the partition count."""
    # Break ties by input partition id so that long runs of equal sort keys can also be split.
    tagged = rows.withColumn("_origin", spark_partition_id())
    num_partitions = default_partitions = (
        rows.sparkSession._jconf.numShufflePartitions()
    )
    if not fits_broadcast(rows):
        # Materialize so that counting, sampling and sorting do not each recompute the input.
        tagged = materialize_to_parquet(tagged)
        num_partitions = estimate_num_partitions(tagged)
    # AQE coalesces small partitions only if no explicit partition count is given.
    partition_args = [num_partitions] if num_partitions > default_partitions else []
    partitioned = tagged.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )
    return checkpoint(partitioned.sortWithinPartitions(*order)), num_partitions


def _with_row_positions(rows: DataFrame) -> DataFrame:
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return rows.withColumns(position_cols)


def assign_sequence_numbers(
    rows: DataFrame, order: Order, output_col: str, after: int
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``after + 1`` and return them with the last number used.

    The result is sorted, and each partition covers its own range of numbers. With an empty
    ``order`` the rows are numbered in their existing order, so they must come from a checkpoint.
    """
    indexed = _with_row_positions(
        _sort_into_partitions(rows, order)[0] if order else rows
    )
    partition_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    last_number = after
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = last_number + 1 - first_row_id
        last_number += row_count
    sequence_number = col("_place") + lit(offsets)[col("_slice")]
    return (
        indexed.withColumn(output_col, sequence_number).drop("_slice", "_place"),
        last_number,
    )


def number_rows(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``."""
    return assign_sequence_numbers(rows, order, output_col, after=0)[0]


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a running aggregate over a column, for ``with_preceding``.

    Attributes:
        over_rows: Aggregates over an ordered window frame.
        over_slice: Aggregates over a whole partition, whose rows may arrive in any order.
        combine: Merges the result within a partition with that of the preceding partitions.
    """

    column: str
    over_rows: Callable[[str], Column]
    over_slice: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def total(column: str) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        column, F.sum, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def running_max(column: str) -> RunningAggregate:
    """Return an aggregate for the maximum of the preceding values."""
    return RunningAggregate(column, F.max, F.max, greatest)


def running_last(column: str) -> RunningAggregate:
    """Return an aggregate for the last preceding non-null value, used for lags and as-of joins."""
    return RunningAggregate(
        column,
        lambda name: last(name, ignorenulls=True),
        lambda name: max_by(name, when(col(name).isNotNull(), col("_place"))),
        coalesce,
    )


def with_preceding(
    rows: DataFrame, key: str, order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the preceding rows with the same ``key``, which must not be null."""
    return with_preceding_and_partition_info(rows, key, order, **aggregates).drop(
        "_slice", "_at_cut"
    )


def with_preceding_and_partition_info(
    rows: DataFrame, key: str, order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add the aggregates of ``with_preceding``, plus the ``_slice`` and ``_at_cut`` columns.

    ``_slice`` is the row's partition id, and ``_at_cut`` flags keys at a partition boundary.
    Grouping within partitions needs no shuffle, and an unflagged key lies in a single partition.
    """
    sorted_df, num_partitions = _sort_into_partitions(rows, [key, *order])
    indexed = _with_row_positions(sorted_df)
    group_cols = [key, "_slice"]

    # Only a partition's first and last key can cross a boundary, so both broadcasts hold at most
    # two rows per shuffle partition.
    boundary_keys = indexed.groupBy("_slice").agg(
        array(F.min(key), F.max(key)).alias(key)
    )
    boundary_rows = indexed.join(
        broadcast(boundary_keys.withColumn(key, explode(key))), group_cols, "left_semi"
    )
    summaries = boundary_rows.groupBy(*group_cols).agg(
        *(
            agg.over_slice(agg.column).alias(f"_{name}")
            for name, agg in aggregates.items()
        )
    )
    preceding_partitions = (
        Window.partitionBy(key).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols).orderBy("_place").rowsBetween(*_PRECEDING_FRAME)
    )
    carry_cols = {"_at_cut": lit(True)}
    result_cols = []
    for name, agg in aggregates.items():
        carry_cols[f"_{name}"] = agg.over_rows(f"_{name}").over(preceding_partitions)
        within_partition = agg.over_rows(agg.column).over(preceding_rows)
        result_cols.append(agg.combine(within_partition, col(f"_{name}")).alias(name))
    joined = indexed.join(
        broadcast(summaries.withColumns(carry_cols)), group_cols, "left"
    )
    # Use one task per range partition. Hashing would send several of a hot key's to the same task.
    repartitioned = joined.repartitionById(num_partitions, "_slice")
    is_boundary_key = col("_at_cut").isNotNull().alias("_at_cut")
    return repartitioned.select(*rows.columns, *result_cols, "_slice", is_boundary_key)
