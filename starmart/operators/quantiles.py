"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a first pass builds
a histogram with narrow logarithmic bins to locate the bin containing each target rank. A second
pass keeps only the values in those bins and range-sorts them, which splits a large bin across
partitions. Nothing else is shuffled.

Both functions read ``df`` twice, so it should be materialized or checkpointed. It must have
non-null grouping columns and a double column ``value`` that is finite or null. Nulls are ignored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from starmart.operators.lookups import broadcast_if_small
from starmart.operators.ordered import total, with_preceding

# A bin spans less than 1% of its values' magnitude; 0 to 10,000 takes about 1,200 bins.
_BINS_PER_LOG_UNIT = 128


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's count ``n`` and linearly interpolated percentiles, such as ``p50``."""
    return _compute_percentiles(
        df, keys, percentiles, lambda n, percentile: percentile * (n - 1)
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's count ``n`` and nearest-rank percentiles, such as ``p99``."""

    def scaled_rank(n: Column, percentile: int) -> Column:
        unrounded = greatest(percentile * n - 1, lit(0))
        return unrounded - unrounded % 100

    return _compute_percentiles(df, keys, percentiles, scaled_rank)


def _compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    scaled_rank_fn: Callable[[Column, int], Column],
) -> DataFrame:
    """Compute percentiles. ``scaled_rank_fn`` gives the 0-based rank among n values, times 100."""
    value = col("value")
    bin_index = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = df.filter(value.isNotNull()).select(*keys, value, bin_index.alias("bin"))
    scaled_ranks = {
        percentile: scaled_rank_fn(col("n"), percentile) for percentile in percentiles
    }

    def weight(rank: Column) -> Column:
        """Return the percentage that ``count`` values from ``start`` contribute to ``rank``."""
        low = 100 * col("start")
        high = 100 * (col("start") + col("count"))
        return greatest(least(high, rank + 100) - greatest(low, rank), lit(0))

    group_window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "bin").count()
    histogram = histogram.withColumns(
        {
            "n": F.sum("count").over(group_window),
            "start": F.sum("count").over(group_window.orderBy("bin")) - col("count"),
        }
    )
    target_bins = histogram.filter(
        sum(weight(rank) for rank in scaled_ranks.values()) > 0
    )

    candidates = binned.join(
        broadcast_if_small(target_bins.drop("count")), [*keys, "bin"]
    )
    value_counts = candidates.groupBy(*keys, "n", "bin", "start", "value").count()
    value_counts = value_counts.withColumn("bin", struct(*keys, "bin"))
    ranked = with_preceding(value_counts, "bin", ["value"], lower=total("count"))
    ranked = ranked.withColumn("start", col("start") + col("lower"))

    def interpolate(rank: Column) -> Column:
        neighbour = when(weight(rank) > 0, value)
        return F.min(neighbour) + (F.max(neighbour) - F.min(neighbour)) * (
            rank % 100 / 100
        )

    return ranked.groupBy(*keys, "n").agg(
        *(
            interpolate(rank).alias(f"p{percentile}")
            for percentile, rank in scaled_ranks.items()
        )
    )
