"""Range filters that cover a set of keys and enable data skipping in Parquet scans.

A batch mostly holds recent ids, plus an old outlier such as the permanent test service. A single
min-to-max range would span the whole table, so the widest gaps are excluded.
"""

from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
    unix_date,
)

Ranges = list[tuple[int, int]] | list[tuple[date, date]]


def compute_covering_ranges(df: DataFrame, key: str, at_most: int = 8) -> Ranges:
    """Return ascending inclusive ranges that cover every value of a non-null id or date column.

    Values are bucketed by their distance from the median in powers of two, which gives at most 129
    buckets regardless of the data. ``df`` is read twice.
    """
    numeric_key = unix_date(key) if dict(df.dtypes)[key] == "date" else col(key)
    keys_df = df.select(key, numeric_key.cast("double").alias("number"))
    distance = (
        col("number") - keys_df.agg(percentile_approx("number", 0.5, 100)).scalar()
    )
    bucket = signum(distance) * floor(log2(1 + F.abs(distance)))
    buckets = (
        keys_df.withColumn("ring", bucket).groupBy("ring").agg(F.min(key), F.max(key))
    )
    ranges = sorted((low, high) for _, low, high in buckets.collect())
    if not ranges:
        return []
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: at_most - 1]
    bounds = [
        ranges[0][0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(column: str, ranges: Ranges) -> Column:
    """Return a predicate that is true when ``column`` falls within any of the ranges."""
    return reduce(or_, (col(column).between(*bounds) for bounds in ranges), lit(False))
