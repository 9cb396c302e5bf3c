"""Partitioning of stored tables by month or by id range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    month,
    year,
    zeroifnull,
)

_MIN_RANGE_BITS = 20
_PARTITIONS_PER_RANGE = 16


def get_range_precision(spark: SparkSession) -> int:
    """Return how many leading bits determine an id's range. Grows with shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions // _PARTITIONS_PER_RANGE, 1).bit_length()


def compute_bucket(df: DataFrame, column: str, precision: int) -> Column:
    """Return the bucket: a date's month (e.g. 202403), an id's range lower bound, or 0 for null.

    Ranges widen as ids grow, so the bucket count stays bounded even for sparse ids.
    """
    if dict(df.dtypes)[column] == "date":
        return zeroifnull(year(column) * 100 + month(column))
    clamped_id = greatest(col(column).cast("long"), lit(1))
    range_bits = greatest(floor(log2(clamped_id)) + 1 - precision, lit(_MIN_RANGE_BITS))
    return clamped_id - clamped_id % F.pow(2, least(range_bits, lit(62))).cast("long")
