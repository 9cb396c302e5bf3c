"""Service and incident counts by date and by hour, with all attributes of those dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmart.functions.clock import SIX_HOUR_BANDS, band_label
from starmart.plans.star import DIM_DATE, DIM_HOUR, Table
from starmart.reports.mart import Mart, MartLike, open_mart


def _count_activity_by_dimension(mart: Mart, dimension: Table) -> DataFrame:
    join_key = dimension.natural_id
    df = mart.dimension(dimension)
    for name, read_fact in (("services", mart.services), ("incidents", mart.incidents)):
        df = df.join(
            read_fact(join_key).groupBy(join_key).agg(count("*").alias(name)),
            join_key,
            "left",
        )
    return df.fillna(0, ["services", "incidents"])


def activity_by_date(spark: SparkSession, data: MartLike) -> DataFrame:
    """Return every calendar date with its attributes and its service and incident counts."""
    return _count_activity_by_dimension(open_mart(spark, data), DIM_DATE)


def activity_by_hour(spark: SparkSession, data: MartLike) -> DataFrame:
    """Count services and incidents for every hour, with its band, period and six-hour ``shift``."""
    hourly_counts = _count_activity_by_dimension(open_mart(spark, data), DIM_HOUR)
    return hourly_counts.withColumn("shift", band_label(col("hora"), SIX_HOUR_BANDS))
