"""Gap filling that turns sparse counts into dense series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def fill_gaps(
    counts: DataFrame, key: str, axis: str, first: Column, last: Column
) -> DataFrame:
    """Return a row per key and point on an integer or date axis, filling missing counts with 0.

    ``counts`` must have at most one row per key and point, all between ``first`` and ``last``; its
    other columns are the counts. Each row is exploded to fill the gap after it, so the input is
    read once and a key never has more rows than the axis has points.
    """
    window = Window.partitionBy(key).orderBy(axis)
    start = when(lag(axis).over(window).isNull(), first).otherwise(col(axis))
    stop = coalesce(lead(axis).over(window) - 1, last)
    spans = counts.withColumn("_span", sequence(start, stop))
    measures = [
        when(col("_point") == col(axis), col(name)).otherwise(0).alias(name)
        for name in counts.columns
        if name not in (key, axis)
    ]
    exploded = spans.withColumn("_point", explode("_span"))
    return exploded.select(key, col("_point").alias(axis), *measures)
