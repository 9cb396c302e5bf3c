"""Exact column profiling for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from starmart.operators.quantiles import interpolated_percentiles
from starmart.operators.stacking import create_literal_df


def profile_columns(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per column: frequencies if categorical, moments and quartiles if numeric.

    Nulls are ignored. ``df`` is read several times, so it should be materialized or checkpointed.
    """
    names_df = create_literal_df(
        df.sparkSession, zip([*categorical_cols, *numeric_cols]), "column_name string"
    )
    stats_df = _profile_categorical(df, categorical_cols).unionByName(
        _profile_numeric(df, numeric_cols), allowMissingColumns=True
    )
    return names_df.join(stats_df, "column_name", "left").fillna({"non_null": 0})


def _profile_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Grouping sets preserve each column's type, so ties break by value rather than string order.
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("_n")
    )
    column_name = coalesce(*(when(col(name).isNotNull(), name) for name in columns))
    value_str = coalesce(*(col(name).cast("string") for name in columns))
    return (
        counts.withColumn("column_name", column_name)
        .filter(col("column_name").isNotNull())
        .groupBy("column_name")
        .agg(
            F.sum("_n").alias("non_null"),
            count("*").alias("distinct_values"),
            min_by(value_str, struct(-col("_n"), *columns)).alias("top"),
            F.max("_n").alias("freq"),
        )
    )


def _profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("minimum"),
            F.max(name).alias("maximum"),
        )
        for name in columns
    ]
    moments = numeric_df.agg(array(*summaries).alias("all")).select(inline("all"))
    unpivoted = numeric_df.unpivot([], list(columns), "column_name", "value")
    quartiles = interpolated_percentiles(unpivoted, ["column_name"], [25, 50, 75])
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "non_null",
        "mean",
        "std",
        "minimum",
        "p25",
        "p50",
        "p75",
        "maximum",
    )
