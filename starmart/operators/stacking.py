"""Helpers for unioning DataFrames and creating empty or literal ones."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema, without reading any data."""
    return df.where("false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small literal DataFrame that has size statistics and needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
