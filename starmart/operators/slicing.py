"""Single-pass aggregation by several attributes using grouping sets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when


def aggregate_by_slice(
    df: DataFrame,
    slices: Mapping[str, Column],
    aggregates: Mapping[str, Column],
    member_type: str,
) -> DataFrame:
    """Return one row of aggregates per ``slice`` and ``member``. Members must not be null."""
    member_cols = {f"_{name}": member for name, member in slices.items()}
    grouped = df.withColumns(member_cols).groupingSets(
        [[name] for name in member_cols], *member_cols
    )
    aggregated = grouped.agg(*(agg.alias(name) for name, agg in aggregates.items()))
    slice_names = [when(col(f"_{name}").isNotNull(), name) for name in slices]
    return aggregated.select(
        coalesce(*slice_names).alias("slice"),
        coalesce(*(col(name).cast(member_type) for name in member_cols)).alias(
            "member"
        ),
        *aggregates,
    )
