"""Test generic operators against brute-force results, with many partitions and skewed keys."""

import random
from datetime import date
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    floor,
    lit,
    spark_partition_id,
    when,
)

from starmart.operators import ordered
from starmart.operators.cleaning import SchemaError, enforce_schema
from starmart.operators.components import connected_components
from starmart.operators.lookups import lookup
from starmart.operators.quantiles import (
    interpolated_percentiles,
    nearest_rank_percentiles,
)
from starmart.operators.ranges import compute_covering_ranges
from starmart.operators.ranking import mode_per_group, top_n_per_group
from starmart.operators.series import fill_gaps
from starmart.operators.stacking import create_literal_df
from tests.comparing import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    rng = random.Random(0)
    values = [rng.choice([None, 7, rng.randrange(2**62)]) for _ in range(3000)]
    df = create_literal_df(spark, zip(values), "value bigint")
    expected = list(
        enumerate(sorted(values, key=lambda v: (v is None, -(v or 0))), start=1)
    )
    for partitioned_df in (df, df.repartition(1), df.repartition(13)):
        numbered_df = ordered.number_rows(
            partitioned_df, [desc_nulls_last("value")], "n"
        )
        assert collect_sorted_tuples(numbered_df, "n", "value") == expected


def test_numbering_duplicate_rows_avoids_partition_skew(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        floor(col("id") / 8000).alias("value")
    )
    assert (
        max_partition_fraction(ordered.number_rows(duplicates_df, ["value"], "n"))
        <= 0.25
    )


def test_sequence_resumes_from_offset_and_is_unchanged_by_empty_load(spark):
    numbered_df, last_number = ordered.assign_sequence_numbers(
        spark.range(3), ["id"], "n", after=2**40
    )
    assert collect_sorted_tuples(numbered_df) == [(i, 2**40 + i + 1) for i in range(3)]
    assert (
        ordered.assign_sequence_numbers(spark.range(0), ["id"], "n", after=last_number)[
            1
        ]
        == 2**40 + 3
    )


def test_running_aggregates_span_partitions_of_hot_key(spark):
    rng = random.Random(1)
    values = [rng.randint(-9, 9) if step % 900 < 30 else None for step in range(3000)]
    rows = [
        (rng.choice([5, 5, rng.randrange(40)]), *pair) for pair in enumerate(values)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        seen = []
        for row in group:
            expected.append(
                (*row, sum(seen), max(seen, default=None), seen[-1] if seen else None)
            )
            seen += [] if row[2] is None else [row[2]]
    actual_df = ordered.with_preceding(
        create_literal_df(spark, rows, "key int, step int, value int"),
        "key",
        ["step"],
        total=ordered.total("value"),
        highest=ordered.running_max("value"),
        latest=ordered.running_last("value"),
    )
    assert collect_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    join_key = when(col("id") % 3 == 0, 42).when(col("id") % 3 == 1, col("id") % 997)
    skewed_df = spark.range(60_000).withColumn("key", join_key)
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("name")
    )
    joined_df = lookup(skewed_df, lookup_df, "key", "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        max_partition_fraction(joined_df)
        < 0.3
        < max_partition_fraction(skewed_df.join(lookup_df, "key", how))
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.lognormvariate(3, 2) * rng.choice([1, 1, -1]) for _ in range(2000)
        ],
        "ties": [float(rng.choice([0, 0, 1, 5])) for _ in range(500)],
        "narrow": [100 + rng.random() / 1000 for _ in range(100)],
        "pair": [1.0, 1e9],
        "single": [3.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_literal_df(spark, [*rows, ("nulls", None)], "name string, value double")
    percentiles = [0, 7, 50, 99, 100]
    interpolated = interpolated_percentiles(df, ["name"], percentiles).collect()
    assert {row.name: row[1:] for row in interpolated} == {
        name: pytest.approx(
            (len(group_values), *np.percentile(group_values, percentiles)), rel=1e-12
        )
        for name, group_values in groups.items()
    }
    nearest_rank = nearest_rank_percentiles(df, ["name"], percentiles).collect()
    assert {row.name: list(row[2:]) for row in nearest_rank} == {
        name: [
            sorted(group_values)[max(ceil(p * len(group_values) / 100), 1) - 1]
            for p in percentiles
        ]
        for name, group_values in groups.items()
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**61), 2**61), 1500)
    shuffled = nodes[:500]
    ascending = sorted(nodes[500:800])
    hub = nodes[800:-5]
    ring = nodes[-5:]
    edges = [*pairwise(shuffled), *pairwise(ascending), *pairwise(ring + ring)]
    edges += [(hub[0], spoke) for spoke in hub]
    components_df = connected_components(
        create_literal_df(spark, [*edges, (1, 1)], "one bigint, other bigint")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component))
        for component in (shuffled, ascending, hub, ring)
        for node in component
    )


def test_mode_breaks_ties_by_lowest_value_with_nulls_last(spark):
    values_by_key = {
        1: ["b", "b", "a"],
        2: ["b", "a"],
        3: [None, "z"],
        4: [None, None, "a"],
        5: ["a", "B"],
    }
    df = create_literal_df(
        spark,
        [(k, v) for k, values in values_by_key.items() for v in values],
        "k int, v string",
    )
    modes = dict(collect_sorted_tuples(mode_per_group(df, ["k"], "v")))
    assert modes == {1: "b", 2: "a", 3: "z", 4: None, 5: "B"}


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).withColumn("k", col("id") % 2), ["k"], ["id"], 2
    )
    assert collect_sorted_tuples(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_fills_leading_trailing_and_interior_gaps(spark):
    counts_df = create_literal_df(
        spark, [(1, 1, 5), (1, 3, 7), (2, 4, 1)], "k int, x int, n int"
    )
    filled = collect_sorted_tuples(fill_gaps(counts_df, "k", "x", lit(0), lit(4)))
    assert [n for _, _, n in filled] == [0, 5, 0, 7, 0, 0, 0, 0, 0, 1]


def test_ranges_cover_all_keys_and_exclude_large_gaps(spark):
    ids = [1, *range(10**9, 10**9 + 500), 2**63 - 1]
    ranges = compute_covering_ranges(
        create_literal_df(spark, zip(ids), "id bigint"), "id", at_most=3
    )
    assert ranges == [(1, 1), (10**9, 10**9 + 499), (2**63 - 1, 2**63 - 1)]
    days = [date(1970, 1, 1), *(date(2024, 3, day) for day in range(1, 9))]
    ranges = compute_covering_ranges(
        create_literal_df(spark, zip(days), "day date"), "day", at_most=2
    )
    assert ranges == [(days[0], days[0]), (days[1], days[-1])]
    assert compute_covering_ranges(spark.range(0), "id") == []


def test_enforce_schema_matches_columns_by_name_and_rejects_violations(spark):
    df = create_literal_df(spark, [("x", None)], "b string, a int")
    schema = {"a": "int", "b": "string"}
    assert collect_sorted_tuples(enforce_schema(df, schema)) == [(None, "x")]
    extra_column_df = df.withColumn("c", lit(1))
    wrong_type_df = df.withColumn("a", lit("1"))
    for invalid_df in (df.drop("a"), extra_column_df, wrong_type_df):
        with pytest.raises(SchemaError):
            enforce_schema(invalid_df, schema)
    with pytest.raises(PySparkException, match="a must not be null"):
        enforce_schema(df, schema, required=["a"]).collect()
