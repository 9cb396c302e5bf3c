"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.sources.operational import SCHEMAS
from starmart.specs import with_star_schema_ctes


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the operational tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(source_dir, f"{table}.parquet"))
            ).create_view(table)
        return pa.table(connection.sql(sql))


def run_star_schema_sql(source_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the star schema CTEs."""
    return run_sql(source_dir, with_star_schema_ctes(sql)).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    ), f"{actual_table.schema} differs from {expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for name, left, right in zip(
        actual_table.schema.names,
        _sort_table(actual_table),
        _sort_table(expected_table),
    ):
        assert left.is_null().equals(
            right.is_null()
        ), f"{name} has its nulls in other rows"
        left = left.drop_null().to_numpy()
        right = right.drop_null().to_numpy()
        if left.dtype.kind == "f":
            np.testing.assert_allclose(
                left, right, 1e-9, 1e-9, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    columns = columns or df.columns
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_paths(directory: str) -> set[Path]:
    """List all paths under a directory, for checking that a job wrote nothing."""
    return set(Path(directory).rglob("*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
