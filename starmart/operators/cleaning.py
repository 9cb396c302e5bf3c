"""Row-level data cleaning and schema enforcement."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    raise_error,
    substring_index,
    timestamp_micros,
)

from starmart.functions.clock import to_local_timestamp, parse_instant, to_micros
from starmart.functions.text import clean_text
from starmart.rules import NOT_APPLICABLE, UNKNOWN_ID

TextRule = Callable[[Column], Column]

# Placeholder for unknown values in dimension columns, by data type.
_UNKNOWN_VALUES = {"bigint": UNKNOWN_ID, "boolean": False, "string": NOT_APPLICABLE}


class SchemaError(ValueError):
    """Raised when a DataFrame does not match the schema of its target table."""


def fill_unknowns(df: DataFrame, text_rule: TextRule = clean_text) -> DataFrame:
    """Apply ``text_rule`` to string columns; fill null ids with -1 and null flags with false."""
    cleaned_cols = {
        name: text_rule(col(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    filled_cols = {
        name: coalesce(name, lit(_UNKNOWN_VALUES[dtype]))
        for name, dtype in df.dtypes
        if dtype in ("bigint", "boolean")
    }
    return df.withColumns(cleaned_cols | filled_cols)


def add_unknown_member(members: DataFrame) -> DataFrame:
    """Add the unknown member, which facts reference when their foreign key is null or unmatched."""
    values = [
        (col("id") if dtype == "bigint" else lit(_UNKNOWN_VALUES[dtype])).alias(name)
        for name, dtype in members.dtypes
    ]
    unknown_df = members.sparkSession.range(UNKNOWN_ID, UNKNOWN_ID + 1, numPartitions=1)
    return unknown_df.select(*values).unionByName(members)


def enforce_schema(
    df: DataFrame, dtypes: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Validate columns by name and type, and select them in the order of ``dtypes``.

    Missing, extra and mistyped columns raise a ``SchemaError`` immediately. A null in a
    ``required`` column fails the job when that column is evaluated.
    """
    actual = set(df.dtypes)
    expected = set(dtypes.items())
    if actual != expected or len(df.columns) != len(dtypes):
        raise SchemaError(
            f"expected {sorted(expected - actual)} but found {sorted(actual - expected)}"
        )
    null_checks = {
        name: coalesce(name, raise_error(f"{name} must not be null"))
        for name in required
    }
    return df.select(*(null_checks.get(name, col(name)).alias(name) for name in dtypes))


def with_text_time(df: DataFrame, date_col: str, time_col: str) -> DataFrame:
    """Normalize a time-of-day column to a string, whichever type the database returned.

    JDBC returns SQL ``TIME`` as a timestamp on 1970-01-01. An interval is an offset from midnight
    and rolls ``date_col`` forward if it reaches 24 hours.
    """
    dtype = dict(df.dtypes).get(time_col, "string")
    if dtype.startswith("timestamp"):
        return df.withColumn(
            time_col, substring_index(col(time_col).cast("string"), " ", -1)
        )
    if dtype.startswith("interval"):
        ts = col(date_col).cast("timestamp_ntz") + col(time_col)
        adjusted = df.withColumns(
            {date_col: coalesce(ts.cast("date"), date_col), time_col: ts}
        )
        return with_text_time(adjusted, date_col, time_col)
    return df


def with_instant(df: DataFrame, column: str) -> DataFrame:
    """Convert a string or ``timestamp_ntz`` column to an instant. The zone defaults to UTC."""
    dtype = dict(df.dtypes).get(column)
    if dtype == "timestamp_ntz":
        return df.withColumn(column, timestamp_micros(to_micros(col(column))))
    return (
        df.withColumn(column, parse_instant(col(column))) if dtype == "string" else df
    )


def with_utc_time(df: DataFrame, column: str) -> DataFrame:
    """Replace a timestamp string column with ``ts_utc`` and its ``date`` and ``hora``."""
    parsed = df.withColumn(
        "ts_utc", to_local_timestamp(parse_instant(col(column)), "UTC")
    ).drop(column)
    return parsed.withColumns(
        {"date": col("ts_utc").cast("date"), "hora": hour("ts_utc")}
    )
