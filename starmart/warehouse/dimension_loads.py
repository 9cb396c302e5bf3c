"""Jobs that build and load the six dimension tables, together or individually.

Each job takes the warehouse folder as ``target``. If it is omitted, a new warehouse is created
under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import star
from starmart.plans.dimensions import (
    DEFAULT_STYLE,
    DIMENSION_INPUTS,
    DimensionStyle,
    build_dimension,
)
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.session import run_concurrently
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.warehouse.tables import Warehouse


def load_dimensions(
    warehouse: Warehouse,
    source: Source,
    dimensions: Sequence[star.Table] = star.DIMENSIONS,
    rules: LoadRules = DEFAULT_RULES,
    style: DimensionStyle = DEFAULT_STYLE,
) -> None:
    """Truncate and reload dimensions without committing.

    Surrogate keys are assigned in natural key order, so the unknown member gets key 1.
    """

    def load_dimension(dimension: star.Table) -> None:
        source.verify(DIMENSION_INPUTS[dimension])
        warehouse.truncate(dimension)
        warehouse.insert(dimension, build_dimension(source, dimension, rules, style))

    warehouse.create_tables()
    run_concurrently(warehouse.spark, load_dimension, dimensions)


def replace_dimensions(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    dimensions: Sequence[star.Table] = star.DIMENSIONS,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
    style: DimensionStyle = DEFAULT_STYLE,
) -> Warehouse:
    """Rebuild and commit dimensions that no stored fact references.

    Replacing a dimension reassigns its surrogate keys, which would point existing facts at the
    wrong members, so a referenced dimension raises ``ValueError``. Use ``refresh`` to rebuild the
    facts too, or ``merge_dimension`` to preserve the keys.
    """
    warehouse = Warehouse(spark, target, load_date)
    for fact in star.FACTS:
        if warehouse.last_key(fact) and set(fact.dimensions) & set(dimensions):
            raise ValueError(
                f"{fact.name} refers to dimensions that would be renumbered"
            )
    load_dimensions(warehouse, open_source(spark, source), dimensions, rules, style)
    warehouse.commit()
    return warehouse


def _overwrite_dimension(
    spark: SparkSession,
    source: SourceLike,
    target: str | None,
    dimension: star.Table,
    style: DimensionStyle = DEFAULT_STYLE,
) -> DataFrame:
    warehouse = replace_dimensions(
        spark, source, target, dimensions=[dimension], style=style
    )
    return warehouse.rows(dimension)


def dim_location(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load and return one row per site, with its client, city and department."""
    return _overwrite_dimension(spark, source, target, star.DIM_LOCATION)


def dim_location_untrimmed(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Like ``dim_location``, but only blank values are replaced and other text is not trimmed."""
    return _overwrite_dimension(
        spark, source, target, star.DIM_LOCATION, DimensionStyle(trim_text=False)
    )


def dim_courier(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load and return one row per courier, with login, operating city and most used vehicle."""
    return _overwrite_dimension(spark, source, target, star.DIM_COURIER)


def dim_courier_full_name(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Like ``dim_courier``, but with full names for display and untrimmed text."""
    style = DimensionStyle(trim_text=False, full_names=True)
    return _overwrite_dimension(spark, source, target, star.DIM_COURIER, style)


def dim_state(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load and return the service state dimension."""
    return _overwrite_dimension(spark, source, target, star.DIM_STATE)


def dim_incident_type(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load and return the incident type dimension."""
    return _overwrite_dimension(spark, source, target, star.DIM_INCIDENT_TYPE)
