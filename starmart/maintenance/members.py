"""Update stored dimensions while preserving their surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, trunc, when

from starmart.functions.text import clean_text
from starmart.operators.lookups import filter_by_ids
from starmart.operators.ranking import mode_per_group
from starmart.operators.stacking import union_all
from starmart.plans import incidents, services, star
from starmart.plans.dimensions import (
    DEFAULT_STYLE,
    DimensionStyle,
    build_dimension,
    get_vehicle_usage,
)
from starmart.plans.star import DIM_COURIER, DIM_LOCATION
from starmart.session import run_concurrently
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store
from starmart.warehouse.fact_loads import with_location_key
from starmart.warehouse.tables import Warehouse

VEHICLE_HISTORY_TABLE = "courier_vehicle_history"


def merge_dimension(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    dimension: star.Table = DIM_COURIER,
    *,
    load_date: date | None = None,
    style: DimensionStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Upsert new and changed members into a stored dimension, keeping fact foreign keys valid.

    Members deleted from the source are retained. Returns all members after the merge, each with the
    ``action`` taken (inserted, updated or unchanged) and its ``previous`` row as a struct.
    """
    warehouse = Warehouse(spark, target, load_date)
    existing = warehouse.rows(dimension)
    attributes = list(dimension.attributes)
    incoming = build_dimension(open_source(spark, source), dimension, style=style)
    changed = checkpoint(incoming.join(existing, attributes, "left_anti"))
    if not changed.isEmpty():
        warehouse.upsert(dimension, changed)
        warehouse.commit()

    previous = existing.select(
        dimension.key, struct(*existing.columns).alias("previous")
    )
    is_unchanged = struct(*attributes) == struct(
        *(f"previous.{name}" for name in attributes)
    )
    action = when(col("previous").isNull(), "inserted").when(is_unchanged, "unchanged")
    merged = warehouse.rows(dimension).join(previous, dimension.key, "left")
    return merged.withColumn("action", action.otherwise("updated"))


def repair_late_members(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    *,
    load_date: date | None = None,
    style: DimensionStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Insert late-arriving sites and couriers, and update their facts' foreign keys.

    Existing surrogate keys are preserved. Returns one row per updated fact row, with the members it
    now references and flags indicating which of the two keys were repaired.
    """
    source, warehouse = open_source(spark, source), Warehouse(spark, target, load_date)

    def insert_late_members(dimension: star.Table) -> None:
        incoming = build_dimension(source, dimension, style=style)
        existing = warehouse.rows(dimension)
        late_members = checkpoint(
            incoming.join(existing, dimension.natural_id, "left_anti")
        )
        if not late_members.isEmpty():
            warehouse.insert(dimension, late_members)

    def repair_foreign_keys(fact: star.Table) -> DataFrame:
        repaired = checkpoint(_resolve_unknown_members(warehouse, source, fact))
        if not repaired.isEmpty():
            warehouse.upsert(fact, repaired.select(*fact.attributes))
        return warehouse.with_natural_ids(repaired, [DIM_LOCATION, DIM_COURIER]).select(
            lit(fact.name).alias("table_name"),
            col(fact.natural_id).alias("source_id"),
            "id_sede",
            "id_mensajero",
            "site_repaired",
            "courier_repaired",
        )

    run_concurrently(spark, insert_late_members, [DIM_LOCATION, DIM_COURIER])
    repairs = union_all(run_concurrently(spark, repair_foreign_keys, star.FACTS))
    warehouse.commit()
    return repairs


def _resolve_unknown_members(
    warehouse: Warehouse, source: Source, fact: star.Table
) -> DataFrame:
    """Return the fact rows whose unknown site or courier now resolves to a dimension member."""
    if fact is star.FACT_SERVICES:
        source_rows = services.normalize_requests(source.table("servicio"))
    else:
        source_rows = incidents.reports(source.table("novedad"))
    flags = {"site_repaired": DIM_LOCATION, "courier_repaired": DIM_COURIER}
    candidates = warehouse.rows(fact).withColumns(
        {flag: col(dim.key) == warehouse.key_of(dim) for flag, dim in flags.items()}
    )
    is_flagged = col("site_repaired") | col("courier_repaired")
    key_renames = {
        dimension.key: f"old_{dimension.key}" for dimension in flags.values()
    }
    candidates = candidates.filter(is_flagged).withColumnsRenamed(key_renames)

    id_columns = [name for name in source_rows.columns if name.startswith("id_")]
    joined = candidates.join(source_rows.select(*id_columns), fact.natural_id)
    if fact is star.FACT_INCIDENTS:
        joined = incidents.with_requester(joined, source)
    fact_rows = warehouse.with_key(
        with_location_key(joined, source, warehouse), DIM_COURIER
    )
    for flag, dimension in flags.items():
        new_key = col(dimension.key)
        old_key = col(f"old_{dimension.key}")
        resolved_key = when(col(flag), new_key).otherwise(old_key)
        fact_rows = fact_rows.withColumns(
            {flag: resolved_key != old_key, dimension.key: resolved_key}
        )
    return fact_rows.filter(is_flagged).select(*fact.attributes, *flags)


def courier_vehicle_history(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of each courier's most-used vehicle per month.

    The courier dimension does not retain this history. A version is valid from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive); months without services do not close it.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    usage = get_vehicle_usage(source).select(
        "id_mensajero",
        trunc("date", "month").alias("valid_from"),
        clean_text(col("tipo_vehiculo")).alias("tipo_vehiculo"),
    )
    monthly = mode_per_group(
        usage.dropna(), ["id_mensajero", "valid_from"], "tipo_vehiculo"
    )
    monthly = filter_by_ids(
        monthly, "id_mensajero", source.table("mensajero").select("id")
    )

    window = Window.partitionBy("id_mensajero").orderBy("valid_from")
    is_unchanged = lag("tipo_vehiculo").over(window).eqNullSafe(col("tipo_vehiculo"))
    version_starts = monthly.withColumn("continues", is_unchanged).filter(
        ~col("continues")
    )
    valid_to = lead("valid_from").over(window)
    versions = version_starts.select(
        "id_mensajero",
        row_number().over(window).alias("version"),
        "tipo_vehiculo",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
    store.replace(VEHICLE_HISTORY_TABLE, versions)
    store.commit()
    return store.read(VEHICLE_HISTORY_TABLE)
