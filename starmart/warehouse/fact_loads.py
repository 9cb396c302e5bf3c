"""Jobs that build and write the two fact tables, using keys from the stored dimensions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starmart.operators.ordered import number_rows
from starmart.operators.stacking import union_all
from starmart.plans import incidents, services, star
from starmart.plans.counters import outlier_count_aggregates, count_incidents_by_outcome
from starmart.plans.lifecycle import nullify_outliers
from starmart.plans.star import FACT_INCIDENTS, FACT_SERVICES
from starmart.rules import DEFAULT_RULES, INCIDENT, LoadRules
from starmart.session import run_all, run_concurrently
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.warehouse.dimension_loads import load_dimensions
from starmart.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

# Operational source tables for each fact table.
FACT_INPUTS = {
    FACT_SERVICES: ("servicio", "estado_servicio", "documento", "usuario", "estado"),
    FACT_INCIDENTS: ("novedad", "servicio", "usuario"),
}

# Sort order used to assign each fact table's surrogate keys in a full load.
_SURROGATE_KEY_ORDER = {
    FACT_SERVICES: ["id_servicio"],
    FACT_INCIDENTS: ["id_servicio", "date", "id_novedad"],
}


def with_location_key(df: DataFrame, source: Source, warehouse: Warehouse) -> DataFrame:
    """Add the location key for each ``id_usuario``'s site, defaulting to the unknown member."""
    location = star.DIM_LOCATION
    joined_df = services.join_sites_via_requester(
        df, source, warehouse.members(location)
    )
    return joined_df.withColumn(
        location.key, coalesce(location.key, warehouse.key_of(location))
    )


def with_conformed_dimension_keys(
    df: DataFrame, source: Source, warehouse: Warehouse
) -> DataFrame:
    """Add the date, hour, location and courier keys, dropping rows with no date or hour key."""
    for dimension in (star.DIM_DATE, star.DIM_HOUR):
        df = df.join(warehouse.members(dimension), dimension.natural_id)
    with_location_df = with_location_key(df, source, warehouse)
    return warehouse.with_key(with_location_df, star.DIM_COURIER, usage=df)


def build_services_with_keys(source: Source, warehouse: Warehouse) -> DataFrame:
    """Build the service fact's attributes, before outlier durations are set to null."""
    # Run the dimension lookups first, while the rows are still narrow.
    keyed_df = with_conformed_dimension_keys(
        services.normalize_requests(source.table("servicio")), source, warehouse
    )
    measures_df = services.with_package_count(
        services.with_milestones(keyed_df, source), source
    )
    return warehouse.with_key(measures_df, star.DIM_STATE).select(
        *FACT_SERVICES.attributes
    )


def with_incident_keys(
    incidents_df: DataFrame, source: Source, warehouse: Warehouse
) -> DataFrame:
    """Add dimension keys to incidents that have already passed the per-service daily cap."""
    with_requester_df = incidents.with_requester(
        incidents_df.drop("text", "instant", "ts"), source
    )
    keyed_df = with_conformed_dimension_keys(
        services.materialize_for_lookups(with_requester_df, source), source, warehouse
    )
    with_type_df = warehouse.with_key(keyed_df, star.DIM_INCIDENT_TYPE)
    return with_type_df.withColumn(
        star.DIM_STATE.key, warehouse.key_of(star.DIM_STATE, INCIDENT)
    )


def _load_services(
    warehouse: Warehouse, source: Source, rules: LoadRules
) -> dict[str, int]:
    fact_df = build_services_with_keys(source, warehouse)
    keyed_df = warehouse.with_new_keys(
        FACT_SERVICES, fact_df, _SURROGATE_KEY_ORDER[FACT_SERVICES]
    )
    _, source_count, outlier_counts = run_all(
        warehouse.spark,
        lambda: warehouse.add_keyed(FACT_SERVICES, nullify_outliers(keyed_df, rules)),
        source.table("servicio").count,
        keyed_df.agg(*outlier_count_aggregates(rules)).first,
    )
    loaded_count = warehouse.last_key(FACT_SERVICES)
    counters = {
        "source_rows": source_count,
        "dropped_no_date_or_hour": source_count - loaded_count,
        "loaded": loaded_count,
    }
    return counters | outlier_counts.asDict()


def _load_incidents(
    warehouse: Warehouse, source: Source, rules: LoadRules
) -> dict[str, int]:
    def write_fact() -> None:
        capped_df = incidents.cap_incidents_per_service_day(
            source.table("novedad"), rules
        )
        fact_df = with_incident_keys(capped_df, source, warehouse)
        fact_df = fact_df.select(
            *FACT_INCIDENTS.attributes, *incidents.SERVICE_DAY_KEYS
        )
        keyed_df = warehouse.with_new_keys(
            FACT_INCIDENTS, fact_df, _SURROGATE_KEY_ORDER[FACT_INCIDENTS]
        )
        warehouse.add_keyed(FACT_INCIDENTS, keyed_df.drop(*incidents.SERVICE_DAY_KEYS))

    def compute_counters() -> dict[str, int]:
        reports_df = incidents.reports(source.table("novedad"), rules.incident_zone)
        with_date_df = reports_df.join(warehouse.members(star.DIM_DATE), "date", "left")
        has_date = col(star.DIM_DATE.key).isNotNull()
        return (
            count_incidents_by_outcome(with_date_df, has_date, rules).first().asDict()
        )

    _, counters = run_all(warehouse.spark, write_fact, compute_counters)
    return counters


def load_fact(
    warehouse: Warehouse,
    source: Source,
    fact: star.Table,
    rules: LoadRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Overwrite a fact table without committing, then log and return the load counters."""
    loader = {FACT_SERVICES: _load_services, FACT_INCIDENTS: _load_incidents}[fact]
    source.verify(FACT_INPUTS[fact])
    warehouse.truncate(fact)
    counters = loader(warehouse, source, rules)
    logger.info(
        "%s: %s", fact.name, ", ".join(f"{name} {n}" for name, n in counters.items())
    )
    return counters


def _overwrite_fact(
    spark: SparkSession,
    source: SourceLike,
    target: str | None,
    fact: star.Table,
    rules: LoadRules,
) -> DataFrame:
    source = open_source(spark, source)
    warehouse = Warehouse(spark, target)
    missing_dimensions = [
        dimension for dimension in fact.dimensions if not warehouse.last_key(dimension)
    ]
    load_dimensions(warehouse, source, missing_dimensions, rules)
    load_fact(warehouse, source, fact, rules)
    warehouse.commit()
    return warehouse.with_natural_ids(warehouse.rows(fact), fact.dimensions)


def fact_services(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the service fact and return it with natural ids in place of its dimension keys.

    Any dimensions not yet loaded into the warehouse at ``target`` are loaded first.
    """
    return _overwrite_fact(spark, source, target, FACT_SERVICES, rules)


def fact_incidents(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the incident fact and return it with natural ids in place of its dimension keys.

    Any dimensions not yet loaded into the warehouse at ``target`` are loaded first.
    """
    return _overwrite_fact(spark, source, target, FACT_INCIDENTS, rules)


def append_load(
    df: DataFrame, target: str, fact: star.Table, load_date: date | None = None
) -> Warehouse:
    """Append a batch to a fact table, assigning surrogate keys higher than all previous ones.

    Columns are matched by name. A schema mismatch raises ``SchemaError`` and writes nothing.
    """
    warehouse = Warehouse(df.sparkSession, target, load_date)
    warehouse.insert(fact, df)
    warehouse.commit()
    return warehouse


def surrogate_keys(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the key a full load would assign to each service and incident, without loading."""
    source = open_source(spark, source)
    loadable_dfs = {
        FACT_SERVICES: services.get_loadable_requests(source, rules),
        FACT_INCIDENTS: incidents.get_loadable_incidents(source, rules),
    }

    def build_key_mapping(fact: star.Table) -> DataFrame:
        order = _SURROGATE_KEY_ORDER[fact]
        return number_rows(
            loadable_dfs[fact].select(*order), order, "surrogate_key"
        ).select(
            lit(fact.name).alias("table_name"),
            col(fact.natural_id).alias("source_id"),
            "surrogate_key",
        )

    return union_all(run_concurrently(spark, build_key_mapping, star.FACTS))
