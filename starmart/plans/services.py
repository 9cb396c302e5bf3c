"""Service transformations: normalize requests and enrich them with sites and milestones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from starmart.functions.clock import extract_hour, try_combine_date_time
from starmart.operators.lookups import (
    fits_broadcast,
    build_id_bitmap,
    resolve_foreign_key,
    lookup,
    filter_by_id_bitmap,
    filter_by_ids,
)
from starmart.operators.ranges import compute_covering_ranges, in_ranges
from starmart.plans.calendar import in_calendar
from starmart.plans.lifecycle import (
    nullify_outliers,
    aggregate_milestones,
    get_valid_changes,
    with_state_and_durations,
)
from starmart.plans.star import get_fact_id_column
from starmart.rules import DEFAULT_RULES, DURATIONS, PHASES, UNKNOWN_ID, LoadRules
from starmart.session import run_all
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint, materialize_to_parquet

SITE_COLUMNS = ("id_sede", "id_cliente", "id_ciudad")

_BROADCAST_IDS = 1_000_000


def normalize_requests(services: DataFrame) -> DataFrame:
    """Map ``servicio`` rows to warehouse column names. Foreign keys may be null or orphaned."""
    request_date = col("fecha_solicitud")
    request_time = col("hora_solicitud")
    return services.select(
        col("id").alias("id_servicio"),
        request_date.alias("date"),
        extract_hour(request_time).alias("hora"),
        try_combine_date_time(request_date, request_time).alias("ts_solicitud"),
        col("usuario_id").alias("id_usuario"),
        col("mensajero_id").alias("id_mensajero"),
        col("cliente_id").alias("billed_client"),
        col("tipo_vehiculo_id").alias("id_tipo_vehiculo"),
        coalesce("es_prueba", lit(False)).alias("es_prueba"),
        lit(1).cast("bigint").alias("cantidad_servicios"),
    )


def is_loadable(rules: LoadRules) -> Column:
    """Return whether a request belongs in the service fact. Test and withdrawn services qualify."""
    return col("date").isNotNull() & in_calendar(rules) & col("hora").isNotNull()


def get_loadable_requests(source: Source, rules: LoadRules) -> DataFrame:
    """Return the requests that have a date in the calendar and a valid time."""
    return normalize_requests(source.table("servicio")).filter(is_loadable(rules))


def join_sites_via_requester(
    rows: DataFrame, source: Source, sites: DataFrame
) -> DataFrame:
    """Add the id columns of ``sites``, joined on the ``id_sede`` of each row's ``id_usuario``.

    Requesters are joined to sites first, so ``rows`` goes through one join instead of two. That
    lookup has at most one row per requester, so it is broadcast only if the requesters could be.
    """
    requesters = source.table("usuario").toDF("id_usuario", "id_sede")
    requester_sites = lookup(requesters, sites, "id_sede", "id_usuario", how="inner")
    if fits_broadcast(requesters):
        return rows.join(broadcast(requester_sites), "id_usuario", "left")
    return lookup(rows, requester_sites, "id_usuario", get_fact_id_column(rows.columns))


def materialize_for_lookups(rows: DataFrame, source: Source) -> DataFrame:
    """Materialize ``rows`` if the requester or courier table is too large to broadcast.

    In that case lookups sample the rows for hot keys, which would otherwise rerun an expensive
    plan each time.
    """
    can_broadcast = all(
        fits_broadcast(source.table(name)) for name in ("usuario", "mensajero")
    )
    return rows if can_broadcast else materialize_to_parquet(rows)


def with_site(rows: DataFrame, source: Source) -> DataFrame:
    """Add the site of each row's ``id_usuario`` and that site's client and city, -1 if unknown."""
    sites = (
        source.table("sede")
        .select("sede_id", "cliente_id", "ciudad_id")
        .toDF(*SITE_COLUMNS)
    )
    return join_sites_via_requester(rows, source, sites).fillna(
        UNKNOWN_ID, SITE_COLUMNS
    )


def with_resolved_courier(
    rows: DataFrame, source: Source, usage: DataFrame | None = None
) -> DataFrame:
    """Replace a null or orphan ``id_mensajero`` with -1. See ``lookup`` for ``usage``."""
    courier_ids = source.table("mensajero").select("id")
    return resolve_foreign_key(
        rows, "id_mensajero", courier_ids, get_fact_id_column(rows.columns), usage
    )


def with_milestones(services: DataFrame, source: Source) -> DataFrame:
    """Add each service's milestones, its current ``id_estado`` and its uncapped durations."""
    return with_state_and_durations(
        services.join(
            aggregate_milestones(get_valid_changes(source)), "id_servicio", "left"
        )
    )


def with_package_count(services: DataFrame, source: Source) -> DataFrame:
    """Add ``cantidad_paquetes``, the number of documents attached to each service."""
    documents = source.table("documento").groupBy(
        col("servicio_id").alias("id_servicio")
    )
    counts = documents.agg(count("*").alias("cantidad_paquetes"))
    return services.join(counts, "id_servicio", "left").fillna({"cantidad_paquetes": 0})


def service_durations(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return each service's total and phase durations in minutes, null if negative or above cap."""
    source = open_source(spark, source)
    uncapped = with_milestones(normalize_requests(source.table("servicio")), source)
    return nullify_outliers(uncapped, rules).select(
        "id_servicio", DURATIONS["total"], *PHASES.values()
    )


def make_service_filter(ids: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that keeps the rows whose given column is in the checkpointed ``ids``.

    Range predicates covering the ids enable data skipping. Ids follow insertion order, so the
    ranges are narrow for services with nearby dates. Other rows in each range are dropped by a
    broadcast join if the ids are few or fit a small bitmap, and otherwise by a salted join.
    """
    spark, ids = ids.sparkSession, ids.select("id_servicio")
    ranges, id_count = run_all(
        spark, lambda: compute_covering_ranges(ids, "id_servicio"), ids.count
    )
    can_broadcast_ids = id_count <= _BROADCAST_IDS
    bitmap = None if can_broadcast_ids else checkpoint(build_id_bitmap(ids))
    can_broadcast_bitmap = (
        not can_broadcast_ids and bitmap.count() <= 2 * _BROADCAST_IDS
    )

    def service_filter(df: DataFrame, column: str) -> DataFrame:
        df = df.filter(in_ranges(column, ranges))
        if can_broadcast_ids:
            return filter_by_ids(df, column, broadcast(ids))
        if can_broadcast_bitmap:
            return filter_by_id_bitmap(df, column, broadcast(bitmap))
        return lookup(df, ids.toDF(column), column, spread_by="*", how="left_semi")

    return service_filter


def filter_source_by_service_ids(
    source: Source, ids: DataFrame, *detail_tables: str
) -> Source:
    """Return a source with ``servicio`` and ``detail_tables`` filtered to the service ``ids``."""
    service_filter = make_service_filter(ids)
    tables = {
        table: service_filter(source.table(table), "servicio_id")
        for table in detail_tables
    }
    return source.replacing(
        servicio=service_filter(source.table("servicio"), "id"), **tables
    )
