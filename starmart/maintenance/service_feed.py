"""Incremental loads of the service fact from batches of new services, state changes and documents.

The fact stores durations but not the underlying timestamps, so the feed maintains two state tables:
the accumulated progress of each service, even before its request arrives, and the documents already
counted. These prevent double counting when a row is redelivered in a later batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, struct, zeroifnull

from starmart.operators.stacking import empty_like
from starmart.plans.lifecycle import (
    to_milestone_rows,
    nullify_outliers,
    milestone_aggregates,
    get_valid_changes,
    with_state_and_durations,
)
from starmart.plans.services import normalize_requests
from starmart.plans.star import DIM_DATE, DIM_STATE, FACT_SERVICES
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.warehouse.fact_loads import with_conformed_dimension_keys
from starmart.warehouse.tables import Warehouse

PROGRESS_TABLE = "service_progress"
COUNTED_DOCUMENTS_TABLE = "counted_documents"


def merge_service_batch(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    batch: int,
    *,
    services: DataFrame | None = None,
    history: DataFrame | None = None,
    documents: DataFrame | None = None,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> Warehouse:
    """Upsert one batch into the service fact, leaving services outside the batch unchanged.

    Args:
        source: Source for requester and state lookups. After a full load of the fact, its services,
            history and documents are also read once to bootstrap the feed state.
        target: A warehouse whose dimensions are loaded.
        batch: The batch number. Batches may arrive out of order, and are skipped only if already
            merged. If a service has several versions, the highest batch number takes precedence.
        services: New or corrected ``servicio`` rows.
        history: New ``estado_servicio`` rows, which may arrive early or late.
        documents: New ``documento`` rows.
    """
    source, warehouse = open_source(spark, source), Warehouse(spark, target, load_date)
    warehouse.require_loaded(FACT_SERVICES.dimensions)
    last_batch = warehouse.last_batch(FACT_SERVICES.name)
    if not warehouse.claim_batch(FACT_SERVICES.name, batch):
        return warehouse
    inputs = {"servicio": services, "estado_servicio": history, "documento": documents}
    batch_tables = {
        name: empty_like(source.table(name)) if df is None else df
        for name, df in inputs.items()
    }
    batch_source = source.replacing(**batch_tables)
    batch_source.verify(batch_tables)
    if not warehouse.is_followed(FACT_SERVICES, PROGRESS_TABLE):
        _bootstrap_feed_state(warehouse, source, last_batch)

    packages = (
        _extract_packages(batch_source)
        if documents is None
        else _register_counted_documents(warehouse, batch_source)
    )
    updates = checkpoint(
        _build_progress_updates(batch_source, packages, batch, first_batch=batch)
    )
    warehouse.accumulate(PROGRESS_TABLE, updates, ["id_servicio"], _merge_progress)
    progress = checkpoint(
        warehouse.read_matching(PROGRESS_TABLE, updates.select("id_servicio"))
    )
    fact_rows = _build_fact_rows(progress, source, warehouse, rules)
    warehouse.upsert(
        FACT_SERVICES,
        fact_rows,
        delete=_find_unloadable_requests(batch_source, warehouse),
    )
    warehouse.commit()
    return warehouse


def get_first_batches(warehouse: Warehouse) -> DataFrame:
    """Return the lowest batch number that delivered each service, or null if no batch has."""
    return warehouse.read(PROGRESS_TABLE).select("id_servicio", "first_batch")


def resync_services(
    warehouse: Warehouse, source: Source, service_ids: DataFrame
) -> None:
    """Resync the feed state for rebuilt services. ``source`` must contain only those services."""
    if not warehouse.is_followed(FACT_SERVICES, PROGRESS_TABLE):
        return
    _register_counted_documents(warehouse, source)
    rebuilt = _build_progress_updates(
        source, _extract_packages(source), warehouse.last_batch(FACT_SERVICES.name)
    )
    first_batches = warehouse.read_matching(PROGRESS_TABLE, service_ids).select(
        "id_servicio", "first_batch"
    )
    warehouse.swap(
        PROGRESS_TABLE,
        service_ids,
        _merge_progress(rebuilt.unionByName(first_batches, allowMissingColumns=True)),
    )


def _bootstrap_feed_state(
    warehouse: Warehouse, source: Source, last_batch: int
) -> None:
    """Initialize the state tables after a full load. The source may have changed since then."""
    progress = _build_progress_updates(source, _extract_packages(source), last_batch)
    warehouse.create(PROGRESS_TABLE, progress.schema, bucket_by="id_servicio")
    state_tables = {
        PROGRESS_TABLE: progress,
        COUNTED_DOCUMENTS_TABLE: source.table("documento").select("id"),
    }
    warehouse.start_following(FACT_SERVICES, PROGRESS_TABLE, state_tables)


def _extract_packages(source: Source) -> DataFrame:
    return source.table("documento").select(
        "id", col("servicio_id").alias("id_servicio"), lit(1).alias("cantidad_paquetes")
    )


def _register_counted_documents(warehouse: Warehouse, source: Source) -> DataFrame:
    """Record the documents as counted and return their package rows.

    A previously counted document gets a count of 0, so its service is still marked as affected.
    """
    packages = _extract_packages(source).dropDuplicates(["id"])
    counted_ids = warehouse.read_matching(
        COUNTED_DOCUMENTS_TABLE, packages.select("id")
    )
    packages = checkpoint(
        packages.join(counted_ids.withColumn("again", lit(0)), "id", "left")
    )
    warehouse.append(
        COUNTED_DOCUMENTS_TABLE, packages.filter(col("again").isNull()).select("id")
    )
    return packages.withColumn(
        "cantidad_paquetes", coalesce("again", "cantidad_paquetes")
    )


def _build_progress_updates(
    source: Source, packages: DataFrame, batch: int, first_batch: int | None = None
) -> DataFrame:
    """Build one progress row per service referenced in the input, versioned by ``batch``."""
    batch_col = lit(batch).cast("int").alias("batch")
    request_struct = struct(
        batch_col, "ts_solicitud", "id_usuario", "id_mensajero", "es_prueba"
    )
    requests = normalize_requests(source.table("servicio")).select(
        "id_servicio",
        request_struct.alias("request"),
        lit(first_batch).cast("int").alias("first_batch"),
    )
    package_counts = packages.select("id_servicio", "cantidad_paquetes").dropna()
    updates = requests.unionByName(
        to_milestone_rows(get_valid_changes(source)), allowMissingColumns=True
    )
    return _merge_progress(
        updates.unionByName(package_counts, allowMissingColumns=True)
    )


def _merge_progress(updates: DataFrame) -> DataFrame:
    """Aggregate progress to one row per service, keeping the request from the highest batch."""
    return updates.groupBy("id_servicio").agg(
        F.max("request").alias("request"),
        F.min("first_batch").alias("first_batch"),
        zeroifnull(F.sum("cantidad_paquetes")).alias("cantidad_paquetes"),
        *milestone_aggregates(),
    )


def _find_unloadable_requests(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return requests with no date or hour key. Any existing fact rows for them must be deleted."""
    requests = normalize_requests(source.table("servicio")).join(
        warehouse.members(DIM_DATE), "date", "left"
    )
    return requests.filter(col(DIM_DATE.key).isNull() | col("hora").isNull())


def _build_fact_rows(
    progress: DataFrame, source: Source, warehouse: Warehouse, rules: LoadRules
) -> DataFrame:
    services = progress.select("*", "request.*").withColumns(
        {
            "date": col("ts_solicitud").cast("date"),
            "hora": hour("ts_solicitud"),
            "cantidad_servicios": lit(1).cast("bigint"),
        }
    )
    keyed_services = with_conformed_dimension_keys(
        nullify_outliers(with_state_and_durations(services), rules), source, warehouse
    )
    return warehouse.with_key(keyed_services, DIM_STATE).select(
        *FACT_SERVICES.attributes
    )
