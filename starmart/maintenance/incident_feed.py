"""Incrementally load the incident fact from batches of reports while enforcing the burst limit.

A late-arriving report with a low id can evict a stored report for the same service and day. The
fact has no service id, so the feed maintains a log of admitted incidents. It also archives the
rows it deletes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lit, row_number

from starmart.plans.incidents import (
    SERVICE_DAY_KEYS,
    cap_incidents_per_service_day,
    get_valid_reports,
)
from starmart.plans.services import filter_source_by_service_ids
from starmart.plans.star import DIM_DATE, FACT_INCIDENTS
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.session import run_all
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.warehouse.fact_loads import with_incident_keys
from starmart.warehouse.tables import Warehouse

ADMITTED_TABLE = "admitted_incidents"
REMOVED_TABLE = "removed_incidents"

_ADMISSION_COLUMNS = ["date", "id_servicio", "id_novedad", "batch"]


def merge_incident_batch(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    batch_id: int,
    incidents: DataFrame,
    *,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> Warehouse:
    """Merge one batch of ``novedad`` rows into the incident fact of the warehouse in ``target``.

    Batches may arrive out of order; one is skipped only if its ``batch_id`` was already merged.
    ``source`` is used to look up services and requesters.
    """
    warehouse = Warehouse(spark, target, load_date)
    if warehouse.claim_batch(FACT_INCIDENTS.name, batch_id):
        admit_incidents(
            warehouse, open_source(spark, source), incidents, batch_id, rules
        )
        warehouse.commit()
    return warehouse


def admit_incidents(
    warehouse: Warehouse,
    source: Source,
    incidents: DataFrame,
    batch_id: int,
    rules: LoadRules,
) -> None:
    """Insert reports within the burst limit and delete those they evict, without committing."""
    warehouse.require_loaded(FACT_INCIDENTS.dimensions)
    if not warehouse.is_followed(FACT_INCIDENTS, ADMITTED_TABLE):
        _bootstrap_admission_log(warehouse, source, rules)

    calendar = warehouse.members(DIM_DATE)
    incoming = (
        cap_incidents_per_service_day(incidents, rules)
        .drop("text")
        .join(calendar, "date", "left_semi")
    )
    incoming = checkpoint(incoming)
    existing = warehouse.read_matching(
        ADMITTED_TABLE, incoming.select("date", "id_servicio")
    )
    changes = checkpoint(_apply_daily_limit(incoming, existing, rules.burst_limit))
    admitted = changes.filter(col("is_new")).withColumn("batch", lit(batch_id))
    evicted_ids = changes.filter(~col("is_new")).select("id_novedad")

    removed = warehouse.read_matching(FACT_INCIDENTS.name, evicted_ids)
    fact_rows = with_incident_keys(
        admitted, filter_source_by_service_ids(source, admitted), warehouse
    )
    fact_rows = fact_rows.select(*FACT_INCIDENTS.attributes)
    run_all(
        warehouse.spark,
        lambda: warehouse.append(ADMITTED_TABLE, admitted.select(*_ADMISSION_COLUMNS)),
        lambda: warehouse.append(
            REMOVED_TABLE, removed.withColumn("removed_in", lit(batch_id))
        ),
        lambda: warehouse.upsert(FACT_INCIDENTS, fact_rows, delete=evicted_ids),
    )


def admission_history(warehouse: Warehouse) -> DataFrame:
    """Return current and removed fact rows with the ``batch`` that admitted each."""
    current = warehouse.rows(FACT_INCIDENTS)
    all_rows = current.unionByName(
        warehouse.read(REMOVED_TABLE), allowMissingColumns=True
    )
    batches = warehouse.read(ADMITTED_TABLE).select("id_novedad", "batch")
    return all_rows.join(batches, "id_novedad", "left")


def _bootstrap_admission_log(
    warehouse: Warehouse, source: Source, rules: LoadRules
) -> None:
    """Initialize the admission log from the fact rows written by a full load."""
    valid_reports = get_valid_reports(source.table("novedad"), rules.incident_zone)
    loaded = valid_reports.join(
        warehouse.rows(FACT_INCIDENTS), "id_novedad", "left_semi"
    )
    log = loaded.withColumn("batch", lit(None).cast("int")).select(*_ADMISSION_COLUMNS)
    warehouse.start_following(FACT_INCIDENTS, ADMITTED_TABLE, {ADMITTED_TABLE: log})


def _apply_daily_limit(
    incoming: DataFrame, existing: DataFrame, limit: int
) -> DataFrame:
    """Return new reports that rank within the daily limit and the existing reports they evict.

    Each batch adds at most ``limit`` candidates per service and day, so the window stays small.
    """
    logged = existing.drop("batch").withColumn("is_new", lit(False))
    candidates = incoming.join(logged, [*SERVICE_DAY_KEYS, "id_novedad"], "full")
    candidates = candidates.fillna({"is_new": True})
    window = Window.partitionBy(*SERVICE_DAY_KEYS).orderBy("id_novedad")
    is_within_limit = row_number().over(window) <= limit
    was_within_limit = ~col("is_new") & (count_if(~col("is_new")).over(window) <= limit)
    return (
        candidates.withColumn("moves", is_within_limit != was_within_limit)
        .filter("moves")
        .drop("moves")
    )
