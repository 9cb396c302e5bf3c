"""Backfill date ranges and extend the date dimension with additional years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, year, zeroifnull

from starmart.maintenance.service_feed import resync_services
from starmart.operators.lookups import broadcast_if_small
from starmart.operators.stacking import union_all
from starmart.plans import incidents, services
from starmart.plans.calendar import build_date_rows_for_years, in_calendar
from starmart.plans.lifecycle import nullify_outliers
from starmart.plans.star import DIM_DATE, FACT_INCIDENTS, FACT_SERVICES, FACTS, Table
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.session import run_concurrently
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.warehouse.fact_loads import with_incident_keys, build_services_with_keys
from starmart.warehouse.refresh import refresh
from starmart.warehouse.tables import Warehouse


def backfill_services(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    first_day: date,
    last_day: date,
    *,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> Warehouse:
    """Rebuild the stored services that were requested from ``first_day`` through ``last_day``.

    Rebuilt rows keep their surrogate keys and get the new load date. Services whose date was
    corrected into or out of the range are updated, and those deleted from the source are removed.
    """
    source = open_source(spark, source)
    warehouse = Warehouse(spark, target, load_date)
    warehouse.require_loaded(FACT_SERVICES.dimensions)
    in_range = col("date").between(first_day, last_day)
    dates = warehouse.rows(DIM_DATE).filter(in_range)
    # Filter on literal date keys so the scan can skip fact files outside the range.
    date_keys = [key for (key,) in dates.select(DIM_DATE.key).collect()]
    existing = warehouse.rows(FACT_SERVICES).filter(col(DIM_DATE.key).isin(date_keys))
    requests = services.normalize_requests(source.table("servicio")).filter(in_range)
    service_ids = checkpoint(
        existing.select("id_servicio").union(requests.select("id_servicio"))
    )
    filtered_source = _filter_source_by_services(source, service_ids)
    rebuilt = nullify_outliers(
        build_services_with_keys(filtered_source, warehouse), rules
    )
    warehouse.upsert(FACT_SERVICES, rebuilt, delete=service_ids)
    resync_services(warehouse, filtered_source, service_ids)
    warehouse.commit()
    return warehouse


def _filter_source_by_services(source: Source, service_ids: DataFrame) -> Source:
    return services.filter_source_by_service_ids(
        source, service_ids, "estado_servicio", "documento"
    )


def extend_calendar(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Extend the date dimension to every year in the source and backfill facts for the new dates.

    Existing keys are preserved. A warehouse that was never loaded is refreshed first. Returns one
    row per year with day, holiday and fact counts; ``added`` marks years outside the calendar range
    in ``rules``. Widen that range too, or the next full refresh will drop the added dates.
    """
    source, warehouse = open_source(spark, source), Warehouse(spark, target, load_date)
    if not warehouse.last_key(DIM_DATE):
        initial_load = refresh(
            spark, source, warehouse.root, load_date=load_date, rules=rules
        )
        warehouse = initial_load.warehouse
    all_days = build_date_rows_for_years(_source_years(source, rules), rules)
    new_days = checkpoint(all_days.join(warehouse.rows(DIM_DATE), "date", "left_anti"))
    if not new_days.isEmpty():
        warehouse.insert(DIM_DATE, new_days)
        dates = broadcast_if_small(new_days.select("date"))
        run_concurrently(
            spark,
            lambda fact: _backfill_dates(warehouse, source, fact, dates, rules),
            FACTS,
        )
        warehouse.commit()
    return _yearly_summary(warehouse, rules)


def _source_years(source: Source, rules: LoadRules) -> DataFrame:
    source_dfs = [
        services.normalize_requests(source.table("servicio")),
        incidents.reports(source.table("novedad"), rules.incident_zone),
    ]
    years = union_all(df.select(year("date").alias("year")) for df in source_dfs)
    return checkpoint(years.dropna().distinct())


def _backfill_dates(
    warehouse: Warehouse,
    source: Source,
    fact: Table,
    dates: DataFrame,
    rules: LoadRules,
) -> None:
    """Insert fact rows for newly added calendar dates, which cannot have existing fact rows."""
    if fact is FACT_SERVICES:
        requests = services.normalize_requests(source.table("servicio")).join(
            dates, "date", "left_semi"
        )
        service_ids = checkpoint(requests.select("id_servicio"))
        fact_rows = nullify_outliers(
            build_services_with_keys(
                _filter_source_by_services(source, service_ids), warehouse
            ),
            rules,
        )
    else:
        capped_incidents = incidents.cap_incidents_per_service_day(
            source.table("novedad"), rules
        )
        fact_rows = with_incident_keys(
            capped_incidents.join(dates, "date", "left_semi"), source, warehouse
        )
    warehouse.insert(fact, fact_rows.select(*fact.attributes))


def _yearly_summary(warehouse: Warehouse, rules: LoadRules) -> DataFrame:
    days = warehouse.rows(DIM_DATE)
    fact_tables = {"services": FACT_SERVICES, "incidents": FACT_INCIDENTS}
    for name, fact in fact_tables.items():
        daily_counts = (
            warehouse.rows(fact).groupBy(DIM_DATE.key).agg(count("*").alias(name))
        )
        days = days.join(daily_counts, DIM_DATE.key, "left")
    return days.groupBy("year").agg(
        bool_and(~in_calendar(rules)).alias("added"),
        count("*").alias("days"),
        count_if("is_Holiday").alias("holiday_dates"),
        *(zeroifnull(F.sum(name)).alias(name) for name in fact_tables),
    )
