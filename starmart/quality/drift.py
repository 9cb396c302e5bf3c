"""Measure drift between the stored service fact and the current source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, month, struct, year

from starmart.plans.star import FACT_SERVICES
from starmart.reports.mart import LiveMart, Mart, StoredMart
from starmart.rules import DEFAULT_RULES, DURATIONS, LoadRules
from starmart.sources.operational import SourceLike, open_source
from starmart.warehouse.tables import Warehouse

_COMPARED_COLUMNS = (
    *(dimension.natural_id for dimension in FACT_SERVICES.dimensions),
    *DURATIONS.values(),
    "cantidad_paquetes",
    "es_prueba",
)


def service_fact_drift(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    *,
    rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count the stored fact's current, outdated, surplus and missing services per request month.

    Late-arriving state changes and corrections affect services that are already loaded, which load
    dates do not reveal. Use this to find the months that need a backfill.
    """

    def get_snapshot(mart: Mart, alias: str) -> DataFrame:
        services = mart.services("id_servicio", *_COMPARED_COLUMNS)
        return services.select("id_servicio", struct(*_COMPARED_COLUMNS).alias(alias))

    joined = get_snapshot(StoredMart(Warehouse(spark, target)), "stored").join(
        get_snapshot(LiveMart(open_source(spark, source), rules), "live"),
        "id_servicio",
        "full",
    )
    stored = col("stored")
    live = col("live")
    request_date = coalesce("live.date", "stored.date")
    return joined.groupBy(
        year(request_date).alias("year"), month(request_date).alias("month")
    ).agg(
        count_if(stored == live).alias("current"),
        count_if(stored != live).alias("outdated"),
        count_if(live.isNull()).alias("surplus"),
        count_if(stored.isNull()).alias("missing"),
    )
