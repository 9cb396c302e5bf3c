"""The nine business questions, answered from one warehouse load and stored for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from starmart.operators.stacking import union_all
from starmart.reports import couriers, delays, demand, incidents
from starmart.reports.mart import StoredMart
from starmart.session import run_concurrently
from starmart.sources.store import Store
from starmart.warehouse.tables import Warehouse

# Each report with its main measure and its key.
REPORTS = {
    demand.services_by_month: ("services", ["month"]),
    demand.services_by_weekday: ("services", ["weekday"]),
    demand.peak_hours: ("services", ["hora"]),
    demand.services_by_client_month: ("services", ["id_cliente", "year", "month"]),
    demand.top_sites_per_client: ("services", ["id_sede"]),
    couriers.top_couriers: ("finished", ["id_mensajero"]),
    delays.avg_delivery_time: ("mean_total_minutes", []),
    delays.phase_bottleneck: ("mean_minutes", ["phase"]),
    incidents.top_incident_types: ("incidents", ["id_tipo_novedad"]),
}


def refresh_dashboard(
    spark: SparkSession, warehouse: str, target: str | None = None
) -> DataFrame:
    """Replace all nine reports in the store ``target`` at once, and return their headlines.

    Only the stored warehouse is read, as it was committed when the job began.
    """
    mart = StoredMart(Warehouse(spark, warehouse))
    store = Store(spark, target)
    run_concurrently(
        spark, lambda job: store.replace(job.__name__, job(spark, mart)), [*REPORTS]
    )
    store.commit()
    return summarize_reports(store)


def summarize_reports(dashboard: Store) -> DataFrame:
    """Per stored report: its rows, and the key and measure of the row with the largest measure.

    Ties go to the lowest key. The columns of a key are joined by slashes, and a report of a single
    row has the key ``all``.
    """

    def headline(name: str, measure: str, key: Sequence[str]) -> DataFrame:
        value = col(measure).cast("double")
        label = concat_ws("/", *key) if key else lit("all")
        ranked = struct(
            (-value).alias("rank"), *key, label.alias("label"), value.alias("value")
        )
        top = F.min(when(value.isNotNull(), ranked))
        return dashboard.read(name).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            top["label"].alias("top_key"),
            top["value"].alias("top_value"),
        )

    return union_all(headline(job.__name__, *lead) for job, lead in REPORTS.items())
