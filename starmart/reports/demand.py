"""Reports on service demand by time period and client.

``data`` is a warehouse folder or the operational tables. Test and withdrawn services are included.
Rows are grouped by id, never by name, and the unknown member is treated as a regular group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, desc, lit

from starmart.functions.dates import date_attributes
from starmart.operators.ranking import global_row_number, top_n_per_group
from starmart.operators.slicing import aggregate_by_slice
from starmart.plans.star import DIM_HOUR, DIM_LOCATION
from starmart.reports.mart import Mart, MartLike, open_mart

# Default slices of the service fact, mapped to their grouping attributes.
SLICES = {
    "year": ["year"],
    "quarter": ["year", "quarter"],
    "holiday": ["is_Holiday"],
    "department": ["id_departamento"],
    "city": ["id_ciudad"],
    "state": ["id_estado"],
    "test": ["es_prueba"],
}


def _rank_by_date_part(mart: Mart, date_part: str, label_col: str) -> DataFrame:
    counts = (
        mart.services("date", date_part)
        .groupBy(date_part)
        .agg(
            date_attributes(F.min("date"))[label_col].alias(label_col),
            count("*").alias("services"),
        )
    )
    return counts.withColumn("position", global_row_number(desc("services"), date_part))


def services_by_month(spark: SparkSession, data: MartLike) -> DataFrame:
    """Rank the months of the year by request count across all years."""
    return _rank_by_date_part(open_mart(spark, data), "month", "month_str")


def services_by_weekday(spark: SparkSession, data: MartLike) -> DataFrame:
    """Rank the days of the week (Monday = 0) by request count."""
    return _rank_by_date_part(open_mart(spark, data), "weekday", "day_str")


def peak_hours(spark: SparkSession, data: MartLike) -> DataFrame:
    """Rank the hours of the day by request count, including each hour's band and the band total."""
    mart = open_mart(spark, data)
    counts = mart.services("hora").groupBy("hora").agg(count("*").alias("services"))
    return (
        broadcast(mart.dimension(DIM_HOUR))
        .join(counts, "hora")
        .withColumns(
            {
                "band_services": F.sum("services").over(
                    Window.partitionBy("franja_horaria")
                ),
                "position": global_row_number(desc("services"), "hora"),
            }
        )
    )


def services_by_client_month(spark: SparkSession, data: MartLike) -> DataFrame:
    """Count services per client and month. The client is the owner of the requester's site."""
    mart = open_mart(spark, data)
    group_cols = ["id_cliente", "year", "month"]
    counts = (
        mart.services(*group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("services"))
    )
    clients = mart.dimension(DIM_LOCATION, "id_cliente", "nombre_cliente").distinct()
    return clients.join(counts, "id_cliente")


def top_sites_per_client(
    spark: SparkSession, data: MartLike, *, limit: int = 3
) -> DataFrame:
    """Return each client's top sites by service count, with its total across all sites."""
    mart = open_mart(spark, data)
    group_cols = ["id_cliente", "id_sede"]
    site_counts = (
        mart.services(*group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("services"))
    )
    client_totals = site_counts.groupBy("id_cliente").agg(
        F.sum("services").alias("client_services")
    )
    top_sites = top_n_per_group(
        site_counts, ["id_cliente"], [desc("services"), "id_sede"], limit
    )
    names = mart.dimension(DIM_LOCATION, "id_sede", "nombre_cliente", "sede_nombre")
    return (
        top_sites.join(client_totals, "id_cliente")
        .join(names, "id_sede")
        .select(
            "id_cliente",
            "nombre_cliente",
            "id_sede",
            "sede_nombre",
            "services",
            "client_services",
            "position",
        )
    )


def service_slices(
    spark: SparkSession, data: MartLike, *, by: Sequence[str] = tuple(SLICES)
) -> DataFrame:
    """Count services and packages per slice member, plus the grand total each slice sums to.

    ``by`` accepts keys of ``SLICES`` and dimension attributes such as ``tipo_vehiculo``.
    """
    slice_attributes = {name: SLICES.get(name, [name]) for name in by}
    member_exprs = {
        name: col(attributes[0]) for name, attributes in slice_attributes.items()
    }
    if "quarter" in member_exprs:
        member_exprs["quarter"] = concat_ws("-Q", *SLICES["quarter"])
    required_cols = sorted(
        {
            attribute
            for attributes in slice_attributes.values()
            for attribute in attributes
        }
    )
    return aggregate_by_slice(
        open_mart(spark, data).services(*required_cols, "cantidad_paquetes"),
        {"total": lit("all"), **member_exprs},
        {"services": count("*"), "packages": F.sum("cantidad_paquetes")},
        member_type="string",
    )
