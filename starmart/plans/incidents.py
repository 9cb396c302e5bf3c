"""Incident transformations: date and hour derivation, and the burst limit on repeated reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, lit

from starmart.functions.clock import to_local_timestamp
from starmart.operators.lookups import resolve_foreign_key
from starmart.operators.ranking import top_n_per_group
from starmart.plans.calendar import in_calendar
from starmart.rules import DEFAULT_RULES, LOCAL_ZONE, LoadRules
from starmart.sources.operational import Source, SourceLike, open_source

# Grouping keys for the burst limit.
SERVICE_DAY_KEYS = ["id_servicio", "date"]


def reports(incidents: DataFrame, zone: str = "UTC") -> DataFrame:
    """Map ``novedad`` rows to warehouse column names and add the local time in ``zone``."""
    renamed = incidents.select(
        col("id").alias("id_novedad"),
        col("servicio_id").alias("id_servicio"),
        col("fecha_novedad").alias("instant"),
        to_local_timestamp(col("fecha_novedad"), zone).alias("ts"),
        col("mensajero_id").alias("id_mensajero"),
        col("tipo_novedad_id").alias("id_tipo_novedad"),
        coalesce("es_prueba", lit(False)).alias("es_prueba"),
        lit(1).cast("bigint").alias("cantidad_novedades"),
        col("descripcion").alias("text"),
    )
    return renamed.withColumns({"date": col("ts").cast("date"), "hora": hour("ts")})


def get_valid_reports(incidents: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return the ``reports`` rows with a non-null service id and timestamp."""
    is_valid = col("id_servicio").isNotNull() & col("instant").isNotNull()
    return reports(incidents, zone).filter(is_valid)


def cap_incidents_per_service_day(incidents: DataFrame, rules: LoadRules) -> DataFrame:
    """Keep up to ``rules.burst_limit`` valid reports per service and day, lowest ids first."""
    valid_reports = get_valid_reports(incidents, rules.incident_zone)
    return top_n_per_group(
        valid_reports, SERVICE_DAY_KEYS, ["id_novedad"], rules.burst_limit
    ).drop("position")


def get_loadable_incidents(source: Source, rules: LoadRules) -> DataFrame:
    """Return the incidents to load into the incident fact, including test rows and orphans."""
    return cap_incidents_per_service_day(source.table("novedad"), rules).filter(
        in_calendar(rules)
    )


def with_requester(incidents: DataFrame, source: Source) -> DataFrame:
    """Add the ``id_usuario`` of each row's service, the join key for an incident's site.

    The input must already be capped or aggregated per service and day to avoid join skew.
    """
    services = (
        source.table("servicio")
        .select("id", "usuario_id")
        .toDF("id_servicio", "id_usuario")
    )
    return incidents.join(services, "id_servicio", "left")


def with_resolved_incident_type(incidents: DataFrame, source: Source) -> DataFrame:
    """Replace a null or orphan ``id_tipo_novedad`` with -1."""
    type_ids = source.catalog("tipo_novedad").select("id")
    return resolve_foreign_key(incidents, "id_tipo_novedad", type_ids)


def fact_incidents_local_time(
    spark: SparkSession,
    source: SourceLike,
    *,
    zone: str = LOCAL_ZONE,
    rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the incidents the fact would hold if dated in ``zone``, with their UTC date and hour.

    Services are dated in local time, so in UTC an evening incident falls on the day after its
    service. Use this to preview the effect of changing ``LoadRules.incident_zone``.
    """
    source = open_source(spark, source)
    local_incidents = get_loadable_incidents(source, replace(rules, incident_zone=zone))
    utc_incidents = get_loadable_incidents(source, replace(rules, incident_zone="UTC"))
    utc_ts = to_local_timestamp(col("instant"), "UTC")
    utc_ids = utc_incidents.select("id_novedad", lit(True).alias("kept"))
    return local_incidents.join(utc_ids, "id_novedad", "left").select(
        "id_novedad",
        "date",
        "hora",
        utc_ts.cast("date").alias("utc_date"),
        hour(utc_ts).alias("utc_hora"),
        col("kept").isNotNull().alias("kept_in_utc"),
    )
