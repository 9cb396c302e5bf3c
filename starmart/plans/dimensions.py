"""Builders for the six dimensions, before surrogate keys are assigned."""

from collections.abc import Sequence, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from starmart.functions.clock import TWO_HOUR_BANDS, Bands
from starmart.functions.text import clean_text, full_name, replace_blank
from starmart.operators.cleaning import add_unknown_member, fill_unknowns
from starmart.operators.lookups import lookup
from starmart.operators.ranking import mode_per_group
from starmart.plans import star
from starmart.plans.calendar import build_date_dimension, build_hour_dimension
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.sources.operational import Source


@dataclass(frozen=True)
class DimensionStyle:
    """Formatting options for dimension members.

    Attributes:
        trim_text: Trim strings and replace export artifacts such as ``nan``. Otherwise only blanks
            are replaced, and all other values are left unchanged.
        full_names: Use couriers' first and last names where available instead of their usernames.
        hour_bands: Band labels for the hour dimension.
    """

    trim_text: bool = True
    full_names: bool = False
    hour_bands: Bands = TWO_HOUR_BANDS


DEFAULT_STYLE = DimensionStyle()

# Operational source tables for each dimension.
DIMENSION_INPUTS = {
    star.DIM_DATE: (),
    star.DIM_HOUR: (),
    star.DIM_LOCATION: ("sede", "cliente", "ciudad"),
    star.DIM_COURIER: ("mensajero", "ciudad", "servicio", "tipo_vehiculo"),
    star.DIM_STATE: ("estado",),
    star.DIM_INCIDENT_TYPE: ("tipo_novedad",),
}


def build_dimension(
    source: Source,
    dimension: star.Table,
    rules: LoadRules = DEFAULT_RULES,
    style: DimensionStyle = DEFAULT_STYLE,
    only: Sequence[str] = (),
) -> DataFrame:
    """Build the attributes of every member of a dimension, including the unknown member.

    Pass ``only`` to select a subset of the attributes and skip the joins they do not need.
    """
    columns = list(only or dimension.attributes)
    match dimension:
        case star.DIM_DATE:
            return build_date_dimension(source.spark, rules).select(*columns)
        case star.DIM_HOUR:
            return build_hour_dimension(source.spark, style.hour_bands).select(*columns)
        case star.DIM_LOCATION:
            members = _build_sites(source, set(columns))
        case star.DIM_COURIER:
            members = _build_couriers(source, set(columns), style.full_names)
        case star.DIM_STATE | star.DIM_INCIDENT_TYPE:
            members = source.table(*DIMENSION_INPUTS[dimension]).withColumnRenamed(
                "id", dimension.natural_id
            )
        case _:
            raise ValueError(f"{dimension.name} is not a dimension")
    text_rule = clean_text if style.trim_text else replace_blank
    return add_unknown_member(fill_unknowns(members.select(*columns), text_rule))


def _build_sites(source: Source, columns: Set[str]) -> DataFrame:
    """Denormalize client, city and department per site. Orphan ids are kept, with null names."""
    sites = source.table("sede").select(
        col("sede_id").alias("id_sede"),
        col("nombre").alias("sede_nombre"),
        col("direccion").alias("sede_direccion"),
        col("telefono").alias("sede_telefono"),
        col("cliente_id").alias("id_cliente"),
        col("ciudad_id").alias("id_ciudad"),
    )
    if columns & {"nombre_cliente", "nit_cliente", "sector_cliente", "tipo_cliente"}:
        clients = source.table("cliente").withColumnsRenamed(
            {
                "cliente_id": "id_cliente",
                "nombre": "nombre_cliente",
                "sector": "sector_cliente",
            }
        )
        sites = lookup(sites, clients, "id_cliente", "id_sede")
    if columns & {"ciudad", "id_departamento", "departamento"}:
        cities = source.catalog("ciudad").withColumnsRenamed(
            {
                "ciudad_id": "id_ciudad",
                "nombre": "ciudad",
                "departamento_id": "id_departamento",
            }
        )
        sites = sites.join(cities, "id_ciudad", "left")
    return sites


def get_vehicle_usage(source: Source) -> DataFrame:
    """Return courier, ``date`` and raw vehicle name for services with a courier and known type."""
    vehicle_types = source.catalog("tipo_vehiculo").toDF(
        "tipo_vehiculo_id", "tipo_vehiculo"
    )
    services = source.table("servicio").filter(col("mensajero_id").isNotNull())
    return services.join(vehicle_types, "tipo_vehiculo_id").select(
        col("mensajero_id").alias("id_mensajero"),
        col("fecha_solicitud").alias("date"),
        "tipo_vehiculo",
    )


def _build_couriers(
    source: Source, columns: Set[str], use_full_names: bool
) -> DataFrame:
    """Build courier rows with display name, operating city and most used vehicle type."""
    display_name = col("username")
    if use_full_names:
        display_name = coalesce(
            full_name(col("first_name"), col("last_name")), display_name
        )
    renames = {"id": "id_mensajero", "ciudad_operacion_id": "id_ciudad_operacion"}
    couriers = (
        source.table("mensajero")
        .withColumnsRenamed(renames)
        .withColumn("nombre", display_name)
    )
    if "ciudad_operacion" in columns:
        cities = source.catalog("ciudad").select("ciudad_id", "nombre")
        cities = cities.toDF("id_ciudad_operacion", "ciudad_operacion")
        couriers = couriers.join(cities, "id_ciudad_operacion", "left")
    if "tipo_vehiculo" in columns:
        vehicles = mode_per_group(
            get_vehicle_usage(source), ["id_mensajero"], "tipo_vehiculo"
        )
        couriers = couriers.join(vehicles, "id_mensajero", "left")
    return couriers
