"""Star schema table definitions. Dashboards rely on these names and on this column order."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table: its surrogate key, its ``attributes`` and the ``saved`` load date.

    Attributes:
        attributes: Column names and types. The first is the natural key from the source.
        dimensions: The dimensions that a fact references. Empty for a dimension.
        grows: Whether the row count grows with business volume.
    """

    name: str
    attributes: Mapping[str, str]
    dimensions: tuple["Table", ...] = ()
    grows: bool = True

    @property
    def key(self) -> str:
        """The surrogate key column. Facts use the same name for their foreign key to it."""
        return f"key_{self.name}"

    @property
    def natural_id(self) -> str:
        """The natural key column, which identifies a row in the source."""
        return next(iter(self.attributes))

    @property
    def columns(self) -> dict[str, str]:
        """Names and types of all stored columns, in order."""
        return {self.key: "bigint", **self.attributes, "saved": "date"}

    @property
    def required(self) -> list[str]:
        """The non-nullable columns: all except the durations."""
        return [name for name, dtype in self.columns.items() if dtype != "double"]


DIM_DATE = Table(
    "dim_fecha",
    {
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "weekday": "int",
        "quarter": "int",
        "day_of_year": "int",
        "day_of_month": "int",
        "month_str": "string",
        "day_str": "string",
        "date_str": "string",
        "is_Holiday": "boolean",
        "holiday": "string",
        "weekend": "boolean",
    },
    grows=False,
)

DIM_HOUR = Table(
    "dim_tiempo",
    {"hora": "int", "franja_horaria": "string", "periodo_dia": "string"},
    grows=False,
)

DIM_LOCATION = Table(
    "dim_ubicacion",
    {
        "id_sede": "bigint",
        "sede_nombre": "string",
        "sede_direccion": "string",
        "sede_telefono": "string",
        "id_cliente": "bigint",
        "nombre_cliente": "string",
        "nit_cliente": "string",
        "sector_cliente": "string",
        "tipo_cliente": "string",
        "id_ciudad": "bigint",
        "ciudad": "string",
        "id_departamento": "bigint",
        "departamento": "string",
    },
)

DIM_COURIER = Table(
    "dim_mensajero",
    {
        "id_mensajero": "bigint",
        "username": "string",
        "nombre": "string",
        "telefono": "string",
        "activo": "boolean",
        "id_ciudad_operacion": "bigint",
        "ciudad_operacion": "string",
        "tipo_vehiculo": "string",
    },
)

DIM_STATE = Table(
    "dim_estado",
    {"id_estado": "bigint", "nombre": "string", "descripcion": "string"},
    grows=False,
)

DIM_INCIDENT_TYPE = Table(
    "dim_tipo_novedad",
    {"id_tipo_novedad": "bigint", "nombre": "string"},
    grows=False,
)


def _fact(
    name: str, natural_id: str, dimensions: tuple[Table, ...], **measures: str
) -> Table:
    foreign_keys = {dimension.key: "bigint" for dimension in dimensions}
    return Table(name, {natural_id: "bigint", **foreign_keys, **measures}, dimensions)


FACT_SERVICES = _fact(
    "hecho_servicios",
    "id_servicio",
    (DIM_DATE, DIM_HOUR, DIM_LOCATION, DIM_COURIER, DIM_STATE),
    cantidad_servicios="bigint",
    cantidad_paquetes="bigint",
    tiempo_total_minutos="double",
    tiempo_fase_asignacion="double",
    tiempo_fase_recogida="double",
    tiempo_fase_entrega="double",
    tiempo_fase_cierre="double",
    es_prueba="boolean",
)

FACT_INCIDENTS = _fact(
    "hecho_novedades",
    "id_novedad",
    (DIM_DATE, DIM_HOUR, DIM_LOCATION, DIM_COURIER, DIM_INCIDENT_TYPE, DIM_STATE),
    cantidad_novedades="bigint",
    es_prueba="boolean",
)

# The dimensions that come from operational tables. Each of them has an unknown member.
SOURCED_DIMENSIONS = (DIM_LOCATION, DIM_COURIER, DIM_STATE, DIM_INCIDENT_TYPE)
DIMENSIONS = (DIM_DATE, DIM_HOUR, *SOURCED_DIMENSIONS)
FACTS = (FACT_SERVICES, FACT_INCIDENTS)
TABLES = (*DIMENSIONS, *FACTS)


def get_fact_id_column(columns: Collection[str]) -> str:
    """Return the incident natural key if it is in ``columns``, else the service natural key."""
    incident_id = FACT_INCIDENTS.natural_id
    return incident_id if incident_id in columns else FACT_SERVICES.natural_id
