"""Small operational tables for tests. All names, numbers and corrupt values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.operational import SCHEMAS, get_declared_types

BASE_TIME = datetime(2024, 3, 4, 12)
MAX_ID = 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(minutes: float) -> datetime:
    """Return the naive datetime that is ``minutes`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(minutes=minutes)


def make_service(
    service_id: int, requested_at: datetime = BASE_TIME, **columns
) -> dict:
    time_columns = {
        "fecha_solicitud": requested_at.date(),
        "hora_solicitud": requested_at.time().isoformat(),
    }
    return {"id": service_id, **time_columns, **columns}


def make_state_change(
    service_id: int | None,
    state_id: int | None,
    changed_at: datetime = BASE_TIME,
    **columns,
) -> dict:
    time_columns = {"fecha": changed_at.date(), "hora": changed_at.time().isoformat()}
    return {"servicio_id": service_id, "estado_id": state_id, **time_columns, **columns}


def make_incident(
    incident_id: int,
    service_id: int | None,
    reported_at_utc: datetime | None = BASE_TIME,
    **columns,
) -> dict:
    timestamp = reported_at_utc and reported_at_utc.replace(tzinfo=UTC)
    return {
        "id": incident_id,
        "servicio_id": service_id,
        "fecha_novedad": timestamp,
        **columns,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named operational schema. Omitted columns are null."""
    column_types = get_declared_types(table_name)
    assert all(row.keys() <= column_types.keys() for row in rows)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_source(folder: Path, **tables: list[dict]) -> str:
    tables.setdefault(
        "estado", [{"id": n, "nombre": f"estado {n}"} for n in range(1, 7)]
    )
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


_EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\t",
        "nan",
        "NaN",
        "None",
        "none",
        "NaT",
        " NaT\n",
        "NO APLICA",
    ),
    *(
        "Norte",
        "norte",
        " Norte ",
        "\xa0Sur\N{EM SPACE}",
        "\x1cEste\x85",
        "dos  espacios",
        "a\nb",
    ),
    *(
        "Peñon",
        "Pen\N{COMBINING TILDE}on",
        "\N{ZERO WIDTH SPACE}Oeste",
        "\"comillas\", y 'más'",
    ),
    *("\N{BICYCLE}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "x" * 40_000),
]
_TAX_NUMBERS = [
    *(
        "77",
        " 0077 ",
        "77.0",
        "77-1",
        "7.7",
        "NIT 88",
        "88.00",
        "+5",
        "-1",
        "1e3",
        "0",
        "٣",
        "9\n",
    ),
    *(str(MAX_ID), str(MAX_ID + 1), str(-MAX_ID - 1)),
    *("9007199254740993.0", None, "nan"),
]
_INVALID_TIMES = [
    None,
    "",
    " ",
    "24:00:00",
    "8:00:00",
    "08:00",
    "08:00:00\n",
    "08:00:00.1234567",
    "x",
]

# Calendar boundaries, a leap day, holidays, and DST transitions in the test time zone.
_EDGE_CASE_DATES = [
    *(date(1969, 12, 31), date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 20)),
    *(date(2023, 12, 31), date(2024, 1, 8), date(2024, 2, 29), date(2024, 3, 1)),
    *(date(2024, 4, 6), date(2024, 5, 15), date(2024, 9, 7), date(2024, 9, 8)),
    *(date(2025, 6, 30), date(2025, 12, 31), date(2026, 1, 1)),
]
_GAPS_IN_MINUTES = [0, 0, 1.5, 5, 10, 30, 30, 45, 60, -20, 1440, 1440 + 1 / 6e7, 2880]


def generate_edge_case_tables(
    seed: int, num_services: int = 400
) -> dict[str, list[dict]]:
    """Generate random tables with nulls, orphans, ties, boundary values, large IDs and key skew."""
    rng = random.Random(seed)

    def random_ids(count: int) -> list[int]:
        sparse_ids = {
            rng.randrange(2, 2 ** rng.choice([12, 40, 62])) for _ in range(count - 2)
        }
        return [1, MAX_ID, *sorted(sparse_ids)]

    def random_fk(parent_ids: list[int]) -> int | None:
        return rng.choices(
            [parent_ids[0], rng.choice(parent_ids), None, MAX_ID - 1], [30, 60, 5, 5]
        )[0]

    def random_texts(*columns: str) -> dict:
        return {column: rng.choice(_EDGE_CASE_TEXTS) for column in columns}

    def random_flag() -> bool | None:
        return rng.choice([True, False, False, None])

    def random_datetime() -> datetime:
        midnight = datetime.combine(rng.choice(_EDGE_CASE_DATES), datetime.min.time())
        minutes = rng.choice([0, 30, 1439.99, rng.randrange(0, 1440, 30)])
        return midnight + timedelta(minutes=minutes)

    def maybe_corrupt_datetime(row: dict, date_col: str, time_col: str) -> dict:
        return (
            row
            | rng.choices(
                [{}, {date_col: None}, {time_col: rng.choice(_INVALID_TIMES)}],
                [92, 2, 6],
            )[0]
        )

    city_ids = random_ids(4)
    client_ids = random_ids(30)
    site_ids = random_ids(25)
    requester_ids = random_ids(30)
    courier_ids = random_ids(8)
    vehicle_type_ids = random_ids(6)
    incident_type_ids = random_ids(5)
    service_ids = random_ids(num_services)
    state_ids = [1, 2, 3, 4, 5, 6, 2**40]
    tables = {
        "ciudad": [
            {
                "ciudad_id": n,
                "departamento_id": random_fk([5, 6]),
                **random_texts("nombre", "departamento"),
            }
            for n in city_ids
        ],
        "cliente": [
            {"cliente_id": n, "nit_cliente": rng.choice(_TAX_NUMBERS)}
            | random_texts("nombre", "sector", "tipo_cliente")
            for n in client_ids
        ],
        "sede": [
            {
                "sede_id": n,
                "cliente_id": random_fk(client_ids),
                "ciudad_id": random_fk(city_ids),
            }
            | random_texts("nombre", "direccion", "telefono")
            for n in site_ids
        ],
        "usuario": [{"id": n, "sede_id": random_fk(site_ids)} for n in requester_ids],
        "mensajero": [
            {
                "id": n,
                "activo": random_flag(),
                "ciudad_operacion_id": random_fk(city_ids),
            }
            | random_texts("telefono", "username", "first_name", "last_name")
            for n in courier_ids
        ],
        "estado": [
            {"id": n, **random_texts("nombre", "descripcion")} for n in state_ids
        ],
        "tipo_novedad": [
            {"id": n, **random_texts("nombre")} for n in incident_type_ids
        ],
        "tipo_vehiculo": [
            {"id": n, **random_texts("nombre")} for n in vehicle_type_ids
        ],
        "documento": [
            {"id": n, "servicio_id": random_fk(service_ids)}
            for n in random_ids(num_services)
        ],
        "servicio": [],
        "estado_servicio": [],
        "novedad": [],
    }

    incident_ids = random_ids(4 * num_services)
    rng.shuffle(incident_ids)
    for service_id in service_ids:
        event_time = random_datetime()
        foreign_keys = {
            "mensajero_id": random_fk(courier_ids),
            "cliente_id": random_fk(client_ids),
            "usuario_id": random_fk(requester_ids),
            "tipo_vehiculo_id": random_fk(vehicle_type_ids),
        }
        row = make_service(
            service_id,
            event_time,
            es_prueba=random_flag(),
            activo=random_flag(),
            **foreign_keys,
        )
        tables["servicio"].append(
            maybe_corrupt_datetime(row, "fecha_solicitud", "hora_solicitud")
        )
        for state_id in [1, 2, 4, 5, 6]:
            event_time += timedelta(minutes=rng.choice(_GAPS_IN_MINUTES))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                row = make_state_change(service_id, state_id, event_time)
                tables["estado_servicio"].append(
                    maybe_corrupt_datetime(row, "fecha", "hora")
                )
        tables["estado_servicio"].append(
            make_state_change(
                random_fk(service_ids), random_fk(state_ids), random_datetime()
            )
        )

        incident_service_id = random_fk([1, service_id, service_id, service_id])
        event_time = event_time + timedelta(hours=5)
        for _ in range(min(rng.choice([0, 0, 0, 1, 2, 12]), len(incident_ids))):
            event_time += timedelta(
                minutes=rng.choice([0, 0, 1, 1, 2, 4, 5, 5, 5 + 1 / 6e7])
            )
            incident_keys = {
                "tipo_novedad_id": random_fk(incident_type_ids),
                "mensajero_id": random_fk(courier_ids),
            }
            reported_at = event_time if rng.random() < 0.97 else None
            row = make_incident(
                incident_ids.pop(),
                incident_service_id,
                reported_at,
                es_prueba=random_flag(),
                **incident_keys,
            )
            tables["novedad"].append(row | random_texts("descripcion"))

    for rows in tables.values():
        rng.shuffle(rows)
    return tables
