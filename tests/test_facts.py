"""Tests for the service and incident fact table rules, using hand-computed expected values."""

from datetime import date, datetime

import pytest

from starmart.plans.incidents import fact_incidents_local_time
from starmart.quality.loads import quarantine_dropped_rows
from starmart.quality.source import double_submitted_services
from starmart.rules import DURATIONS, LoadRules
from starmart.sources.operational import get_declared_types
from starmart.sources.store import Store
from starmart.warehouse.fact_loads import fact_incidents, fact_services
from tests.comparing import collect_sorted_tuples
from tests.samples import time_at, make_state_change, make_incident, make_service

# Maps a history (state@minutes since request) to the four phase durations, total and current state.
LIFECYCLE_CASES = {
    "1@5 2@15 4@45 5@90 6@100": (10, 30, 45, 10, 95, 6),
    "1@0 2@10 2@20 4@50": (10, 40, None, None, None, 4),
    "1@0 2@0 4@1.5": (0, 1.5, None, None, None, 4),
    "2@10 4@20 5@70": (None, 10, 50, None, 60, 5),
    "2@10 1@30 6@90": (None, None, None, None, 60, 6),
    "6@120": (None, None, None, None, 120, 6),
    "5@120": (None, None, None, None, None, 5),
    "6@50 1@60": (None, None, None, None, 50, 1),
    "1@0 2@1440 5@1440 6@4320": (1440, None, None, 2880, 4320, 6),
    "1@0 2@1441 4@1451 6@4321": (None, 10, None, None, None, 6),
    "1@-4000 6@400": (None, None, None, None, None, 6),
    "1@0 2@10 3@20": (10, None, None, None, None, 3),
    "1@0 6@30 5@30": (None, None, None, 0, 30, 6),
    "1@0 9@10": (None, None, None, None, None, 1),
    "": (None, None, None, None, None, -1),
}


def history(service_id: int, transitions: str) -> list[dict]:
    pairs = (transition.split("@") for transition in transitions.split())
    return [
        make_state_change(service_id, int(state), time_at(float(minute)))
        for state, minute in pairs
    ]


def test_durations_and_current_state(spark, make_source):
    source = make_source(
        servicio=[
            make_service(service_id) for service_id, _ in enumerate(LIFECYCLE_CASES, 1)
        ],
        estado_servicio=[
            row for case in enumerate(LIFECYCLE_CASES, 1) for row in history(*case)
        ],
    )
    actual = collect_sorted_tuples(
        fact_services(spark, source), "id_servicio", *DURATIONS.values(), "id_estado"
    )
    assert (
        dict(zip(LIFECYCLE_CASES, (row[1:] for row in actual), strict=True))
        == LIFECYCLE_CASES
    )


def test_retains_services_with_invalid_foreign_keys(spark, make_source):
    source = make_source(
        servicio=[
            make_service(1, usuario_id=1, mensajero_id=4, es_prueba=True, activo=False),
            make_service(2, usuario_id=2, mensajero_id=99),
            make_service(3),
            make_service(4, hora_solicitud=None),
            make_service(5, datetime(2026, 1, 1)),
        ],
        usuario=[{"id": 1, "sede_id": 7}, {"id": 2, "sede_id": 99}],
        sede=[{"sede_id": 7}],
        mensajero=[{"id": 4}],
        documento=[{"id": 1, "servicio_id": 1}, {"id": 2, "servicio_id": 1}, {"id": 3}],
    )
    columns = [
        "id_servicio",
        "id_sede",
        "id_mensajero",
        "cantidad_paquetes",
        "es_prueba",
    ]
    assert collect_sorted_tuples(fact_services(spark, source), *columns) == [
        (1, 7, 4, 2, True),
        (2, -1, -1, 0, False),
        (3, -1, -1, 0, False),
    ]


def test_load_rules_override_date_range_and_duration_caps(spark, make_source):
    source = make_source(
        servicio=[
            make_service(1),
            make_service(2, datetime(2026, 1, 1)),
            make_service(3, datetime(2023, 6, 1)),
        ],
        estado_servicio=history(1, "1@0 2@11 4@22"),
    )
    rules = LoadRules(date(2024, 1, 1), date(2026, 1, 1), caps={"asignacion": 10})
    result_df = fact_services(spark, source, rules=rules)
    assert collect_sorted_tuples(
        result_df, "id_servicio", DURATIONS["asignacion"], DURATIONS["recogida"]
    ) == [
        (1, None, 11),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"last_day": date(2020, 1, 1)}, {"caps": {"lunch": 60}}, {"burst_limit": 0}],
)
def test_rejects_invalid_load_rules(wrong):
    with pytest.raises(ValueError):
        LoadRules(**wrong)


def test_burst_limit_keeps_lowest_ids_regardless_of_timestamp(spark, make_source):
    burst_rows = [
        make_incident(incident_id, 1, time_at(-incident_id))
        for incident_id in range(1, 10)
    ]
    other_rows = [
        make_incident(10, 1, time_at(720)),
        make_incident(11, None),
        make_incident(12, 1, None),
        make_incident(13, 2),
    ]
    result_df = fact_incidents(spark, make_source(novedad=burst_rows + other_rows))
    assert collect_sorted_tuples(result_df, "id_novedad", "id_estado") == [
        (n, 3) for n in (*range(1, 8), 10, 13)
    ]


def test_incident_dates_use_utc_unless_time_zone_is_set(spark, make_source):
    source = make_source(
        novedad=[make_incident(1, 1, datetime(2024, 3, 5, 1, 30))], estado=[]
    )
    expected_utc = (date(2024, 3, 5), 1)
    expected_local = (date(2024, 3, 4), 20)
    assert collect_sorted_tuples(
        fact_incidents(spark, source), "date", "hora", "id_estado"
    ) == [(*expected_utc, -1)]
    bogota_df = fact_incidents(
        spark, source, rules=LoadRules(incident_zone="America/Bogota")
    )
    assert collect_sorted_tuples(bogota_df, "date", "hora") == [expected_local]
    assert collect_sorted_tuples(fact_incidents_local_time(spark, source)) == [
        (1, *expected_local, *expected_utc, True)
    ]


def test_quarantine_stores_full_rows_from_latest_run(
    spark, make_source, awkward, target
):
    quarantine_dropped_rows(spark, awkward, target)
    source = make_source(
        novedad=[make_incident(1, None, descripcion="a\nb"), make_incident(2, 5)]
    )
    report_df = quarantine_dropped_rows(spark, source, target)
    assert collect_sorted_tuples(report_df) == [
        ("novedad", 1, "no_service", date(2024, 3, 4))
    ]
    quarantine_df = Store(spark, target).read("quarantine_novedad")
    assert quarantine_df.columns == [*get_declared_types("novedad"), "date", "reason"]
    assert collect_sorted_tuples(quarantine_df, "descripcion") == [("a\nb",)]


def test_flags_identical_order_within_15_minutes_as_duplicate(spark, make_source):
    orders = [(0, 7), (5, 8), (14, 7), (30, 7)]
    rows = [
        make_service(service_id, time_at(minute), usuario_id=1, mensajero_id=courier_id)
        for service_id, (minute, courier_id) in enumerate(orders, start=1)
    ]
    duplicates_df = double_submitted_services(spark, make_source(servicio=rows))
    assert collect_sorted_tuples(
        duplicates_df, "id_servicio", "repeats_service", "minutes_after"
    ) == [(3, 1, 14)]
