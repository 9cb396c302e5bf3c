"""Tests for the warehouse refresh job: run conditions, validation and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from starmart.functions.clock import SIX_HOUR_BANDS
from starmart.plans import star
from starmart.plans.dimensions import DimensionStyle
from starmart.quality.loads import load_counters
from starmart.warehouse.dimension_loads import replace_dimensions
from starmart.warehouse.tables import Warehouse
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.samples import time_at, make_incident, make_service

LATER_LOAD_DATE = date(2026, 1, 15)


@pytest.fixture
def small(make_source) -> str:
    return make_source(
        servicio=[make_service(1), make_service(2, time_at(-1440))],
        novedad=[make_incident(1, 1)],
    )


def assert_same_warehouse(actual: Warehouse, expected: Warehouse) -> None:
    for table in star.TABLES:
        assert_same_rows(
            actual.rows(table).drop("saved"), expected.rows(table).drop("saved")
        )


def test_dimension_style_applies_to_all_dimensions(spark, make_source):
    catalog_rows = [{"id": 1, "nombre": " nan "}, {"id": 2, "nombre": " "}]
    style = DimensionStyle(trim_text=False, hour_bands=SIX_HOUR_BANDS)
    source = make_source(estado=catalog_rows, tipo_novedad=catalog_rows)
    warehouse = replace_dimensions(spark, source, style=style)
    for dimension in (star.DIM_STATE, star.DIM_INCIDENT_TYPE):
        stored_rows = collect_sorted_tuples(
            warehouse.rows(dimension), dimension.key, "nombre"
        )
        assert stored_rows == [(1, "NO APLICA"), (2, " nan "), (3, "NO APLICA")]
    assert (
        warehouse.rows(star.DIM_HOUR).select("franja_horaria").distinct().count() == 4
    )
