"""Test that incremental loads match a full refresh and preserve existing surrogate keys."""

import random
from datetime import date

import pytest
from pyspark.sql import DataFrame

from starmart.maintenance.incident_feed import merge_incident_batch
from starmart.maintenance.members import merge_dimension, repair_late_members
from starmart.maintenance.periods import backfill_services, extend_calendar
from starmart.maintenance.service_feed import merge_service_batch
from starmart.plans import star
from starmart.plans.star import FACT_INCIDENTS, FACT_SERVICES
from starmart.quality.drift import service_fact_drift
from starmart.warehouse.dimension_loads import replace_dimensions
from starmart.warehouse.tables import Warehouse, reset_warehouse
from tests.comparing import list_paths, collect_sorted_tuples
from tests.samples import make_arrow_table, time_at, make_incident, make_service

FIRST_LOAD = date(2026, 1, 15)
SECOND_LOAD = date(2026, 2, 1)


@pytest.fixture
def rows_of(spark):
    return lambda table, rows: spark.createDataFrame(make_arrow_table(table, rows))


def get_comparable_fact_rows(warehouse: Warehouse, fact: star.Table) -> DataFrame:
    return warehouse.with_natural_ids(
        warehouse.rows(fact).drop(fact.key, "saved"), fact.dimensions
    )


def keys(warehouse: Warehouse, table: star.Table) -> set[tuple]:
    return set(
        collect_sorted_tuples(warehouse.rows(table), table.natural_id, table.key)
    )


def split_into_overlapping_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three batches, with each row appearing in at least one."""
    rng = random.Random(len(rows))
    return [
        [
            row
            for i, row in enumerate(rows)
            if i % 3 == batch_index or rng.random() < 0.2
        ]
        for batch_index in range(3)
    ]


def test_late_batch_does_not_overwrite_newer_update(
    spark, make_source, target, rows_of
):
    source = make_source()
    replace_dimensions(spark, source, target)
    for batch_id, rows in (
        (3, [make_service(1, es_prueba=True)]),
        (2, [make_service(1), make_service(2)]),
    ):
        batch_df = rows_of("servicio", rows)
        warehouse = merge_service_batch(
            spark, source, target, batch_id, services=batch_df
        )
    stored_rows = collect_sorted_tuples(
        warehouse.rows(FACT_SERVICES), "id_servicio", "es_prueba"
    )
    assert stored_rows == [(1, True), (2, False)]


def test_batch_can_be_replayed_after_warehouse_reset(
    spark, make_source, target, rows_of
):
    source = make_source()
    batch_df = rows_of("novedad", [make_incident(1, 1)])
    for _ in range(2):
        replace_dimensions(spark, source, target)
        warehouse = merge_incident_batch(spark, source, target, 1, batch_df)
        assert keys(warehouse, FACT_INCIDENTS) == {(1, 1)}
        reset_warehouse(spark, target)


def test_merge_dimension_preserves_keys_and_members_deleted_from_source(
    spark, make_source, target
):
    initial_source = make_source(mensajero=[{"id": 4}, {"id": 6}, {"id": 8}])
    replace_dimensions(
        spark,
        initial_source,
        target,
        dimensions=[star.DIM_COURIER],
        load_date=FIRST_LOAD,
    )
    updated_source = make_source(
        mensajero=[{"id": 2}, {"id": 4}, {"id": 6, "activo": True}]
    )
    merged_df = merge_dimension(spark, updated_source, target, load_date=SECOND_LOAD)
    assert collect_sorted_tuples(
        merged_df, star.DIM_COURIER.key, "id_mensajero", "action", "saved"
    ) == [
        (1, -1, "unchanged", FIRST_LOAD),
        (2, 4, "unchanged", FIRST_LOAD),
        (3, 6, "updated", SECOND_LOAD),
        (4, 8, "unchanged", FIRST_LOAD),
        (5, 2, "inserted", SECOND_LOAD),
    ]
    paths_before = list_paths(target)
    assert set(
        collect_sorted_tuples(merge_dimension(spark, updated_source, target), "action")
    ) == {("unchanged",)}
    assert list_paths(target) == paths_before
