"""Test that applying any sequence of CDC batches matches a full refresh of the updated source."""

from datetime import date

import pytest

from starmart.maintenance.source_changes import (
    Replica,
    apply_changes,
    initialize_replica,
)
from starmart.plans import star
from starmart.warehouse.tables import Warehouse
from tests.comparing import list_paths, collect_sorted_tuples
from tests.samples import (
    make_arrow_table,
    time_at,
    make_state_change,
    make_incident,
    make_service,
)

FIRST_LOAD = date(2026, 1, 15)
SECOND_LOAD = date(2026, 2, 1)


@pytest.fixture
def frames(spark):
    def create_dataframes(**tables):
        return {
            name: spark.createDataFrame(make_arrow_table(name, tables[name]))
            for name in tables
        }

    return create_dataframes


@pytest.fixture
def small(spark, make_source, target):
    source = make_source(
        servicio=[make_service(1, usuario_id=1), make_service(2, usuario_id=1)],
        novedad=[make_incident(incident_id, 1) for incident_id in range(1, 9)],
        usuario=[{"id": 1, "sede_id": 5}],
        sede=[{"sede_id": 5}],
    )
    initialize_replica(spark, source, target, load_date=FIRST_LOAD)
    return target


def test_late_and_replayed_batches_do_not_overwrite_newer_changes(spark, small, frames):
    newer_batch = {
        "changed": frames(servicio=[make_service(1), make_service(2, usuario_id=1)]),
        "deleted": frames(novedad=[make_incident(3, 1)], servicio=[make_service(9)]),
    }
    late_upserts = frames(
        servicio=[make_service(1, usuario_id=1), make_service(8), make_service(9)]
    )
    apply_changes(spark, small, 2, **newer_batch, load_date=SECOND_LOAD)
    warehouse = apply_changes(
        spark, small, 1, changed=late_upserts, load_date=SECOND_LOAD
    )
    paths_before = list_paths(small)
    apply_changes(spark, small, 2, **newer_batch)
    assert list_paths(small) == paths_before

    services_df, incidents_df = (
        warehouse.with_natural_ids(warehouse.rows(fact), [star.DIM_LOCATION])
        for fact in star.FACTS
    )
    assert collect_sorted_tuples(
        services_df, star.FACT_SERVICES.key, "id_servicio", "id_sede", "saved"
    ) == [
        (1, 1, -1, SECOND_LOAD),
        (2, 2, 5, FIRST_LOAD),
        (3, 8, -1, SECOND_LOAD),
    ]
    assert collect_sorted_tuples(incidents_df, "id_novedad", "id_sede") == [
        (n, -1) for n in (1, 2, 4, 5, 6, 7, 8)
    ]


def test_history_changes_resolve_by_batch_id_without_rewriting_history(
    spark, make_source, frames
):
    started = make_state_change(1, 1)
    assigned = make_state_change(1, 2, time_at(5))
    closed = make_state_change(1, 6, time_at(30))
    source = make_source(
        servicio=[make_service(1)], estado_servicio=[started, closed, closed]
    )
    initial_warehouse = initialize_replica(spark, source)
    initial_folders = set(initial_warehouse.folders("replica_estado_servicio"))
    for batch_id, changed_rows, deleted_rows, expected_state in (
        (2, [], [closed], 1),
        (1, [assigned, closed], [], 2),
        (4, [closed], [closed], 6),
        (3, [], [closed], 6),
    ):
        upserts = frames(estado_servicio=changed_rows)
        deletes = frames(estado_servicio=deleted_rows)
        warehouse = apply_changes(
            spark, initial_warehouse.root, batch_id, changed=upserts, deleted=deletes
        )
        services_df = warehouse.with_natural_ids(
            warehouse.rows(star.FACT_SERVICES), [star.DIM_STATE]
        )
        assert collect_sorted_tuples(services_df, "id_estado") == [(expected_state,)]
        assert initial_folders <= set(warehouse.folders("replica_estado_servicio"))


def test_document_counts_are_recomputed_without_reading_history(
    spark, small, frames, monkeypatch
):
    monkeypatch.setattr(
        Replica, "history", lambda *_: pytest.fail("the history was read")
    )
    documents = [{"id": document_id, "servicio_id": 1} for document_id in (1, 2)]
    apply_changes(spark, small, 1, changed=frames(documento=documents))
    upserts = frames(documento=[{"id": 1, "servicio_id": 2}])
    deletes = frames(documento=documents[1:])
    services_df = apply_changes(spark, small, 2, changed=upserts, deleted=deletes).rows(
        star.FACT_SERVICES
    )
    assert collect_sorted_tuples(services_df, "id_servicio", "cantidad_paquetes") == [
        (1, 0),
        (2, 1),
    ]
