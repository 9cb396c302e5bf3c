"""Streaming results match a brute-force reference regardless of batching, order and crashes."""

import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from starmart.plans.lifecycle import service_milestones
from starmart.plans.star import FACT_INCIDENTS
from starmart.sources.store import Store
from starmart.streaming import history, incidents, requests
from starmart.streaming.runner import read_file_stream
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.samples import (
    make_arrow_table,
    time_at,
    generate_edge_case_tables,
    make_state_change,
    make_incident,
    make_service,
)

TABLES = generate_edge_case_tables(seed=1)


class LandingZone:
    """Per-table input directories that feed Parquet files to the streams under test."""

    def __init__(self, spark, root) -> None:
        self._spark = spark
        self._root = root
        self._files = count()

    def stream(self, table: str):
        (self._root / table).mkdir(exist_ok=True)
        return read_file_stream(
            self._spark, str(self._root / table), table, files_per_batch=1
        )

    def deliver(self, table: str, rows: list[dict]) -> None:
        (self._root / table).mkdir(exist_ok=True)
        path = self._root / table / f"{next(self._files)}.parquet"
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(make_arrow_table(table, rows), temp_path)
        temp_path.rename(path)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def run_with_crashes(landing, monkeypatch):
    """Stream tables in three micro-batches, recovering from post-commit and pre-commit crashes."""
    original_commit = Store.commit

    def crash_before_commit(_store: Store) -> None:
        raise OSError("simulated crash")

    def crash_after_commit(store: Store) -> None:
        original_commit(store)
        crash_before_commit(store)

    def run(start_query, *tables: str) -> None:
        for table in tables:
            for batch_index in range(3):
                landing.deliver(table, TABLES[table][batch_index::3])
        for failing_commit in (crash_after_commit, crash_before_commit):
            monkeypatch.setattr(Store, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start_query(*map(landing.stream, tables)).awaitTermination()
        monkeypatch.undo()
        start_query(*map(landing.stream, tables)).awaitTermination()

    return run


def parse_timestamp(day, time_str) -> datetime | None:
    if day and re.fullmatch(
        r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?", time_str or ""
    ):
        return datetime.combine(day, time.fromisoformat(time_str))
    return None


def expected_request_times() -> dict[int, datetime]:
    rows = TABLES["servicio"]
    request_times = {
        row["id"]: parse_timestamp(row["fecha_solicitud"], row["hora_solicitud"])
        for row in rows
    }
    return {service_id: ts for service_id, ts in request_times.items() if ts}


def expected_timestamped_changes() -> list[tuple]:
    return [
        (
            row["servicio_id"],
            row["estado_id"],
            parse_timestamp(row["fecha"], row["hora"]),
        )
        for row in TABLES["estado_servicio"]
    ]


def expected_valid_reports() -> list[dict]:
    return [
        row for row in TABLES["novedad"] if row["servicio_id"] and row["fecha_novedad"]
    ]


def expected_city_by_service() -> dict[int, int]:
    city_by_site = {row["sede_id"]: row["ciudad_id"] for row in TABLES["sede"]}
    site_by_user = {row["id"]: row["sede_id"] for row in TABLES["usuario"]}
    city_by_service = {
        row["id"]: city_by_site.get(site_by_user.get(row["usuario_id"]))
        for row in TABLES["servicio"]
    }
    return defaultdict(
        lambda: -1,
        {
            service_id: city_id
            for service_id, city_id in city_by_service.items()
            if city_id
        },
    )


def test_service_status(spark, awkward, target, run_with_crashes):
    run_with_crashes(
        lambda stream_df: history.track_service_status(stream_df, awkward, target),
        "estado_servicio",
    )
    status_df = Store(spark, target).read(history.SERVICE_STATUS)
    assert_same_rows(status_df, service_milestones(spark, awkward))


def test_history_ingest(spark, awkward, target, run_with_crashes):
    run_with_crashes(
        lambda stream_df: history.ingest_history(stream_df, awkward, target),
        "estado_servicio",
    )
    known_state_ids = {row["id"] for row in TABLES["estado"]}
    store = Store(spark, target)
    valid_rows = [
        row
        for row in expected_timestamped_changes()
        if all(row) and row[1] in known_state_ids
    ]
    clean_df = store.read(history.CLEAN_HISTORY)
    assert collect_sorted_tuples(clean_df, "id_servicio", "id_estado", "ts") == sorted(
        set(valid_rows)
    )
    reason_counts = Counter(
        row.reason for row in store.read(history.QUARANTINED_HISTORY).collect()
    )
    assert reason_counts.keys() == {
        "no_service",
        "no_date",
        "bad_time",
        "unlisted_state",
    }
    assert reason_counts.total() == len(expected_timestamped_changes()) - len(
        valid_rows
    )


def test_hourly_demand(spark, awkward, target, run_with_crashes):
    run_with_crashes(
        lambda stream_df: requests.count_hourly_demand(stream_df, awkward, target),
        "servicio",
    )
    test_service_ids = {row["id"] for row in TABLES["servicio"] if row["es_prueba"]}
    city_by_service = expected_city_by_service()
    services_by_city_hour = defaultdict(set)
    for service_id, ts in expected_request_times().items():
        services_by_city_hour[
            city_by_service[service_id], ts.replace(minute=0, second=0, microsecond=0)
        ].add(service_id)
    expected = sorted(
        (*key, len(ids), len(ids & test_service_ids))
        for key, ids in services_by_city_hour.items()
    )
    assert (
        collect_sorted_tuples(
            Store(spark, target).read(requests.HOURLY_DEMAND).drop("date")
        )
        == expected
    )


def test_unassigned_alerts(spark, target, run_with_crashes):
    run_with_crashes(
        lambda *streams: requests.track_unassigned_services(*streams, target),
        "servicio",
        "estado_servicio",
    )
    pending_windows = {
        service_id: (start, start + timedelta(minutes=30))
        for service_id, start in expected_request_times().items()
    }
    for service_id, state_id, ts in expected_timestamped_changes():
        if (
            state_id == 2
            and ts
            and service_id in pending_windows
            and pending_windows[service_id][0] <= ts <= pending_windows[service_id][1]
        ):
            del pending_windows[service_id]
    expected = sorted(
        (service_id, *window) for service_id, window in pending_windows.items()
    )
    assert (
        collect_sorted_tuples(requests.get_unassigned_alerts(spark, target)) == expected
    )


def test_alert_fires_after_deadline_and_is_retracted_by_late_data(
    spark, target, landing
):
    def run_and_collect_alerts(now: datetime | None) -> list[tuple]:
        streams = landing.stream("servicio"), landing.stream("estado_servicio")
        requests.track_unassigned_services(*streams, target).awaitTermination()
        return collect_sorted_tuples(
            requests.get_unassigned_alerts(spark, target, now), "id_servicio"
        )

    landing.deliver(
        "servicio", [make_service(1, time_at(7)), make_service(2, time_at(60))]
    )
    landing.deliver(
        "estado_servicio",
        [make_state_change(1, 2, time_at(6)), make_state_change(1, 2, time_at(38))],
    )
    assert run_and_collect_alerts(now=time_at(70)) == [(1,)]
    landing.deliver(
        "estado_servicio",
        [make_state_change(1, 2, time_at(minute)) for minute in (5, 37, 39, 40)],
    )
    assert run_and_collect_alerts(now=None) == [(2,)]


def test_bursts(spark, target, run_with_crashes):
    run_with_crashes(
        lambda stream_df: incidents.track_bursts(stream_df, target), "novedad"
    )
    bursts = []
    reports = [
        (row["servicio_id"], row["fecha_novedad"], row["id"])
        for row in expected_valid_reports()
    ]
    for report in sorted(reports):
        prev_report = bursts[-1][-1] if bursts else (None, None)
        if report[0] != prev_report[0] or report[1] - prev_report[1] > timedelta(
            minutes=5
        ):
            bursts.append([])
        bursts[-1].append(report)
    expected = [
        (*burst[0][:2], burst[-1][1], len(burst), min(report[2] for report in burst))
        for burst in bursts
        if len(burst) > 7
    ]
    actual = Store(spark, target).read(incidents.BURSTS).toArrow().to_pylist()
    assert expected
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_late_report_merges_two_bursts_across_midnight(spark, target, landing):
    minutes = [712, 713, 714, 715, 725, 725, 726, 731]
    landing.deliver(
        "novedad",
        [
            make_incident(incident_id, 1, time_at(minute))
            for incident_id, minute in enumerate(minutes, 2)
        ],
    )
    landing.deliver("novedad", [])
    landing.deliver(
        "novedad",
        [make_incident(1, 1, time_at(720)), make_incident(20, 1, time_at(736.001))],
    )
    incidents.track_bursts(landing.stream("novedad"), target).awaitTermination()
    assert collect_sorted_tuples(
        Store(spark, target).read(incidents.BURSTS), "reports", "lowest_id"
    ) == [(9, 1)]


def test_running_stream_extends_burst_across_multiple_days(spark, target, landing):
    query = incidents.track_bursts(landing.stream("novedad"), target, every="1 second")
    try:
        for incident_ids, expected in ((range(1, 400), 399), (range(400, 900), 899)):
            landing.deliver(
                "novedad",
                [
                    make_incident(incident_id, 1, time_at(-5 * incident_id))
                    for incident_id in incident_ids
                ],
            )
            query.processAllAvailable()
            assert collect_sorted_tuples(
                Store(spark, target).read(incidents.BURSTS), "reports"
            ) == [(expected,)]
    finally:
        query.stop()


def test_stream_fails_when_checkpoint_is_older_than_tables(spark, target, landing):
    store = Store(spark, target)
    store.claim_batch(f"stream.{incidents.BURSTS}", 5)
    store.commit()
    landing.deliver("novedad", [make_incident(1, 1)])
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        incidents.track_bursts(landing.stream("novedad"), target).awaitTermination()


def test_city_incident_counts(spark, awkward, target, run_with_crashes):
    run_with_crashes(
        lambda stream_df: incidents.track_city_incidents(stream_df, awkward, target),
        "novedad",
    )
    known_type_ids = {row["id"] for row in TABLES["tipo_novedad"]}
    city_by_service = expected_city_by_service()
    services_by_window = defaultdict(list)
    slide_seconds = 6 * 3600
    for row in expected_valid_reports():
        type_id = (
            row["tipo_novedad_id"] if row["tipo_novedad_id"] in known_type_ids else -1
        )
        for slide_offset in range(4):
            window_start = (
                row["fecha_novedad"].timestamp() // slide_seconds - slide_offset
            ) * slide_seconds
            services_by_window[
                city_by_service[row["servicio_id"]], type_id, window_start
            ].append(row["servicio_id"])
    counts_df = Store(spark, target).read(incidents.CITY_INCIDENT_COUNTS).drop("date")
    actual = collect_sorted_tuples(
        counts_df.withColumn("window_start", unix_seconds("window_start"))
    )
    assert actual == sorted(
        (*key, len(ids), len(set(ids))) for key, ids in services_by_window.items()
    )
