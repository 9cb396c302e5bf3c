"""Test that physical plans avoid unnecessary scans and shuffles."""

import re

import pytest
from pyspark.sql import DataFrame

from starmart.operators import lookups
from starmart.plans import services
from starmart.plans.incidents import cap_incidents_per_service_day
from starmart.plans.lifecycle import service_milestones
from starmart.plans.services import service_durations
from starmart.reports import couriers, delays, demand, incidents, trends
from starmart.sources.operational import open_source
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store
from starmart.warehouse.fact_loads import surrogate_keys
from starmart.warehouse.tables import Warehouse
from tests.comparing import assert_same_rows, get_physical_plan


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_report_prunes_columns_and_pushes_down_date_filter(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monthly_df = demand.services_by_month(spark, sample)
    assert get_scanned_columns(monthly_df) == [{"fecha_solicitud", "hora_solicitud"}]
    assert "GreaterThanOrEqual(fecha_solicitud,2023-01-01)" in get_physical_plan(
        monthly_df
    )


def test_incident_reports_do_not_scan_description_column(spark, sample):
    assert "descripcion" not in set.union(
        *get_scanned_columns(incidents.incident_slices(spark, sample))
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(service_milestones, 1), (service_durations, 2), (delays.lifecycle_funnel, 3)],
)
def test_history_and_services_are_shuffled_once_each(
    spark, sample, as_if_large, job, shuffles
):
    assert (
        get_physical_plan(job(spark, sample)).count("Exchange hashpartitioning")
        == shuffles
    )


@pytest.mark.parametrize(
    "job",
    [
        couriers.courier_peak_load,
        couriers.courier_scorecard,
        couriers.top_couriers,
        delays.phase_percentiles_by_city,
        delays.state_transitions,
        incidents.incident_state_at_time,
        surrogate_keys,
        trends.open_backlog_daily,
    ],
)
def test_rankings_and_running_totals_avoid_a_single_partition(
    spark, awkward, as_if_large, job
):
    assert "SinglePartition" not in get_physical_plan(job(spark, awkward))


def test_read_matching_skips_files_outside_batch_id_ranges(
    spark, target, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    store = Store(spark, target)
    store.replace("numbers", spark.range(20_000, numPartitions=20))
    batch_df = spark.range(1, 2).union(spark.range(19_500, 19_600))
    matching_df = store.read_matching("numbers", batch_df)
    assert len(matching_df.collect()) == 101
    scan = matching_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2000


def test_service_id_filter_returns_same_rows_with_and_without_broadcast(
    spark, awkward, as_if_large, monkeypatch
):
    source = open_source(spark, awkward)
    detail_tables = ("estado_servicio", "documento")
    ids_df = checkpoint(
        source.table("servicio").filter("id % 3 = 1").select("id").toDF("id_servicio")
    )
    broadcast_source = services.filter_source_by_service_ids(
        source, ids_df, *detail_tables
    )
    monkeypatch.setattr(services, "_BROADCAST_IDS", 0)
    non_broadcast_source = services.filter_source_by_service_ids(
        source, ids_df, *detail_tables
    )
    for name in ("servicio", *detail_tables):
        assert "Broadcast" in get_physical_plan(broadcast_source.table(name))
        assert "Broadcast" not in get_physical_plan(non_broadcast_source.table(name))
        assert_same_rows(non_broadcast_source.table(name), broadcast_source.table(name))


def test_service_id_filter_avoids_shuffle_for_many_clustered_ids(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(services, "_BROADCAST_IDS", 50)
    boundary_ids_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id bigint")
    df = spark.range(-1000, 1000).union(boundary_ids_df)
    expected_df = df.filter("id % 3 != 0")
    actual_df = services.make_service_filter(
        checkpoint(expected_df.toDF("id_servicio"))
    )(df, "id")
    assert "Exchange hashpartitioning" not in get_physical_plan(actual_df)
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("limit", [9, 10])
def test_broadcast_hint_applies_only_within_row_limit(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "_BROADCAST_ROWS", limit)
    joined_df = spark.range(5, 100).join(
        lookups.broadcast_if_small(spark.range(10)), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (limit == 10)
    assert_same_rows(joined_df, spark.range(5, 10))
