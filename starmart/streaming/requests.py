"""Streaming jobs for service requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.clock import hour_start, to_micros
from starmart.plans.lifecycle import get_timestamped_changes
from starmart.plans.services import normalize_requests, with_site
from starmart.rules import ASSIGNED
from starmart.sources.operational import SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store
from starmart.streaming.runner import start_incremental_query

HOURLY_DEMAND = "hourly_demand"
UNASSIGNED_SERVICES = "unassigned_services"
ASSIGNMENTS = "assignments"


def _get_timestamped_requests(services_df: DataFrame) -> DataFrame:
    return normalize_requests(services_df).dropna(subset=["date", "hora"])


def count_hourly_demand(
    services_df: DataFrame, source: SourceLike, target: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_demand``: total and test request counts per city and hour."""
    group_keys = ["date", "id_ciudad", "hour_start"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("services").alias("services"),
            F.sum("test_services").alias("test_services"),
        )

    def process_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        increments_df = with_site(
            _get_timestamped_requests(batch_df), open_source(store.spark, source)
        ).select(
            "date",
            "id_ciudad",
            hour_start(col("date"), col("hora")).alias("hour_start"),
            col("cantidad_servicios").alias("services"),
            col("es_prueba").cast("bigint").alias("test_services"),
        )
        store.accumulate(
            HOURLY_DEMAND, sum_counts(increments_df), group_keys, sum_counts
        )

    return start_incremental_query(
        services_df, target, HOURLY_DEMAND, process_batch, every
    )


def track_unassigned_services(
    services_df: DataFrame,
    changes_df: DataFrame,
    target: str,
    *,
    timeout: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``unassigned_services``: services not assigned within ``timeout`` of their request.

    Matching uses event time, so an assignment counts even if it arrives before its request or long
    after. Read the table through ``get_unassigned_alerts``.
    """
    requests_df = _get_timestamped_requests(services_df).select(
        "id_servicio", "ts_solicitud"
    )
    assignments_df = (
        get_timestamped_changes(changes_df)
        .filter(col("id_estado") == ASSIGNED)
        .drop("id_estado")
    )

    def process_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        new_assignments_df = checkpoint(
            _downsample_assignments(
                batch_df.select(*assignments_df.columns).dropna(), timeout
            )
        )
        new_requests_df = batch_df.select(*requests_df.columns).dropna()
        new_requests_df = new_requests_df.withColumn(
            "deadline", col("ts_solicitud") + lit(timeout)
        )

        store.append(ASSIGNMENTS, new_assignments_df)
        stored_assignments_df = store.read_near(
            ASSIGNMENTS, new_requests_df.select("id_servicio")
        )
        new_unassigned_df = new_requests_df.join(
            _get_services_assigned_on_time(new_requests_df, stored_assignments_df),
            "id_servicio",
            "left_anti",
        )

        store.create(UNASSIGNED_SERVICES, new_requests_df.schema)
        stored_unassigned_df = store.read_near(
            UNASSIGNED_SERVICES, new_assignments_df.select("id_servicio")
        )
        store.swap(
            UNASSIGNED_SERVICES,
            checkpoint(
                _get_services_assigned_on_time(stored_unassigned_df, new_assignments_df)
            ),
            new_unassigned_df,
        )

    events_df = requests_df.unionByName(assignments_df, allowMissingColumns=True)
    return start_incremental_query(
        events_df, target, UNASSIGNED_SERVICES, process_batch, every
    )


def _downsample_assignments(assignments_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each service's first and last assignment time per ``timeout``-sized time bucket.

    The interval from request to deadline is as long as a bucket, so if it contains any assignment
    it contains one of these. This bounds the row count for a heavily skewed service.
    """
    ts_micros = to_micros(col("ts"))
    bucket_start = ts_micros - pmod(
        ts_micros, lit(timeout // timedelta(microseconds=1) + 1)
    )
    grouped = assignments_df.groupBy("id_servicio", bucket_start.alias("stretch"))
    return grouped.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop(
        "stretch"
    )


def _get_services_assigned_on_time(
    deadlines_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return the ids of services assigned between their request time and deadline."""
    bounds = col("ts_solicitud"), col("deadline")
    is_on_time = col("first").between(*bounds) | col("last").between(*bounds)
    return (
        assignments_df.join(deadlines_df, "id_servicio")
        .filter(is_on_time)
        .select("id_servicio")
    )


def get_unassigned_alerts(
    spark: SparkSession, target: str, now: datetime | None = None
) -> DataFrame:
    """Return the unassigned services whose deadline is before the local time ``now``.

    If ``now`` is None, all deadlines are treated as expired, as when the streams have ended.
    """
    unassigned_df = Store(spark, target).read(UNASSIGNED_SERVICES)
    if now is None:
        return unassigned_df
    return unassigned_df.filter(
        col("deadline") < lit(now.isoformat()).cast("timestamp_ntz")
    )
