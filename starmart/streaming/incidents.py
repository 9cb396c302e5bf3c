"""Streaming jobs for incident reports."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.clock import to_local_timestamp
from starmart.maintenance.incident_feed import admit_incidents
from starmart.plans.incidents import (
    SERVICE_DAY_KEYS,
    get_valid_reports,
    with_resolved_incident_type,
    with_requester,
)
from starmart.plans.services import filter_source_by_service_ids, with_site
from starmart.plans.star import FACT_INCIDENTS
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.session import run_all
from starmart.sources.operational import SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store
from starmart.streaming.runner import start_incremental_query
from starmart.warehouse.tables import Warehouse

BURSTS = "incident_bursts"
DAILY_REPORT_SESSIONS = "daily_report_runs"
CITY_INCIDENT_COUNTS = "city_incident_watch"
COUNTED_SERVICES = "watched_services"


def load_incidents(
    incidents_df: DataFrame,
    source: SourceLike,
    target: str,
    *,
    rules: LoadRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load the incident fact table. The dimensions must already be loaded."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        admit_incidents(
            warehouse, open_source(warehouse.spark, source), batch_df, batch_id, rules
        )

    return start_incremental_query(
        incidents_df, target, FACT_INCIDENTS.name, process_batch, every
    )


def track_bursts(
    incidents_df: DataFrame,
    target: str,
    *,
    gap: timedelta = timedelta(minutes=5),
    burst_limit: int = DEFAULT_RULES.burst_limit,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``incident_bursts``: sessions with more than ``burst_limit`` reports.

    A session is a sequence of one service's reports at most ``gap`` apart. Sessions of any size are
    stored per service and UTC day, since a late report can merge two small ones. Only those over
    the limit or near midnight are then merged across days, so the reports of a heavily skewed
    service never all end up in one task.
    """
    merge_daily = partial(_merge_sessions, keys=SERVICE_DAY_KEYS, gap=gap)
    is_burst = col("reports") > burst_limit

    def process_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        reports_df = get_valid_reports(batch_df).select(
            *SERVICE_DAY_KEYS,
            col("instant").alias("first_at"),
            col("instant").alias("last_at"),
            col("cantidad_novedades").alias("reports"),
            col("id_novedad").alias("lowest_id"),
        )
        store.accumulate(
            DAILY_REPORT_SESSIONS,
            merge_daily(reports_df),
            SERVICE_DAY_KEYS,
            merge_daily,
        )

        affected_ids_df = reports_df.select("id_servicio").distinct()
        sessions_df = store.read_matching(
            DAILY_REPORT_SESSIONS, affected_ids_df
        ).filter(is_burst | _is_near_midnight(gap))
        bursts_df = checkpoint(
            _merge_sessions(sessions_df, ["id_servicio"], gap).filter(is_burst)
        )
        # Bursts only grow, so a service with no burst here has no stored bursts to delete.
        store.swap(BURSTS, bursts_df.select("id_servicio"), bursts_df)

    return start_incremental_query(incidents_df, target, BURSTS, process_batch, every)


def _is_near_midnight(gap: timedelta) -> Column:
    """Return whether a session could extend into another UTC day."""
    padded_start = to_local_timestamp(col("first_at"), "UTC") - lit(gap)
    padded_end = to_local_timestamp(col("last_at"), "UTC") + lit(gap)
    return padded_start.cast("date") != padded_end.cast("date")


def _merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge. They are pre-aggregated
    before the shuffle, so a window partition is bounded by its time span, not its report count.
    """

    def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy(*keys, group_key.alias("part")).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reports").alias("reports"),
            F.min("lowest_id").alias("lowest_id"),
        )

    gap_micros = gap // timedelta(microseconds=1)
    start = unix_micros("first_at")
    end = unix_micros("last_at")
    bucketed_df = aggregate_sessions(
        sessions_df, start - pmod(start, lit(gap_micros + 1))
    )
    window_spec = Window.partitionBy(*keys).orderBy("part")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn("breaks", start - prev_max_end > gap_micros)
    sessionized_df = flagged_df.withColumn("run", count_if("breaks").over(window_spec))
    return aggregate_sessions(sessionized_df, col("run")).drop("part")


def track_city_incidents(
    incidents_df: DataFrame,
    source: SourceLike,
    target: str,
    *,
    step_hours: int = 6,
    steps_per_window: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``city_incident_watch``: report and service counts per city, type and window.

    The sliding windows are aligned to midnight UTC. The services already counted in each window are
    stored, so the distinct counts stay exact across batches.
    """
    slide_duration = f"{step_hours} hours"
    window_duration = f"{step_hours * steps_per_window} hours"
    group_keys = ["date", "id_ciudad", "id_tipo_novedad", "window_start"]
    dedup_keys = [*group_keys, "id_servicio"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("reports").alias("reports"), F.sum("services").alias("services")
        )

    def process_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        static_source = open_source(store.spark, source)
        # Pre-aggregate per slide interval so a hot service key does not skew the joins and windows.
        grouped = with_resolved_incident_type(
            get_valid_reports(batch_df), static_source
        ).groupBy(
            "id_servicio",
            "id_tipo_novedad",
            window("instant", slide_duration)["start"].alias("step"),
        )
        counts_df = checkpoint(grouped.count())
        enriched_df = with_site(
            with_requester(
                counts_df, filter_source_by_service_ids(static_source, counts_df)
            ),
            static_source,
        )
        windowed_df = enriched_df.withColumn(
            "window_start", window("step", window_duration, slide_duration)["start"]
        )
        window_start_utc = to_local_timestamp(col("window_start"), "UTC")
        dated_df = windowed_df.withColumn("date", window_start_utc.cast("date"))
        per_service_df = checkpoint(
            dated_df.groupBy(*dedup_keys).agg(F.sum("count").alias("reports"))
        )
        keys_df = per_service_df.select(*dedup_keys)
        store.create(COUNTED_SERVICES, keys_df.schema)
        existing_df = store.read_matching(COUNTED_SERVICES, keys_df).withColumn(
            "services", lit(0)
        )
        increments_df = checkpoint(
            per_service_df.join(existing_df, dedup_keys, "left").fillna({"services": 1})
        )
        new_keys_df = increments_df.filter(col("services") == 1).select(*dedup_keys)
        run_all(
            store.spark,
            lambda: store.append(COUNTED_SERVICES, new_keys_df),
            lambda: store.accumulate(
                CITY_INCIDENT_COUNTS, sum_counts(increments_df), group_keys, sum_counts
            ),
        )

    return start_incremental_query(
        incidents_df, target, CITY_INCIDENT_COUNTS, process_batch, every
    )
