"""Build, maintain and query a courier warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.maintenance import members, periods
from starmart.models import (
    descriptions,
    forecast,
    groups,
    outliers,
    predictions,
    segments,
    speed,
)
from starmart.plans.star import DIMENSIONS, SOURCED_DIMENSIONS
from starmart.quality import drift, loads
from starmart.quality import source as source_faults
from starmart.reports import (
    activity,
    couriers,
    delays,
    demand,
    estimates,
    incidents,
    trends,
)
from starmart.reports.dashboard import refresh_dashboard
from starmart.session import session_builder
from starmart.settings import Settings, read_settings
from starmart.warehouse import (
    audit,
    extracts,
    freshness,
    publish,
    refresh,
    summaries,
    tables,
)
from starmart.warehouse.dimension_loads import replace_dimensions

# Reports that the stored star schema can answer.
WAREHOUSE_REPORTS = (
    activity.activity_by_date,
    activity.activity_by_hour,
    couriers.courier_scorecard,
    couriers.top_couriers,
    delays.avg_delivery_time,
    delays.phase_bottleneck,
    delays.phase_percentiles_by_city,
    delays.sla_compliance,
    demand.peak_hours,
    demand.service_slices,
    demand.services_by_client_month,
    demand.services_by_month,
    demand.services_by_weekday,
    demand.top_sites_per_client,
    estimates.approx_phase_percentiles,
    forecast.forecast_daily_demand,
    groups.courier_site_networks,
    incidents.incident_rate_by_site_month,
    incidents.incident_slices,
    incidents.recurring_incidents,
    incidents.top_incident_types,
    loads.profile_service_fact,
    segments.segment_sites,
    speed.courier_adjusted_speed,
    trends.daily_demand_trend,
    trends.demand_year_over_year,
    trends.holiday_demand_effect,
    trends.weekday_hour_heatmap,
)

# Reports on the facts' rows that need detail which only the source has, and so apply the rules.
DETAIL_REPORTS = (
    couriers.courier_busy_hours,
    couriers.courier_peak_load,
    delays.lifecycle_funnel,
    estimates.approx_active_counts,
    incidents.incident_delay_impact,
    incidents.incident_type_pairs,
    loads.calibrate_outlier_caps,
    loads.latest_services,
    loads.load_counters,
    outliers.unusual_services,
    predictions.predict_delivery_time,
    predictions.predict_incident_risk,
    source_faults.client_attribution_mismatch,
    source_faults.double_submitted_services,
    trends.open_backlog_daily,
)

# Reports on the source as it is.
SOURCE_REPORTS = (
    delays.state_transitions,
    descriptions.classify_incident_text,
    descriptions.incident_text_themes,
    estimates.approx_hot_keys,
    groups.duplicate_client_groups,
    incidents.incident_state_at_time,
    source_faults.history_anomalies,
    source_faults.parse_numeric_ids,
    source_faults.source_reference_audit,
)

_REPORTS = {
    job.__name__: job for job in (*WAREHOUSE_REPORTS, *DETAIL_REPORTS, *SOURCE_REPORTS)
}
_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}


class Commands:
    """One method per command. Each returns the table to show."""

    def __init__(
        self, spark: SparkSession, settings: Settings, arguments: Namespace
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.arguments = arguments
        self.source = settings.open_source(spark)
        self.target = settings.warehouse

    def _run(self, job: Callable, *more, **options):
        return job(self.spark, self.source, self.target, *more, **options)

    def refresh(self) -> DataFrame:
        """Rebuild the warehouse if it is stale."""
        return self._run(
            refresh.refresh_warehouse,
            force_reload=self.settings.force_reload or self.arguments.force,
            load_dimensions=self.settings.load_dimensions
            and not self.arguments.facts_only,
            rules=self.settings.rules,
            style=self.settings.style,
        )

    def create(self) -> DataFrame:
        """Create the tables that are missing."""
        return summaries.warehouse_summary(
            tables.create_warehouse(self.spark, self.target)
        )

    def reset(self) -> DataFrame:
        """Empty all tables."""
        return summaries.warehouse_summary(
            tables.reset_warehouse(self.spark, self.target)
        )

    def dimensions(self) -> DataFrame:
        """Replace dimensions that no stored fact refers to."""
        chosen = [_DIMENSIONS[name] for name in self.arguments.only or _DIMENSIONS]
        options = {"rules": self.settings.rules, "style": self.settings.style}
        warehouse = self._run(replace_dimensions, dimensions=chosen, **options)
        return summaries.dimension_summary(warehouse)

    def merge(self) -> DataFrame:
        """Merge new and changed members into a dimension, keeping its keys."""
        dimension = _DIMENSIONS[self.arguments.dimension]
        merged = self._run(
            members.merge_dimension, dimension, style=self.settings.style
        )
        return merged.groupBy("action").count()

    def repair(self) -> DataFrame:
        """Add late sites and couriers, and point their facts at them."""
        return self._run(members.repair_late_members, style=self.settings.style)

    def backfill(self) -> DataFrame:
        """Rebuild a range of request dates in the service fact."""
        days = self.arguments.first_day, self.arguments.last_day
        warehouse = self._run(
            periods.backfill_services, *days, rules=self.settings.rules
        )
        return summaries.load_date_summary(warehouse)

    def extend(self) -> DataFrame:
        """Extend the calendar to all years of the source."""
        return self._run(periods.extend_calendar, rules=self.settings.rules)

    def quarantine(self) -> DataFrame:
        """Store the source rows that the facts leave out."""
        return self._run(loads.quarantine_dropped_rows, rules=self.settings.rules)

    def audit(self) -> DataFrame:
        """Count the rows with broken keys."""
        return audit.audit_keys(self.spark, self.target, natural_ids=True)

    def freshness(self) -> DataFrame:
        """Tell whether a refresh is due."""
        return self._run(freshness.check_freshness, rules=self.settings.rules)

    def drift(self) -> DataFrame:
        """Compare the stored service fact with the source, month by month."""
        return self._run(drift.service_fact_drift, rules=self.settings.rules)

    def stage(self) -> DataFrame:
        """Copy the operational tables to a staging folder."""
        return extracts.extract_sources(self.spark, self.source, self.arguments.folder)

    def publish(self) -> DataFrame:
        """Copy the warehouse to the dashboard database."""
        if not self.settings.dashboard:
            raise SystemExit("the settings name no dashboard database")
        publish.publish(
            tables.Warehouse(self.spark, self.target), self.settings.dashboard
        )
        return publish.published_summary(self.spark, self.settings.dashboard)

    def dashboard(self) -> DataFrame:
        """Store the answers to the nine business questions in a folder."""
        return refresh_dashboard(self.spark, self.target, self.arguments.folder)

    def sql(self) -> DataFrame:
        """Run a Spark SQL query on the warehouse's tables."""
        tables.Warehouse(self.spark, self.target).create_views()
        return self.spark.sql(self.arguments.query)

    def report(self) -> DataFrame:
        """Run a report, on the warehouse if that can answer it."""
        job = _REPORTS[self.arguments.name]
        if job in DETAIL_REPORTS:
            return job(self.spark, self.source, rules=self.settings.rules)
        return job(self.spark, self.target if job in WAREHOUSE_REPORTS else self.source)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--settings", type=Path, default="starmart.toml", help="the settings file"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print, without --output"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        return options

    options = add(Commands.refresh)
    options.add_argument(
        "--force", action="store_true", help="rebuild even if it is fresh"
    )
    options.add_argument(
        "--facts-only", action="store_true", help="keep the stored dimensions"
    )
    options = add(Commands.backfill)
    options.add_argument("first_day", type=date.fromisoformat)
    options.add_argument("last_day", type=date.fromisoformat)
    add(Commands.report).add_argument("name", choices=sorted(_REPORTS))
    add(Commands.dimensions).add_argument(
        "--only", nargs="+", choices=list(_DIMENSIONS)
    )
    add(Commands.merge).add_argument(
        "dimension", choices=[d.name for d in SOURCED_DIMENSIONS]
    )
    add(Commands.sql).add_argument("query")
    add(Commands.stage).add_argument("folder")
    add(Commands.dashboard).add_argument("folder")
    for command in (
        Commands.create,
        Commands.reset,
        Commands.repair,
        Commands.extend,
        Commands.quarantine,
        Commands.audit,
        Commands.freshness,
        Commands.drift,
        Commands.publish,
    ):
        add(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    arguments = _build_parser().parse_args(argv)
    settings = read_settings(arguments.settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = arguments.command(
        Commands(session_builder().getOrCreate(), settings, arguments)
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
