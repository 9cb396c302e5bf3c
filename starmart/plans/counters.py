"""Counts used to reconcile a fact table with its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when, zeroifnull

from starmart.plans.incidents import SERVICE_DAY_KEYS
from starmart.plans.lifecycle import exceeds_cap
from starmart.rules import DURATIONS, LoadRules


def outlier_count_aggregates(rules: LoadRules) -> list[Column]:
    """Return aggregates over uncapped durations that count the values exceeding their caps."""
    return [
        count_if(exceeds_cap(name, rules)).alias(f"capped_{name}") for name in DURATIONS
    ]


def count_incidents_by_outcome(
    reports: DataFrame, in_calendar: Column, rules: LoadRules
) -> DataFrame:
    """Return a single row of incident report counts by load outcome.

    Only the report count per service and day is needed, so the reports are not ranked.
    """
    daily_counts = reports.groupBy(
        *SERVICE_DAY_KEYS, in_calendar.alias("in_calendar")
    ).count()
    has_keys = col("id_servicio").isNotNull() & col("date").isNotNull()
    report_count = col("count")
    capped_count = least(report_count, lit(rules.burst_limit))
    outcome_counts = {
        "source_rows": report_count,
        "dropped_null_key": when(~has_keys, report_count),
        "dropped_burst": when(has_keys, report_count - capped_count),
        "dropped_outside_calendar": when(has_keys & ~col("in_calendar"), capped_count),
        "loaded": when(has_keys & col("in_calendar"), capped_count),
    }
    return daily_counts.agg(
        *(
            zeroifnull(F.sum(count)).alias(name)
            for name, count in outcome_counts.items()
        )
    )
