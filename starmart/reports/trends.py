"""Gap-filled time series of demand and backlog.

Each series is aggregated first, so a city's window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from starmart.functions.clock import HOURS_PER_DAY
from starmart.operators.series import fill_gaps
from starmart.plans.calendar import in_calendar
from starmart.plans.services import get_loadable_requests, with_milestones, with_site
from starmart.plans.star import DIM_DATE, DIM_LOCATION
from starmart.reports.mart import Mart, MartLike, open_mart
from starmart.rules import DEFAULT_RULES, FINISHED_STATES, MILESTONES, LoadRules
from starmart.sources.operational import SourceLike, open_source

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _fill_missing_dates(counts: DataFrame, rules: LoadRules) -> DataFrame:
    return fill_gaps(
        counts, "id_ciudad", "date", lit(rules.first_day), lit(rules.last_day)
    )


def compute_daily_demand(mart: Mart) -> DataFrame:
    """Count ``services`` on every calendar date for each city with at least one service."""
    by_city_date = mart.services("id_ciudad", "date").groupBy("id_ciudad", "date")
    return _fill_missing_dates(
        by_city_date.agg(count("*").alias("services")), mart.rules
    )


def daily_demand_trend(spark: SparkSession, data: MartLike) -> DataFrame:
    """Return daily request counts per city with 7-day and 28-day moving averages."""
    city_window = Window.partitionBy("id_ciudad").orderBy("date")
    moving_averages = {
        f"mean_{days}d": avg("services").over(city_window.rowsBetween(1 - days, 0))
        for days in (7, 28)
    }
    return compute_daily_demand(open_mart(spark, data)).withColumns(moving_averages)


def demand_year_over_year(spark: SparkSession, data: MartLike) -> DataFrame:
    """Return monthly request counts per city with year-over-year and year-to-date figures."""
    mart = open_mart(spark, data)
    first_day = mart.rules.first_day
    last_day = mart.rules.last_day
    counts = (
        mart.services("id_ciudad", "year", "month")
        .groupBy("id_ciudad", (col("year") * 12 + col("month") - 1).alias("serial"))
        .agg(count("*").alias("services"))
    )
    month_bounds = [lit(day.year * 12 + day.month - 1) for day in (first_day, last_day)]
    monthly_counts = fill_gaps(counts, "id_ciudad", "serial", *month_bounds).select(
        "id_ciudad",
        floor(col("serial") / 12).cast("int").alias("year"),
        (col("serial") % 12 + 1).alias("month"),
        "services",
    )
    previous_year = lag("services").over(
        Window.partitionBy("id_ciudad", "month").orderBy("year")
    )
    year_to_date = F.sum("services").over(
        Window.partitionBy("id_ciudad", "year").orderBy("month")
    )
    return monthly_counts.withColumns(
        {
            "previous_year": previous_year,
            "ratio": try_divide("services", previous_year),
            "year_to_date": year_to_date,
        }
    )


def weekday_hour_heatmap(spark: SparkSession, data: MartLike) -> DataFrame:
    """Pivot request counts to one row per city and hour, with a column per day of the week."""
    weekday_counts = [
        count_if(col("weekday") == day).alias(name)
        for day, name in enumerate(_WEEKDAYS)
    ]
    requests = open_mart(spark, data).services("id_ciudad", "hora", "weekday")
    counts = requests.groupBy("id_ciudad", "hora").agg(*weekday_counts)
    return fill_gaps(counts, "id_ciudad", "hora", lit(0), lit(HOURS_PER_DAY - 1))


def holiday_demand_effect(spark: SparkSession, data: MartLike) -> DataFrame:
    """Compare mean daily requests on holidays and weekends with workdays, per client sector."""
    mart = open_mart(spark, data)
    day_types = ["holiday", "weekend", "workday"]
    day_type = when(col("is_Holiday"), "holiday").when(col("weekend"), "weekend")
    day_type = day_type.otherwise("workday")
    day_counts = (
        mart.dimension(DIM_DATE)
        .groupBy(day_type.alias("day_kind"))
        .agg(count("*").alias("days"))
    )
    per_site = (
        mart.services("id_sede", "is_Holiday", "weekend")
        .groupBy("id_sede")
        .agg(*(count_if(day_type == name).alias(name) for name in day_types))
    )
    per_sector = (
        per_site.join(
            mart.dimension(DIM_LOCATION, "id_sede", "sector_cliente"), "id_sede"
        )
        .groupBy("sector_cliente")
        .agg(*(F.sum(name).alias(name) for name in day_types))
        .unpivot("sector_cliente", day_types, "day_kind", "services")
    )
    daily_mean = col("services") / col("days")
    workday_mean = F.max(when(col("day_kind") == "workday", daily_mean))
    ratio = try_divide(
        daily_mean, workday_mean.over(Window.partitionBy("sector_cliente"))
    )
    return per_sector.join(broadcast(day_counts), "day_kind").select(
        "sector_cliente",
        "day_kind",
        "days",
        "services",
        daily_mean.alias("per_day"),
        ratio.alias("ratio_to_workday"),
    )


def open_backlog_daily(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count opened services, finished services and the end-of-day backlog per city and day.

    A service finishes when it is first delivered or closed, but never before its request date. Each
    service contributes at most two events, regardless of how long it stays open.
    """
    source = open_source(spark, source)
    services = with_milestones(
        with_site(get_loadable_requests(source, rules), source), source
    )
    raw_finish_date = least(*(MILESTONES[state] for state in FINISHED_STATES)).cast(
        "date"
    )
    finish_date = when(raw_finish_date.isNotNull(), greatest(raw_finish_date, "date"))
    service_dates = services.select(
        "id_ciudad", col("date").alias("opened"), finish_date.alias("finished")
    )
    events = ["opened", "finished"]
    counts = (
        service_dates.unpivot("id_ciudad", events, "event", "date")
        .filter(in_calendar(rules))
        .groupBy("id_ciudad", "date")
        .agg(*(count_if(col("event") == event).alias(event) for event in events))
    )
    city_window = Window.partitionBy("id_ciudad").orderBy("date")
    backlog = F.sum(col("opened") - col("finished")).over(city_window)
    return _fill_missing_dates(counts, rules).withColumn("backlog", backlog)
