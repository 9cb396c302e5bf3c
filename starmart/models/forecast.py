"""Top-down forecast of daily requests per city.

Weekly, seasonal and holiday effects are fitted on the total across all cities, which is less noisy.
The total is then allocated to each city according to its recent share.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from starmart.operators.series import fill_gaps
from starmart.plans.calendar import build_date_dimension, in_calendar
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import LoadRules
from starmart.sources.scratch import checkpoint

_SEASONAL_FACTORS = ("kind_of_day", "month", "years_back")
_HOLIDAY_DAY_TYPE = 7
_FITTING_PASSES = 2

# Pseudocount of requests that shrinks each factor towards 1 when data is sparse.
_PRIOR_REQUESTS = 20


def forecast_daily_demand(
    spark: SparkSession,
    data: MartLike,
    *,
    first_day: date = date(2025, 10, 1),
    days: int = 92,
    half_life_days: float = 90,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` requests per city, fitted on data before ``first_day``.

    Args:
        days: Forecast horizon in days. Must be less than a year.
        half_life_days: Half-life of the exponential decay used to estimate each city's share.
    """
    if not 0 < days < 365:
        raise ValueError("the forecast must cover at least a day and less than a year")
    mart = open_mart(spark, data)
    last_day = first_day + timedelta(days - 1)
    forecast_rules = replace(mart.rules, last_day=last_day)
    is_training = (col("date") < first_day) & in_calendar(mart.rules)

    requests = mart.services("id_ciudad", "date").filter(in_calendar(forecast_rules))
    counts = checkpoint(
        requests.groupBy("id_ciudad", "date").agg(count("*").alias("actual"))
    )
    series = fill_gaps(
        counts, "id_ciudad", "date", lit(forecast_rules.first_day), lit(last_day)
    )
    series = series.join(
        broadcast(_expected_totals(counts, forecast_rules, is_training)), "date"
    )

    weight = when(
        is_training, F.pow(0.5, datediff(lit(first_day), "date") / half_life_days)
    )
    city_window = Window.partitionBy("id_ciudad")
    weighted_actual, weighted_expected = (
        F.sum(weight * col(name)).over(city_window) for name in ("actual", "expected")
    )
    city_shares = series.withColumn(
        "share", try_divide(weighted_actual, weighted_expected)
    )
    return city_shares.filter((col("share") > 0) & (col("date") >= first_day)).select(
        "id_ciudad",
        "date",
        "actual",
        (col("share") * col("expected")).alias("forecast"),
    )


def _expected_totals(
    counts: DataFrame, rules: LoadRules, is_training: Column
) -> DataFrame:
    """Estimate ``expected`` requests across all cities for each date in the ``rules`` calendar.

    The estimate is the daily mean times factors for weekday or holiday, month, and twelve-month
    period, which captures growth. Fitting the factors iteratively amounts to a Poisson regression.
    """
    date_features = build_date_dimension(counts.sparkSession, rules).select(
        "date",
        when(col("is_Holiday"), _HOLIDAY_DAY_TYPE)
        .otherwise(col("weekday"))
        .alias("kind_of_day"),
        "month",
        floor(datediff(lit(rules.last_day), "date") / 365.25).alias("years_back"),
    )
    totals = counts.groupBy("date").agg(F.sum("actual").alias("total"))
    observed = when(is_training, zeroifnull("total"))
    fitted = when(is_training, col("expected"))
    series = date_features.join(totals, "date", "left")
    series = series.withColumn("expected", avg(observed).over(Window.partitionBy()))
    for factor in _SEASONAL_FACTORS * _FITTING_PASSES:
        factor_window = Window.partitionBy(factor)
        observed_total, fitted_total = (
            zeroifnull(F.sum(column).over(factor_window)) + _PRIOR_REQUESTS
            for column in (observed, fitted)
        )
        series = series.withColumn(
            "expected", col("expected") * observed_total / fitted_total
        )
    return series.select("date", "expected")
