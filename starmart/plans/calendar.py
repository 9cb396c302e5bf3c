"""The date dimension, including Colombia's public holidays, and the hour dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    inline,
    lit,
    make_date,
    sequence,
    sort_array,
    struct,
)

from starmart.functions.clock import (
    DAY_PERIODS,
    HOURS_PER_DAY,
    TWO_HOUR_BANDS,
    Bands,
    band_label,
)
from starmart.functions.dates import date_attributes, easter_sunday, monday_on_or_after
from starmart.plans.star import DIM_DATE
from starmart.rules import DEFAULT_RULES, NOT_APPLICABLE, LoadRules
from starmart.sources.operational import SourceLike, open_source

# Colombia's public holidays under Law 51 of 1983. These fall on a fixed (month, day).
FIXED_HOLIDAYS = {
    "Año Nuevo": (1, 1),
    "Día del Trabajo": (5, 1),
    "Día de la Independencia": (7, 20),
    "Batalla de Boyacá": (8, 7),
    "La Inmaculada Concepción": (12, 8),
    "Navidad": (12, 25),
}

# Holidays observed on the Monday on or after their (month, day).
MONDAY_HOLIDAYS = {
    "Día de los Reyes Magos": (1, 6),
    "Día de San José": (3, 19),
    "San Pedro y San Pablo": (6, 29),
    "La Asunción": (8, 15),
    "Día de la Raza": (10, 12),
    "Día de Todos los Santos": (11, 1),
    "Independencia de Cartagena": (11, 11),
}

# Holidays defined as an offset in days from Easter Sunday.
EASTER_HOLIDAYS = {
    "Jueves Santo": -3,
    "Viernes Santo": -2,
    "Ascensión del Señor": 43,
    "Corpus Christi": 64,
    "Sagrado Corazón": 71,
}


def build_holidays(years: DataFrame, rules: LoadRules) -> DataFrame:
    """Return one row per holiday date for the given distinct ``year`` values."""
    year = col("year")

    def make_holiday(name: str, day: Column, is_moved: Column | bool = False) -> Column:
        return struct(
            lit(name).alias("name"), day.alias("date"), lit(is_moved).alias("moved")
        )

    holidays = [
        make_holiday(name, date_add("easter", offset))
        for name, offset in EASTER_HOLIDAYS.items()
    ]
    for name, (month, day) in FIXED_HOLIDAYS.items():
        holidays.append(make_holiday(name, make_date(year, lit(month), lit(day))))
    for name, (month, day) in MONDAY_HOLIDAYS.items():
        nominal_date = make_date(year, lit(month), lit(day))
        observed_date = monday_on_or_after(nominal_date)
        holidays.append(
            make_holiday(name, observed_date, observed_date != nominal_date)
        )
    for day, name in rules.extra_holidays:
        holidays.append(make_holiday(name, lit(day)))

    with_easter = years.withColumn("easter", easter_sunday(year))
    holidays_df = with_easter.select(year, inline(array(*holidays)))
    return (
        holidays_df.filter(F.year("date") == year)
        .groupBy("date", "year")
        .agg(
            count("*").cast("int").alias("holidays"),
            F.max("moved").alias("moved"),
            array_join(sort_array(collect_list("name")), "; ").alias("holiday"),
        )
    )


def _build_year_range(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    years = spark.range(first_day.year, last_day.year + 1, numPartitions=1)
    return years.select(col("id").cast("int").alias("year"))


def build_date_rows_for_years(years: DataFrame, rules: LoadRules) -> DataFrame:
    """Build date dimension rows for every date in the given distinct ``year`` values."""
    year_start = make_date("year", lit(1), lit(1))
    year_end = make_date("year", lit(12), lit(31))
    dates = years.select(explode(sequence(year_start, year_end)).alias("date"))
    with_holidays = dates.join(
        build_holidays(years, rules).select("date", "holiday"), "date", "left"
    )
    return with_holidays.withColumns(
        {
            **date_attributes(col("date")),
            "is_Holiday": col("holiday").isNotNull(),
            "holiday": coalesce("holiday", lit(NOT_APPLICABLE)),
        }
    ).select(*DIM_DATE.attributes)


def build_date_dimension(
    spark: SparkSession, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Build the date dimension from ``rules.first_day`` to ``rules.last_day``, inclusive."""
    dates = build_date_rows_for_years(
        _build_year_range(spark, rules.first_day, rules.last_day), rules
    )
    return dates.filter(in_calendar(rules))


def in_calendar(rules: LoadRules) -> Column:
    """Return a predicate that is true when ``date`` falls within the calendar range."""
    return col("date").between(rules.first_day, rules.last_day)


def build_hour_dimension(
    spark: SparkSession, bands: Bands = TWO_HOUR_BANDS
) -> DataFrame:
    """Build the hour dimension's 24 rows, labelled with ``bands`` and the period of the day."""
    hour = col("id").cast("int")
    return spark.range(HOURS_PER_DAY, numPartitions=1).select(
        hour.alias("hora"),
        band_label(hour, bands).alias("franja_horaria"),
        band_label(hour, DAY_PERIODS).alias("periodo_dia"),
    )


def holiday_calendar(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the holidays for the calendar's years and any other year with a service request.

    ``holidays`` counts the holidays on a date, and ``moved`` flags that one of them was moved to
    this Monday from another day of the week.
    """
    services = open_source(spark, source).table("servicio")
    request_years = services.select(F.year("fecha_solicitud").alias("year")).dropna()
    years = request_years.unionByName(
        _build_year_range(spark, rules.first_day, rules.last_day)
    )
    return build_holidays(years.distinct(), rules)
