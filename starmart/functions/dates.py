"""Column expressions for calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    dayofyear,
    floor,
    last_day,
    lit,
    make_date,
    month,
    next_day,
    quarter,
    weekday,
)

_SATURDAY = 5


def date_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes of a date, keyed by column name.

    ``weekday`` starts at 0 for Monday. ``day_of_month`` is the number of days in the month, which
    is what dashboards expect in that column; the actual day number is in ``day``.
    """
    return {
        "year": F.year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "weekday": weekday(day),
        "quarter": quarter(day),
        "day_of_year": dayofyear(day),
        "day_of_month": dayofmonth(last_day(day)),
        "month_str": date_format(day, "MMMM"),
        "day_str": date_format(day, "EEEE"),
        "date_str": date_format(day, "dd/MM/yyyy"),
        "weekend": weekday(day) >= _SATURDAY,
    }


def monday_on_or_after(day: Column) -> Column:
    """Return ``day`` if it is a Monday, otherwise the next Monday."""
    return next_day(date_sub(day, 1), "Monday")


def easter_sunday(year: Column) -> Column:
    """Return Gregorian Easter, the Sunday after the paschal full moon, by Lichtenberg's formula."""
    century = floor(year / 100)
    metonic_year = year % 19
    lunar_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_offset = (19 * metonic_year + lunar_shift) % 30
    days_after_equinox = moon_offset - floor(
        (moon_offset + floor(metonic_year / 11)) / 29
    )
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_after_equinox.cast("int")), "Sunday")
