"""Column expressions for times of day.

Wall-clock times are ``timestamp_ntz`` values, and nothing here depends on the session time zone.
That rules out ``date_trunc`` and ``timestamp_diff``, which convert through that zone and so shift
times that fall in one of its daylight-saving gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    unix_micros,
    when,
)

from starmart.rules import NOT_APPLICABLE

HOURS_PER_DAY = 24
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_TIME_OF_DAY_PATTERN = (
    r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}-\d\d-\d\d)"
    r"(?:[ T](\d\d:\d\d)(:\d\d(?:\.\d+)?)? ?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)

# Each band is (first hour, last hour, label), with inclusive bounds.
Bands = Sequence[tuple[int, int, str]]

# Names of the two-hour bands, starting at midnight.
_TWO_HOUR_NAMES = (
    "Medianoche",
    "Madrugada",
    "Amanecer",
    "Mañana temprano",
    "Mañana",
    "Media mañana",
    "Mediodía",
    "Tarde",
    "Tarde",
    "Atardecer",
    "Noche",
    "Noche",
)
TWO_HOUR_BANDS = tuple(
    (hour, hour + 1, f"{name} ({hour:02}:00 - {hour + 1:02}:59)")
    for hour, name in zip(range(0, HOURS_PER_DAY, 2), _TWO_HOUR_NAMES)
)

# The coarser bands that some dashboards use, and the three periods of the working day.
SIX_HOUR_BANDS = (
    (0, 5, "Madrugada (00-05)"),
    (6, 11, "Manana (06-11)"),
    (12, 17, "Tarde (12-17)"),
    (18, 23, "Noche (18-23)"),
)
DAY_PERIODS = ((0, 4, "Nocturno"), (5, 11, "AM"), (12, 18, "PM"), (19, 23, "Nocturno"))


def band_label(hour: Column, bands: Bands) -> Column:
    """Return the label of the band containing ``hour``, or ``NOT_APPLICABLE`` if none matches."""
    matches = [when(hour.between(first, last), label) for first, last, label in bands]
    return coalesce(*matches, lit(NOT_APPLICABLE))


def is_time_of_day(text: Column) -> Column:
    """Check whether ``text`` is exactly ``HH:MM:SS`` with up to six decimals. Never null."""
    return text.isNotNull() & text.rlike(_TIME_OF_DAY_PATTERN)


def combine_date_time(day: Column, time: Column) -> Column:
    """Combine a date with a time string already validated by ``is_time_of_day``."""
    return concat(day.cast("string"), lit(" "), time).try_cast("timestamp_ntz")


def try_combine_date_time(day: Column, time: Column) -> Column:
    """Combine a date with a time string. An invalid time returns null rather than midnight."""
    return when(is_time_of_day(time), combine_date_time(day, time))


def extract_hour(time: Column) -> Column:
    """Extract the hour from a time string, or return null if the string is invalid."""
    return when(is_time_of_day(time), time.substr(1, 2).try_cast("int"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18, 6)")


def to_micros(timestamp: Column) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00:00, ignoring time zones."""
    return (_seconds_between(_epoch(), timestamp) * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock time. Inverse of ``to_micros``."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * micros


def minutes_between(start: Column, end: Column) -> Column:
    """Return fractional wall-clock minutes elapsed; null if either is null or ``end < start``."""
    return when(end >= start, _seconds_between(start, end).cast("double") / 60)


def hour_start(day: Column, hour: Column) -> Column:
    """Return the wall-clock time at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def to_local_timestamp(instant: Column, time_zone: str) -> Column:
    """Convert an instant to local time in ``time_zone`` (a region or an offset like ``-05:00``)."""
    return from_micros(unix_micros(from_utc_timestamp(instant, time_zone)))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as an instant, defaulting to UTC. Invalid input returns null."""

    def extract(group: int, default: str) -> Column:
        value = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
        return coalesce(nullif(value, lit("")), lit(default))

    normalized = concat(
        extract(1, "?"),
        lit(" "),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    return normalized.try_cast("timestamp_ltz")
