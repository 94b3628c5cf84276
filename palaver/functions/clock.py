"""Column expressions for parsing, formatting and comparing chat dates and times.

Chat timestamps have no time zone. Nothing here converts them to time-zone-aware timestamps, so
results do not depend on the session time zone or on daylight saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_MINUTES_SECONDS_PATTERN = "[:.][0-5][0-9](:[0-5][0-9])?"
_24_HOUR_TIME_PATTERN = rf"^([01]?[0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN}\z"
_12_HOUR_TIME_PATTERN = (
    rf"^(0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN}[ \u202F][AaPp][Mm]\z"
)


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Return whether the year, month and day form a valid calendar date."""
    is_valid_month = month.between(1, 12)
    month_end = F.last_day(F.make_date(year, F.when(is_valid_month, month), F.lit(1)))
    return (year > 0) & is_valid_month & day.between(1, F.dayofmonth(month_end))


def parse_date(date_raw: Column, day_first: bool = False) -> Column:
    """Parse a slash-separated numeric date, returning null if it is invalid.

    The year comes last and has four digits, or two for 2000 to 2099.
    """
    date_order = "d/M" if day_first else "M/d"
    year = F.substring_index(date_raw, "/", -1)
    return F.when(
        F.length(year) == 2, F.try_to_date(date_raw, f"{date_order}/yy")
    ).when(year != "0000", F.try_to_date(date_raw, f"{date_order}/yyyy"))


def parse_timestamp(date: Column, time_raw: Column) -> Column:
    """Combine a date with a time such as ``9:05 AM``, ``21:05``, ``21.05`` or ``9:05:33 pm``.

    Returns null if the time is not in a supported format.
    """
    text = F.concat(
        date.cast("string"), F.lit(" "), F.translate(time_raw, ".\u202f", ": ")
    )
    parsed_12h = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd h:mm[:ss] a"))
    parsed_24h = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd H:mm[:ss]"))
    return F.when(time_raw.rlike(_12_HOUR_TIME_PATTERN), parsed_12h).when(
        time_raw.rlike(_24_HOUR_TIME_PATTERN), parsed_24h
    )


def format_date(date: Column | str) -> Column:
    """Format a date with the month first, e.g. ``3/7/24``."""
    year = F.lpad((F.year(date) % 100).cast("string"), 2, "0")
    month = F.month(date).cast("string")
    day_of_month = F.dayofmonth(date).cast("string")
    return F.concat(month, F.lit("/"), day_of_month, F.lit("/"), year)


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as a 12-hour time without seconds, e.g. ``9:05 AM``."""
    hour = ((F.hour(timestamp) + 11) % 12 + 1).cast("string")
    minute = F.lpad(F.minute(timestamp).cast("string"), 2, "0")
    return F.concat(
        hour, F.lit(":"), minute, F.when(F.hour(timestamp) < 12, " AM").otherwise(" PM")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, increasing with time."""
    elapsed = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
    return F.floor(elapsed / seconds)


def truncate_to_week(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
