"""Date and time helpers. Timestamp fields are extracted in UTC unless a time zone is given."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    pmod,
    quarter,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_SUNDAY, _SATURDAY = 1, 7


def aware(moment: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC."""
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating naive values as UTC."""
    return lit(aware(moment))


def format_iso_timestamp(moment: datetime) -> str:
    """Format a datetime as a UTC ISO 8601 string that sorts chronologically."""
    return aware(moment).astimezone(timezone.utc).isoformat(timespec="microseconds")


def format_file_timestamp(moment: datetime) -> str:
    """Format a datetime as a filename-safe UTC string that sorts chronologically."""
    return f"{aware(moment).astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}"


def period_number(timestamp: Column | str, length_micros: int) -> Column:
    """Return the number of whole periods since the Unix epoch, negative for earlier timestamps."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(length_micros)), lit(length_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, MICROS_PER_HOUR), lit(24))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_micros(period_number(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return (year(day) * 12 + month(day)).cast("long")


def elapsed_days(start: Column | str | date, end: Column | str | date) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    start, end = (lit(day) if isinstance(day, date) else day for day in (start, end))
    return datediff(end, start).cast("long")


def years_open(open_date: Column | str, as_of: date) -> Column:
    """Return the difference in calendar years, so 31 December to 1 January counts as one year."""
    return (as_of.year - year(open_date)).cast("long")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(day).cast("long")


def week_of_year(day: Column | str) -> Column:
    """Return the week number, with weeks starting on Sunday. Days before the year's first Sunday are week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)


def weekend_flag(day: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false otherwise, including for null dates."""
    return coalesce(dayofweek(day).isin(_SUNDAY, _SATURDAY), lit(False))


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return the numeric calendar fields of a date, keyed by column name."""
    return {
        "year": year(day).cast("long"),
        "quarter": quarter(day).cast("long"),
        "month": month(day).cast("long"),
        "week_of_year": week_of_year(day),
        "day_of_week": day_of_week(day),
    }


def date_labels(day: Column | str) -> dict[str, Column]:
    """Return the ``yyyyMMdd`` date key and the English month and weekday names."""
    patterns = {"date_key": "yyyyMMdd", "month_name": "MMMM", "day_name": "EEEE"}
    return {name: date_format(day, pattern) for name, pattern in patterns.items()}
