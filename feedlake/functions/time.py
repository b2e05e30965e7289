"""Time parsing and arithmetic, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range
# a calendar timestamp can hold.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799

MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 forms Python's datetime.fromisoformat accepts, as the API sends
# them: a calendar or week date, then optionally 'T' or a space and a time, then
# after a time optionally 'Z' or a numeric offset. Date and time are each written with all their separators or with none.
_DAY = r"\d{4}-\d{2}-\d{2}|\d{8}|\d{4}-W\d{2}(?:-[1-7])?|\d{4}W\d{2}[1-7]?"
_CLOCK = r"\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d+)?)?)?|\d{4}(?:\d{2}(?:[.,]\d+)?)?"
_ISO = rf"^({_DAY})(?:[T ]({_CLOCK})(Z|[+-]\d{{2}}(?::?\d{{2}})?)?)?$"


def epoch_to_ts(seconds: Column) -> Column:
    """Timestamp of whole epoch seconds; null outside the calendar range."""
    return F.when(seconds.between(EPOCH_MIN, EPOCH_MAX), F.timestamp_seconds(seconds))


def iso_to_ts(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; UTC when it has no offset, a bare
    date at midnight. Null when the text is not such a value or names a day
    that does not exist."""
    shaped = text.rlike(_ISO)
    day, clock, offset = (F.regexp_extract(text, _ISO, i) for i in (1, 2, 3))
    day, clock = F.replace(day, F.lit("-"), F.lit("")), F.replace(clock, F.lit(":"), F.lit(""))
    day = F.when(day.contains("W"), F.date_format(_week_day(day), "yyyyMMdd")).otherwise(day)
    whole = F.rpad(F.regexp_extract(clock, r"^\d+", 0), 6, "0")
    fraction = F.rpad(F.substring(F.regexp_extract(clock, r"[.,](\d+)$", 1), 1, 6), 6, "0")
    offset = F.when(offset.isin("", "Z"), F.lit("+0000")).otherwise(F.rpad(F.replace(offset, F.lit(":"), F.lit("")), 5, "0"))
    return F.when(shaped, F.try_to_timestamp(F.concat(day, whole, F.lit("."), fraction, offset), F.lit("yyyyMMddHHmmss.SSSSSSxx")))


def _week_day(text: Column) -> Column:
    """The date of an ISO week date such as 2024W011; the Monday without a day, null for a week the year doesn't have."""
    year, week = F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int")
    first = F.to_date(F.date_trunc("week", F.make_date(year, F.lit(1), F.lit(4))))
    monday = F.date_add(first, (week - 1) * 7)
    day = F.coalesce(F.try_to_number(F.substring(text, 8, 1), F.lit("9")).cast("int"), F.lit(1))
    return F.when(F.weekofyear(monday) == week, F.date_add(monday, day - 1))


def hours_between_2dp(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, rounded half away from zero to 2 decimals."""
    from feedlake.functions.numeric import ratio_2dp

    return ratio_2dp(F.unix_micros(later) - F.unix_micros(earlier), F.lit(MICROS_PER_HOUR))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of a UTC timestamp in the zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def ts_lit(value: str) -> Column:
    """A UTC timestamp literal from 'YYYY-MM-DD HH:MM:SS' text."""
    return F.to_timestamp(F.lit(value))


def as_datetime(value) -> "datetime":
    """An ``as_of`` argument (datetime, or 'YYYY-MM-DD[ HH:MM:SS]' text) as an
    aware UTC datetime, so it folds into plan literals and reaches the scan."""
    from datetime import datetime, timezone

    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().replace("T", " ")
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
