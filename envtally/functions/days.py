"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    get,
    regexp_replace,
    split,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
_MINUTES_PER_DAY = 1_440
_EPOCH = date(1970, 1, 1)

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MINUTE_SECOND_PATTERN = r"[0-5]\d"
_DATE_PATTERN = r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
_TIME_PATTERN = (
    rf"(?<hour>{_HOUR_PATTERN})"
    rf"(?:(?<colon>:?)(?<minute>{_MINUTE_SECOND_PATTERN})(?:\k<colon>{_MINUTE_SECOND_PATTERN}(?:[.,]\d+)?)?)?"
)
_ZONE_PATTERN = rf"Z|(?<sign>[+-])(?<zoneHour>{_HOUR_PATTERN})(?::?(?<zoneMinute>{_MINUTE_SECOND_PATTERN}))?"
_ISO_8601_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_ZONE_PATTERN})?)?\z"


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def parse_iso_fields(text: Column) -> Column:
    """Split an ISO 8601 timestamp into date, hour, minute, offset hours and offset minutes.

    Spark's cast is unsuitable: it accepts ``2024`` and ``10:00:00`` as timestamps but rejects
    ``20240101T1000``. Malformed input yields an unparseable date field. Seconds are validated
    but dropped, since they cannot change the day.
    """
    replacement = "${year}-${month}-${day},0${hour},0${minute},${sign}0${zoneHour},${sign}0${zoneMinute}"
    return split(regexp_replace(text, f"{_ISO_8601_PATTERN}|(?s).+", replacement), ",")


def to_epoch_day(fields: Column) -> Column:
    """Convert ``parse_iso_fields`` output to UTC days since 1970-01-01; null for invalid dates."""
    hour, minute, offset_hours, offset_minutes = (
        get(fields, i).cast("int") for i in range(1, 5)
    )
    utc_minutes = (hour - offset_hours) * 60 + minute - offset_minutes
    local_day = unix_date(get(fields, 0).try_cast("date"))
    return local_day + floor(utc_minutes / _MINUTES_PER_DAY).cast("int")


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date; null outside the years 1 to 9999."""
    in_range = epoch_day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, date_from_unix_date(epoch_day))
