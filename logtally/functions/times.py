"""Date and timestamp expressions that are independent of the session time zone and locale.

Log timestamps are validated by regex and converted arithmetically. This is stricter than Spark's
parser, which accepts ``DEC`` for ``Dec``, and several times faster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    inline,
    lit,
    struct,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

MINUTE, HOUR, DAY = 60, 3600, 86400

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_DATE_PATTERN = rf"\d\d/(?:{'|'.join(_MONTHS)})/(?:19[7-9]\d|20\d\d)"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"


def day_of(date: Column) -> Column:
    """Parse a date string such as ``28/Jul/1995``; return null unless it is a valid date in 1970-2099."""
    return when(date.rlike(rf"^{_DATE_PATTERN}\z"), _parse_date(date, start=1))


def parse_log_date(timestamp_token: Column, zone_token: Column) -> Column:
    """Parse the local date from ``[28/Jul/1995:11:38:24`` and ``-0400]``; return null unless both tokens are valid."""
    is_valid = concat_ws(" ", timestamp_token, zone_token).rlike(
        rf"^\[{_DATE_PATTERN}:{_TIME_PATTERN} {_UTC_OFFSET_PATTERN}\]\z"
    )
    return when(is_valid, _parse_date(timestamp_token, start=2))


def parse_log_timestamp(
    day: Column, timestamp_token: Column, zone_token: Column
) -> Column:
    """Parse a log timestamp, given its ``day`` from ``parse_log_date``; return null if ``day`` is null."""
    seconds_of_day = (
        _parse_two_digits(timestamp_token, 14) * HOUR
        + _parse_two_digits(timestamp_token, 17) * MINUTE
        + _parse_two_digits(timestamp_token, 20)
    )
    abs_offset = (
        _parse_two_digits(zone_token, 2) * HOUR
        + _parse_two_digits(zone_token, 4) * MINUTE
    )
    utc_offset = abs_offset * when(zone_token.startswith("-"), -1).otherwise(1)
    return timestamp_seconds(
        unix_date(day).cast("bigint") * DAY + seconds_of_day - utc_offset
    )


def slot(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket, given its index from ``slot``."""
    return timestamp_seconds(bucket_index * bucket_seconds)


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the number of whole seconds from ``start_ts`` to ``end_ts``."""
    return unix_seconds(end_ts) - unix_seconds(start_ts)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(ts, DAY).cast("int"))


def period_start(day: Column, period: str) -> Column:
    """Truncate ``day`` to the start of its day, week (Monday) or month; return null for ``all``."""
    if period == "day":
        return day
    if period == "all":
        return lit(None).cast("date")
    if period in ("week", "month"):
        return trunc(day, period)
    raise ValueError(f"unknown period: {period!r}")


def explode_periods(day: Column, periods: tuple[str, ...]) -> Column:
    """Explode ``day`` into one ``period`` and ``period_start`` row for each of ``periods``."""
    period_structs = [
        struct(lit(p).alias("period"), period_start(day, p).alias("period_start"))
        for p in periods
    ]
    return inline(array(*period_structs))


def _parse_date(text: Column, start: int) -> Column:
    month = find_in_set(substring(text, start + 3, 3), lit(",".join(_MONTHS)))
    iso_date = concat_ws(
        "-",
        substring(text, start + 7, 4),
        month.cast("string"),
        substring(text, start, 2),
    )
    return iso_date.try_cast("date")


def _parse_two_digits(text: Column, start: int) -> Column:
    return substring(text, start, 2).try_cast("int")
