"""Date and time helpers. All results are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    last_day,
    lit,
    month,
    regexp_extract,
    regexp_substr,
    timestamp_add,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from pitchworks.functions.columns import ColumnLike, as_column, floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def first_token(text: ColumnLike) -> Column:
    """Return the first whitespace-delimited token, or null for blank text."""
    return regexp_substr(text, lit(r"\S+"))


def parse_day(text: ColumnLike) -> Column:
    """Parse the leading date of a string, with or without zero padding; null if it is invalid."""
    day = regexp_extract(text, r"\A\s*(\d{4}-\d\d?-\d\d?)(?!\S)", 1)
    return day.try_cast("date")


def _add_to_epoch(unit: str, amount: ColumnLike) -> Column:
    return timestamp_add(unit, amount, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def utc_time(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return _add_to_epoch("MILLISECOND", millis)


def utc_second(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC, truncated towards zero to whole seconds."""
    return _add_to_epoch("SECOND", call_function("div", as_column(millis), lit(1000)))


def utc_hour(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC, floored to the hour."""
    return _add_to_epoch("HOUR", floor_div(millis, HOUR_MS))


def utc_day(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def day_start_millis(day: dt.date) -> int:
    """Return the epoch milliseconds at the start of a UTC date."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def week_start(day: ColumnLike) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))


def week_block(day: ColumnLike, weeks: int = 1) -> Column:
    """Return the index of the bucket containing `day`, where each spans `weeks` Monday-to-Sunday weeks."""
    # 1 January 1970 was a Thursday, so shift by three days to align buckets to Monday.
    return floor_div(unix_date(as_column(day).cast("date")) + 3, 7 * weeks)


def month_end(moment: ColumnLike) -> Column:
    """Return the last day of the month for a date or TIMESTAMP_NTZ."""
    return last_day(as_column(moment).cast("date"))


def calendar_parts(moment: ColumnLike) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month, calendar year and weekday (0 is Sunday)."""
    day = as_column(moment).cast("date")
    return {
        "hour": hour(moment),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "weekday": dayofweek(day) - 1,
    }
