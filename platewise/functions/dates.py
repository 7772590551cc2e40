"""Date expressions: month/day/year text parsing and calendar attributes.

No single Spark date pattern reads the feed's dates: ``MM/dd/yy`` rejects ``1/5/24``
and ``M/d/yy`` reads ``98`` as 2098. So the three numbers are extracted with a regular
expression and the century rule is spelled out, all as JVM-side column expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of a month/day/year date: 1-2 digits, '/', 1-2 digits, '/', 2-4 digits.
# \A and \z anchor the whole string; '$' would also accept a trailing line break.
MDY_SHAPE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2,4})\z"

# The default warehouse calendar.
CALENDAR_START = dt.date(2023, 8, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def mdy_shape_ok(text: Column) -> Column:
    """True when the text has the month/day/year shape (null stays null)."""
    return text.rlike(MDY_SHAPE)


def full_year(year_text: Column) -> Column:
    """Apply the century rule to the year digits of a month/day/year date.

    Four digits are literal. Shorter years y move toward 2020: y <= 69 -> 2000 + y,
    70-99 -> 1900 + y, 100-519 -> 2000 + y, 520-999 -> 1000 + y.
    """
    y = year_text.cast("int")
    return (
        F.when(F.length(year_text) == 4, y)
        .when(y <= 69, y + 2000)
        .when(y <= 99, y + 1900)
        .when(y <= 519, y + 2000)
        .otherwise(y + 1000)
    )


def parse_mdy(text: Column) -> Column:
    """Date named by month/day/year text, or null when the shape or the day is invalid.

    One regular-expression test checks the whole shape; the three numbers are then
    split off at the slashes. Inside a conditional Spark does not share repeated
    subexpressions, so callers that need the date several times should project it
    once and refer to the column.
    """
    parts = F.split(text, "/")
    year = parts.getItem(2)
    made = F.try_make_timestamp_ntz(
        full_year(year), parts.getItem(0).cast("int"), parts.getItem(1).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
    return F.when(mdy_shape_ok(text), made)


def date_key(day: Column) -> Column:
    """yyyymmdd integer key of a date."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def in_calendar(day: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when the date lies inside the warehouse calendar (both ends included)."""
    return day.between(F.lit(start), F.lit(end))


def padded_day_name(day: Column) -> Column:
    """English weekday name blank-padded to 9 characters ('Sunday   ')."""
    return F.rpad(F.date_format(day, "EEEE"), 9, " ")


def padded_month_name(day: Column) -> Column:
    """English month name blank-padded to 9 characters ('May      ')."""
    return F.rpad(F.date_format(day, "MMMM"), 9, " ")


def day_of_week_sunday0(day: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(day) - 1


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Computed from the timestamp's own fields, so the session time zone never enters:
    converting to a zoned timestamp would merge the hour a daylight-saving change skips.
    """
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")
    return days * 86_400_000_000 + seconds * 1_000_000 + F.date_format(ts, "SSSSSS").cast("long")


def ntz_literal(ts: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal with exactly the given wall-clock fields.

    ``lit(datetime)`` would pass through the Python and session time zones.
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
