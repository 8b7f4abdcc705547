"""Calendar expressions for reports: weekday names, weeks and exact time differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.numbers import int_div


def day_name_padded(ts: Column) -> Column:
    """English weekday name padded with spaces to 9 characters ('Monday   ', 'Wednesday')."""
    return F.rpad(F.date_format(ts, "EEEE"), 9, " ")


def week_of_month(d: Column) -> Column:
    """'1' for days 1-7 of any month, up to '5' for days 29-31, as text."""
    return (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast(T.IntegerType()).cast(T.StringType())


def weeks_since(d: Column, anchor: dt.date | str) -> Column:
    """Week number counted from ``anchor``: its first 7 days are week 1, earlier dates 0 or less."""
    days = F.datediff(d, F.lit(str(anchor)).cast(T.DateType()))
    return (F.floor(days / 7) + 1).cast(T.IntegerType())


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds of wall-clock time (negative when ``end`` is earlier).

    Timestamps without a time zone differ by their wall-clock reading, whatever the session's
    zone: the difference is taken as a day-time interval and read field by field, so a time
    that a daylight-saving switch skips in the session's zone is not moved by an hour.
    """
    iv = end - start
    return (
        F.extract(F.lit("DAY"), iv).cast(T.LongType()) * 86_400_000_000
        + F.extract(F.lit("HOUR"), iv).cast(T.LongType()) * 3_600_000_000
        + F.extract(F.lit("MINUTE"), iv).cast(T.LongType()) * 60_000_000
        + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast(T.LongType())
    )


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds of wall-clock time, truncated toward zero."""
    return int_div(micros_between(start, end), F.lit(1_000_000))


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour, built from its wall-clock fields (no zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
