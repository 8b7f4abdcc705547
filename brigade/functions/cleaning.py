"""Cleaning expressions for the raw delivery text.

The order system writes "missing" three ways (NULL, ``''`` and the text ``'null'``), spells
units many ways (``'20km'``, ``'23.4 km'``, ``'32 minutes'``, ``'32mins'``) and misspells
cancellation reasons. Each expression here maps one raw column to its clean form; all are
idempotent, so cleaning cleaned data changes nothing. Text that fits no known form raises
instead of becoming NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two real cancellation reasons, spelled exactly as the order system should write them.
CANCELLATION_REASONS = ("Restaurant Cancellation", "Customer Cancellation")
# Placeholder text the order system writes for a missing value.
NULL_SENTINELS = ("null",)

DISTANCE_TYPE = T.DecimalType(10, 2)
DISTANCE_FORM = r"^[0-9]+(\.[0-9]+)?$"
DURATION_FORM = r"^([0-9]+) ?(minutes|minute|mins)?$"
PICKUP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def null_sentinels(c: Column, sentinels: Iterable[str] = NULL_SENTINELS) -> Column:
    """NULL where the text is a placeholder for a missing value; other values unchanged."""
    return F.when(~c.isin(*sentinels), c)


def allow_list(c: Column, allowed: Iterable[str]) -> Column:
    """NULL where the value is not exactly one of ``allowed``."""
    return F.when(c.isin(*allowed), c)


def clean_cancellation(c: Column) -> Column:
    return allow_list(c, CANCELLATION_REASONS)


def _fail(what: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'")))


def _strip_km(text: Column) -> Column:
    return F.regexp_replace(text, "km| ", "")


def parse_distance(raw: Column) -> Column:
    """Kilometres as ``decimal(10,2)``: every 'km' and space removed, then read as a number."""
    text = null_sentinels(raw.cast(T.StringType()))
    number = _strip_km(text)
    return (
        F.when(text.isNull(), F.lit(None).cast(DISTANCE_TYPE))
        .when(number.rlike(DISTANCE_FORM), number.cast(DISTANCE_TYPE))
        .otherwise(_fail("distance", text))
    )


def parse_duration(raw: Column) -> Column:
    """Whole minutes: the number before a 'minutes', 'minute' or 'mins' unit, or a bare number."""
    text = null_sentinels(raw.cast(T.StringType()))
    return (
        F.when(text.isNull(), F.lit(None).cast(T.IntegerType()))
        .when(text.rlike(DURATION_FORM), F.regexp_extract(text, DURATION_FORM, 1).cast("int"))
        .otherwise(_fail("duration", text))
    )


def parse_pickup(raw: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as a timestamp without time zone."""
    text = null_sentinels(raw.cast(T.StringType()))
    return (
        F.when(text.isNull(), F.lit(None).cast(T.TimestampNTZType()))
        .when(text.rlike(PICKUP_FORM), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .otherwise(_fail("pickup time", text))
    )


def normalize_distance_text(raw: Column) -> Column:
    """Distance text in one spelling, '<number> km' ('20km' and '20' both give '20 km')."""
    text = null_sentinels(raw)
    number = _strip_km(text)
    return (
        F.when(text.isNull(), F.lit(None).cast(T.StringType()))
        .when(number.rlike(DISTANCE_FORM), F.concat(number, F.lit(" km")))
        .otherwise(_fail("distance", text))
    )


def normalize_duration_text(raw: Column) -> Column:
    """Duration text in one spelling, '<number> mins', whatever unit followed the number."""
    text = null_sentinels(raw)
    lead = F.regexp_extract(text, r"^([0-9]+)", 1)
    return (
        F.when(text.isNull(), F.lit(None).cast(T.StringType()))
        .when(lead != "", F.concat(lead, F.lit(" mins")))
        .otherwise(_fail("duration", text))
    )


def clean_runner_orders(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw order statuses to typed columns in one projection.

    ``pickup_time`` becomes a timestamp, ``distance`` kilometres as ``decimal(10,2)``,
    ``duration`` whole minutes, and ``cancellation`` keeps only the two real reasons. An
    order is delivered when its cleaned cancellation is NULL. The columns in ``keep`` are passed
    on as they are, before the others.
    """
    return raw.select(
        *keep,
        F.col("order_id").cast(T.LongType()).alias("order_id"),
        F.col("runner_id").cast(T.LongType()).alias("runner_id"),
        parse_pickup(F.col("pickup_time")).alias("pickup_time"),
        parse_distance(F.col("distance")).alias("distance"),
        parse_duration(F.col("duration")).alias("duration"),
        clean_cancellation(F.col("cancellation")).alias("cancellation"),
    )
