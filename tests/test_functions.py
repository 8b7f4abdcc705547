"""Column expressions on small rows built here, including the awkward ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brigade.functions import cleaning, dates, numbers, text


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_rounded_ratio_rounds_halves_away_from_zero(spark):
    rows = [(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (-2, 3), (5, 0), (None, 2)]
    got = one(spark, numbers.rounded_ratio(F.col("n"), F.col("d"), 2), rows, "n long, d long")
    assert got == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.67"),
        Decimal("-0.67"), None, None,
    ]


def test_mean_rounded_avoids_the_double_step(spark):
    # 201 / 200 = 1.005 exactly; a double mean may round it down.
    got = one(spark, numbers.mean_rounded(F.col("s"), F.col("n"), 2), [(201, 200), (0, 0)],
              "s long, n long")
    assert got == [Decimal("1.01"), None]


def test_int_div_truncates_toward_zero(spark):
    got = one(spark, numbers.int_div(F.col("a"), F.col("b")), [(7, 2), (-7, 2), (2, 3)],
              "a long, b long")
    assert got == [3, -3, 0]


def test_names_with_and_without_null_rules(spark):
    rows = [("Ann", "Lee"), (None, "Lee"), ("Ann", None)]
    schema = "a string, b string"
    assert one(spark, text.full_name(F.col("a"), F.col("b")), rows, schema) == [
        "Ann Lee", " Lee", "Ann ",
    ]
    assert one(spark, text.full_name(F.col("a"), F.col("b"), strict=True), rows, schema) == [
        "Ann Lee", None, None,
    ]
    assert one(spark, text.full_name(F.col("a"), F.col("b"), ""), rows, schema) == [
        "AnnLee", "Lee", "Ann",
    ]


def test_trimmed_length_counts_characters_not_bytes(spark):
    got = one(spark, text.trimmed_length(F.col("s")), [("ab  ",), ("  ab",), ("é" * 3,)],
              "s string")
    assert got == [2, 4, 3]


def test_calendar_expressions(spark):
    days = [(dt.date(2021, 1, d),) for d in (1, 4, 7, 8, 29, 31)]
    schema = "d date"
    assert one(spark, dates.week_of_month(F.col("d")), days, schema) == [
        "1", "1", "1", "2", "5", "5",
    ]
    assert one(spark, dates.day_name_padded(F.col("d")), days[:2], schema) == [
        "Friday   ", "Monday   ",
    ]
    more = days + [(dt.date(2020, 12, 31),), (dt.date(2020, 12, 24),)]
    assert one(spark, dates.weeks_since(F.col("d"), "2021-01-01"), more, schema) == [
        1, 1, 1, 2, 5, 5, 0, -1,
    ]


def test_time_differences_are_exact_and_signed(spark):
    rows = [(dt.datetime(2021, 1, 1, 10, 0, 0), dt.datetime(2021, 1, 1, 11, 15, 30)),
            (dt.datetime(2021, 1, 1, 10, 0, 0), dt.datetime(2021, 1, 1, 9, 56, 30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(dates.seconds_between(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [4530, -210]


def test_cleaning_reads_every_spelling(spark):
    rows = [
        ("2021-01-01 18:15:34", "20km", "32 minutes", ""),
        ("null", "23.4 km", "32mins", "null"),
        (None, "13.4", "32 minute", None),
        ("2021-01-02 00:12:37", "null", "null", "Customer Cancellation"),
        ("2021-01-02 00:12:37", None, None, " Customer Cancellation"),
        ("2021-01-02 00:12:37", "10", "15", "RESTAURANT CANCELLATION"),
    ]
    raw = spark.createDataFrame(
        [(i, 1) + r for i, r in enumerate(rows)],
        "order_id long, runner_id long, pickup_time string, distance string, "
        "duration string, cancellation string",
    )
    got = cleaning.clean_runner_orders(raw).orderBy("order_id").collect()
    assert [r["distance"] for r in got] == [
        Decimal("20.00"), Decimal("23.40"), Decimal("13.40"), None, None, Decimal("10.00"),
    ]
    assert [r["duration"] for r in got] == [32, 32, 32, None, None, 15]
    assert [r["cancellation"] for r in got] == [
        None, None, None, "Customer Cancellation", None, None,
    ]
    assert got[0]["pickup_time"] == dt.datetime(2021, 1, 1, 18, 15, 34)
    assert got[1]["pickup_time"] is None and got[2]["pickup_time"] is None
    again = cleaning.clean_runner_orders(cleaning.clean_runner_orders(raw)).orderBy("order_id")
    assert again.collect() == got


@pytest.mark.parametrize(
    "column,value",
    [("distance", "20 miles"), ("duration", "half an hour"), ("pickup_time", "yesterday")],
)
def test_cleaning_fails_on_unknown_text(spark, column, value):
    row = {"order_id": 1, "runner_id": 1, "pickup_time": None, "distance": None,
           "duration": None, "cancellation": None, column: value}
    raw = spark.createDataFrame(
        [tuple(row.values())],
        "order_id long, runner_id long, pickup_time string, distance string, "
        "duration string, cancellation string",
    )
    with pytest.raises(Exception, match="cannot parse"):
        cleaning.clean_runner_orders(raw).collect()


def test_unit_normalization_is_idempotent(spark):
    rows = [("20km", "32minutes"), ("23.4 km", "32 minute"), ("20", "32"), ("null", None)]
    df = spark.createDataFrame(rows, "distance string, duration string")
    once = df.select(
        cleaning.normalize_distance_text(F.col("distance")).alias("distance"),
        cleaning.normalize_duration_text(F.col("duration")).alias("duration"),
    )
    twice = once.select(
        cleaning.normalize_distance_text(F.col("distance")).alias("distance"),
        cleaning.normalize_duration_text(F.col("duration")).alias("duration"),
    )
    assert [tuple(r) for r in once.collect()] == [
        ("20 km", "32 mins"), ("23.4 km", "32 mins"), ("20 km", "32 mins"), (None, None),
    ]
    assert once.collect() == twice.collect()


def test_time_arithmetic_ignores_the_session_zone(spark):
    rows = [(dt.datetime(2021, 3, 13, 23, 59, 59), dt.datetime(2021, 3, 14, 2, 1, 14, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2021-03-14 02:01 does not exist in this zone: clocks jump from 02:00 to 03:00.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(
            dates.micros_between(F.col("a"), F.col("b")),
            dates.seconds_between(F.col("a"), F.col("b")),
            dates.hour_start(F.col("b")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (7275500000, 7275, dt.datetime(2021, 3, 14, 2, 0))
