"""Delivery reports on a tiny order book worked out by hand.

All rows are made up for this test. They hold the awkward cases: a runner with only
cancellations, an idle runner, a misspelt cancellation (so the order counts as delivered),
a wait over an hour, an item row sent twice, an id repeated in a recipe and in a list, an
extra that no recipe has, an item whose order is missing, and a speed that ends in a half.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brigade.plans import checks, delivery
from brigade.sources.catalog import TableSource
from oracle import normalized_rows


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def book(spark):
    runners = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)),
         (4, dt.date(2021, 1, 15)), (5, dt.date(2021, 2, 28))],
        "runner_id long, registration_date date",
    )
    orders = spark.createDataFrame(
        [
            (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
            (2, 1, "2021-01-01 19:10:54", "20km", "27 minutes", "null"),
            (3, 2, "null", "null", "null", "Restaurant Cancellation"),
            (4, 2, "2021-01-02 00:12:37", "13.4km", "20 mins", None),
            (5, 3, "null", "null", "null", "Customer Cancellation"),
            (6, 5, "2021-01-01 20:45:30", "10", "15", "customer cancellation"),
        ],
        "order_id long, runner_id long, pickup_time string, distance string, "
        "duration string, cancellation string",
    )
    items = spark.createDataFrame(
        [
            (1, 101, 1, "", "", ts("2021-01-01 18:05:02")),
            (2, 101, 1, "", "", ts("2021-01-01 19:00:52")),
            (2, 101, 1, "", "", ts("2021-01-01 19:00:52")),
            (3, 102, 2, "4", "1, 1", ts("2021-01-02 10:00:00")),
            (4, 103, 1, "4", "1, 5", ts("2021-01-02 00:00:00")),
            (4, 103, 2, None, "9", ts("2021-01-02 00:00:00")),
            (6, 104, 1, None, None, ts("2021-01-01 19:30:00")),
            (7, 105, 2, "", "", ts("2021-01-03 12:00:00")),
        ],
        "order_id long, customer_id long, pizza_id int, exclusions string, extras string, "
        "order_time timestamp_ntz",
    )
    names = spark.createDataFrame([(1, "Harbor Classic"), (2, "Green Field")],
                                  "pizza_id int, pizza_name string")
    recipes = spark.createDataFrame([(1, "1, 2, 3, 4"), (2, "4,6, 6")],
                                    "pizza_id int, toppings string")
    toppings = spark.createDataFrame([(i, f"T{i}") for i in range(1, 10)],
                                     "topping_id int, topping_name string")
    return TableSource.from_frames(spark, {
        "runners": runners, "runner_orders": orders, "customer_orders": items,
        "pizza_names": names, "pizza_recipes": recipes, "pizza_toppings": toppings,
    })


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runner_counts(spark, book):
    assert rows(delivery.dl_runner_deliveries(spark, book)) == [(1, 2), (2, 1), (4, 0), (5, 1)]
    assert rows(delivery.dl_runner_deliveries_all(spark, book)) == [
        (1, 2), (2, 1), (3, 0), (4, 0), (5, 1),
    ]
    assert rows(delivery.dl_success_rate(spark, book)) == [(1, 100), (2, 50), (3, 0), (5, 100)]


def test_counts_and_revenue(spark, book):
    assert delivery.dl_item_count(spark, book).first()[0] == 8
    assert delivery.dl_order_count(spark, book).first()[0] == 6
    assert delivery.dl_revenue(spark, book).first()[0] == 70
    assert delivery.dl_revenue_with_extras(spark, book).first()[0] == 73
    assert delivery.dl_net_revenue(spark, book).first()[0] == Decimal("50.98")
    assert rows(delivery.dl_largest_order(spark, book)) == [(2, 2)]
    assert rows(delivery.dl_top_customer(spark, book)) == [(101, 3)]


def test_revenue_with_extras_is_null_when_no_item_has_extras(spark, book):
    plain = book.with_table(
        "customer_orders", book.table("customer_orders").withColumn("extras", F.lit(""))
    )
    assert delivery.dl_revenue_with_extras(spark, plain).first()[0] is None


def test_waits(spark, book):
    assert rows(delivery.dl_pickup_wait(spark, book)) == [(1, 10), (2, 12), (5, 15)]
    assert rows(delivery.dl_pickup_wait_total(spark, book)) == [
        (1, Decimal("10.28")), (2, Decimal("12.62")), (5, Decimal("75.50")),
    ]


def test_distances_speeds_and_durations(spark, book):
    assert rows(delivery.dl_customer_distance(spark, book)) == [
        (101, Decimal("20.00")), (103, Decimal("13.40")), (104, Decimal("10.00")),
    ]
    assert rows(delivery.dl_speed(spark, book)) == [
        (1, 1, Decimal("0.63")), (1, 2, Decimal("0.74")), (2, 4, Decimal("0.67")),
        (5, 6, Decimal("0.67")),
    ]
    assert delivery.dl_duration_range(spark, book).first()[0] == 17


def test_toppings(spark, book):
    assert rows(delivery.dl_recipes(spark, book)) == [
        ("Green Field", "T4,T6"), ("Harbor Classic", "T1,T2,T3,T4"),
    ]
    assert rows(delivery.dl_top_extra(spark, book)) == [("T1", 2)]
    assert rows(delivery.dl_top_exclusion(spark, book)) == [("T4", 2)]
    usage = {r[0]: r[2] for r in delivery.dl_ingredient_usage(spark, book).collect()}
    assert usage == {1: 6, 2: 5, 3: 5, 4: 5, 6: 2}
    full = {r[0]: tuple(r[2:]) for r in delivery.dl_ingredient_usage_full(spark, book).collect()}
    assert full[1] == (5, 1, 0, 6)
    assert full[4] == (6, 0, 1, 5)
    assert full[5] == (0, 1, 0, 1) and full[9] == (0, 1, 0, 1)
    assert full[6] == (2, 0, 0, 2) and full[7] == (0, 0, 0, 0)


def test_items_reports(spark, book):
    dupes = checks.dl_duplicate_items(spark, book).collect()
    assert [(r["order_id"], r["copies"]) for r in dupes] == [(2, 2)]
    mix = {r[0]: (r[1], r[2]) for r in delivery.dl_product_mix(spark, book).collect()}
    assert mix == {101: (3, 0), 102: (0, 1), 103: (1, 1), 104: (1, 0), 105: (0, 1)}
    assert rows(checks.dl_customers_two_products(spark, book)) == [(103,)]
    signups = rows(delivery.dl_weekly_signups(spark, book))
    assert signups == [("1", 2), ("2", 1), ("3", 1), ("4", 1)]


DAY = dt.date(2021, 1, 1)


@pytest.mark.parametrize("report, want", [
    (delivery.dl_weekday_volume, [("Friday   ", 3), ("Saturday ", 2), ("Sunday   ", 1)]),
    (delivery.dl_weekly_signups_anchored, [(1, 2), (2, 1), (3, 1), (9, 1)]),
    (delivery.dl_customer_summary, [
        (101, 2, 3, 3, 36, ts("2021-01-01 18:05:02"), ts("2021-01-01 19:00:52")),
        (102, 1, 1, 0, 0, ts("2021-01-02 10:00:00"), ts("2021-01-02 10:00:00")),
        (103, 1, 2, 2, 22, ts("2021-01-02 00:00:00"), ts("2021-01-02 00:00:00")),
        (104, 1, 1, 1, 12, ts("2021-01-01 19:30:00"), ts("2021-01-01 19:30:00")),
        (105, 1, 1, 0, 0, ts("2021-01-03 12:00:00"), ts("2021-01-03 12:00:00"))]),
    (delivery.dl_daily_volume, [
        (DAY, 3, 4, 3, 48), (DAY + dt.timedelta(1), 2, 3, 1, 22), (DAY + dt.timedelta(2), 1, 1, 0, 0)]),
    (delivery.dl_runner_scorecard, [
        (1, 2, 2, 100, 40, 10.28, (20 / 32 + 20 / 27) / 2), (2, 2, 1, 50, 13.4, 12.62, 0.67),
        (3, 1, 0, 0, None, None, None), (4, 0, 0, None, None, None, None), (5, 1, 1, 100, 10, 75.5, 10 / 15)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_by_hand(spark, book, report, want):
    assert normalized_rows(report(spark, book).collect()) == normalized_rows(want)
