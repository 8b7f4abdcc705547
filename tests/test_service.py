"""Reports on the feeds and on daily service against their statements and worked by hand. Rows are made up."""

import datetime as dt
import tempfile

import pytest

from brigade.plans import feeds, org, service, upkeep, workforce_windows
from brigade.sources.catalog import TableSource
from brigade.sources.parts import read_parts
from brigade.sources.schemas import CUSTOMER_ORDERS, PIZZA_NAMES, PIZZA_RECIPES, PIZZA_TOPPINGS, RUNNER_ORDERS
from oracle import assert_same, duckdb_over, normalized_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("report, sql", [
    (feeds.dl_restate_months, feeds.RESTATE_MONTHS_SQL),
    (feeds.dl_items_at_arrival, feeds.ITEMS_AT_ARRIVAL_SQL),
    (service.dl_fleet_load, service.FLEET_LOAD_SQL),
    (service.dl_kitchen_tickets, service.KITCHEN_TICKETS_SQL),
    (workforce_windows.hr_department_top_earners, workforce_windows.DEPARTMENT_TOP_EARNERS_SQL),
    (workforce_windows.hr_salary_steps, workforce_windows.SALARY_STEPS_SQL),
    (org.hr_reporting_lines, org.REPORTING_LINES_SQL),
    (upkeep.change_column_types, upkeep.CHANGE_COLUMN_TYPES_SQL),
])
def test_matches_its_statement(spark, odd_dir, report, sql):
    extra = {"output": fresh()} if report is upkeep.change_column_types else {}
    assert assert_same(report(spark, odd_dir, **extra), duckdb_over(odd_dir), sql)


def test_corrections_change_the_stored_orders(spark, odd_dir):
    path = f"{fresh()}/orders"
    feeds.store_orders(spark, odd_dir, path, orders_per_part=5_000)
    assert assert_same(feeds.dl_orders_correct(spark, odd_dir, path), duckdb_over(odd_dir), feeds.ORDERS_CORRECT_SQL)
    now = read_parts(spark, path)
    assert normalized_rows(now.collect()) != normalized_rows(read_parts(spark, path, 1).collect())
    assert now.count() == read_parts(spark, path, 1).count()
    assert feeds.dl_orders_correct(spark, odd_dir, path).count() == 0


def test_fleet_load_by_hand(spark):
    def trip(order, runner, pickup, minutes):
        return order, runner, pickup, None, minutes, None

    rows = [
        trip(1, 1, "2021-01-01 10:00:00", "30"), trip(2, 1, "2021-01-01 10:10:00", "10"),  # within the first
        trip(3, 2, "2021-01-01 10:30:00", "5 mins"),  # begins as the first ends
        trip(4, 3, "2021-01-01 23:50:00", "20"), trip(5, 2, "2021-01-01 23:55:00", "5"),  # the second ends at midnight
        trip(6, 4, "2021-01-05 12:00:00", "0"), trip(7, None, "2021-01-06 12:00:00", "9"), trip(8, 5, "null", "9"),
    ]
    source = TableSource.from_frames(spark, {"runner_orders": spark.createDataFrame(rows, RUNNER_ORDERS.struct)})
    assert sorted(map(tuple, service.dl_fleet_load(spark, source).collect())) == [
        (dt.date(2021, 1, 1), 2, dt.datetime(2021, 1, 1, 23, 55)),
        (dt.date(2021, 1, 2), 1, dt.datetime(2021, 1, 2)),
    ]


def test_kitchen_tickets_by_hand(spark):
    items = [(1, 1, 1, "2, 2", "3,3,9"), (1, 1, 1, None, ""), (2, 1, 2, "1", "1"), (2, 1, 99, "1", None), (3, 1, 1, "1,2,3", "3"), (4, 1, None, None, "2")]
    source = TableSource.from_frames(spark, {
        "customer_orders": spark.createDataFrame([(*i, None) for i in items], CUSTOMER_ORDERS.struct),
        "pizza_recipes": spark.createDataFrame([(1, "2,1, 2")], PIZZA_RECIPES.struct),
        "pizza_names": spark.createDataFrame([(1, "One"), (2, "Two")], PIZZA_NAMES.struct),
        "pizza_toppings": spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], PIZZA_TOPPINGS.struct),
    })
    found = [(r.pizza_name, r.toppings) for r in service.dl_kitchen_tickets(spark, source).collect()]
    want = [("One", ["a", "b", "c", "c"]), ("One", ["a", "b", "b"]), ("Two", ["a"]), (None, []), ("One", ["b", "c"]), (None, ["b"])]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_active_customers(spark):
    def order(customer, day, hour=12):
        return 1, customer, 1, None, None, day and dt.datetime(2021, 1, 1, hour) + dt.timedelta(days=day - 1)

    rows = [order(c, d) for d in (1, 2, 2, 9, 29) for c in (1, d)] + [order(None, 12), order(5, None)]
    rows += [order(c, 8, 0) for c in range(100, 3100)] * 2
    source = TableSource.from_frames(spark, {"customer_orders": spark.createDataFrame(rows, CUSTOMER_ORDERS.struct)})
    out = fresh()
    found = {r.day.day + 31 * (r.day.month - 1): tuple(r)[1:] for r in service.dl_active_customers(spark, source, out).collect()}
    assert len(found) == 29
    for day, counts in found.items():
        for length, count in zip((1, 7, 28), counts):
            exact = len({c for _, c, *_, t in rows if c and t and day - length < (t - dt.datetime(2020, 12, 31)).days <= day})
            assert count == 0 if exact == 0 else abs(count / exact - 1) < 0.05, (day, length)
    days = spark.read.parquet(f"{out}/customer_days")
    january = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    assert service.customers_between(days, [january, (dt.date(2021, 1, 9), dt.date(2021, 1, 9))]) == pytest.approx(3, rel=0.01)
    assert service.customers_between(days, [(dt.date(2020, 1, 1), dt.date(2020, 1, 2))]) == 0
