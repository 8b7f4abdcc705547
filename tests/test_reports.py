"""Every report against the DuckDB statement that states its answer, on two samples."""

import pytest
from pyspark.sql import functions as F

from brigade.functions.cleaning import clean_runner_orders
from brigade.plans import delivery
from brigade.plans.catalog import REPORTS
from oracle import assert_same, duckdb_over

WITH_SQL = [name for name, (_, sql) in REPORTS.items() if sql is not None]


@pytest.fixture(scope="module")
def con01(sf01):
    return duckdb_over(sf01)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, sf01, con01, name):
    report, sql = REPORTS[name]
    rows = assert_same(report(spark, sf01), con01, sql, name)
    assert rows > 0, f"{name} is empty on the sample"


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, con_odd, name):
    report, sql = REPORTS[name]
    assert_same(report(spark, odd_dir), con_odd, sql, name)


def test_approximate_order_count_is_within_bound(spark, sf01):
    exact = delivery.dl_order_count(spark, sf01).first()["orders"]
    estimate = delivery.dl_order_count_approx(spark, sf01).first()["orders_estimate"]
    assert estimate >= 0
    assert abs(estimate - exact) <= 0.05 * exact


def test_approximate_weekday_volume_is_within_bound(spark, sf01):
    exact = {r["day_name"]: r["orders"] for r in delivery.dl_weekday_volume(spark, sf01).collect()}
    approx = {
        r["day_name"]: r["orders_estimate"]
        for r in delivery.dl_weekday_volume_approx(spark, sf01).collect()
    }
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_sorted_reports_come_back_sorted(spark, sf01):
    rows = REPORTS["hr_regional_payroll"][0](spark, sf01).collect()
    totals = [r["total_salary"] for r in rows]
    assert totals == sorted(totals, reverse=True)
    profile = REPORTS["hr_department_profile"][0](spark, sf01).select("department_id").collect()
    ids = [r[0] for r in profile]
    assert ids == sorted(ids)
    earners = REPORTS["hr_high_earner_count"][0](spark, sf01).select("salary").collect()
    assert [r[0] for r in earners] == sorted((r[0] for r in earners), reverse=True)


def test_results_do_not_depend_on_partition_count(spark, sf01):
    report = REPORTS["hr_salary_bands"][0]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(report(spark, sf01).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(report(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_top_customer_is_empty_when_nothing_is_delivered(spark, sf001):
    from brigade.sources.catalog import TableSource

    src = TableSource.from_path(spark, sf001)
    # Every order marked cancelled: made-up input for this test.
    cancelled = src.table("runner_orders").withColumn(
        "cancellation", F.lit("Customer Cancellation")
    )
    src = src.with_table("runner_orders", cancelled)
    assert delivery.dl_top_customer(spark, src).count() == 0
    assert delivery.dl_revenue(spark, src).first()["revenue"] is None


def _rank_ok(values, v, q, accuracy=10000):
    """The returned value's rank brackets q * n within the sketch's error."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    slack = n / accuracy + 1
    return v in values and below - slack <= q * n <= at_most + slack


def test_salary_percentiles_against_sorted_salaries(spark, sf01):
    from brigade.plans import workforce

    e = spark.read.parquet(f"{sf01}/employees.parquet").where(F.col("salary").isNotNull())
    groups: dict = {}
    for r in e.select("department_id", "salary").collect():
        groups.setdefault(r[0], []).append(r[1])
    got = workforce.hr_salary_percentiles(spark, sf01).collect()
    assert {r["department_id"] for r in got} == set(groups)
    for r in got:
        values = groups[r["department_id"]]
        assert r["salaries"] == len(values)
        for q in (0.25, 0.5, 0.75, 0.9):
            assert _rank_ok(values, r[f"p{round(q * 100)}"], q), (r, q)


def test_wait_percentiles_against_sorted_waits(spark, sf01):
    items = spark.read.parquet(f"{sf01}/customer_orders.parquet")
    orders = clean_runner_orders(spark.read.parquet(f"{sf01}/runner_orders.parquet"))
    waits = (
        items.select("order_id", "customer_id", "order_time").distinct()
        .join(orders.where(F.col("pickup_time").isNotNull()), "order_id")
        .select("runner_id", (F.timestamp_diff("MICROSECOND", F.col("order_time"),
                                               F.col("pickup_time")) / 60_000_000).alias("w"))
    )
    groups: dict = {}
    for r in waits.collect():
        groups.setdefault(r[0], []).append(r[1])
    got = delivery.dl_runner_wait_distribution(spark, sf01).collect()
    assert {r["runner_id"] for r in got} == set(groups)
    for r in got:
        values = groups[r["runner_id"]]
        assert r["orders"] == len(values)
        assert _rank_ok(values, r["p50_minutes"], 0.5) and _rank_ok(values, r["p90_minutes"], 0.9)
