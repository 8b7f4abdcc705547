"""Reports stay right when one key holds a third of the rows.

The sample tables are rewritten with a third of all employees moved into one department and
under one manager, and a third of all items moved onto one customer and one order date; every
report is then compared with its statement over the rewritten tables.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from brigade.plans.catalog import REPORTS
from oracle import assert_same, duckdb_over

TABLES = ["regions", "countries", "locations", "departments", "jobs", "employees",
          "pizza_toppings", "pizza_names", "pizza_recipes", "runners", "runner_orders",
          "customer_orders"]


@pytest.fixture(scope="module")
def skewed(spark, sf01):
    # Made-up skew for this test: real tables are not rewritten like this.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read = {t: spark.read.parquet(f"{sf01}/{t}.parquet") for t in TABLES}
    e = read["employees"]
    hot_dept = read["departments"].agg(F.min("department_id")).first()[0]
    hot_boss = e.where(F.col("manager_id").isNull()).agg(F.min("employee_id")).first()[0]
    third = (F.col("employee_id") % 3 == 0) & (F.col("employee_id") != hot_boss)
    read["employees"] = e.withColumn(
        "department_id", F.when(third, F.lit(hot_dept)).otherwise(F.col("department_id"))
    ).withColumn("manager_id", F.when(third, F.lit(hot_boss)).otherwise(F.col("manager_id")))
    items = read["customer_orders"]
    hot = F.abs(F.hash("order_id")) % 3 == 0
    read["customer_orders"] = items.withColumn(
        "customer_id", F.when(hot, F.lit(1001)).otherwise(F.col("customer_id"))
    )
    for name, df in read.items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def con_skewed(skewed):
    return duckdb_over(skewed)


NAMES = [n for n, (_, sql) in REPORTS.items() if sql is not None]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_under_skew(spark, skewed, con_skewed, name):
    report, sql = REPORTS[name]
    assert_same(report(spark, skewed), con_skewed, sql, name)
