"""Constraint checks and set-operation reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators import constraints
from brigade.operators.grouping import group_rare_keys
from brigade.sources.catalog import open_source


def check_not_null(
    spark: SparkSession, source, table: str = "employees", column: str = "manager_id",
    key: str = "employee_id",
) -> DataFrame:
    """Rows missing a required value (by default every management root)."""
    df = open_source(spark, source).table(table)
    return constraints.check_not_null(df, column, [key])


NOT_NULL_SQL = "SELECT employee_id FROM employees WHERE manager_id IS NULL"


def check_primary_key(
    spark: SparkSession, source, table: str = "employees", key: str = "email"
) -> DataFrame:
    """Candidate-key values that are NULL or held by several rows (by default emails)."""
    df = open_source(spark, source).table(table)
    return constraints.check_primary_key(df, key).select(key, "rows")


PRIMARY_KEY_SQL = """SELECT email, COUNT(*) AS rows FROM employees GROUP BY email
    HAVING email IS NULL OR COUNT(*) > 1"""


def check_foreign_key(
    spark: SparkSession, source, child: str = "customer_orders", column: str = "order_id",
    parent: str = "runner_orders", parent_column: str = "order_id",
) -> DataFrame:
    """Child values with no parent (by default items whose order is missing)."""
    src = open_source(spark, source)
    return constraints.check_foreign_key(
        src.table(child), column, src.table(parent), parent_column
    ).select(column, "rows")


FOREIGN_KEY_SQL = """SELECT order_id, COUNT(*) AS rows FROM customer_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM runner_orders
                                                    WHERE order_id IS NOT NULL)
    GROUP BY order_id"""


def check_length(
    spark: SparkSession, source, table: str = "runner_orders", column: str = "duration",
    limit: int = 8, key: str = "order_id",
) -> DataFrame:
    """Text longer than a declared limit (by default raw durations over 8 characters)."""
    df = open_source(spark, source).table(table)
    return constraints.check_length(df, column, limit, [key, column])


LENGTH_SQL = """SELECT order_id, duration, CAST(length(rtrim(duration)) AS INTEGER) AS length
    FROM runner_orders WHERE length(rtrim(duration)) > 8"""


def geo_country_codes_union(spark: SparkSession, source) -> DataFrame:
    """Every distinct country code declared in countries or used by a location."""
    src = open_source(spark, source)
    declared = src.table("countries").select("country_id")
    used = src.table("locations").select("country_id")
    return declared.union(used).distinct()


COUNTRY_CODES_UNION_SQL = """SELECT country_id FROM countries
    UNION SELECT country_id FROM locations"""


def hr_countries_without_locations(spark: SparkSession, source) -> DataFrame:
    """Declared country codes that no location carries (a set difference)."""
    src = open_source(spark, source)
    declared = src.table("countries").select("country_id")
    used = src.table("locations").select("country_id")
    return declared.subtract(used)


COUNTRIES_WITHOUT_LOCATIONS_SQL = """SELECT country_id FROM countries
    EXCEPT SELECT country_id FROM locations"""


def dl_customers_two_products(
    spark: SparkSession, source, first: int = 1, second: int = 2
) -> DataFrame:
    """Customers who ordered both products (an intersection of two customer sets)."""
    items = open_source(spark, source).table("customer_orders")
    a = items.where(F.col("pizza_id") == first).select("customer_id")
    b = items.where(F.col("pizza_id") == second).select("customer_id")
    return a.intersect(b)


CUSTOMERS_TWO_PRODUCTS_SQL = """SELECT customer_id FROM customer_orders WHERE pizza_id = 1
    INTERSECT SELECT customer_id FROM customer_orders WHERE pizza_id = 2"""


def dl_duplicate_items(spark: SparkSession, source) -> DataFrame:
    """Item rows that occur more than once, identical in every column, with their copies."""
    items = open_source(spark, source).table("customer_orders")
    copies = group_rare_keys(items, items.columns, F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


DUPLICATE_ITEMS_SQL = """SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time,
    COUNT(*) AS copies FROM customer_orders
    GROUP BY order_id, customer_id, pizza_id, exclusions, extras, order_time
    HAVING COUNT(*) > 1"""
