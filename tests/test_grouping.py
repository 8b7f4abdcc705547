"""Grouping by rare keys: the same rows as groupBy, without grouping where the rows are read. Rows are made up."""

import pytest
from pyspark.sql import functions as F

from brigade.operators import grouping
from brigade.operators.constraints import table_violations
from brigade.plans import checks, delivery
from brigade.sources.catalog import TableSource
from brigade.sources.parts import compare_rows
from brigade.sources.schemas import LONG, ForeignKey, TableSchema
from oracle import normalized_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)


@pytest.fixture
def items(spark):
    """Three thousand orders of one item, one in ten twice, and a row without any value 900 times."""
    single = spark.range(3000).selectExpr(
        "id AS order_id", "id % 50 AS customer_id", "CAST(1 + id % 3 AS INT) AS pizza_id", "'' AS exclusions",
        "CAST(NULL AS STRING) AS extras", "TIMESTAMP_NTZ '2021-01-01 10:00:00' AS order_time",
    )
    empty = spark.range(900).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in single.schema])
    return single.unionByName(single.where("order_id % 10 = 0")).unionByName(empty)


def dealt_by_key(df):
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().toString()


def test_rows_are_those_of_group_by(spark, items, small_tasks):
    n = F.count(F.lit(1)).alias("n")
    for keys in (["order_id"], ["customer_id", "pizza_id"], items.columns):
        found = grouping.group_rare_keys(items, keys, n)
        assert dealt_by_key(found)
        assert normalized_rows(found.collect()) == normalized_rows(items.groupBy(*keys).agg(n).collect())


def test_repeated_items_are_dealt_out_before_they_are_grouped(spark, items, small_tasks):
    found = checks.dl_duplicate_items(spark, TableSource.from_frames(spark, {"customer_orders": items}))
    assert dealt_by_key(found)
    assert {(r.order_id, r.copies) for r in found.collect()} == {(i, 2) for i in range(0, 3000, 10)} | {(None, 900)}


def test_compared_rows_are_dealt_out_before_they_are_grouped(spark, items, small_tasks):
    found = compare_rows(items, items.where("order_id <> 7"))
    assert dealt_by_key(found)
    assert {(r.order_id, r.copies_before, r.copies_after) for r in found.collect()} == {(7, 1, 0), (None, 900, 0)}


def test_items_are_counted_by_order_before_the_join(spark, items, small_tasks):
    clean = spark.range(5, 3000).select(F.col("id").alias("order_id"), F.when(F.col("id") == 10, "Customer Cancellation").alias("cancellation"))
    found = delivery.dl_largest_order(spark, TableSource.from_frames(spark, {"customer_orders": items, "runner_orders_clean": clean}))
    assert dealt_by_key(found)
    assert [tuple(r) for r in found.collect()] == [(20, 2)]


def test_keys_are_dealt_out_before_they_are_checked(spark, items, small_tasks):
    orders = spark.range(1, 3000).select(F.col("id").alias("order_id")).unionByName(spark.createDataFrame([(5,), (None,)], "order_id long"))
    parent = TableSchema("parent", (("order_id", LONG),), "order_id")
    child = TableSchema("child", (("order_id", LONG),), None, {}, (ForeignKey("order_id", "parent", "order_id"),))
    tables = {"parent": orders, "child": items}
    for schema, want in ((parent, ("parent", 3001, 3, 0, 0)), (child, ("child", 4200, None, 2, 0))):
        found = table_violations(tables[schema.name], schema, tables)
        assert dealt_by_key(found)
        assert tuple(found.first()) == want
