"""Distributed ranks equal Spark's own window functions, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brigade.operators.ranking import (
    count_at_least,
    dense_rank_by_value,
    global_row_number,
    ntile_bucket,
)


@pytest.fixture(scope="module")
def salaries(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            v = 5000  # a third of all rows share one value
        elif i % 97 == 0:
            v = None
        else:
            v = rng.choice(range(1000, 20000, 100))
        rows.append((i, v))
    return spark.createDataFrame(rows, "id long, v int")


def order():
    return [F.col("v").desc_nulls_first(), F.col("id").asc()]


@pytest.mark.parametrize("parts", [1, 4, 11])
def test_row_numbers_match_native(spark, salaries, parts):
    ours, n = global_row_number(salaries, order(), name="rn", partitions=parts)
    native = salaries.withColumn("rn", F.row_number().over(Window.orderBy(*order())))
    assert n == 3000
    assert sorted(ours.collect()) == sorted(native.collect())


@pytest.mark.parametrize("buckets", [1, 3, 7, 2000, 5000])
def test_ntile_matches_native(spark, salaries, buckets):
    ours, n = global_row_number(salaries, order(), name="rn")
    ours = ours.select("id", ntile_bucket(F.col("rn"), n, buckets).alias("b"))
    native = salaries.select("id", F.ntile(buckets).over(Window.orderBy(*order())).alias("b"))
    assert sorted(ours.collect()) == sorted(native.collect())


def test_dense_rank_matches_native(spark, salaries):
    ours = dense_rank_by_value(salaries, "v", name="r").select("id", "r")
    native = salaries.select(
        "id", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("r")
    )
    assert sorted(ours.collect()) == sorted(native.collect())


def test_running_count_with_ties_matches_native(spark, salaries):
    kept = salaries.where(F.col("v").isNotNull())
    ours = count_at_least(kept, "v", name="c").select("id", "c")
    native = kept.select("id", F.count(F.lit(1)).over(Window.orderBy(F.col("v").desc())).alias("c"))
    assert sorted(ours.collect()) == sorted(native.collect())


def test_empty_input(spark):
    empty = spark.createDataFrame([], "id long, v int")
    ours, n = global_row_number(empty, order())
    assert n == 0 and ours.count() == 0


def test_grouped_dense_rank_matches_native(spark, salaries):
    grouped = salaries.withColumn(
        "g", F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 3)
    )
    ours = dense_rank_by_value(
        grouped, "v", descending=True, nulls_first=False, name="r", partition_by=["g"]
    ).select("id", "r")
    native = grouped.select(
        "id",
        F.dense_rank()
        .over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))
        .alias("r"),
    )
    assert sorted(ours.collect()) == sorted(native.collect())
