"""Streaming jobs resume after a restart without losing or repeating rows."""

import tempfile

from pyspark.sql import functions as F

from brigade.streaming import items, partials
from oracle import assert_same, duckdb_over


def split_items(spark, sf001, parts_dir, which):
    """Write chosen thirds of the item table as separate files, late rows in the last one."""
    df = spark.read.parquet(f"{sf001}/customer_orders.parquet")
    cut = df.withColumn("_third", F.abs(F.hash("order_id", "pizza_id", "extras")) % 3)
    for third in which:
        (cut.where(F.col("_third") == third).drop("_third").coalesce(1)
         .write.mode("append").parquet(f"{parts_dir}/customer_orders.parquet"))
    return df


def test_item_ingest_resumes_after_restart(spark, sf001):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_items(spark, sf001, source, [0, 1])
    first = items.ingest_items(spark, source, out, files_per_batch=1).count()
    split_items(spark, sf001, source, [2])
    final = items.ingest_items(spark, source, out, files_per_batch=1)
    con = duckdb_over(sf001)
    assert first < final.count()
    assert_same(final, con, items.ITEMS_STREAM_INGEST_SQL, "ingest")
    again = items.ingest_items(spark, source, out).count()
    assert again == final.count()


def test_hourly_counts_match_counts_at_rest(spark, sf001, monkeypatch):
    monkeypatch.setattr(partials, "MERGE_AFTER", 2)
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_items(spark, sf001, source, [0])
    items.hourly_volume(spark, source, out, files_per_batch=1)
    split_items(spark, sf001, source, [1, 2])
    final = items.hourly_volume(spark, source, out, files_per_batch=1)
    assert_same(final, duckdb_over(sf001), items.STREAM_HOURLY_VOLUME_SQL, "hourly")


def test_replayed_batch_leaves_counts_unchanged(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{sf001}/customer_orders.parquet")
    first = df.where(F.col("pizza_id") == 1)
    second = df.where((F.col("pizza_id") != 1) | F.col("pizza_id").isNull())
    parts, counts = f"{out}/partials", f"{out}/hourly"
    items.apply_hour_batch(spark, first, 0, parts, counts)
    items.apply_hour_batch(spark, second, 1, parts, counts)
    once = sorted(spark.read.parquet(counts).select("hour_start", "items", "orders").collect())
    items.apply_hour_batch(spark, second, 1, parts, counts)  # the same batch, replayed
    again = sorted(spark.read.parquet(counts).select("hour_start", "items", "orders").collect())
    assert once == again
    assert_same(spark.read.parquet(counts).select("hour_start", "items", "orders"),
                duckdb_over(sf001), items.STREAM_HOURLY_VOLUME_SQL, "replay")


def test_ingest_fails_on_a_list_part_that_is_not_an_integer(spark, sf001):
    import pytest

    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # One item with a mangled extras list: made up for this test.
    bad = spark.read.parquet(f"{sf001}/customer_orders.parquet").limit(5).withColumn(
        "extras", F.lit("1, two")
    )
    bad.write.parquet(f"{source}/customer_orders.parquet")
    with pytest.raises(Exception, match="not a list of integer ids"):
        items.ingest_items(spark, source, out)
