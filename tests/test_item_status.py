"""Reports give the same answers from stored intermediate tables as from the items. Rows are made up."""

from pyspark.sql import functions as F

from brigade.plans import delivery
from brigade.sources.catalog import TableSource
from brigade.sources.storage import write_counted
from oracle import normalized_rows


def test_stored_status_selects_the_same_items(spark):
    items = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (None, 1)], "order_id long, pizza_id int")
    # Order 3 is both delivered and cancelled; order 4 is missing.
    orders = spark.createDataFrame([(1, None), (2, "Customer Cancellation"), (3, None), (3, "Customer Cancellation"), (None, None)], "order_id long, cancellation string")
    src = TableSource.from_frames(spark, {"customer_orders": items, delivery.CLEAN_TABLE: orders})
    stored = src.with_table(delivery.ITEM_STATUS_TABLE, delivery.item_status(src))
    for select, want in ((delivery.delivered_items, {1, 3}), (delivery.uncancelled_items, {1, 4})):
        found = select(stored).select("order_id", "pizza_id").collect()
        assert {r.order_id for r in found} == want
        assert normalized_rows(found) == normalized_rows(select(src).select("order_id", "pizza_id").collect())


def delivery_tables(spark):
    """A few orders with repeated items, unknown products, items without an order and missing orders."""
    day = "2021-01-0"
    items = [
        (1, 7, 1, "2", "1, 3", f"{day}1 10:00:00"), (1, 7, 1, "2", "1, 3", f"{day}1 10:00:00"),
        (1, 7, 2, None, "", f"{day}1 10:00:00"), (2, 7, 1, "", "3", f"{day}2 10:00:00"),
        (3, None, 1, "1, 1", None, f"{day}3 10:00:00"), (3, 8, None, "", "1", None),
        (4, 8, 2, "2", "2", f"{day}4 10:00:00"), (None, 8, 1, "1", "1", f"{day}5 10:00:00"),
    ]
    orders = [
        (1, 1, f"{day}1 10:15:00", "20km", "32 minutes", None), (2, 1, None, None, None, "Customer Cancellation"),
        (3, 2, f"{day}3 10:30:00", "13.4", "20", "null"), (5, None, f"{day}3 11:00:00", "5", "10", ""),
    ]
    columns = "order_id int, runner_id int, pickup_time string, distance string, duration string, cancellation string"
    placed = spark.createDataFrame(items, "order_id int, customer_id int, pizza_id int, exclusions string, extras string, order_time string")
    return {
        "customer_orders": placed.withColumn("order_time", F.col("order_time").cast("timestamp_ntz")),
        "runner_orders": spark.createDataFrame(orders, columns),
        "pizza_recipes": spark.createDataFrame([(1, "1, 2, 3"), (2, "2")], "pizza_id int, toppings string"),
        "pizza_toppings": spark.createDataFrame([(1, "Ham"), (2, "Corn"), (3, "Leek")], "topping_id int, topping_name string"),
    }


ON_CHOICES = (
    delivery.dl_top_extra, delivery.dl_top_exclusion, delivery.dl_ingredient_usage, delivery.dl_ingredient_usage_full,
    delivery.dl_revenue, delivery.dl_revenue_with_extras, delivery.dl_net_revenue,
)
ON_ORDERS = (delivery.dl_order_count, delivery.dl_weekday_volume, delivery.dl_pickup_wait, delivery.dl_customer_distance)


def test_reports_answer_the_same_from_merged_tables_without_the_items(spark):
    tables = delivery_tables(spark)
    src = TableSource.from_frames(spark, tables)
    merged = {
        delivery.ITEM_CHOICES_TABLE: delivery.item_choices(delivery.item_status(src)),
        delivery.PLACED_ORDERS_TABLE: delivery.placed_orders(src),
    }
    assert merged[delivery.ITEM_CHOICES_TABLE].where("copies = 2").count() == 1
    rest = {name: table for name, table in tables.items() if name != "customer_orders"}
    without_items = TableSource.from_frames(spark, rest | merged)
    for report in (*ON_CHOICES, *ON_ORDERS):
        found, want = report(spark, without_items), report(spark, src)
        assert found.schema == want.schema, report.__name__
        assert normalized_rows(found.collect()) == normalized_rows(want.collect()), report.__name__


def test_rows_are_counted_while_they_are_written(spark, scratch_dir):
    rows = spark.range(1000)
    for name, table, want in (("all", rows, 1000), ("none", rows.where("id < 0"), 0), ("top", rows.orderBy("id").limit(7), 7)):
        assert write_counted(table, f"{scratch_dir}/counted_{name}") == want
        assert spark.read.parquet(f"{scratch_dir}/counted_{name}").count() == want
