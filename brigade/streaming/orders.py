"""The order fact table, kept current as statuses and items arrive.

Both feeds are read by one streaming query, so a batch is a fixed piece of each. A batch is
reduced to one row per order (its latest status and the totals of its items), stored under the
batch's number and the order's range of ids. The facts of the ranges it touched are then worked
out anew from those rows, which are merged once a range has many batches. A batch that is repeated after a failure overwrites its own rows, so
nothing counts twice, and items wait in storage until their order has a status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.cleaning import clean_runner_orders
from brigade.plans.delivery import item_price
from brigade.plans.jobs import ORDER_FACTS_SQL, fact_columns
from brigade.sources.catalog import open_source
from brigade.sources.schemas import ITEM_FEED, RUNNER_ORDERS, STATUS_FEED
from brigade.sources.storage import output_dir, read_table
from brigade.streaming.partials import add_batch, store_folders

STATUS = [c for c, _ in RUNNER_ORDERS.columns if c != "order_id"]
ITEM = ["customer_id", "pizza_id", "order_time"]
ORDERS_PER_RANGE = 1_000_000


def _changes(statuses: DataFrame, items: DataFrame) -> DataFrame:
    """Statuses and items as rows of one table: ``order_id`` and either a status or an item."""
    if "reported_at" not in statuses.columns:  # known before any feed began
        statuses = statuses.select("*", F.lit(None).cast("timestamp_ntz").alias("reported_at"), F.lit(None).cast("long").alias("status_id"))
    status = clean_runner_orders(statuses, keep=("reported_at", "status_id"))
    values = F.struct("reported_at", "status_id", *STATUS)
    status = status.select("order_id", values.alias("status"))
    item = items.select("order_id", F.struct(*ITEM).alias("item"))
    return status.unionByName(item, allowMissingColumns=True)


def _per_order(changes: DataFrame, orders_per_range: int) -> DataFrame:
    return (
        changes.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max("status").alias("status"),
            F.count("item").alias("_items"),
            F.min("item.customer_id").alias("customer_id"),
            F.min("item.order_time").alias("order_time"),
            F.sum(F.when(F.col("item").isNotNull(), item_price(F.col("item.pizza_id")))).alias("_value"),
        )
        .withColumn("id_range", F.floor(F.col("order_id") / orders_per_range))
    )


def _merged(parts: DataFrame) -> DataFrame:
    """One row per order from the rows of several batches."""
    return parts.groupBy("order_id", "id_range").agg(
        F.max("status").alias("status"),
        F.sum("_items").alias("_items"),
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.sum("_value").alias("_value"),
    )


def _facts(parts: DataFrame) -> DataFrame:
    """One fact row per order that has a status, from the rows of all batches."""
    known = _merged(parts).where("status IS NOT NULL").select("*", *[f"status.{c}" for c in STATUS])
    return fact_columns(known, keep=[F.col("id_range")])


def keep_order_facts(
    spark: SparkSession, source, output: str, files_per_batch: int | None = None,
    orders_per_range: int = ORDERS_PER_RANGE,
) -> DataFrame:
    """Bring ``output/order_facts`` up to date with both feeds and return the table.

    The first batch also takes in ``runner_orders`` and ``customer_orders``. ``orders_per_range``
    must stay the same for as long as the output is kept.
    """
    src = open_source(spark, source)
    if src.path is None:
        raise ValueError("streaming jobs read files: give a folder of tables")
    parts_path, facts_path = f"{output}/changes", f"{output}/order_facts"

    def stream(schema) -> DataFrame:
        reader = spark.readStream.schema(schema.struct)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{src.path}/{{{schema.name}.parquet}}")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            batch = batch.unionByName(_changes(src.table("runner_orders"), src.table("customer_orders")))
        # Sorted among tasks, a range of orders lies in few of them, each of which writes one file for it.
        changes = _per_order(batch, orders_per_range).repartitionByRange("order_id")
        parts = add_batch(changes, parts_path, "id_range", "batch", batch_id, _merged)
        if parts is not None:
            store_folders(_facts(parts).repartitionByRange("order_id"), facts_path, "id_range")

    query = (
        _changes(stream(STATUS_FEED), stream(ITEM_FEED))
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, facts_path).drop("id_range")


def dl_order_facts_incremental(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """One reporting row per order, kept current from the feeds of statuses and items."""
    out = (output or output_dir(spark, "dl_order_facts_incremental", source)).rstrip("/")
    return keep_order_facts(spark, source, out)


# The final table, once both feeds are read to the end.
ORDER_FACTS_FROM_FEEDS_SQL = f"""WITH runner_orders AS (
    SELECT * FROM main.runner_orders WHERE order_id NOT IN (SELECT order_id FROM status_feed)
    UNION ALL SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM status_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at DESC, status_id DESC) = 1),
customer_orders AS (SELECT * FROM main.customer_orders
    UNION ALL SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM item_feed),
{ORDER_FACTS_SQL.removeprefix("WITH ")}"""
