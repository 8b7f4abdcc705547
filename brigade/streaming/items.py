"""Order items as a stream.

Two jobs read ``customer_orders`` with Structured Streaming and survive restarts:

* :func:`ingest_items` parses the topping lists and appends typed rows to an item table. The
  file sink commits each micro-batch in its own log next to the data, and the query's
  checkpoint records which input files were read, so a restart neither loses nor repeats a
  row.
* :func:`hourly_volume` keeps per-hour item and order counts. Distinct order counts cannot be
  kept as streaming state without holding every order id forever, so each micro-batch writes
  its (hour, order) partial counts to its own folders under each month — rewritten whole if
  the batch is replayed — and then reads back and recomputes only the months it touched, so
  a batch's work does not grow with the stream's history. A month's batches are merged once
  there are many. Late items, however late, land in their own hour; nothing is dropped by a
  watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.dates import hour_start
from brigade.functions.lists import parse_id_list
from brigade.sources.catalog import TableSource
from brigade.sources.schemas import CUSTOMER_ORDERS
from brigade.sources.storage import output_dir, read_table
from brigade.streaming.partials import add_batch, store_folders


def _items_path(source) -> str:
    """The item table as a glob pattern.

    The file stream source lists a folder or a glob pattern; a one-alternative brace pattern
    matches exactly this table, whether it is stored as one file or as a folder of parts.
    """
    base = source.path if isinstance(source, TableSource) else str(source)
    if base is None:
        raise ValueError("streaming jobs read files: give a folder of tables")
    return f"{base.rstrip('/')}/{{customer_orders.parquet}}"


def item_stream(spark: SparkSession, source, files_per_batch: int | None = None) -> DataFrame:
    """``customer_orders`` as a stream of typed rows (new files become new micro-batches)."""
    reader = spark.readStream.schema(CUSTOMER_ORDERS.struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(_items_path(source))
    return raw.select(*[F.col(c).cast(t) for c, t in CUSTOMER_ORDERS.columns])


def parse_items(items: DataFrame) -> DataFrame:
    """Topping lists as integer arrays; order, repeats and NULLs kept."""
    return items.select(
        "order_id",
        "customer_id",
        "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"),
        "order_time",
    )


def ingest_items(
    spark: SparkSession, source, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append parsed items to ``output/items`` until the input is read; return the table."""
    query = (
        parse_items(item_stream(spark, source, files_per_batch))
        .writeStream.format("parquet")
        .option("path", f"{output}/items")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(spark, f"{output}/items")


def dl_items_stream_ingest(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Stream order items into a typed item table that survives restarts."""
    out = (output or output_dir(spark, "dl_items_stream_ingest", source)).rstrip("/")
    return ingest_items(spark, source, out)


ITEMS_STREAM_INGEST_SQL = """SELECT order_id, customer_id, pizza_id,
    CASE WHEN exclusions IS NULL THEN NULL WHEN exclusions = '' THEN []::INTEGER[] ELSE
        list_transform(string_split(exclusions, ','), lambda x: CAST(trim(x) AS INTEGER)) END
        AS exclusions,
    CASE WHEN extras IS NULL THEN NULL WHEN extras = '' THEN []::INTEGER[] ELSE
        list_transform(string_split(extras, ','), lambda x: CAST(trim(x) AS INTEGER)) END
        AS extras,
    order_time FROM customer_orders"""


def _hour_partials(batch: DataFrame) -> DataFrame:
    hour = hour_start(F.col("order_time"))
    return batch.groupBy(
        hour.alias("hour_start"), F.trunc(F.to_date(hour), "month").alias("month"), "order_id"
    ).agg(F.count(F.lit(1)).alias("items"))


def _merged(partials: DataFrame) -> DataFrame:
    """One row per hour and order from the rows of several batches."""
    return partials.groupBy("hour_start", "month", "order_id").agg(F.sum("items").alias("items"))


def hour_counts(partials: DataFrame) -> DataFrame:
    """Per hour: items and distinct orders from (hour, order) partial counts."""
    return partials.groupBy("hour_start", "month").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def apply_hour_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, partial_root: str, counts_path: str
) -> None:
    """Fold one micro-batch of items into the partial counts and the hourly counts table.

    Applying the same batch id again (a replay after a failure) rewrites that batch's own
    partials and leaves the counts as they were.
    """
    every = add_batch(_hour_partials(batch), partial_root, "month", "batch_id", batch_id, _merged)
    if every is not None:
        store_folders(hour_counts(every), counts_path, "month")


def hourly_volume(
    spark: SparkSession, source, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep ``output/hourly`` up to date from the item stream; return the final counts."""
    partial_root = f"{output}/partials"
    counts_path = f"{output}/hourly"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_hour_batch(spark, batch, batch_id, partial_root, counts_path)

    query = (
        item_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(spark, counts_path).where("hour_start IS NOT NULL").select("hour_start", "items", "orders")


def dl_stream_hourly_volume(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Per-hour item and distinct-order counts, kept current as items stream in.

    Items without an order time belong to no hour and are left out.
    """
    out = (output or output_dir(spark, "dl_stream_hourly_volume", source)).rstrip("/")
    return hourly_volume(spark, source, out)


STREAM_HOURLY_VOLUME_SQL = """SELECT CAST(date_trunc('hour', order_time) AS TIMESTAMP)
    AS hour_start, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1"""
