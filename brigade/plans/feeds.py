"""What late statuses and items change: stored orders, closed months, and items that came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.cleaning import clean_cancellation, clean_runner_orders, parse_pickup
from brigade.operators.neighbours import as_of
from brigade.plans.insights import MONTHLY_STATEMENT_SQL, dl_monthly_statement
from brigade.plans.sqltext import CLEAN_ORDERS_CTE
from brigade.sources.catalog import TableSource, open_source
from brigade.sources.parts import create_parts, update_rows
from brigade.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS

STATUS = [c for c, _ in RUNNER_ORDERS.columns if c != "order_id"]


def latest_statuses(feed: DataFrame) -> DataFrame:
    """Each order's latest status as a row of ``runner_orders``; the later number wins a tie in time."""
    last = F.max(F.struct("reported_at", "status_id", *STATUS)).alias("last")
    return feed.groupBy("order_id").agg(last).select("order_id", *[f"last.{c}" for c in STATUS])


def store_orders(spark: SparkSession, source, path: str, orders_per_part: int = 1_000_000) -> DataFrame:
    """Store the cleaned orders as a table that :func:`dl_orders_correct` can change in part."""
    orders = clean_runner_orders(open_source(spark, source).table("runner_orders"))
    return create_parts(orders, path, "order_id", orders_per_part)


def dl_orders_correct(spark: SparkSession, source, path: str) -> DataFrame:
    """Apply late corrections to the orders stored at ``path``; return what changed.

    An order's latest status in the feed replaces its stored values together. Orders that only the feed
    has are not added. Only ranges of order ids that hold a changed order are rewritten; the table is
    wholly old until all of them are, and the same feed again changes nothing.
    """
    feed = latest_statuses(open_source(spark, source).table("status_feed"))
    return update_rows(spark, path, clean_runner_orders(feed))


_LATEST = """latest AS (SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM status_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at DESC, status_id DESC) = 1)"""

ORDERS_CORRECT_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {_LATEST},
n AS ({CLEAN_ORDERS_CTE.removeprefix("clean_orders AS (").removesuffix(")").replace("FROM runner_orders", "FROM latest")})
SELECT o.order_id, n.runner_id, n.pickup_time, n.distance, n.duration, n.cancellation, o.runner_id AS old_runner_id,
    o.pickup_time AS old_pickup_time, o.distance AS old_distance, o.duration AS old_duration,
    o.cancellation AS old_cancellation
FROM clean_orders o JOIN n ON o.order_id = n.order_id
WHERE o.runner_id IS DISTINCT FROM n.runner_id OR o.pickup_time IS DISTINCT FROM n.pickup_time
    OR o.distance IS DISTINCT FROM n.distance OR o.duration IS DISTINCT FROM n.duration
    OR o.cancellation IS DISTINCT FROM n.cancellation"""


def with_feeds(source: TableSource) -> TableSource:
    """The orders and items as they are once both feeds are taken in."""
    latest = latest_statuses(source.table("status_feed"))
    stored = source.table("runner_orders").join(latest.select("order_id"), "order_id", "left_anti")
    items = source.table("item_feed").select(*CUSTOMER_ORDERS.column_names)
    return source.with_table("runner_orders", stored.unionByName(latest)).with_table(
        "customer_orders", source.table("customer_orders").unionByName(items)
    )


def dl_restate_months(spark: SparkSession, source) -> DataFrame:
    """How late statuses and items change the monthly income statement, month by month."""
    src = open_source(spark, source)
    amounts = ["delivered_orders", "item_revenue", "extras_revenue", "runner_pay"]

    def signed(statement: DataFrame, sign: int) -> DataFrame:
        return statement.select("month_start", F.lit(sign).alias("sign"), "net", *[(F.col(c) * sign).alias(c) for c in amounts])

    both = signed(dl_monthly_statement(spark, src), -1).unionByName(signed(dl_monthly_statement(spark, with_feeds(src)), 1))
    money = T.DecimalType(20, 3)

    def net(sign: int):
        return F.coalesce(F.sum(F.when(F.col("sign") == sign, F.col("net"))), F.lit(0)).cast(money)

    changes = [F.sum(c).cast(money if c == "runner_pay" else "bigint").alias(f"{c}_change") for c in amounts]
    return both.groupBy("month_start").agg(net(-1).alias("net_before"), net(1).alias("net_after"), *changes)


RESTATE_MONTHS_SQL = f"""WITH before AS ({MONTHLY_STATEMENT_SQL}), after AS (WITH {_LATEST},
runner_orders AS (SELECT * FROM main.runner_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL SELECT * FROM latest),
customer_orders AS (SELECT * FROM main.customer_orders
    UNION ALL SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM item_feed),
{MONTHLY_STATEMENT_SQL.removeprefix("WITH ")})
SELECT coalesce(a.month_start, b.month_start) AS month_start, coalesce(b.net, 0) AS net_before,
    coalesce(a.net, 0) AS net_after,
    coalesce(a.delivered_orders, 0) - coalesce(b.delivered_orders, 0) AS delivered_orders_change,
    coalesce(a.item_revenue, 0) - coalesce(b.item_revenue, 0) AS item_revenue_change,
    coalesce(a.extras_revenue, 0) - coalesce(b.extras_revenue, 0) AS extras_revenue_change,
    coalesce(a.runner_pay, 0) - coalesce(b.runner_pay, 0) AS runner_pay_change
FROM before b FULL JOIN after a ON a.month_start IS NOT DISTINCT FROM b.month_start"""


def dl_items_at_arrival(spark: SparkSession, source) -> DataFrame:
    """Every incoming item with the status of its order when it arrived, to find items too late to make.

    A status counts from the time it reports, even if it reached the feed later. Before an order's first
    status in the feed its row in ``runner_orders`` is in force.
    """
    src = open_source(spark, source)
    known = [parse_pickup(F.col("pickup_time")).alias("pickup_time"), clean_cancellation(F.col("cancellation")).alias("cancellation")]
    feed = src.table("status_feed").select("order_id", "reported_at", "status_id", *known)
    feed = feed.select("*", F.struct("status_id", "pickup_time", "cancellation").alias("state"))
    items = src.table("item_feed").select("item_id", "order_id", "arrived_at")
    found = as_of(items, feed, "order_id", "arrived_at", "reported_at", ["status_id"], "state", "state")

    # Stored orders have the same shape, without a number.
    stored = src.table("runner_orders").select(F.col("order_id").alias("_id"), *known)
    stored = stored.select("_id", F.struct(F.lit(None).cast("long").alias("status_id"), "pickup_time", "cancellation").alias("_stored"))
    found = found.join(stored, F.col("order_id") == F.col("_id"), "left")
    state = F.coalesce("state", "_stored")
    late = state["pickup_time"].isNotNull() | state["cancellation"].isNotNull()
    return found.select(
        "item_id", "order_id", "arrived_at", *[state[c].alias(c) for c in ("status_id", "pickup_time", "cancellation")],
        F.coalesce(late, F.lit(False)).alias("too_late"),
    )


ITEMS_AT_ARRIVAL_SQL = """WITH s AS (SELECT order_id, reported_at, status_id,
    CASE WHEN pickup_time <> 'null' THEN strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    CASE WHEN cancellation IN ('Restaurant Cancellation', 'Customer Cancellation') THEN cancellation END AS cancellation
    FROM (SELECT order_id, reported_at, status_id, pickup_time, cancellation FROM status_feed
        UNION ALL SELECT order_id, TIMESTAMP '0001-01-01', NULL, pickup_time, cancellation FROM runner_orders)),
m AS (SELECT i.item_id, i.order_id, i.arrived_at, s.status_id, s.pickup_time, s.cancellation
    FROM item_feed i LEFT JOIN s ON i.order_id = s.order_id AND s.reported_at <= i.arrived_at
    QUALIFY row_number() OVER (PARTITION BY i.item_id ORDER BY s.reported_at DESC NULLS LAST, s.status_id DESC) = 1)
SELECT *, pickup_time IS NOT NULL OR cancellation IS NOT NULL AS too_late FROM m"""
