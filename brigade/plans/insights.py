"""Analyses for planning and bookkeeping: baskets, retention, misread orders, monthly results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.cleaning import CANCELLATION_REASONS, NULL_SENTINELS
from brigade.functions.lists import list_length, parse_id_list
from brigade.operators.matching import nearest_known
from brigade.plans.delivery import clean_orders, item_price
from brigade.plans.sqltext import CLEAN_ORDERS_CTE, parse_list
from brigade.sources.catalog import open_source


def dl_basket_rules(spark: SparkSession, source, min_percent: int = 1) -> DataFrame:
    """Which product customers add to an order that already holds certain others.

    Every set of products that at least ``min_percent`` percent of orders hold is split into one
    product and the rest in every way. Repeated items count once; an order without any known
    product is no basket.
    """
    items = open_source(spark, source).table("customer_orders")
    baskets = (
        items.where("order_id IS NOT NULL AND pizza_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.collect_set("pizza_id").alias("items"))
        .select("items")
    )
    total = baskets.count()
    least = -(-total * min_percent // 100)
    # Half an order below the limit, so that rounding cannot move it.
    support = (least - 0.5) / total if total else 1.0
    rules = FPGrowth(minSupport=max(support, 0.0), minConfidence=0.0).fit(baskets).associationRules
    return rules.select(
        F.array_sort("antecedent").cast("array<int>").alias("antecedent"),
        F.col("consequent")[0].cast("int").alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("orders"),
        "confidence",
        "lift",
    )


def dl_customer_retention(spark: SparkSession, source) -> DataFrame:
    """How many customers of each starting month order again in later months.

    Items are reduced to each customer's set of months in one shuffle; a customer with a great
    many items adds one row per task.
    """
    items = open_source(spark, source).table("customer_orders")
    months = (
        items.where("customer_id IS NOT NULL AND order_time IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc(F.to_date("order_time"), "month")).alias("months"))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Every customer orders in the month that defines the cohort, so month 0 holds its size.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("share"),
    )


CUSTOMER_RETENTION_SQL = """WITH m AS (SELECT DISTINCT customer_id,
    CAST(date_trunc('month', order_time) AS DATE) AS month FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
    COUNT(*) AS customers, s.cohort_size, COUNT(*) / s.cohort_size AS share
FROM m JOIN c ON m.customer_id = c.customer_id JOIN s ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, m.month, s.cohort_size"""


def dl_misread_cancellations(spark: SparkSession, source) -> DataFrame:
    """Orders that pass as delivered because their cancellation is misspelled, with their revenue."""
    src = open_source(spark, source)
    raw = F.col("cancellation")
    reason = F.coalesce(*[F.when(F.lower(F.trim(raw)) == r.lower(), F.lit(r)) for r in CANCELLATION_REASONS])
    misread = (
        src.table("runner_orders")
        .where(F.lower(raw).contains("cancellation") & ~raw.isin(*CANCELLATION_REASONS))
        .select("order_id", "runner_id", "cancellation", reason.alias("reason"))
    )
    items = (
        src.table("customer_orders")
        .join(misread.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum(item_price(F.col("pizza_id"))).alias("revenue"))
    )
    return misread.join(items, "order_id", "left").fillna(0, ["items", "revenue"])


MISREAD_CANCELLATIONS_SQL = """SELECT o.order_id, any_value(o.runner_id) AS runner_id,
    any_value(o.cancellation) AS cancellation,
    any_value(CASE lower(trim(o.cancellation, ' '))
        WHEN 'restaurant cancellation' THEN 'Restaurant Cancellation'
        WHEN 'customer cancellation' THEN 'Customer Cancellation' END) AS reason,
    COUNT(c.order_id) AS items,
    CAST(coalesce(SUM(CASE WHEN c.order_id IS NULL THEN 0 WHEN c.pizza_id = 1 THEN 12 ELSE 10 END), 0)
        AS BIGINT) AS revenue
FROM runner_orders o LEFT JOIN customer_orders c ON o.order_id = c.order_id
WHERE lower(o.cancellation) LIKE '%cancellation%'
    AND o.cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation')
GROUP BY o.order_id"""


def dl_cancellation_spellings(spark: SparkSession, source, max_edits: int = 3) -> DataFrame:
    """Every misspelled cancellation with the reason it stands for, to repair it rather than lose it.

    Case and spare spaces do not count; beyond them a text may be ``max_edits`` edits away from its
    reason. ``reason`` is NULL if no reason is that near, or if several are equally near.
    """
    raw = F.col("cancellation")
    plain = F.lower(F.trim(F.regexp_replace(raw, " +", " ")))
    written = open_source(spark, source).table("runner_orders").groupBy("cancellation").agg(F.count(F.lit(1)).alias("orders"))
    written = written.where(~raw.isin(*CANCELLATION_REASONS) & ~plain.isin("", *NULL_SENTINELS)).withColumn("value", plain)
    reasons = spark.createDataFrame([(r.lower(), r) for r in CANCELLATION_REASONS], "match string, reason string")
    near = nearest_known(written.select("value"), reasons.select("match"), max_edits).join(reasons, "match", "left")
    return written.join(near, "value").select("cancellation", "reason", "edits", "candidates", "orders")


CANCELLATION_SPELLINGS_SQL = """WITH written AS (SELECT cancellation, COUNT(*) AS orders,
    lower(trim(regexp_replace(cancellation, ' +', ' ', 'g'), ' ')) AS plain
    FROM runner_orders WHERE cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation') GROUP BY cancellation),
far AS (SELECT w.*, r.reason, levenshtein(w.plain, lower(r.reason)) AS edits FROM written w
    CROSS JOIN (VALUES ('Restaurant Cancellation'), ('Customer Cancellation')) r(reason) WHERE w.plain NOT IN ('', 'null')),
best AS (SELECT *, edits = min(edits) OVER (PARTITION BY cancellation) AND edits <= 3 AS nearest FROM far)
SELECT cancellation, CASE WHEN count_if(nearest) = 1 THEN min(reason) FILTER (nearest) END AS reason,
    min(edits) FILTER (nearest) AS edits, count_if(nearest) AS candidates, any_value(orders) AS orders
FROM best GROUP BY cancellation"""


def dl_monthly_statement(
    spark: SparkSession, source, per_extra: int = 1, per_km: Decimal = Decimal("0.30")
) -> DataFrame:
    """Monthly income: item revenue, charges for extras, runner pay and what is left.

    An order belongs to the month of its earliest item; orders without a timed item form a month
    of their own, NULL. Runners are paid for every kilometre, cancelled orders included.
    """
    src = open_source(spark, source)
    extras = F.coalesce(list_length(parse_id_list(F.col("extras"))), F.lit(0))
    items = src.table("customer_orders").groupBy("order_id").agg(
        F.min("order_time").alias("first"),
        F.sum(item_price(F.col("pizza_id"))).alias("value"),
        F.sum(extras).alias("extras"),
    )
    orders = clean_orders(src).select("order_id", "distance", F.col("cancellation").isNull().alias("delivered"))

    def total(amount: str):
        return F.coalesce(F.sum(F.when(F.col("delivered"), F.col(amount))), F.lit(0)).cast("bigint")

    pay = F.coalesce(F.sum("distance") * F.lit(Decimal(per_km)), F.lit(0)).cast(T.DecimalType(20, 3))
    months = (
        orders.join(items, "order_id", "left")
        .groupBy(F.trunc(F.to_date("first"), "month").alias("month_start"))
        .agg(
            F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
            total("value").alias("item_revenue"),
            (total("extras") * per_extra).alias("extras_revenue"),
            pay.alias("runner_pay"),
        )
    )
    net = F.col("item_revenue") + F.col("extras_revenue") - F.col("runner_pay")
    return months.withColumn("net", net.cast(T.DecimalType(20, 3)))


MONTHLY_STATEMENT_SQL = f"""WITH {CLEAN_ORDERS_CTE},
i AS (SELECT order_id, MIN(order_time) AS first,
    SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS value,
    SUM(coalesce(len({parse_list("extras")}), 0)) AS extras FROM customer_orders GROUP BY order_id),
m AS (SELECT CAST(date_trunc('month', i.first) AS DATE) AS month_start,
    COUNT(CASE WHEN o.cancellation IS NULL THEN 1 END) AS delivered_orders,
    CAST(coalesce(SUM(CASE WHEN o.cancellation IS NULL THEN i.value END), 0) AS BIGINT) AS item_revenue,
    CAST(coalesce(SUM(CASE WHEN o.cancellation IS NULL THEN i.extras END), 0) AS BIGINT)
        AS extras_revenue,
    CAST(coalesce(SUM(o.distance * 0.30), 0) AS DECIMAL(20,3)) AS runner_pay
    FROM clean_orders o LEFT JOIN i ON o.order_id = i.order_id GROUP BY 1)
SELECT *, CAST(item_revenue + extras_revenue - runner_pay AS DECIMAL(20,3)) AS net FROM m"""
