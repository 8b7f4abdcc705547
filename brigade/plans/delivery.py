"""Food-delivery reports: items, orders, runners, toppings and revenue.

Reports read the raw tables and clean ``runner_orders`` with
:func:`brigade.functions.cleaning.clean_runner_orders` (one projection, fused into the scan),
or use a cleaned snapshot when the source carries one under ``runner_orders_clean``. An order
is delivered when its cleaned cancellation is NULL.

Item-level work is reduced to order or topping grain before any join: items are counted per
order (one customer places a tenth of all items, so grouping by customer first would make a
hot key), topping lists are exploded and counted per topping id (a few dozen keys, aggregated
map-side), and only then joined to the small topping and product tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions import dates, lists
from brigade.functions.cleaning import clean_runner_orders
from brigade.functions.numbers import as_wide, decimal_units, int_div, rounded_ratio
from brigade.operators.grouping import group_rare_keys
from brigade.plans.sqltext import CLEAN_ORDERS_CTE, parse_list, round_ratio
from brigade.sources.catalog import TableSource, open_source

CLEAN_TABLE = "runner_orders_clean"
ITEM_STATUS_TABLE = "item_status"
ITEM_CHOICES_TABLE = "item_choices"
PLACED_ORDERS_TABLE = "placed_orders"
DEFAULT_PRICES = {1: 12}
DEFAULT_PRICE = 10


def clean_orders(src: TableSource) -> DataFrame:
    """Cleaned, typed order statuses (a stored snapshot when the source has one)."""
    if CLEAN_TABLE in src.frames:
        return src.frames[CLEAN_TABLE]
    return clean_runner_orders(src.table("runner_orders"))


def delivered_orders(src: TableSource) -> DataFrame:
    return clean_orders(src).where(F.col("cancellation").isNull())


def item_price(
    pizza: Column, prices: Mapping[int, int] = DEFAULT_PRICES, default: int = DEFAULT_PRICE
) -> Column:
    """Price of an item by product id; unknown and NULL products pay the default."""
    out = None
    for pid, price in prices.items():
        out = (F.when(pizza == pid, price) if out is None else out.when(pizza == pid, price))
    return (out.otherwise(default) if out is not None else F.lit(default)).cast(T.LongType())


def delivered_items(src: TableSource, merged: bool = False) -> DataFrame:
    """Items whose order is a delivered order (items of missing orders drop out).

    With ``merged``, a row may stand for several items with the same product and topping lists;
    ``copies`` tells how many.
    """
    if merged:
        if ITEM_CHOICES_TABLE in src.frames:
            return src.frames[ITEM_CHOICES_TABLE].where("delivered")
        return delivered_items(src).withColumn("copies", F.lit(1))
    items = src.table("customer_orders")
    if ITEM_STATUS_TABLE in src.frames:
        return src.frames[ITEM_STATUS_TABLE].where("delivered").select(*items.columns)
    done = delivered_orders(src).select("order_id")
    return items.join(done, "order_id", "left_semi")


def uncancelled_items(src: TableSource, merged: bool = False) -> DataFrame:
    """Items of an order that is not cancelled (items of missing orders included).

    ``merged`` is that of :func:`delivered_items`.
    """
    if merged:
        if ITEM_CHOICES_TABLE in src.frames:
            return src.frames[ITEM_CHOICES_TABLE].where("uncancelled")
        return uncancelled_items(src).withColumn("copies", F.lit(1))
    items = src.table("customer_orders").where(F.col("order_id").isNotNull())
    if ITEM_STATUS_TABLE in src.frames:
        return src.frames[ITEM_STATUS_TABLE].where("order_id IS NOT NULL AND NOT cancelled").select(*items.columns)
    cancelled = clean_orders(src).where(F.col("cancellation").isNotNull()).select("order_id")
    return items.join(cancelled, "order_id", "left_anti")


def item_status(src: TableSource) -> DataFrame:
    """Every item, and whether its order was ``delivered`` or ``cancelled``.

    Reports read these instead of joining items to orders when the source has them stored.
    """
    done = F.col("cancellation").isNull()
    orders = clean_orders(src).where(F.col("order_id").isNotNull()).select("order_id", done.alias("_done"))
    status = group_rare_keys(orders, ["order_id"], F.max("_done").alias("delivered"), F.max(~F.col("_done")).alias("cancelled"))
    known = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("delivered", "cancelled")}
    return src.table("customer_orders").join(status, "order_id", "left").withColumns(known)


def item_choices(items: DataFrame) -> DataFrame:
    """How many items (see :func:`item_status`) share a product, topping lists and order status.

    Guests choose from a short menu, so this is far smaller than the items. Reports on toppings and
    revenue read it instead when the source has it stored.
    """
    uncancelled = F.col("order_id").isNotNull() & ~F.col("cancelled")
    return items.groupBy(
        "pizza_id", "exclusions", "extras", "delivered", uncancelled.alias("uncancelled")
    ).agg(F.count(F.lit(1)).alias("copies"))


def placed_orders(src: TableSource) -> DataFrame:
    """Each order once, or once for every customer and time that its items name."""
    if PLACED_ORDERS_TABLE in src.frames:
        return src.frames[PLACED_ORDERS_TABLE]
    return src.table("customer_orders").select("order_id", "customer_id", "order_time").distinct()


def _order_times(src: TableSource) -> DataFrame:
    """Rows with every order and its times, repeated or not: the smallest table that has them."""
    return placed_orders(src) if PLACED_ORDERS_TABLE in src.frames else src.table("customer_orders")


def _with(sql: str) -> str:
    return f"WITH {CLEAN_ORDERS_CTE}\n{sql}"


# ---------------------------------------------------------------- items and orders


def dl_item_count(spark: SparkSession, source) -> DataFrame:
    """Number of item rows ever ordered (repeats and cancelled orders count)."""
    items = open_source(spark, source).table("customer_orders")
    return items.agg(F.count("order_id").alias("items"))


ITEM_COUNT_SQL = "SELECT COUNT(order_id) AS items FROM customer_orders"


def dl_order_count(spark: SparkSession, source) -> DataFrame:
    """Number of distinct orders placed."""
    items = _order_times(open_source(spark, source))
    return items.agg(F.count_distinct("order_id").alias("orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS orders FROM customer_orders"


def dl_order_count_approx(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders (HyperLogLog++; relative standard error ``rsd``)."""
    items = open_source(spark, source).table("customer_orders")
    return items.agg(
        F.approx_count_distinct("order_id", rsd).cast(T.DoubleType()).alias("orders_estimate")
    )


def dl_runner_deliveries(spark: SparkSession, source) -> DataFrame:
    """Delivered orders per runner, counted after a left join of runners to their orders.

    The cancellation filter applies after the join, so a runner with no orders survives with
    0 while one whose every order is cancelled vanishes.
    """
    src = open_source(spark, source)
    per_runner = clean_orders(src).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count(F.when(F.col("cancellation").isNull(), F.col("order_id"))).alias("_done"),
    )
    runners = src.table("runners").select("runner_id")
    return (
        runners.join(per_runner, "runner_id", "left")
        .where(F.col("_orders").isNull() | (F.col("_done") > 0))
        .select("runner_id", F.coalesce(F.col("_done"), F.lit(0)).alias("delivered"))
    )


RUNNER_DELIVERIES_SQL = _with("""SELECT r.runner_id, COUNT(o.order_id) AS delivered
FROM runners r LEFT JOIN clean_orders o ON r.runner_id = o.runner_id
WHERE o.cancellation IS NULL GROUP BY r.runner_id""")


def dl_runner_deliveries_all(spark: SparkSession, source) -> DataFrame:
    """Delivered orders for every runner, 0 for runners with none."""
    src = open_source(spark, source)
    per_runner = delivered_orders(src).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("_done")
    )
    return (
        src.table("runners")
        .select("runner_id")
        .join(per_runner, "runner_id", "left")
        .select("runner_id", F.coalesce(F.col("_done"), F.lit(0)).alias("delivered"))
    )


RUNNER_DELIVERIES_ALL_SQL = _with("""SELECT r.runner_id,
    COUNT(o.order_id) AS delivered
FROM runners r LEFT JOIN clean_orders o ON r.runner_id = o.runner_id AND o.cancellation IS NULL
GROUP BY r.runner_id""")


def _column_name(product: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in product.strip().lower())


def dl_product_mix(
    spark: SparkSession, source, products: Sequence[str] = ("Harbor Classic", "Green Field")
) -> DataFrame:
    """Per customer, how many items of each named product were ordered."""
    src = open_source(spark, source)
    per_pizza = src.table("customer_orders").groupBy("customer_id", "pizza_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    names = src.table("pizza_names")
    joined = per_pizza.join(names, "pizza_id")
    counts = [
        F.coalesce(F.sum(F.when(F.col("pizza_name") == p, F.col("_n"))), F.lit(0))
        .cast(T.LongType())
        .alias(_column_name(p))
        for p in products
    ]
    return joined.groupBy("customer_id").agg(*counts)


PRODUCT_MIX_SQL = """SELECT c.customer_id,
    COUNT(CASE WHEN n.pizza_name = 'Harbor Classic' THEN 1 END) AS harbor_classic,
    COUNT(CASE WHEN n.pizza_name = 'Green Field' THEN 1 END) AS green_field
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id GROUP BY c.customer_id"""


def dl_top_customer(spark: SparkSession, source) -> DataFrame:
    """The customer with the most delivered items (ties by smaller customer id)."""
    src = open_source(spark, source)
    per_customer = delivered_items(src).groupBy("customer_id").agg(
        F.count("pizza_id").alias("items")
    )
    return per_customer.orderBy(
        F.col("items").desc(), F.col("customer_id").asc_nulls_last()
    ).limit(1)


TOP_CUSTOMER_SQL = _with("""SELECT c.customer_id, COUNT(c.pizza_id) AS items
FROM customer_orders c JOIN clean_orders o ON c.order_id = o.order_id
WHERE o.cancellation IS NULL GROUP BY c.customer_id
ORDER BY items DESC, c.customer_id NULLS LAST LIMIT 1""")


def dl_largest_order(spark: SparkSession, source) -> DataFrame:
    """The delivered order with the most items (ties by smaller order id)."""
    src = open_source(spark, source)
    items = src.table("customer_orders").where(F.col("order_id").isNotNull()).select("order_id", "pizza_id")
    # Items are counted before the join, which then has one row for each order to sort.
    counts = group_rare_keys(items, ["order_id"], F.count("pizza_id").alias("items"))
    per_order = counts.join(delivered_orders(src).select("order_id"), "order_id", "left_semi")
    return per_order.orderBy(F.col("items").desc(), F.col("order_id").asc()).limit(1)


LARGEST_ORDER_SQL = _with("""SELECT c.order_id, COUNT(c.pizza_id) AS items
FROM customer_orders c WHERE c.order_id IN (SELECT order_id FROM clean_orders
                                            WHERE cancellation IS NULL)
GROUP BY c.order_id ORDER BY items DESC, c.order_id LIMIT 1""")


def dl_weekday_volume(spark: SparkSession, source) -> DataFrame:
    """Distinct orders placed on each day of the week."""
    items = _order_times(open_source(spark, source))
    return items.groupBy(dates.day_name_padded(F.col("order_time")).alias("day_name")).agg(
        F.count_distinct("order_id").alias("orders")
    )


WEEKDAY_VOLUME_SQL = """SELECT rpad(dayname(order_time), 9, ' ') AS day_name,
    COUNT(DISTINCT order_id) AS orders FROM customer_orders GROUP BY 1"""


def dl_weekday_volume_approx(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per weekday, for item tables too large to count exactly."""
    items = open_source(spark, source).table("customer_orders")
    return items.groupBy(dates.day_name_padded(F.col("order_time")).alias("day_name")).agg(
        F.approx_count_distinct("order_id", rsd).cast(T.DoubleType()).alias("orders_estimate")
    )


def dl_weekly_signups(spark: SparkSession, source) -> DataFrame:
    """Runner sign-ups per week of the month ('1' for days 1-7 ... '5'), months merged."""
    r = open_source(spark, source).table("runners")
    return (
        r.groupBy(dates.week_of_month(F.col("registration_date")).alias("week"))
        .agg(F.count(F.lit(1)).alias("signups"))
        .orderBy("week")
    )


WEEKLY_SIGNUPS_SQL = """SELECT CAST((day(registration_date) - 1) // 7 + 1 AS VARCHAR) AS week,
    COUNT(*) AS signups FROM runners GROUP BY 1 ORDER BY 1"""


def dl_weekly_signups_anchored(
    spark: SparkSession, source, anchor: str = "2021-01-01"
) -> DataFrame:
    """Runner sign-ups per week counted from ``anchor`` (its first 7 days are week 1)."""
    r = open_source(spark, source).table("runners")
    return (
        r.groupBy(dates.weeks_since(F.col("registration_date"), anchor).alias("week"))
        .agg(F.count(F.lit(1)).alias("signups"))
        .orderBy("week")
    )


WEEKLY_SIGNUPS_ANCHORED_SQL = """SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7)
    + 1 AS INTEGER) AS week, COUNT(*) AS signups FROM runners GROUP BY 1 ORDER BY 1"""


# ---------------------------------------------------------------- waits, distances, speeds


def _picked_up_waits(src: TableSource) -> DataFrame:
    """Distinct (order, customer, order time) joined to picked-up orders, with the wait."""
    picked = clean_orders(src).where(F.col("pickup_time").isNotNull())
    return placed_orders(src).join(picked, "order_id").withColumn(
        "_wait_us", dates.micros_between(F.col("order_time"), F.col("pickup_time"))
    )


def _wait_stats(src: TableSource) -> DataFrame:
    return _picked_up_waits(src).groupBy("runner_id").agg(
        F.sum(as_wide(F.col("_wait_us"))).alias("_us"), F.count("_wait_us").alias("_n")
    )


MICROS_PER_MINUTE = 60_000_000


def dl_pickup_wait(spark: SparkSession, source) -> DataFrame:
    """Per runner, the minute field of the mean order-to-pickup time (75.5 min reads 15)."""
    stats = _wait_stats(open_source(spark, source))
    total = F.col("_us")
    whole_minutes = int_div(F.abs(total), F.col("_n") * MICROS_PER_MINUTE)
    field = F.when(total < 0, -(whole_minutes % 60)).otherwise(whole_minutes % 60)
    return stats.select("runner_id", F.when(F.col("_n") > 0, field).cast("int").alias("minutes"))


_WAITS = """w AS (SELECT o.runner_id,
    (epoch_us(o.pickup_time) - epoch_us(c.order_time)) AS us
    FROM (SELECT DISTINCT order_id, customer_id, order_time FROM customer_orders) c
    JOIN clean_orders o ON c.order_id = o.order_id WHERE o.pickup_time IS NOT NULL)"""

PICKUP_WAIT_SQL = _with(f""", {_WAITS}
SELECT runner_id, CAST(sign(SUM(us)) * ((abs(SUM(us)) // (COUNT(us) * 60000000)) % 60)
    AS INTEGER) AS minutes FROM w GROUP BY runner_id""")


def dl_pickup_wait_total(spark: SparkSession, source) -> DataFrame:
    """Per runner, the mean order-to-pickup time in minutes, to two places."""
    stats = _wait_stats(open_source(spark, source))
    minutes = rounded_ratio(F.col("_us"), F.col("_n") * MICROS_PER_MINUTE, 2)
    return stats.select(
        "runner_id", minutes.cast(T.DecimalType(10, 2)).alias("minutes")
    )


PICKUP_WAIT_TOTAL_SQL = _with(f""", {_WAITS}
SELECT runner_id, {round_ratio("SUM(us)", "COUNT(us) * 60000000", 2, "DECIMAL(10,2)")} AS minutes
FROM w GROUP BY runner_id""")


def dl_customer_distance(spark: SparkSession, source) -> DataFrame:
    """Mean delivery distance per customer, each delivered order once, to two places."""
    src = open_source(spark, source)
    done = delivered_orders(src).select("order_id", "distance")
    per_customer = placed_orders(src).join(done, "order_id").groupBy("customer_id").agg(
        F.sum(decimal_units(F.col("distance"), 2)).alias("_units"),
        F.count("distance").alias("_n"),
    )
    avg_km = rounded_ratio(F.col("_units"), F.col("_n") * 100, 2).cast(T.DecimalType(10, 2))
    return per_customer.select("customer_id", avg_km.alias("avg_km"))


CUSTOMER_DISTANCE_SQL = _with(f""", d AS (SELECT c.customer_id, o.distance
    FROM (SELECT DISTINCT order_id, customer_id, order_time FROM customer_orders) c
    JOIN clean_orders o ON c.order_id = o.order_id WHERE o.cancellation IS NULL)
SELECT customer_id, {round_ratio("CAST(SUM(distance) * 100 AS HUGEINT)", "COUNT(distance) * 100",
                                  2, "DECIMAL(10,2)")} AS avg_km
FROM d GROUP BY customer_id""")


def dl_duration_range(spark: SparkSession, source) -> DataFrame:
    """Longest minus shortest delivery duration in minutes."""
    o = clean_orders(open_source(spark, source))
    return o.agg((F.max("duration") - F.min("duration")).cast("int").alias("minutes"))


DURATION_RANGE_SQL = _with("""SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS minutes
FROM clean_orders""")


def speed(distance: Column, duration: Column) -> Column:
    """Kilometres per minute to two places; NULL without a duration, zero minutes fails."""
    exact = rounded_ratio(decimal_units(distance, 2), as_wide(duration) * 100, 2)
    return (
        F.when(duration == 0, F.raise_error(F.lit("delivery with a duration of 0 minutes")))
        .otherwise(exact)
        .cast(T.DecimalType(5, 2))
    )


def dl_speed(spark: SparkSession, source) -> DataFrame:
    """Kilometres per minute for each delivery that has a distance."""
    o = clean_orders(open_source(spark, source)).where(F.col("distance").isNotNull())
    return o.select("runner_id", "order_id", speed(F.col("distance"), F.col("duration")).alias(
        "speed"
    ))


SPEED_SQL = _with(f"""SELECT runner_id, order_id,
    {round_ratio("CAST(distance * 100 AS HUGEINT)", "duration * 100", 2, "DECIMAL(5,2)")} AS speed
FROM clean_orders WHERE distance IS NOT NULL""")


def dl_success_rate(spark: SparkSession, source) -> DataFrame:
    """Per runner, the whole-number percentage of its orders that were delivered."""
    o = clean_orders(open_source(spark, source))
    per_runner = o.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("cancellation").isNull(), 1)).alias("_done"),
    )
    return per_runner.select(
        "runner_id", int_div(F.col("_done") * 100, F.col("_n")).alias("percent")
    )


SUCCESS_RATE_SQL = _with("""SELECT runner_id,
    CAST(COUNT(CASE WHEN cancellation IS NULL THEN 1 END) * 100 // COUNT(*) AS BIGINT) AS percent
FROM clean_orders GROUP BY runner_id""")


# ---------------------------------------------------------------- toppings


def _recipe_ids(src: TableSource) -> DataFrame:
    """pizza_id with its recipe's topping ids as an array (order and repeats kept)."""
    return src.table("pizza_recipes").select(
        "pizza_id", lists.parse_id_list(F.col("toppings")).alias("recipe")
    )


def dl_recipes(spark: SparkSession, source) -> DataFrame:
    """Per product with a recipe: its topping names joined by ',' in ascending name order."""
    src = open_source(spark, source)
    names = src.table("pizza_names")
    recipe = _recipe_ids(src).select(
        "pizza_id", F.explode(lists.id_set(F.col("recipe"))).alias("topping_id")
    )
    toppings = src.table("pizza_toppings")
    return (
        names.join(recipe, "pizza_id")
        .join(toppings, "topping_id")
        .groupBy("pizza_name")
        .agg(F.array_join(F.array_sort(F.collect_list("topping_name")), ",").alias("toppings"))
    )


RECIPES_SQL = f"""WITH r AS (SELECT pizza_id, unnest(list_distinct({parse_list("toppings")}))
    AS topping_id FROM pizza_recipes)
SELECT n.pizza_name, string_agg(t.topping_name, ',' ORDER BY t.topping_name COLLATE C) AS toppings
FROM pizza_names n JOIN r ON n.pizza_id = r.pizza_id
JOIN pizza_toppings t ON t.topping_id = r.topping_id GROUP BY n.pizza_name"""


def _topping_counts(items: DataFrame, column: str, distinct: bool) -> DataFrame:
    """Per topping id: how often it appears in an item list column, ``copies`` of each row counted."""
    ids = lists.parse_id_list(F.col(column))
    if distinct:
        ids = lists.id_set(ids)
    return (
        items.select(F.explode(ids).alias("topping_id"), "copies")
        .groupBy("topping_id")
        .agg(F.sum("copies").alias("_n"))
    )


def _most_used(src: TableSource, column: str) -> DataFrame:
    if ITEM_CHOICES_TABLE in src.frames:
        items = src.frames[ITEM_CHOICES_TABLE]
    else:
        items = src.table("customer_orders").withColumn("copies", F.lit(1))
    counts = _topping_counts(items, column, distinct=True)
    named = counts.join(src.table("pizza_toppings"), "topping_id")
    per_name = named.groupBy("topping_name").agg(F.sum("_n").cast(T.LongType()).alias("times"))
    return per_name.orderBy(F.col("times").desc(), F.col("topping_name").asc_nulls_last()).limit(1)


def dl_top_extra(spark: SparkSession, source) -> DataFrame:
    """The topping most often added as an extra, over all items."""
    return _most_used(open_source(spark, source), "extras")


def dl_top_exclusion(spark: SparkSession, source) -> DataFrame:
    """The topping most often removed, over all items."""
    return _most_used(open_source(spark, source), "exclusions")


def _most_used_sql(column: str) -> str:
    return f"""WITH x AS (SELECT unnest(list_distinct({parse_list(column)})) AS topping_id
    FROM customer_orders)
SELECT t.topping_name, COUNT(*) AS times FROM x JOIN pizza_toppings t
    ON x.topping_id = t.topping_id GROUP BY t.topping_name
ORDER BY times DESC, t.topping_name LIMIT 1"""


TOP_EXTRA_SQL = _most_used_sql("extras")
TOP_EXCLUSION_SQL = _most_used_sql("exclusions")


def dl_ingredient_usage(spark: SparkSession, source) -> DataFrame:
    """Use of each recipe topping: recipe uses plus extras minus exclusions.

    Recipe uses come from items of delivered orders; extras and exclusions from every item
    whose order is not cancelled (items of missing orders included); toppings never in a
    delivered recipe are absent.
    """
    src = open_source(spark, source)
    per_pizza = delivered_items(src, merged=True).groupBy("pizza_id").agg(F.sum("copies").alias("_items"))
    normal = (
        per_pizza.join(_recipe_ids(src), "pizza_id")
        .select(F.explode("recipe").alias("topping_id"), "_items")
        .groupBy("topping_id")
        .agg(F.sum("_items").alias("normal"))
    )
    open_items = uncancelled_items(src, merged=True)
    extra = _topping_counts(open_items, "extras", distinct=False).withColumnRenamed("_n", "extra")
    excl = _topping_counts(open_items, "exclusions", distinct=False).withColumnRenamed(
        "_n", "exclusion"
    )
    toppings = src.table("pizza_toppings")
    return (
        normal.where(F.col("normal") > 0)
        .join(extra, "topping_id", "left")
        .join(excl, "topping_id", "left")
        .join(toppings, "topping_id", "left")
        .select(
            "topping_id",
            "topping_name",
            (
                F.col("normal")
                + F.coalesce(F.col("extra"), F.lit(0))
                - F.coalesce(F.col("exclusion"), F.lit(0))
            )
            .cast(T.LongType())
            .alias("quantity"),
        )
        .orderBy(F.col("quantity").desc(), F.col("topping_id"))
    )


INGREDIENT_USAGE_SQL = _with(f""", cancelled AS (SELECT order_id FROM clean_orders
    WHERE cancellation IS NOT NULL),
done AS (SELECT * FROM customer_orders WHERE order_id IN (SELECT order_id FROM clean_orders
    WHERE cancellation IS NULL)),
open_items AS (SELECT * FROM customer_orders WHERE order_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM cancelled)),
normal AS (SELECT unnest({parse_list("r.toppings")}) AS topping_id
    FROM done d JOIN pizza_recipes r ON d.pizza_id = r.pizza_id),
n2 AS (SELECT topping_id, COUNT(*) AS n FROM normal GROUP BY topping_id),
ex AS (SELECT topping_id, COUNT(*) AS n FROM (SELECT unnest({parse_list("extras")}) AS topping_id
    FROM open_items) GROUP BY topping_id),
xc AS (SELECT topping_id, COUNT(*) AS n FROM (SELECT unnest({parse_list("exclusions")})
    AS topping_id FROM open_items) GROUP BY topping_id)
SELECT n2.topping_id, t.topping_name,
    CAST(n2.n + coalesce(ex.n, 0) - coalesce(xc.n, 0) AS BIGINT) AS quantity
FROM n2 LEFT JOIN ex ON n2.topping_id = ex.topping_id
LEFT JOIN xc ON n2.topping_id = xc.topping_id
LEFT JOIN pizza_toppings t ON n2.topping_id = t.topping_id
WHERE n2.n > 0 ORDER BY quantity DESC""")


def dl_ingredient_usage_full(spark: SparkSession, source) -> DataFrame:
    """Use of every topping over delivered items, extras outside recipes included.

    An exclusion counts only when the item's recipe has that topping (once per item).
    """
    src = open_source(spark, source)
    done = delivered_items(src, merged=True).select("pizza_id", "extras", "exclusions", "copies")
    recipes = _recipe_ids(src)
    per_pizza = done.groupBy("pizza_id").agg(F.sum("copies").alias("_items"))
    recipe_uses = (
        per_pizza.join(recipes, "pizza_id")
        .select(F.explode("recipe").alias("topping_id"), "_items")
        .groupBy("topping_id")
        .agg(F.sum("_items").alias("recipe_uses"))
    )
    extra_uses = _topping_counts(done, "extras", distinct=False).withColumnRenamed(
        "_n", "extra_uses"
    )
    removed = done.join(recipes, "pizza_id", "left").select(
        F.explode(
            F.array_intersect(
                lists.id_set(lists.parse_id_list(F.col("exclusions"))), F.col("recipe")
            )
        ).alias("topping_id"),
        "copies",
    )
    exclusion_uses = removed.groupBy("topping_id").agg(F.sum("copies").alias("exclusion_uses"))
    zero = F.lit(0).cast(T.LongType())
    out = (
        src.table("pizza_toppings")
        .join(recipe_uses, "topping_id", "left")
        .join(extra_uses, "topping_id", "left")
        .join(exclusion_uses, "topping_id", "left")
    )
    r, x, c = (F.coalesce(F.col(n), zero).cast(T.LongType()) for n in
               ("recipe_uses", "extra_uses", "exclusion_uses"))
    return out.select(
        "topping_id",
        "topping_name",
        r.alias("recipe_uses"),
        x.alias("extra_uses"),
        c.alias("exclusion_uses"),
        (r + x - c).alias("quantity"),
    )


INGREDIENT_USAGE_FULL_SQL = _with(f""", done AS (SELECT c.*, {parse_list("r.toppings")} AS recipe
    FROM customer_orders c LEFT JOIN pizza_recipes r ON c.pizza_id = r.pizza_id
    WHERE c.order_id IN (SELECT order_id FROM clean_orders WHERE cancellation IS NULL)),
ru AS (SELECT topping_id, COUNT(*) AS n FROM (SELECT unnest(recipe) AS topping_id FROM done)
    GROUP BY topping_id),
eu AS (SELECT topping_id, COUNT(*) AS n FROM (SELECT unnest({parse_list("extras")})
    AS topping_id FROM done) GROUP BY topping_id),
xu AS (SELECT topping_id, COUNT(*) AS n FROM (SELECT unnest(list_intersect(
    list_distinct({parse_list("exclusions")}), recipe)) AS topping_id FROM done)
    GROUP BY topping_id)
SELECT t.topping_id, t.topping_name, CAST(coalesce(ru.n, 0) AS BIGINT) AS recipe_uses,
    CAST(coalesce(eu.n, 0) AS BIGINT) AS extra_uses,
    CAST(coalesce(xu.n, 0) AS BIGINT) AS exclusion_uses,
    CAST(coalesce(ru.n, 0) + coalesce(eu.n, 0) - coalesce(xu.n, 0) AS BIGINT) AS quantity
FROM pizza_toppings t LEFT JOIN ru ON t.topping_id = ru.topping_id
LEFT JOIN eu ON t.topping_id = eu.topping_id LEFT JOIN xu ON t.topping_id = xu.topping_id""")


# ---------------------------------------------------------------- revenue


def dl_revenue(
    spark: SparkSession, source, prices: Mapping[int, int] = DEFAULT_PRICES,
    default: int = DEFAULT_PRICE,
) -> DataFrame:
    """Revenue from delivered items (NULL when nothing was delivered)."""
    items = delivered_items(open_source(spark, source), merged=True)
    return items.agg(F.sum(item_price(F.col("pizza_id"), prices, default) * F.col("copies")).alias("revenue"))


REVENUE_SQL = _with("""SELECT CAST(SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT)
    AS revenue FROM customer_orders WHERE order_id IN (SELECT order_id FROM clean_orders
    WHERE cancellation IS NULL)""")


def dl_revenue_with_extras(
    spark: SparkSession, source, per_extra: int = 1, prices: Mapping[int, int] = DEFAULT_PRICES,
    default: int = DEFAULT_PRICE,
) -> DataFrame:
    """Delivered revenue plus ``per_extra`` per extra topping.

    The extras sum is NULL when no delivered item has extras, and NULL propagates, so then
    the revenue is NULL too.
    """
    items = delivered_items(open_source(spark, source), merged=True)
    extras = lists.list_length(lists.parse_id_list(F.col("extras")))
    return items.agg(
        (
            F.sum(item_price(F.col("pizza_id"), prices, default) * F.col("copies"))
            + F.sum(extras * F.col("copies")) * per_extra
        ).cast(T.LongType()).alias("revenue")
    )


REVENUE_WITH_EXTRAS_SQL = _with(f"""SELECT CAST(SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END)
    + SUM(CASE WHEN len({parse_list("extras")}) > 0 THEN len({parse_list("extras")}) END)
    AS BIGINT) AS revenue
FROM customer_orders WHERE order_id IN (SELECT order_id FROM clean_orders
    WHERE cancellation IS NULL)""")


def dl_net_revenue(
    spark: SparkSession, source, per_km: Decimal = Decimal("0.30"),
    prices: Mapping[int, int] = DEFAULT_PRICES, default: int = DEFAULT_PRICE,
) -> DataFrame:
    """Delivered revenue less runner pay of ``per_km`` per kilometre, exact in decimals."""
    src = open_source(spark, source)
    revenue = delivered_items(src, merged=True).agg(
        F.sum(item_price(F.col("pizza_id"), prices, default) * F.col("copies"))
    ).scalar()
    pay = clean_orders(src).where(F.col("distance").isNotNull()).agg(
        F.sum(F.col("distance") * F.lit(Decimal(per_km)))
    ).scalar()
    return spark.range(1).select(
        (revenue.cast(T.DecimalType(20, 0)) - pay).cast(T.DecimalType(20, 2)).alias("amount")
    )


NET_REVENUE_SQL = _with("""SELECT CAST(
    (SELECT SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) FROM customer_orders
     WHERE order_id IN (SELECT order_id FROM clean_orders WHERE cancellation IS NULL))
  - (SELECT SUM(distance * 0.30) FROM clean_orders WHERE distance IS NOT NULL)
  AS DECIMAL(20,2)) AS amount""")


# ---------------------------------------------------------------- combined views


def _order_grain(src: TableSource, key: str) -> DataFrame:
    """Items reduced to (key, order) grain with the order's delivery status and revenue."""
    items = src.table("customer_orders").withColumn("order_date", F.to_date("order_time"))
    per_order = items.groupBy(key, "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(item_price(F.col("pizza_id"))).alias("_value"),
        F.min("order_time").alias("_first"),
        F.max("order_time").alias("_last"),
    )
    status = clean_orders(src).select(
        "order_id", F.col("cancellation").isNull().alias("_delivered")
    )
    return per_order.join(status, "order_id", "left").withColumn(
        "_delivered", F.coalesce(F.col("_delivered"), F.lit(False))
    )


def dl_customer_summary(spark: SparkSession, source) -> DataFrame:
    """One row per customer: orders, items, delivered items, delivered revenue, first and last."""
    grain = _order_grain(open_source(spark, source), "customer_id")
    return grain.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("_items").cast(T.LongType()).alias("items"),
        F.coalesce(F.sum(F.when(F.col("_delivered"), F.col("_items"))), F.lit(0))
        .cast(T.LongType())
        .alias("delivered_items"),
        F.coalesce(F.sum(F.when(F.col("_delivered"), F.col("_value"))), F.lit(0))
        .cast(T.LongType())
        .alias("revenue"),
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
    )


CUSTOMER_SUMMARY_SQL = _with("""SELECT c.customer_id, COUNT(DISTINCT c.order_id) AS orders,
    COUNT(*) AS items,
    COUNT(CASE WHEN o.cancellation IS NULL AND o.order_id IS NOT NULL THEN 1 END)
        AS delivered_items,
    CAST(coalesce(SUM(CASE WHEN o.cancellation IS NULL AND o.order_id IS NOT NULL THEN
        CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END END), 0) AS BIGINT) AS revenue,
    MIN(c.order_time) AS first_order, MAX(c.order_time) AS last_order
FROM customer_orders c LEFT JOIN clean_orders o ON c.order_id = o.order_id
GROUP BY c.customer_id""")


def dl_daily_volume(spark: SparkSession, source) -> DataFrame:
    """Daily orders, items, delivered orders and delivered revenue by order date."""
    grain = _order_grain(open_source(spark, source), "order_date")
    return grain.groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum("_items").cast(T.LongType()).alias("items"),
        F.count(F.when(F.col("_delivered") & F.col("order_id").isNotNull(), 1)).alias(
            "delivered_orders"
        ),
        F.coalesce(F.sum(F.when(F.col("_delivered"), F.col("_value"))), F.lit(0))
        .cast(T.LongType())
        .alias("revenue"),
    )


DAILY_VOLUME_SQL = _with("""SELECT CAST(c.order_time AS DATE) AS order_date,
    COUNT(DISTINCT c.order_id) AS orders, COUNT(*) AS items,
    COUNT(DISTINCT CASE WHEN o.cancellation IS NULL AND o.order_id IS NOT NULL
        THEN c.order_id END) AS delivered_orders,
    CAST(coalesce(SUM(CASE WHEN o.cancellation IS NULL AND o.order_id IS NOT NULL THEN
        CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END END), 0) AS BIGINT) AS revenue
FROM customer_orders c LEFT JOIN clean_orders o ON c.order_id = o.order_id
GROUP BY 1""")


def dl_runner_scorecard(spark: SparkSession, source) -> DataFrame:
    """One row per runner: volume, deliveries, success rate, distance, mean wait and speed."""
    src = open_source(spark, source)
    o = clean_orders(src)
    kmh = F.when(
        F.col("distance").isNotNull() & F.col("duration").isNotNull(),
        F.col("distance").cast(T.DoubleType()) / F.col("duration"),
    )
    per_runner = o.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("cancellation").isNull(), 1)).alias("delivered"),
        F.sum("distance").cast(T.DecimalType(20, 2)).alias("total_km"),
        F.avg(kmh).alias("mean_speed"),
    )
    waits = _wait_stats(src).select(
        "runner_id",
        rounded_ratio(F.col("_us"), F.col("_n") * MICROS_PER_MINUTE, 2)
        .cast(T.DecimalType(10, 2))
        .alias("mean_wait_minutes"),
    )
    return (
        src.table("runners")
        .select("runner_id")
        .join(per_runner, "runner_id", "left")
        .join(waits, "runner_id", "left")
        .select(
            "runner_id",
            F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.col("delivered"), F.lit(0)).alias("delivered"),
            F.when(F.col("orders") > 0, int_div(F.col("delivered") * 100, F.col("orders"))).alias(
                "percent"
            ),
            "total_km",
            "mean_wait_minutes",
            "mean_speed",
        )
    )


RUNNER_SCORECARD_SQL = _with(f""", {_WAITS},
wt AS (SELECT runner_id, {round_ratio("SUM(us)", "COUNT(us) * 60000000", 2, "DECIMAL(10,2)")}
    AS mean_wait_minutes FROM w GROUP BY runner_id),
agg AS (SELECT runner_id, COUNT(*) AS orders,
    COUNT(CASE WHEN cancellation IS NULL THEN 1 END) AS delivered,
    CAST(SUM(distance) AS DECIMAL(20,2)) AS total_km,
    AVG(CASE WHEN distance IS NOT NULL AND duration IS NOT NULL
        THEN CAST(distance AS DOUBLE) / duration END) AS mean_speed
    FROM clean_orders GROUP BY runner_id)
SELECT r.runner_id, coalesce(agg.orders, 0) AS orders, coalesce(agg.delivered, 0) AS delivered,
    CASE WHEN agg.orders > 0 THEN CAST(agg.delivered * 100 // agg.orders AS BIGINT) END AS percent,
    agg.total_km, wt.mean_wait_minutes, agg.mean_speed
FROM runners r LEFT JOIN agg ON r.runner_id = agg.runner_id
LEFT JOIN wt ON r.runner_id = wt.runner_id""")


WAIT_QUANTILES = (0.5, 0.9)


def dl_runner_wait_distribution(
    spark: SparkSession, source, quantiles: Sequence[float] = WAIT_QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Per runner: picked-up orders and the median and 90th percentile of the pickup wait.

    Waits are in minutes, each picked-up order counted once as in the mean-wait reports; the
    percentiles come from a mergeable quantile sketch, so a runner with a third of all orders
    is summarised map-side.
    """
    waits = _picked_up_waits(open_source(spark, source)).withColumn(
        "_minutes", F.col("_wait_us").cast(T.DoubleType()) / MICROS_PER_MINUTE
    )
    per_runner = waits.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_minutes", list(quantiles), accuracy).alias("_q"),
    )
    return per_runner.select(
        "runner_id",
        "orders",
        *[F.col("_q")[i].alias(f"p{round(q * 100)}_minutes") for i, q in enumerate(quantiles)],
    )
