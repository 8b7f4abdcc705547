"""The delivery service day by day: active customers, runners on the road, and what the kitchen makes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.lists import parse_id_list
from brigade.plans.delivery import clean_orders
from brigade.plans.sqltext import CLEAN_ORDERS_CTE, parse_list
from brigade.sources.catalog import open_source
from brigade.sources.storage import output_dir, read_table, write_table

# Sketches of 2**14 registers are off by 0.8 % on average.
SKETCH_BITS = 14


def store_customer_days(spark: SparkSession, source, path: str) -> DataFrame:
    """Store a summary of each day's customers: ``day`` and ``customers``, a sketch of their ids.

    A summary has a fixed size, however many customers the day had.
    """
    items = open_source(spark, source).table("customer_orders").where("order_time IS NOT NULL")
    days = items.groupBy(F.to_date("order_time").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
    write_table(days, path)
    return read_table(spark, path)


def customers_between(days: DataFrame, periods: Sequence[tuple[date, date]]) -> float:
    """About how many different customers ordered in any of some periods, first and last day included."""
    inside = F.lit(False)
    for first, last in periods:
        inside = inside | F.col("day").between(F.lit(first), F.lit(last))
    union = days.where(inside).agg(F.hll_union_agg("customers").alias("all"))
    return float(union.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0))).first()[0])


def _joined(days: DataFrame, sketch: str, steps: Sequence[int], last: DataFrame) -> DataFrame:
    """For each day, the union of the sketches of the days so many ``steps`` before it."""
    moved = days.select(F.explode(F.transform(F.array(*map(F.lit, steps)), lambda n: F.date_add("day", n))).alias("day"), sketch)
    return moved.join(F.broadcast(last), F.col("day") <= F.col("last")).groupBy("day").agg(F.hll_union_agg(sketch).alias("period"))


def dl_active_customers(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Daily, weekly and four-weekly active customers for every day, within about 3 percent.

    They are counted from one stored summary a day (see :func:`customers_between` for other periods), so
    a customer who orders on several days of a period counts once and no order is read twice.
    """
    out = (output or output_dir(spark, "dl_active_customers", source)).rstrip("/")
    days = store_customer_days(spark, source, f"{out}/customer_days")
    last = days.agg(F.max("day").alias("last"))
    weeks = _joined(days, "customers", range(7), last)
    # Four weeks are four times a week, the last of them ending on the day itself.
    months = _joined(weeks.withColumnRenamed("period", "week"), "week", range(0, 28, 7), last)
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))

    def count(sketches: DataFrame, sketch: str, name: str) -> DataFrame:
        return sketches.select("day", F.hll_sketch_estimate(sketch).cast("double").alias(name))

    found = calendar.join(count(days, "customers", "customers_1"), "day", "left")
    found = found.join(count(weeks, "period", "customers_7"), "day", "left").join(count(months, "period", "customers_28"), "day", "left")
    return found.fillna(0.0)


def dl_fleet_load(spark: SparkSession, source) -> DataFrame:
    """How many runners are out at the same moment at each day's peak, and when that is first reached.

    A runner with several deliveries at once counts once, and a delivery past midnight counts on each
    day it touches. Starts and ends are added up by the second before they are put in order, so a day
    has at most 86,400 of them, however many runners there are.
    """
    minute = F.expr("make_dt_interval(0, 0, duration, 0)")
    trips = clean_orders(open_source(spark, source)).where("runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration > 0")
    trips = trips.select("runner_id", F.col("pickup_time").alias("start"), (F.col("pickup_time") + minute).alias("end"))
    days = F.sequence(F.to_date("start"), F.to_date(F.expr("end - INTERVAL '1' SECOND")))
    trips = trips.select("runner_id", "start", "end", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    trips = trips.select("runner_id", "day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + F.expr("INTERVAL '1' DAY")).alias("end"))
    trips = trips.groupBy("runner_id", "day", "start").agg(F.max("end").alias("end"))

    # Only the part of a trip after all earlier ones of its runner adds to the number out.
    earlier = Window.partitionBy("runner_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    trips = trips.withColumn("busy", F.max("end").over(earlier))
    trips = trips.withColumn("start", F.greatest("start", "busy")).where("start < end")
    steps = trips.select("day", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("day", "at").agg(F.sum("step").alias("step"))
    out = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    peaks = steps.withColumn("out", out).groupBy("day").agg(F.max("out").alias("peak_runners"), F.min(F.struct((-F.col("out")).alias("n"), "at")).alias("first"))
    return peaks.select("day", "peak_runners", F.col("first.at").alias("peak_time"))


FLEET_LOAD_SQL = f"""WITH {CLEAN_ORDERS_CTE},
t AS (SELECT runner_id, pickup_time AS s, pickup_time + to_minutes(duration) AS e FROM clean_orders
    WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration > 0),
d AS (SELECT runner_id, s, e, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day FROM t),
c AS (SELECT runner_id, CAST(day AS DATE) AS day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM d),
n AS (SELECT a.day, a.s AS peak_time, COUNT(DISTINCT b.runner_id) AS runners
    FROM (SELECT DISTINCT day, s FROM c) a JOIN c b ON a.day = b.day AND b.s <= a.s AND a.s < b.e GROUP BY a.day, a.s)
SELECT day, runners AS peak_runners, peak_time FROM n
QUALIFY row_number() OVER (PARTITION BY day ORDER BY runners DESC, peak_time) = 1"""


def dl_kitchen_tickets(spark: SparkSession, source) -> DataFrame:
    """The toppings that the kitchen puts on every ordered item, after exclusions and extras.

    An exclusion takes one portion of a topping off, if the recipe has it. Items are not shuffled: the
    menu is small and goes to them.
    """
    src = open_source(spark, source)
    named = src.table("pizza_toppings").where("topping_name IS NOT NULL")
    names = named.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar()
    recipes = src.table("pizza_recipes").select(F.col("pizza_id").alias("_recipe"), parse_id_list(F.col("toppings")).alias("_base"))
    products = src.table("pizza_names").select(F.col("pizza_id").alias("_product"), "pizza_name")
    items = src.table("customer_orders").select("order_id", "pizza_id", "exclusions", "extras")
    items = items.join(products, F.col("pizza_id") == F.col("_product"), "left").join(recipes, F.col("pizza_id") == F.col("_recipe"), "left")

    def ids(parsed):
        return F.coalesce(parsed, F.array().cast("array<int>"))

    items = items.select(
        "*", names.alias("_names"), ids(F.col("_base")).alias("_in"), ids(parse_id_list(F.col("extras"))).alias("_more"),
        ids(parse_id_list(F.col("exclusions"))).alias("_less"),
    )

    def portions(topping):
        both = F.concat("_in", "_more")
        taken = F.when(F.array_contains("_less", topping) & F.array_contains("_in", topping), 1).otherwise(0)
        return F.size(F.filter(both, lambda other: other == topping)) - taken

    known = F.filter(F.array_sort(F.array_distinct(F.concat("_in", "_more"))), lambda topping: F.try_element_at("_names", topping).isNotNull())
    toppings = F.flatten(F.transform(known, lambda topping: F.array_repeat(F.try_element_at("_names", topping), portions(topping))))
    return items.select("order_id", "pizza_id", "pizza_name", "exclusions", "extras", toppings.alias("toppings"))


KITCHEN_TICKETS_SQL = f"""WITH i AS (SELECT row_number() OVER () AS n, * FROM customer_orders),
r AS (SELECT pizza_id, {parse_list("toppings")} AS base FROM pizza_recipes),
p AS (SELECT i.n, unnest(r.base) AS id, 1 AS portions FROM i JOIN r ON i.pizza_id = r.pizza_id
    UNION ALL SELECT n, unnest({parse_list("extras")}), 1 FROM i
    UNION ALL SELECT n, id, -1 FROM (SELECT i.n, unnest(list_distinct({parse_list("i.exclusions")})) AS id, r.base
        FROM i JOIN r ON i.pizza_id = r.pizza_id) WHERE list_contains(base, id)),
s AS (SELECT n, id, SUM(portions) AS portions FROM p GROUP BY n, id),
u AS (SELECT s.n, s.id, t.topping_name, unnest(generate_series(1, CAST(s.portions AS BIGINT))) FROM s
    JOIN pizza_toppings t ON s.id = t.topping_id WHERE t.topping_name IS NOT NULL AND s.portions > 0),
l AS (SELECT n, list(topping_name ORDER BY id) AS toppings FROM u GROUP BY n)
SELECT i.order_id, i.pizza_id, x.pizza_name, i.exclusions, i.extras, coalesce(l.toppings, []) AS toppings
FROM i LEFT JOIN l ON i.n = l.n LEFT JOIN pizza_names x ON i.pizza_id = x.pizza_id"""
