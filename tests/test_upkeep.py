"""Planning analyses, upkeep jobs and the fact table kept from the feeds."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from brigade.plans import insights, upkeep
from brigade.sources.catalog import TableSource
from brigade.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS, STATUS_FEED
from brigade.streaming import orders, partials
from oracle import assert_same, duckdb_over, normalized_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("report, sql", [
    (insights.dl_customer_retention, insights.CUSTOMER_RETENTION_SQL),
    (insights.dl_misread_cancellations, insights.MISREAD_CANCELLATIONS_SQL),
    (insights.dl_monthly_statement, insights.MONTHLY_STATEMENT_SQL),
    (upkeep.dl_order_status_history, upkeep.ORDER_STATUS_HISTORY_SQL),
    (upkeep.geo_clean_locations, upkeep.CLEAN_LOCATIONS_SQL),
    (upkeep.hr_load_checked, upkeep.LOAD_CHECKED_SQL),
    (upkeep.publish_databases, upkeep.PUBLISH_DATABASES_SQL),
])
def test_matches_its_statement(spark, odd_dir, report, sql):
    extra = {} if report.__module__ == insights.__name__ else {"output": fresh()}
    assert assert_same(report(spark, odd_dir, **extra), duckdb_over(odd_dir), sql)


def items(spark, rows):
    """Order items as (order, customer, product, extras, time); made up for the test."""
    rows = [(o, c, p, None, x, t) for o, c, p, x, t in rows]
    return spark.createDataFrame(rows, CUSTOMER_ORDERS.struct)


def test_basket_rules_equal_a_count_of_every_set(spark):
    baskets = [(1, 2, 3)] * 3 + [(1, 2)] * 4 + [(2, 4)] * 1 + [(3,)] * 92
    rows = [(n, 1, p, None, None) for n, basket in enumerate(baskets) for p in basket + basket[:1]]
    rows += [(None, 1, 1, None, None), (500, 1, None, None, None)]
    found = insights.dl_basket_rules(spark, TableSource.from_frames(spark, {"customer_orders": items(spark, rows)}))
    held = Counter(s for basket in baskets for n in range(1, 4) for s in combinations(basket, n))
    total = len(baskets)
    want = [
        (rest, p, held[s], held[s] / held[rest], held[s] / held[rest] / (held[(p,)] / total))
        for s in held if len(s) > 1 and held[s] * 100 >= total
        for p in s for rest in [tuple(x for x in s if x != p)]
    ]
    assert normalized_rows(found.collect()) == normalized_rows(want)
    assert ((2,), 4) in {(tuple(r[0]), r[1]) for r in found.collect()}  # exactly one percent


def test_monthly_statement_by_hand(spark):
    may, june = dt.datetime(2021, 5, 31, 23, 59), dt.datetime(2021, 6, 1)
    bought = items(spark, [(1, 1, 1, "4, 4", june), (1, 1, 2, "", may), (2, 1, 1, "5", june), (9, 1, 1, "5", june)])
    statuses = spark.createDataFrame(
        [(1, 7, "null", "10km", None, "null"), (2, 7, None, "1.5", None, "Customer Cancellation"), (3, 7, None, None, None, None)],
        RUNNER_ORDERS.struct,
    )
    found = insights.dl_monthly_statement(
        spark, TableSource.from_frames(spark, {"customer_orders": bought, "runner_orders": statuses})
    )
    assert {tuple(r) for r in found.collect()} == {
        (dt.date(2021, 5, 1), 1, 22, 2, Decimal("3.000"), Decimal("21.000")),
        (dt.date(2021, 6, 1), 0, 0, 0, Decimal("0.450"), Decimal("-0.450")),
        (None, 1, 0, 0, Decimal("0.000"), Decimal("0.000")),
    }


def test_history_ignores_respelled_statuses_and_keeps_returns(spark):
    at = [dt.datetime(2023, 1, 1, hour) for hour in range(5)]
    rows = [
        (2, 1, at[1], 7, None, "20.0 km", "null", None),
        (1, 1, at[0], 7, "null", "20km", None, "null"),  # the same, spelled differently
        (3, 1, at[2], 8, None, "20km", None, None),
        (4, 1, at[2], 7, None, "20km", None, None),
    ]
    source = TableSource.from_frames(spark, {"status_feed": spark.createDataFrame(rows, STATUS_FEED.struct)})
    found = upkeep.dl_order_status_history(spark, source, fresh()).orderBy("version")
    assert [tuple(r)[:5] for r in found.collect()] == [
        (1, 1, at[0], at[2], 7), (1, 2, at[2], at[2], 8), (1, 3, at[2], None, 7),
    ]


def test_order_facts_do_not_depend_on_batches_or_restarts(spark, odd_dir, monkeypatch):
    """Feeds cut into files, one of which arrives only after the first run has ended."""
    monkeypatch.setattr(partials, "MERGE_AFTER", 2)
    folder, out = fresh(), fresh()
    for name in ("runner_orders", "customer_orders"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    feeds = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("status_feed", "item_feed")}
    piece = F.pmod(F.xxhash64(F.lit(3), "order_id", F.struct("*")), F.lit(3))
    for part in (0, 1):
        for name, feed in feeds.items():
            feed.where(piece == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    orders.keep_order_facts(spark, folder, out, files_per_batch=1, orders_per_range=5000)
    for name, feed in feeds.items():
        feed.where(piece == 2).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for _ in range(2):  # the second time there is nothing new
        found = orders.keep_order_facts(spark, folder, out, files_per_batch=1, orders_per_range=5000)
        assert_same(found, duckdb_over(odd_dir), orders.ORDER_FACTS_FROM_FEEDS_SQL)


def test_columns_with_many_values_are_counted_in_scans_of_their_own():
    half = upkeep.VALUES_AT_ONCE // 2
    estimates = {"id": 3 * half, "kind": 8, "day": half, "email": half + 1, "note": 0}
    assert upkeep.counted_together(estimates) == [["note", "kind", "day"], ["email"], ["id"]]
    assert upkeep.counted_together({"id": 3 * half}) == [["id"]]


def test_column_profile_is_exact_however_columns_are_counted(spark, monkeypatch):
    # Made-up rows: one comes twice, and texts differ only by case or a space.
    rows = [(1, "a", None), (1, "a", None), (2, "A", None), (3, "a ", None), (None, "", None), (None, None, None)]
    table = spark.createDataFrame(rows, "id int, name string, note string")
    want = [("id", 1, 6, 2, 3), ("name", 2, 6, 1, 4), ("note", 3, 6, 6, 0)]
    for limit in (0, 3, 100):
        monkeypatch.setattr(upkeep, "VALUES_AT_ONCE", limit)
        found = upkeep.column_profile(table, {"id": 3, "name": 4, "note": 0})
        assert sorted(map(tuple, found.collect())) == want
    assert sorted(map(tuple, upkeep.column_profile(table.where("false")).collect())) == [(c, i, 0, 0, 0) for c, i, *_ in want]
