"""Misspelled texts and the known texts they stand for. All of them are made up."""

import random

import pytest

from brigade.functions.cleaning import CANCELLATION_REASONS
from brigade.operators.matching import nearest_known
from brigade.plans import insights
from brigade.sources.catalog import TableSource
from brigade.sources.schemas import RUNNER_ORDERS
from oracle import assert_same, duckdb_over, normalized_rows


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def texts(spark, found):
    return spark.createDataFrame([(t,) for t in found], "t string")


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_equals_a_comparison_with_every_known_text(spark, max_edits):
    rng = random.Random(max_edits)

    def some(n):
        return ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(n)]

    known, values = some(40), some(150)
    want = []
    for value in set(values):
        far = {k: edits_between(value, k) for k in known}
        least = min(far.values())
        nearest = [k for k in far if far[k] == least] if least <= max_edits else []
        want.append((value, nearest[0] if len(nearest) == 1 else None, least if nearest else None, len(nearest)))
    found = nearest_known(texts(spark, [*values, None]), texts(spark, [*known, None]), max_edits)
    assert normalized_rows(found.collect()) == normalized_rows(want)


def test_empty_tables(spark):
    none, some = texts(spark, []), texts(spark, ["a"])
    assert nearest_known(none, some, 2).count() == 0
    assert [tuple(r) for r in nearest_known(some, none, 2).collect()] == [("a", None, None, 0)]


def test_spellings_of_cancellations(spark):
    written = ["Custmer Cancelation"] * 3 + [" RESTAURANT  cancellation ", "Cancelled by fire", "null", "", " ", None, *CANCELLATION_REASONS]
    orders = spark.createDataFrame([(n, 1, None, None, None, c) for n, c in enumerate(written)], RUNNER_ORDERS.struct)
    found = insights.dl_cancellation_spellings(spark, TableSource.from_frames(spark, {"runner_orders": orders}))
    assert normalized_rows(found.collect()) == normalized_rows([
        ("Custmer Cancelation", "Customer Cancellation", 2, 1, 3),
        (" RESTAURANT  cancellation ", "Restaurant Cancellation", 0, 1, 1),
        ("Cancelled by fire", None, None, 0, 1),
    ])


def test_spellings_match_their_statement(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        assert assert_same(insights.dl_cancellation_spellings(spark, folder), duckdb_over(folder), insights.CANCELLATION_SPELLINGS_SQL)
