"""Values carried from row to row, best rows of groups, and the ends of long chains. Rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from brigade.operators.hierarchy import chain_ends
from brigade.operators.neighbours import as_of, best_of_each, last_before, next_lower
from oracle import normalized_rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_last_value_before_each_row(spark, partitions):
    rng = random.Random(4)
    # One group holds half of the rows, and long runs have no value.
    rows = [(rng.choice(["hot", "hot", "hot", None, "b", "c"]), i, i if rng.random() < 0.1 else None) for i in range(500)]
    rows += [("empty", i, None) for i in range(50)]
    rng.shuffle(rows)
    found = last_before(spark.createDataFrame(rows, "name string, at int, v int"), ["name"], [F.asc("at")], "v", "last", partitions)
    last, want = {}, []
    for name, at, v in sorted(rows, key=lambda r: r[1]):
        want.append((name, at, v, last.get(name)))
        last[name] = last.get(name) if v is None else v
    assert normalized_rows(found.collect()) == normalized_rows(want)


def test_next_lower_value(spark):
    values = [5] * 300 + [9, 9, 1, None, None, 2**40, -3]
    found = next_lower(spark.createDataFrame([(v,) for v in values], "v long"), "v", "lower")
    known = [v for v in values if v is not None]
    want = [(v, max((x for x in known if v is not None and x < v), default=None)) for v in values]
    assert normalized_rows(found.collect()) == normalized_rows(want)


def test_state_in_force(spark):
    rng = random.Random(8)
    keys = [1, 1, 1, 1, 2, 3, None]
    states = [(n, rng.choice(keys), rng.randrange(60), f"s{n}") for n in range(150)]
    rows = [(n, rng.choice([*keys, 4]), rng.choice([None, *range(60)]), "x") for n in range(200)]
    rows += rows[:5]
    found = as_of(
        spark.createDataFrame(rows, "n int, key int, at int, state string"), spark.createDataFrame(states, "n int, key int, since int, state string"),
        "key", "at", "since", ["n"], "state", "in_force",
    )
    want = []
    for row in rows:
        _, key, at, _ = row
        before = [(since, n, state) for n, k, since, state in states if k is not None and k == key and at is not None and since <= at]
        want.append((*row, max(before)[2] if before else None))
    assert normalized_rows(found.collect()) == normalized_rows(want)


def test_best_rows_are_chosen_before_they_are_shuffled(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 0).otherwise(F.col("id") % 9).alias("team"), (F.col("id") % 50).alias("pay"), "id")
    found = best_of_each(rows, "team", [F.desc("pay"), F.asc("id")], 3, "place")
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.team, []).append((-r.pay, r.id))
    want = [(team, -pay, i, place) for team, group in groups.items() for place, (pay, i) in enumerate(sorted(group)[:3], 1)]
    assert normalized_rows(found.collect()) == normalized_rows(want)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")


def test_chain_ends(spark, monkeypatch):
    chain = [(i, i - 1) for i in range(1, 10_001)] + [(0, None)]
    odd = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -99), (-6, -5), (-7, -7), (-8, None), (-8, None), (None, 3)]
    rounds = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    found = {r.n: tuple(r)[1:] for r in chain_ends(spark.createDataFrame(chain + odd, "n int, p int"), "n", "p").collect()}
    assert len(rounds) < 20
    assert found == {i: (0, i, "root") for i in range(10_001)} | {
        -1: (None, None, "cycle"), -2: (None, None, "cycle"), -3: (None, None, "cycle"), -4: (None, None, "cycle"),
        -5: (-5, 0, "missing"), -6: (-5, 1, "missing"), -7: (None, None, "cycle"), -8: (-8, 0, "root"),
    }
