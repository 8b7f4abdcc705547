"""Tree walks on forests with orphans, cycles, self-loops and a chain deeper than 100."""

import random

import pytest
from pyspark.sql import functions as F

from brigade.operators.hierarchy import (
    HierarchyTooDeep,
    subtree_totals,
    unreachable_nodes,
    walk_forest,
)
from brigade.plans import org
from brigade.sources.catalog import TableSource


def brute_force(rows):
    """Level and root of every reachable node, found by climbing each chain in Python."""
    parent = {i: p for i, p, _ in rows}
    out = {}
    for node in parent:
        seen, chain, cur = set(), [], node
        while cur is not None and cur in parent and cur not in seen:
            seen.add(cur)
            chain.append(cur)
            cur = parent[cur]
        if cur is None:
            out[node] = (len(chain) - 1, chain[-1], list(reversed(chain)))
    return out


@pytest.fixture(scope="module")
def forest(spark):
    rng = random.Random(3)
    rows = [(1, None, 100), (2, None, 200), (3, None, None)]
    for i in range(4, 400):
        rows.append((i, rng.randint(1, i - 1), rng.choice([1000, 2000, None])))
    # A chain deeper than 100 levels under root 3.
    prev = 3
    for i in range(1000, 1110):
        rows.append((i, prev, 10))
        prev = i
    rows += [
        (500, 9999, 1), (501, 500, 1),  # an orphaned branch: 9999 does not exist
        (600, 601, 1), (601, 600, 1), (602, 601, 1),  # a two-cycle with a branch below it
        (700, 701, 1), (701, 702, 1), (702, 700, 1),  # a three-cycle
        (800, 800, 1),  # manages itself
    ]
    return rows, spark.createDataFrame(rows, "id long, parent long, salary int")


@pytest.fixture(scope="module")
def walked(forest):
    _, df = forest
    return walk_forest(df, "id", "parent", carry=["salary"], with_path=True)


def test_levels_roots_and_paths_match_brute_force(forest, walked):
    rows, _ = forest
    got = walked.collect()
    want = brute_force(rows)
    assert {r["id"]: (r["level"], r["root_id"], r["path"]) for r in got} == {
        k: (lv, root, path) for k, (lv, root, path) in want.items()
    }
    assert max(r["level"] for r in got) >= 110


def test_broadcast_and_shuffled_frontiers_agree(forest):
    _, df = forest
    shallow = df.where((F.col("id") < 1000) | (F.col("id") >= 1110))
    broadcast = walk_forest(shallow, "id", "parent", with_path=True)
    shuffled = walk_forest(shallow, "id", "parent", with_path=True, broadcast_rows=0)
    assert broadcast.count() > 300
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())


def test_child_level_is_parent_level_plus_one(walked):
    levels = walked.select(F.col("id").alias("pid"), F.col("level").alias("plevel"))
    joined = walked.join(levels, walked["parent"] == levels["pid"])
    assert joined.where(F.col("level") != F.col("plevel") + 1).count() == 0


def test_unreachable_nodes_and_reasons(forest, walked):
    _, df = forest
    reachable = walked
    lost = {r["id"]: r["reason"] for r in unreachable_nodes(df, "id", "parent", reachable).collect()}
    assert lost == {
        500: "orphan", 501: "orphan", 600: "cycle", 601: "cycle", 602: "cycle",
        700: "cycle", 701: "cycle", 702: "cycle", 800: "cycle",
    }
    assert reachable.count() + len(lost) == df.count()


def test_subtree_totals_match_brute_force(forest, walked):
    rows, _ = forest
    totals = {r["id"]: (r["subtree_size"], r["subtree_salary"])
              for r in subtree_totals(walked, "id", "salary").collect()}
    want = brute_force(rows)
    salary = {i: s for i, _, s in rows}
    expect = {}
    for node, (_, _, path) in want.items():
        for anc in path:
            size, pay = expect.get(anc, (-1, 0))
            expect[anc] = (size + 1, pay + (salary[node] or 0))
    assert totals == expect
    roots = [n for n, (lv, _, _) in want.items() if lv == 0]
    assert sum(totals[r][0] + 1 for r in roots) == len(want)


def test_depth_limit_raises_instead_of_truncating(forest):
    _, df = forest
    with pytest.raises(HierarchyTooDeep):
        walk_forest(df, "id", "parent", max_depth=20)


def test_management_tree_names(spark):
    # Made-up staff for this test.
    rows = [
        (1, "Ada", "Byron", None), (2, "Bo", None, 1), (3, "Cy", "Dee", 2), (4, "Di", "Eve", 9),
    ]
    e = spark.createDataFrame(rows, "employee_id long, first_name string, last_name string, "
                                    "manager_id long")
    src = TableSource.from_frames(spark, {"employees": e})
    got = {r["employee_id"]: tuple(r) for r in org.hr_management_tree(spark, src).collect()}
    assert got == {
        1: (1, None, "Ada Byron", None, 0),
        2: (2, 1, None, "Ada Byron", 1),
        3: (3, 2, "Cy Dee", None, 2),
    }
    anomalies = org.hr_hierarchy_anomalies(spark, src).collect()
    assert [tuple(r) for r in anomalies] == [(4, 9, "orphan")]


def test_repeated_ids_that_loop_raise(spark):
    # Made-up rows: id 1 appears twice, once as a root and once below its own report.
    df = spark.createDataFrame([(1, None), (2, 1), (1, 2)], "id long, parent long")
    with pytest.raises(HierarchyTooDeep):
        walk_forest(df, "id", "parent")
