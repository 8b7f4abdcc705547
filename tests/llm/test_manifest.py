"""Dataset manifests against a plain tree built in memory, over rows that the tests make up."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brigade.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and each leaf's steps to it, level by level."""
    steps, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parents, members = [], []
        for first in range(0, len(leaves), 8):
            family = leaves[first : first + 8]
            for i in range(len(family)):
                for leaf in under[first + i]:
                    steps[leaf].append(("".join(family[:i]), "".join(family[i + 1 :])))
            parents.append(sha(*family))
            members.append(sum(under[first : first + 8], []))
        leaves, under = parents, members
    return leaves[0], steps


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513])
def test_a_run_equals_a_plain_tree(n):
    leaves = [sha(str(i)) for i in range(n)]
    root, ways = manifest.digest_run(leaves, manifest.levels_above(n, 4))
    assert (root, ways) == plain_tree(leaves)


@pytest.fixture
def rows(spark):
    """Groups of many sizes with null and odd names, null keys and repeated rows."""
    found = [(None, i, "x") for i in range(3)] + [("", 1, "x"), ("é", None, "a"), ("é", None, None), ("é", 5, "b"), ("é", 5, "b")]
    found += [(f"g{size}", i, str(i)) for size in (1, 8, 9, 70, 600) for i in range(size)]
    return spark.createDataFrame(found, "tree string, id long, root string").repartition(7)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs(rows, levels):
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.tree].append((r.id is not None, r.id or 0, sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.id, r.root)))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    want = []
    for name, top in zip(names, tops):
        for (*_, leaf), steps in zip(sorted(groups[name]), trees[name][1]):
            want.append((name or "", leaf, trees[name][0], root, sha(*(a + b for a, b in steps + top)), root))

    leaves = rows.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("root")))
    found = manifest.prove_rows(leaves, tree="tree", order="id", levels=levels)
    assert found.columns == ["tree", "id", "leaf", "subroot", "root", "proof"]
    proof = F.col("proof")
    got = found.select("tree", "leaf", "subroot", "root", manifest.proof_digest(proof), manifest.fold_proof(F.col("leaf"), proof))
    assert sorted((r[0] or "", *r[1:]) for r in got.collect()) == sorted(want)


def test_a_changed_row_does_not_fit_its_proof(rows):
    leaves = rows.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("root")))
    found = manifest.prove_rows(leaves, tree="tree", order="id")
    changed = manifest.row_digest(F.col("id") + 1, F.lit("other"))
    assert found.where(manifest.fold_proof(changed, F.col("proof")) == F.col("root")).count() == 0


def test_no_rows(rows):
    assert manifest.prove_rows(rows.limit(0).withColumn("leaf", F.lit("")), tree="tree", order="id").count() == 0
