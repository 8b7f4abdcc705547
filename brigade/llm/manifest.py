"""A Merkle tree over a dataset, with a proof for every row.

Rows are the leaves of one tree for each group; the roots of the groups are in turn the leaves of a
last tree. Every ``FAN`` consecutive nodes of a level have one parent, whose digest is the SHA-256 of
theirs. A row's proof holds the digests beside its way to the root, so anyone who has the row, the
proof and the root can check that the row is unchanged.

The tree is worked through forward in time. Nodes are labelled in the order in which they can be
digested, children before parents, and a priority queue ordered by label hands each parent the digests
of its children. Between tasks, Spark's shuffle is that queue: it sorts what is sent by label and
spills to disk. A task takes a run of consecutive nodes with all their ancestors over a few
levels, so a queue in memory holds one run at most, and what goes on shrinks by the size of a run each
time. A second sweep in reversed order hands the rest of the proof from each node to its children.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.llm.shared import new_folder, stored
from brigade.operators.ranking import global_row_number

FAN = 8
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_run(leaves: list[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest above a run of nodes, and what lies beside each node on the way there.

    The way of a node is a list of (digests to its left, digests to its right), one per level.
    """
    sizes = [len(leaves)]
    for _ in range(levels):
        sizes.append(-(-sizes[-1] // FAN))
    # Forward: labels are (level, place), and the queue gives all children of the next parent first.
    queue = [(0, place, leaf) for place, leaf in enumerate(leaves)]
    beside: dict[tuple[int, int], tuple[str, str]] = {}
    while queue[0][0] < levels:
        level, first, _ = queue[0]
        family = [heapq.heappop(queue)[2] for _ in range(min(FAN, sizes[level] - first))]
        for i in range(len(family)):
            beside[level, first + i] = "".join(family[:i]), "".join(family[i + 1 :])
        heapq.heappush(queue, (level + 1, first // FAN, digest(*family)))
    # Reversed: each node's way is its own step and then its parent's way.
    ways: list[list[tuple[str, str]]] = [[]]
    for level in range(levels - 1, -1, -1):
        ways = [[beside[level, place], *ways[place // FAN]] for place in range(sizes[level])]
    return queue[0][2], ways


def levels_above(nodes: int, most: int) -> int:
    """Levels between ``nodes`` nodes and the one above them all, ``most`` at most."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def _runs(nodes: DataFrame, levels: int):
    """The nodes of each tree in runs of consecutive ones, each all that lies below one node ``levels`` above."""
    return nodes.groupBy("tree", F.expr(f"place div {FAN**levels}").alias("run"))


def _digest_forest(nodes: DataFrame, most: int, folder: str, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Digest each tree of ``nodes`` (tree, place, size, digest) from its leaves to its root.

    Returns the nodes that each sweep began with, and the roots (tree, digest).
    """

    def up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        place, size = rows["place"][0].as_py(), rows["size"][0].as_py()
        levels = levels_above(size, most)
        top, _ = digest_run(rows["digest"].to_pylist(), levels)
        return pa.table({"tree": rows["tree"][:1], "place": [place // FAN**most], "size": [-(-size // FAN**levels)], "digest": [top]})

    sweeps = []
    while True:
        sweeps.append(nodes)
        runs = _runs(nodes.select("tree", "place", "size", "digest"), most)
        nodes = stored(runs.applyInArrow(up, "tree long, place long, size long, digest string"), folder, f"{name}-{len(sweeps)}")
        if nodes.where("size > 1").isEmpty():
            return sweeps, nodes.select("tree", "digest")


def _hand_down(sweeps: list[DataFrame], most: int, above: DataFrame) -> DataFrame:
    """The leaves of a forest with their proofs, given those of its roots (tree, run, subroot, proof)."""

    def down(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        if not rows.num_rows:
            return rows.append_column("subroot", pa.array([], pa.string())).append_column("proof", above["proof"][:0])
        _, ways = digest_run(rows["digest"].to_pylist(), levels_above(rows["size"][0].as_py(), most))
        rest = above["proof"][0].as_py()
        proofs = [[*({"before": a, "after": b} for a, b in way), *rest] for way in ways]
        subroot = pa.array([above["subroot"][0].as_py()] * len(ways), pa.string())
        return rows.append_column("subroot", subroot).append_column("proof", pa.array(proofs, above["proof"].type))

    for nodes in reversed(sweeps):
        schema = nodes.withColumns({"subroot": F.lit(None).cast("string"), "proof": F.lit(None).cast(PROOF)}).schema
        found = _runs(nodes, most).cogroup(above.groupBy("tree", "run")).applyInArrow(down, schema)
        above = found.select("tree", F.col("place").alias("run"), "subroot", "proof")
    return found


def prove_rows(rows: DataFrame, tree: str, order: str, leaf: str = "leaf", levels: int = 4) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: what shows that a row belongs to the dataset.

    ``leaf`` is the digest of each row (see :func:`row_digest`), ``tree`` names the group whose tree it
    belongs to, and rows of one tree are ordered by ``order``, then by ``leaf``; nulls come first and
    form a tree like any other value. ``proof`` has one entry for each level above the row: the digests
    that stand before and after its own (see :func:`fold_proof`). A task works through ``levels`` levels at a time, so it
    holds at most 8 to that power of nodes. Added columns replace columns of the
    same names. Without rows the result is empty.
    """
    folder = new_folder(rows.sparkSession, "manifest")
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(F.struct(*names).alias("row"), F.col(tree).alias("name"), F.col(order).alias("key"), F.col(leaf).alias("digest"))
    ordered = [F.asc_nulls_first("name"), F.asc_nulls_first("key"), F.asc("digest")]
    numbered, _ = global_row_number(stored(leaves, folder, "leaves"), ordered, name="number")
    trees = stored(numbered.groupBy("name").agg(F.min("number").alias("tree"), F.count("*").alias("size")), folder, "trees")
    same = numbered["name"].eqNullSafe(trees["name"])
    leaves = numbered.join(trees, same).select("tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "row")
    sweeps, subroots = _digest_forest(leaves, levels, folder, "level")

    # The roots of the trees, in the order of their names, are the leaves of the last tree.
    placed, count = global_row_number(subroots.withColumnRenamed("tree", "own"), [F.asc("own")], name="place")
    last = placed.select(F.lit(0).cast("long").alias("tree"), F.expr("place - 1").alias("place"), F.lit(count).cast("long").alias("size"), "digest", "own")
    tops, root = _digest_forest(last, levels, folder, "top")
    root = root.first()
    start = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.col("id").alias("run"), F.lit("").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    above = _hand_down(tops, levels, start)
    above = above.select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("run"), F.col("digest").alias("subroot"), "proof")
    found = _hand_down(sweeps, levels, above)
    return found.select("row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
