"""Trees stored as adjacency lists (each row names its parent; a root's parent is NULL).

A tree is walked one level at a time: the current frontier is joined to the rows whose parent
it holds. Each level is counted as it is materialized, so the next join knows the frontier's
exact size: a frontier of at most ``broadcast_rows`` rows is broadcast and the child rows
stream past it where they lie, with no shuffle; a larger one goes through a shuffle join,
whose skewed keys (a manager with a huge team) adaptive execution splits. Every level is
checkpointed, so lineage stays one level deep and a lost executor recomputes at most one
step. Depth is not capped: the walk ends when a level is empty.

With unique node ids every node has one parent row, so a walk from the roots reaches each
node at most once and can never enter a cycle. Cycles and nodes below a missing parent are
simply never reached; :func:`unreachable_nodes` names them and says why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.sources.storage import checkpoint_dir


# Largest frontier (in rows) sent whole to every task instead of shuffling the child rows; a
# session can change it with the setting below.
BROADCAST_ROWS = 500_000
BROADCAST_ROWS_SETTING = "brigade.frontier.broadcast.rows"


class HierarchyTooDeep(RuntimeError):
    """Raised when a walk exceeds the depth a caller allows, or loops through repeated ids."""


def walk_down(
    nodes: DataFrame,
    starts: DataFrame,
    node: str,
    parent: str,
    carry: Sequence[str] = (),
    with_path: bool = False,
    max_depth: int | None = None,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Every node reachable downward from ``starts``, with its level and start node.

    ``nodes`` holds the whole adjacency list (``node``, ``parent`` and any other columns);
    ``starts`` is a subset of it at level 0. The result has the node's columns plus
    ``level`` (int), ``root_id`` (the start at the top of its chain), ``parent_<c>`` for each
    column ``c`` in ``carry`` (the parent's value, NULL at level 0) and, with ``with_path``,
    ``path``: the node ids from the start down to the node.
    """
    checkpoint_dir(nodes.sparkSession)
    if broadcast_rows is None:
        broadcast_rows = int(
            nodes.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
        )
    types = dict(nodes.dtypes)
    node_type = types[node]
    cols = nodes.columns
    frontier, size = _materialize(
        starts.select(
            *cols,
            F.lit(0).cast(T.IntegerType()).alias("level"),
            F.col(node).alias("root_id"),
            *[F.lit(None).cast(types[c]).alias(f"parent_{c}") for c in carry],
            *([F.array(F.col(node)).alias("path")] if with_path else []),
        )
    )
    children = nodes.where(F.col(parent).isNotNull())
    # With unique ids a walk yields each row at most once; more rows than the input holds
    # means repeated ids lead the walk around a loop, which would never end.
    rows_in = nodes.count()
    produced = size
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise HierarchyTooDeep(f"hierarchy deeper than {max_depth} levels")
        step = frontier.select(
            F.col(node).alias("_up"),
            F.col("root_id"),
            *[F.col(c).alias(f"_carry_{c}") for c in carry],
            *([F.col("path").alias("_path")] if with_path else []),
        )
        if size <= broadcast_rows:
            step = F.broadcast(step)
        joined = children.join(step, children[parent] == step["_up"], "inner")
        nxt, size = _materialize(
            joined.select(
                *[children[c] for c in cols],
                F.lit(depth).cast(T.IntegerType()).alias("level"),
                F.col("root_id").cast(node_type),
                *[F.col(f"_carry_{c}").alias(f"parent_{c}") for c in carry],
                *(
                    [F.concat(F.col("_path"), F.array(children[node])).alias("path")]
                    if with_path
                    else []
                ),
            )
        )
        if size == 0:
            break
        produced += size
        if produced > rows_in:
            raise HierarchyTooDeep("repeated ids lead the walk around a loop")
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def _materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute a level once, checkpoint it (cutting lineage) and return it with its size."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    size = cached.count()
    if size == 0:
        cached.unpersist()
        return cached, 0
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved, size


def walk_forest(
    nodes: DataFrame,
    node: str,
    parent: str,
    carry: Sequence[str] = (),
    with_path: bool = False,
    max_depth: int | None = None,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """:func:`walk_down` from every root (a row whose parent is NULL)."""
    roots = nodes.where(F.col(parent).isNull())
    return walk_down(nodes, roots, node, parent, carry, with_path, max_depth, broadcast_rows)


def unreachable_nodes(nodes: DataFrame, node: str, parent: str, reachable: DataFrame) -> DataFrame:
    """Nodes no root reaches, with ``reason`` 'orphan' or 'cycle'.

    An unreachable node whose parent id belongs to no node heads an orphaned branch; a walk
    down from those heads, inside the unreachable part, finds every node whose upward chain
    ends at a missing parent. Whatever is left climbs into a loop: a cycle, or a branch
    hanging below one.
    """
    edges = nodes.select(node, parent)
    lost = edges.join(reachable.select(node), node, "left_anti").checkpoint(eager=True)
    ids = edges.select(F.col(node).alias("_id"))
    heads = lost.join(ids, lost[parent] == ids["_id"], "left_anti")
    orphaned = walk_down(lost, heads, node, parent).select(node, parent)
    cycles = lost.join(orphaned.select(node), node, "left_anti")
    return orphaned.withColumn("reason", F.lit("orphan")).unionByName(
        cycles.withColumn("reason", F.lit("cycle"))
    )


def subtree_totals(walked: DataFrame, node: str, amount: str) -> DataFrame:
    """Per node: descendants (itself excluded) and the sum of ``amount`` over its subtree.

    Each node is credited to every ancestor on its path, so the work is the number of nodes
    times the depth; map-side partial aggregation keeps the roots, which collect credit from
    everything below them, from becoming a hot key.
    """
    credited = walked.select(F.explode("path").alias("_ancestor"), F.col(amount))
    totals = credited.groupBy("_ancestor").agg(
        (F.count(F.lit(1)) - 1).alias("subtree_size"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(T.LongType()).alias("subtree_salary"),
    )
    return totals.withColumnRenamed("_ancestor", node)


def chain_ends(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Where the chain of parents above each node ends: ``top``, ``steps`` and ``ends``.

    ``ends`` is 'root' if the chain ends at a node without a parent, 'missing' if it ends at one whose
    parent is not in the table, and 'cycle' if it never ends; ``top`` is that last node, ``steps`` away,
    and both are NULL for a cycle.

    Every node points to a node above it, at first its parent. Each round it takes over the pointer of
    the node it points to, which doubles its reach, so rounds grow with the logarithm of the depth: a
    chain of 10,000 takes 14. A round in which no chain ends leaves only cycles. Rows that repeat a node
    count as one, with the smallest of its parents; rows without a node are left out.
    """
    checkpoint_dir(nodes.sparkSession)
    links = nodes.where(F.col(node).isNotNull()).groupBy(F.col(node).alias("id")).agg(F.min(parent).alias("up"))
    ids = links.select(F.col("id").alias("known"))
    ends = F.when(F.col("up").isNull(), "root").when(F.col("known").isNull(), "missing")
    links = links.join(ids, F.col("up") == F.col("known"), "left").select("id", "up", ends.alias("ends"))
    over = F.col("ends").isNotNull()
    # ``up`` is the node pointed to, and the last one of the chain once its end is known.
    links = links.select("id", F.when(over, F.col("id")).otherwise(F.col("up")).alias("up"), F.when(over, 0).otherwise(1).alias("steps"), "ends")
    links = links.checkpoint()
    left, before = links.where("ends IS NULL").count(), None
    while left and left != before:
        above = links.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("ends").alias("_ends"))
        moved = links.where("ends IS NULL").join(above, F.col("up") == F.col("_id"))
        moved = moved.select("id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_ends").alias("ends"))
        links = links.where("ends IS NOT NULL").unionByName(moved).checkpoint()
        left, before = links.where("ends IS NULL").count(), left
    over = F.col("ends").isNotNull()
    return links.select(
        F.col("id").alias(node), F.when(over, F.col("up")).alias("top"), F.when(over, F.col("steps")).alias("steps"),
        F.coalesce("ends", F.lit("cycle")).alias("ends"),
    )
