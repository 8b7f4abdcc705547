"""Values from the row before, and the best rows of each group, without gathering a group in one task.

A window over a whole table, or over a group that holds a third of it, sorts all of that in one task.
:func:`last_before` sorts the rows into ranges instead. Each range looks back within itself and takes
what its first rows need from the last value of the ranges before it, one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.sources.storage import checkpoint_dir


def last_before(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """``rows`` with ``name``: the last non-null ``value`` of the rows before each one in its group.

    ``order`` must order the rows of a group fully wherever their values differ. Nulls in ``group``
    make one group. Only the columns needed later should be passed in, since all are sorted.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [*[F.asc_nulls_first(c) for c in group], *order]
    ordered = rows.repartitionByRange(ranges, *by).sortWithinPartitions(*by).checkpoint()
    held = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group)], F.col(value).alias("v"))
    placed = ordered.select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at"),
        F.when(F.col(value).isNotNull(), held).alias("_held"),
    )
    # The last value of every range; ranges without one pass on that of the range before.
    ends = placed.groupBy("_range").agg(F.max_by("_held", F.when(F.col("_held").isNotNull(), F.col("_at"))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col("_range").alias("_next"), F.last("_end", ignorenulls=True).over(earlier).alias("_end"))
    inside = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("_own", F.last("_held", ignorenulls=True).over(inside))
    found = found.join(F.broadcast(ends), F.col("_range") == F.col("_next")).withColumn("_last", F.coalesce("_own", "_end"))
    same = F.lit(True)
    for i, c in enumerate(group):
        same = same & F.col(f"_last.g{i}").eqNullSafe(F.col(c))
    return found.select(*rows.columns, F.when(same, F.col("_last.v")).alias(name))


def next_lower(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the highest ``value`` in the table that is lower than the row's own.

    Rows with a null value, and those with the lowest one, get null. Only the different values are
    sorted, so a value that many rows share costs no more than any other.
    """
    values = rows.where(F.col(value).isNotNull()).select(F.col(value).alias("_value")).distinct()
    steps = last_before(values, [], [F.asc("_value")], "_value", name)
    return rows.join(steps, F.col(value) == F.col("_value"), "left").drop("_value")


def as_of(
    rows: DataFrame, states: DataFrame, key: str, at: str, since: str, order: Sequence[str], state: str, name: str
) -> DataFrame:
    """``rows`` with ``name``: the ``state`` in force for their key at the time ``at``.

    That is the state of the same key with the greatest ``since`` not after ``at``, and among equals the
    greatest by ``order``. Rows without a key or a time, or with no such state, get null. Rows and states
    are merged in order of time, so no row is paired with more than one state.
    """
    rank = [f"_order{i}" for i in range(len(order))]
    types = {c: states.schema[c].dataType for c in order}
    left = rows.select(
        F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_time"), F.lit(1).alias("_kind"),
        *[F.lit(None).cast(types[c]).alias(r) for c, r in zip(order, rank)], F.lit(None).cast(states.schema[state].dataType).alias("_state"),
    )
    right = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), F.col(key).alias("_key"), F.col(since).alias("_time"),
        F.lit(0).alias("_kind"), *[F.col(c).alias(r) for c, r in zip(order, rank)], F.col(state).alias("_state"),
    )
    known = left.where("_key IS NOT NULL AND _time IS NOT NULL")
    merged = last_before(known.unionByName(right), ["_key"], [F.asc(c) for c in ("_time", "_kind", *rank)], "_state", "_found")
    found = merged.where("_kind = 1").select("_row.*", F.col("_found").alias(name))
    unknown = left.where("_key IS NULL OR _time IS NULL").select("_row.*", F.col("_state").alias(name))
    return found.unionByName(unknown)


def best_of_each(rows: DataFrame, group: str, order: Sequence[Column], k: int, place: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in ``place``.

    Spark keeps only the first ``k`` rows of a group in every task before it shuffles them (a window
    with a limit), so a group that holds much of the table adds ``k`` rows for each task.
    """
    return rows.withColumn(place, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(place) <= k)
