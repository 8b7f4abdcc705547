"""Company-wide ranks without funnelling every row through one task.

A window with ``ORDER BY`` and no ``PARTITION BY`` makes Spark move the whole table to a single
partition. The functions here number rows with a range-partitioned sort instead:

1. range-partition and sort by a total order (Spark samples the keys to pick the ranges, so a
   salary shared by a third of the rows still spreads over many tasks once ties are broken by
   a unique key);
2. checkpoint the sorted result, which fixes which row sits in which partition;
3. count rows per partition (one number per task, brought to the driver) and turn the counts
   into offsets;
4. number each row as its partition's offset plus its position within the partition.

Dense ranks and tie-sharing running counts are derived from these numbers through per-value
aggregates, never from a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.numbers import int_div
from brigade.sources.storage import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above these bits


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 1..N in ``order`` and return the numbered rows and N.

    ``order`` should be a total order (end it with a unique key) for the numbers to be
    deterministic; ties in a partial order are numbered in an arbitrary but consistent way.
    """
    checkpoint_dir(df.sparkSession)
    n_parts = _partition_count(df, partitions)
    ordered = (
        df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    )
    located = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = dict(located.groupBy("_part").count().collect())
    total = int(sum(counts.values()))
    if total == 0:
        return located.drop("_part", "_mono").withColumn(name, F.lit(None).cast("long")), 0
    offsets, running = [], 0
    for part in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    numbered = located.withColumn(name, offset + position + 1).drop("_part", "_mono")
    return numbered, total


def ntile_bucket(row_number: Column, total: int, buckets: int) -> Column:
    """The ``NTILE(buckets)`` bucket of a 1-based row number among ``total`` rows.

    Buckets differ in size by at most one and the larger ones come first.
    """
    q, r = divmod(total, buckets)
    if q == 0:
        return row_number.cast(T.IntegerType())
    big = r * (q + 1)
    first = int_div(row_number - 1, F.lit(q + 1)) + 1
    rest = int_div(row_number - r - 1, F.lit(q)) + 1
    return F.when(row_number <= big, first).otherwise(rest).cast(T.IntegerType())


def value_sort(column: str, descending: bool = True, nulls_first: bool = True) -> Column:
    c = F.col(column)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def dense_rank_by_value(
    df: DataFrame,
    value: str,
    descending: bool = True,
    nulls_first: bool = True,
    name: str = "dense_rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Attach the dense rank of ``value`` (equal values share a rank, no gaps).

    With ``partition_by`` the rank restarts in every group. The distinct (group, value) pairs
    are numbered with :func:`global_row_number` in group order, each group's first number is
    subtracted, and the ranks are joined back on a NULL-safe match. The pair table has one
    row per value, so the join is many to one; Spark broadcasts it or shuffles (with skewed
    partitions split) by its measured size. No group is ever sorted in a single task.
    """
    keys = list(partition_by)
    pairs = df.select(*keys, F.col(value).alias("_value")).distinct()
    order = [F.col(k).asc_nulls_first() for k in keys] + [
        value_sort("_value", descending, nulls_first)
    ]
    numbered, _ = global_row_number(pairs, order, name="_pos")
    if keys:
        firsts = numbered.groupBy(*keys).agg(F.min("_pos").alias("_first")).select(
            *[F.col(k).alias(f"_f_{k}") for k in keys], "_first"
        )
        same_group = None
        for k in keys:
            c = numbered[k].eqNullSafe(firsts[f"_f_{k}"])
            same_group = c if same_group is None else same_group & c
        numbered = numbered.join(firsts, same_group).select(
            *keys, "_value", (F.col("_pos") - F.col("_first") + 1).alias(name)
        )
    else:
        numbered = numbered.withColumnRenamed("_pos", name)
    ranked = numbered.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_value", name)
    cond = df[value].eqNullSafe(ranked["_value"])
    for k in keys:
        cond = cond & df[k].eqNullSafe(ranked[f"_k_{k}"])
    return df.join(ranked, cond, "left").drop("_value", *[f"_k_{k}" for k in keys])


def count_at_least(df: DataFrame, value: str, name: str = "running_count") -> DataFrame:
    """For each row, how many rows have ``value`` greater than or equal to its own.

    This is ``COUNT(*) OVER (ORDER BY value DESC)`` with its default frame, where tied rows
    share one count. Rows are counted per value (partial aggregation keeps a hot value
    cheap), the per-value counts get a distributed running total, and the total is joined
    back. NULL values never count as greater or equal.
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    numbered, _ = global_row_number(per_value, [F.col(value).desc()], name="_pos")
    cumulative = running_total(numbered, "_pos", "_n", name)
    return df.join(cumulative.select(value, name), value, "left")


def running_total(df: DataFrame, position: str, amount: str, name: str) -> DataFrame:
    """Running sum of ``amount`` in the order of a 1-based ``position`` column.

    The rows are cut into contiguous position ranges; each range's sum becomes an offset
    (one number per range on the driver) and the sum inside a range is a window over that
    range alone, so no task ever holds more than one range.
    """
    n_parts = _partition_count(df, None)
    stats = df.agg(F.max(position).alias("m")).collect()[0]["m"]
    if stats is None:
        return df.withColumn(name, F.lit(None).cast("long"))
    width = max(int(stats) // n_parts + 1, 1)
    chunk = int_div(F.col(position) - 1, F.lit(width)).cast(T.IntegerType())
    chunked = df.withColumn("_chunk", chunk)
    sums = dict(chunked.groupBy("_chunk").agg(F.sum(amount)).collect())
    offsets, running = [], 0
    for c in range(max(sums) + 1):
        offsets.append(running)
        running += int(sums.get(c, 0) or 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_chunk") + 1)
    inside = F.sum(amount).over(
        Window.partitionBy("_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    )
    return chunked.withColumn(name, (offset + inside).cast("long")).drop("_chunk")
