"""Grouping by keys that hardly repeat.

Spark groups rows once where they are read and again where they meet. The first step keeps a frequent
key from filling one task, but where most rows have a key of their own it merges little and holds
nearly all rows of a file in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
BUCKETS = 4096


def group_rare_keys(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """``rows.groupBy(*keys).agg(*aggregates)``, with a bounded number of rows in each task's memory.

    Rows are dealt out by key before they are grouped. Keys are first counted in hashed buckets: those in
    a bucket with over four times its share are grouped where they are read, so that a frequent key
    costs one row for each task. ``rows`` is read once more for these counts.
    """
    if any("map<" in kind for name, kind in rows.dtypes if name in keys):  # maps have no hash
        return rows.groupBy(*keys).agg(*aggregates)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    sizes = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1))).collect()
    total = sum(n for _, n in sizes)
    if total <= ROWS_PER_TASK:
        return rows.groupBy(*keys).agg(*aggregates)
    crowded = [b for b, n in sizes if n * BUCKETS > 4 * total]
    rare = rows.where(~bucket.isin(crowded)) if crowded else rows
    found = rare.repartition(-(-total // ROWS_PER_TASK), *keys).groupBy(*keys).agg(*aggregates)
    return found.unionByName(rows.where(bucket.isin(crowded)).groupBy(*keys).agg(*aggregates)) if crowded else found
