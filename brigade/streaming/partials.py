"""What micro-batches add to a running result, merged now and then so that reading it back stays cheap.

Rows are kept by group (such as a month) and batch::

    <path>/<group>=<value>/<batch>=<n>          what batch n added
    <path>-merged/<group>=<value>/<batch>=<n>   all that batches up to n added, merged

A batch needs everything known about the groups it touches: their newest merged rows and the batches
after those. Once a group has :data:`MERGE_AFTER` such batches, it is merged anew. Nothing is deleted,
and a batch never reads what itself or a later one merged, so a batch that is repeated after a failure
finds what it found before and writes its own folders again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_AFTER = 16


def store_folders(rows: DataFrame, path: str, *folders: str) -> None:
    """Write ``rows`` in folders by some of their columns, replacing only the folders they have."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*folders).parquet(path)


def _batches(spark: SparkSession, path: str) -> dict[str, set[int]]:
    """The batches that each group's folder has, among the folders that match ``path``."""
    try:
        files = spark.read.schema("_ int").parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    found = defaultdict(set)
    for file in files:
        group, batch = re.search(r"/([^/]+)/[^/=]+=(\d+)/[^/]+$", file).groups()
        found[group].add(int(batch))
    return found


def add_batch(
    rows: DataFrame, path: str, group: str, batch: str, number: int, merge: Callable[[DataFrame], DataFrame],
    merge_after: int | None = None,
) -> DataFrame | None:
    """Store what batch ``number`` adds and return all rows of the groups it touches.

    ``merge`` reduces rows of several batches to fewer that mean the same, with the same columns.
    Returns None if the batch has no rows. ``group`` values are dates or whole numbers.
    """
    spark = rows.sparkSession
    store_folders(rows.withColumn(batch, F.lit(number)), path, group, batch)
    touched = _batches(spark, f"{path}/*/{batch}={number}")
    if not touched:
        return None
    groups = "{" + ",".join(sorted(touched)) + "}"
    merged = {g: max((n for n in found if n < number), default=-1) for g, found in _batches(spark, f"{path}-merged/{groups}/*").items()}
    later = {g: [n for n in sorted(found) if merged.get(g, -1) < n <= number] for g, found in _batches(spark, f"{path}/{groups}/*").items()}

    def read(chosen: Iterable[str]) -> DataFrame:
        old = [f"{g}/{batch}={merged[g]}" for g in chosen if merged.get(g, -1) >= 0]
        new = [f"{g}/{batch}={n}" for g in chosen for n in later[g]]
        found = None
        for root, folders in ((path, new), (f"{path}-merged", old)):
            if folders:
                reader = spark.read.schema(rows.schema).option("basePath", root)
                part = reader.parquet(*[f"{root}/{folder}" for folder in folders]).select(*rows.columns)
                found = part if found is None else found.unionByName(part)
        return found

    many = [g for g in later if len(later[g]) >= (merge_after or MERGE_AFTER)]
    if many:
        store_folders(merge(read(many)).withColumn(batch, F.lit(number)), f"{path}-merged", group, batch)
    return read(later)
