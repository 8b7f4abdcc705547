"""Row updates and upserts on immutable tables.

Parquet files are not updated in place. An update here is a projection that evaluates the
predicate and every assignment against the old row (as SQL ``UPDATE`` does), written out as a
new snapshot; an upsert replaces matching keys and appends new ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.operators.hierarchy import walk_down
from brigade.sources.catalog import conform
from brigade.sources.schemas import TableSchema
from brigade.sources.storage import checkpoint_dir, read_table, read_version, write_table, write_version


def insert_rows(table: DataFrame, rows: DataFrame, schema: TableSchema) -> DataFrame:
    """``INSERT INTO table (cols) VALUES ...``: append rows matched by column name.

    Columns the new rows lack become NULL and values are converted to the declared types as an
    insert converts them (see :func:`brigade.sources.catalog.coerce`); repeated rows stay
    separate rows.
    """
    return conform(table, schema).unionByName(conform(rows, schema))


def alter_column(
    df: DataFrame,
    schema: TableSchema,
    column: str,
    dtype: T.DataType | None = None,
    limit: int | None = None,
) -> tuple[DataFrame, TableSchema]:
    """``ALTER TABLE ... ALTER COLUMN ... TYPE``: a new type and/or a new declared text limit.

    Returns the converted rows and the table's new declaration.
    """
    columns = tuple((c, dtype if c == column and dtype is not None else t) for c, t in
                    schema.columns)
    changed = TableSchema(schema.name, columns, schema.key, schema.limits, schema.foreign_keys)
    if limit is not None:
        changed = changed.with_limit(column, limit)
    return conform(df, changed), changed


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column) -> DataFrame:
    """``UPDATE df SET c = e WHERE predicate``; a NULL predicate leaves the row alone."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, e).otherwise(F.col(c)).cast(dict(df.dtypes)[c]) for c, e in
         assignments.items()}
    )


def update_returning(
    df: DataFrame, assignments: Mapping[str, Column], predicate: Column
) -> DataFrame:
    """The rows an update changes (``UPDATE ... RETURNING``).

    Every column holds its new value; ``previous_<c>`` holds the old value of each assigned
    column ``c``.
    """
    hit = df.where(F.coalesce(predicate, F.lit(False)))
    old = [F.col(c).alias(f"previous_{c}") for c in assignments]
    new = {c: e.cast(dict(df.dtypes)[c]) for c, e in assignments.items()}
    return hit.select("*", *old).withColumns(new)


class DuplicateKeys(ValueError):
    """Raised when a change feed holds several rows for one key and no order to pick one."""


def upsert(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    latest_by: str | None = None,
) -> DataFrame:
    """Merge ``feed`` into ``target`` on ``keys``: matching rows are replaced, new ones added.

    When the feed may hold several rows per key, ``latest_by`` names the column whose largest
    value wins; without it such a feed is refused rather than resolved arbitrarily.
    """
    keys = list(keys)
    if latest_by is not None:
        best = feed.groupBy(*keys).agg(F.max(latest_by).alias("_latest"))
        feed = feed.join(best, keys).where(F.col(latest_by) == F.col("_latest")).drop("_latest")
    repeated = feed.groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise DuplicateKeys(f"change feed repeats keys {keys}")
    kept = target.join(feed.select(*keys), keys, "left_anti")
    return kept.unionByName(feed.select(*target.columns))


def merge_version(
    spark: SparkSession, path: str, feed: DataFrame, keys: Sequence[str], latest_by: str | None = None
) -> DataFrame:
    """Upsert ``feed`` into the versioned table at ``path``; a missing table starts empty."""
    target = read_version(spark, path)
    if target is None:
        target = feed.limit(0)
    return write_version(upsert(target, feed, keys, latest_by), path)


def append_checked(
    spark: SparkSession, path: str, rows: DataFrame, schema: TableSchema,
    parents: Mapping[str, DataFrame], refused_path: str,
) -> DataFrame:
    """Append new rows to the stored table at ``path`` and return the table.

    Values are converted as an insert converts them. Rows whose key is already stored change
    nothing, so a repeated or interrupted append never adds a row twice. A row is refused if its
    key is NULL or repeated, if a foreign key matches neither a row of ``parents`` nor, for a key
    into the table itself, a stored or appended row. Refusals are written to ``refused_path``
    with their ``reason``, replacing those of the run before. Stored rows are never rewritten.
    """
    checkpoint_dir(spark)
    key = schema.key
    stored = read_table(spark, path)
    new = conform(rows, schema).distinct().join(stored.select(key), key, "left_anti").checkpoint()
    counts = new.groupBy(key).agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    new = new.join(counts, new[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    reason = F.when(F.col(key).isNull() | F.col("_repeated"), F.lit(f"{key} missing or repeated"))
    own = None
    for i, fk in enumerate(schema.foreign_keys):
        if fk.parent == schema.name:
            own = fk.column
            ids = stored.select(key).union(new.select(key))
        else:
            ids = parents[fk.parent].select(fk.parent_column)
        ids = ids.distinct().toDF(f"_parent{i}").withColumn(f"_found{i}", F.lit(True))
        new = new.join(ids, F.col(fk.column) == F.col(f"_parent{i}"), "left")
        unknown = F.col(fk.column).isNotNull() & F.col(f"_found{i}").isNull()
        reason = F.coalesce(reason, F.when(unknown, F.lit(f"unknown {fk.column}")))
    judged = new.select(*schema.column_names, reason.alias("reason")).checkpoint()
    if own is not None:
        # A refused row refuses the new rows that refer to it, and theirs in turn.
        refused = judged.where(F.col("reason").isNotNull() & F.col(key).isNotNull()).select(
            key, F.lit(None).cast(dict(judged.dtypes)[own]).alias(own)
        ).distinct()
        fine = judged.where("reason IS NULL").select(key, own)
        below = walk_down(fine.union(refused), refused, key, own).where("level > 0").select(
            F.col(key).alias("_below")
        )
        judged = judged.join(below, F.col(key) == F.col("_below"), "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_below").isNotNull(), F.lit(f"refused {own}")))
        ).drop("_below")
    write_table(judged.where("reason IS NOT NULL"), refused_path)
    judged.where("reason IS NULL").drop("reason").write.mode("append").parquet(path)
    return read_table(spark, path)
