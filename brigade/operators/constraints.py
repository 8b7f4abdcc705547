"""Constraint checks as distributed jobs.

Parquet tables do not enforce NOT NULL, primary keys, foreign keys or text limits, so each is a
query that returns its violations. The checks never drop or repair rows; callers decide.
Key checks aggregate with map-side partial counts, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.functions.text import trimmed_length
from brigade.operators.grouping import group_rare_keys
from brigade.sources.schemas import TableSchema


def check_not_null(df: DataFrame, column: str, report: list[str]) -> DataFrame:
    """Rows whose ``column`` is NULL, projected to ``report`` columns (repeats kept)."""
    return df.where(F.col(column).isNull()).select(*report)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Distinct non-NULL child values with no parent, with how many child rows carry each.

    Child rows are counted per value first, so the anti join sees one row per value.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()
    )
    return per_value.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_length(df: DataFrame, column: str, limit: int, report: list[str]) -> DataFrame:
    """Rows whose text, without trailing spaces, is longer than ``limit`` characters."""
    length = trimmed_length(F.col(column))
    return df.where(length > limit).select(*report, length.alias("length"))


def table_violations(
    df: DataFrame, schema: TableSchema, parents: dict[str, DataFrame]
) -> DataFrame:
    """One row of violation counts for a table: key, orphan and length violations.

    ``parents`` maps each parent table named by a foreign key to its DataFrame. Each foreign
    key is checked by a left join against the parent's distinct keys, so the table keeps its
    row count and every row is judged once, however many keys it breaks.
    """
    length_flags = [
        trimmed_length(F.col(name)) > limit for name, limit in sorted(schema.limits.items())
    ]
    # Text is judged before the joins, so only keys and one flag travel through them.
    keys_only = dict.fromkeys(fk.column for fk in schema.foreign_keys)
    flagged = df.select(*keys_only, _any(length_flags).alias("_long"))
    orphan_flags: list[Column] = []
    for i, fk in enumerate(schema.foreign_keys):
        tag = f"_fk{i}"
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(tag)).where(F.col(tag).isNotNull())
        keys = group_rare_keys(keys, [tag], F.count(F.lit(1)).alias(f"{tag}_hit"))
        flagged = flagged.join(keys, flagged[fk.column] == keys[tag], "left")
        orphan_flags.append(F.col(fk.column).isNotNull() & F.col(f"{tag}_hit").isNull())

    any_orphan = _any(orphan_flags)

    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(any_orphan, 1)).alias("orphan_rows"),
        F.count(F.when(F.col("_long"), 1)).alias("length_violations"),
    )
    if schema.key is None:
        key_violations = F.lit(None).cast("bigint")
    else:
        per_key = group_rare_keys(df.select(schema.key), [schema.key], F.count(F.lit(1)).alias("n"))
        key_violations = per_key.agg(
            F.coalesce(
                F.sum(F.when(F.col(schema.key).isNull() | (F.col("n") > 1), F.col("n"))),
                F.lit(0),
            ).cast("bigint")
        ).scalar()
    return totals.select(
        F.lit(schema.name).alias("table_name"),
        F.col("rows").cast("bigint"),
        key_violations.alias("key_violations"),
        F.col("orphan_rows").cast("bigint"),
        F.col("length_violations").cast("bigint"),
    )


def constraint_violations(
    df: DataFrame, schema: TableSchema, parents: dict[str, DataFrame]
) -> DataFrame:
    """How many rows violate each declared constraint: ``table_name``, ``constraint_name``, ``rows``.

    Constraints that hold have no row. A row that breaks several counts under each. All text
    limits share one scan, and each key travels alone.
    """
    def named(counts: DataFrame, kind: str, column: str) -> DataFrame:
        total = counts.agg(F.sum("rows").alias("rows"))
        return total.select(F.lit(f"{kind} {column}").alias("constraint_name"), "rows")

    found = []
    if schema.key is not None:
        found.append(named(check_primary_key(df, schema.key), "primary key", schema.key))
    for fk in schema.foreign_keys:
        orphans = check_foreign_key(df, fk.column, parents[fk.parent], fk.parent_column)
        found.append(named(orphans, "foreign key", fk.column))
    if schema.limits:
        counts = df.agg(*[
            F.count(F.when(trimmed_length(F.col(c)) > limit, 1)).alias(c)
            for c, limit in schema.limits.items()
        ])
        each = F.array(*[
            F.struct(F.lit(f"length {c}").alias("constraint_name"), F.col(c).alias("rows"))
            for c in schema.limits
        ])
        found.append(counts.select(F.inline(each)))
    out = found[0]
    for rows in found[1:]:
        out = out.unionByName(rows)
    return out.where("rows > 0").select(
        F.lit(schema.name).alias("table_name"), "constraint_name", "rows"
    )


def _any(flags: list[Column]) -> Column:
    if not flags:
        return F.lit(False)
    out = F.coalesce(flags[0], F.lit(False))
    for f in flags[1:]:
        out = out | F.coalesce(f, F.lit(False))
    return out
