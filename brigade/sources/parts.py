"""Stored tables that change in part: files in ranges of the key, listed by a manifest.

A table lies in one folder::

    data/<write>/_part=<range of keys>/*.parquet   rows, never changed once written
    manifests/<name>                               the parts that make up one version
    versions                                       the versions in order, with their column types

An update writes new files for the ranges it touches and a new manifest that names them beside the old
files of all other ranges. Its version is listed last, in one small file, so the table is wholly old
until then and wholly new afterwards, whatever fails in between. One writer at a time may change a
table; readers need not wait.

Column types belong to the version, not to the files. Files keep the types they were written with, and
reading converts them to the version's, so a type changes without rewriting a row.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.numbers import int_div
from brigade.operators.grouping import group_rare_keys
from brigade.sources.storage import table_exists

KEYS_PER_PART = 1_000_000
# Rows without a key share a part.
NO_KEY = "none"
LIMIT = "max_length"

_PARTS = "part string, write string, schema string"
_VERSIONS = "number long, manifest string, schema string, key string, keys_per_part long"


@dataclass(frozen=True)
class Part:
    """The files that one write left for one range of keys, and the types they have."""

    part: str
    write: str
    schema: str


@dataclass(frozen=True)
class Version:
    number: int
    parts: tuple[Part, ...]
    schema: T.StructType
    key: str | None
    keys_per_part: int

    def part_of(self, key: Column) -> Column:
        return F.coalesce(int_div(key, F.lit(self.keys_per_part)).cast("string"), F.lit(NO_KEY))


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(_VERSIONS).parquet(f"{path}/versions") if table_exists(spark, f"{path}/versions") else None


def open_version(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """A version of the table at ``path``: the newest one, or the one with this number."""
    listed = _versions(spark, path)
    if listed is not None and number is not None:
        listed = listed.where(F.col("number") == number)
    found = None if listed is None else listed.orderBy(F.desc("number"), "manifest").first()
    if found is None:
        raise LookupError(f"no such version of a table at {path}: {'any' if number is None else number}")
    # One row for each range and write: as many as Spark lists files for a scan.
    parts = spark.read.schema(_PARTS).parquet(f"{path}/manifests/{found['manifest']}").collect()
    schema = T.StructType.fromJson(json.loads(found["schema"]))
    return Version(found["number"], tuple(Part(*p) for p in parts), schema, found["key"], found["keys_per_part"])


def _read(spark: SparkSession, path: str, version: Version, parts: Iterable[Part]) -> DataFrame:
    """Rows of some parts, with the column types of the version."""
    by_schema = defaultdict(list)
    for part in parts:
        by_schema[part.schema].append(f"{path}/data/{part.write}/_part={part.part}")
    found = []
    for schema, folders in by_schema.items():
        stored = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*folders)
        found.append(stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in version.schema]))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], version.schema)


def read_parts(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """All rows of the table at ``path``, as of its newest version or an earlier one."""
    version = open_version(spark, path, number)
    return _read(spark, path, version, version.parts)


def _write(rows: DataFrame, path: str, version: Version) -> list[Part]:
    """Rows written to files of their own, one set for each range of keys."""
    write = uuid.uuid4().hex
    for f in version.schema:
        if LIMIT in f.metadata:
            fits = F.coalesce(F.length(f.name) <= f.metadata[LIMIT], F.lit(True))
            too_long = F.raise_error(F.lit(f"{f.name} longer than {f.metadata[LIMIT]} characters"))
            rows = rows.withColumn(f.name, F.when(fits, F.col(f.name)).otherwise(too_long))
    part = version.part_of(F.col(version.key)) if version.key else F.lit(NO_KEY)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in version.schema], part.alias("_part"))
    if version.key:
        rows = rows.repartition("_part")
    rows.write.partitionBy("_part").parquet(f"{path}/data/{write}")
    if not table_exists(rows.sparkSession, f"{path}/data/{write}"):
        return []
    schema = version.schema.json()
    stored = rows.sparkSession.read.schema("_part string").parquet(f"{path}/data/{write}").distinct()
    return [Part(p, write, schema) for (p,) in stored.collect()]


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    """List a version, which puts it in force."""
    manifest = uuid.uuid4().hex
    parts = pa.Table.from_pylist([asdict(p) for p in version.parts], pa.schema([(f.name, pa.string()) for f in fields(Part)]))
    spark.createDataFrame(parts).coalesce(1).write.parquet(f"{path}/manifests/{manifest}")
    row = {"number": version.number, "manifest": manifest, "schema": version.schema.json(), "key": version.key, "keys_per_part": version.keys_per_part}
    kinds = pa.schema([("number", pa.int64()), ("manifest", pa.string()), ("schema", pa.string()), ("key", pa.string()), ("keys_per_part", pa.int64())])
    spark.createDataFrame(pa.Table.from_pylist([row], kinds)).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def create_parts(rows: DataFrame, path: str, key: str | None = None, keys_per_part: int = KEYS_PER_PART) -> DataFrame:
    """Store ``rows`` as the new content of the table at ``path`` and return the table.

    ``key`` is a column of whole numbers; a table without one has a single part. A table that exists
    gets a new version, and its earlier ones stay readable.
    """
    spark = rows.sparkSession
    listed = _versions(spark, path)
    number = 1 + (listed.agg(F.max("number")).first()[0] or 0 if listed is not None else 0)
    # Stored columns can hold nulls, whatever the query that made the rows promised.
    schema = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in rows.schema])
    version = Version(number, (), schema, key, keys_per_part)
    _commit(spark, path, Version(number, tuple(_write(rows, path, version)), schema, key, keys_per_part))
    return read_parts(spark, path)


def _next(version: Version, parts: Iterable[Part], schema: T.StructType | None = None) -> Version:
    return Version(version.number + 1, tuple(parts), schema or version.schema, version.key, version.keys_per_part)


def add_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add rows to the table at ``path`` without rewriting any, and return the table.

    Columns are matched by name and converted to the table's types; missing ones become null.
    """
    version = open_version(spark, path)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in version.schema if f.name not in rows.columns}
    _commit(spark, path, _next(version, [*version.parts, *_write(rows.withColumns(missing), path, version)]))
    return read_parts(spark, path)


def update_rows(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Give stored rows the values that ``changes`` has for their keys; return what changed.

    ``changes`` holds the key, never twice, and any other columns of the table. A null is a value like
    any other. Keys that are not stored are ignored. Only ranges of keys that hold a changed row are
    rewritten; if nothing changes, there is no new version. The result has each changed row with its
    new values, and for every column in ``changes`` its old value as ``old_<column>``.
    """
    version = open_version(spark, path)
    key, types = version.key, {f.name: f.dataType for f in version.schema}
    if key is None:
        raise ValueError("a table without a key cannot be updated by key")
    values = [c for c in changes.columns if c != key]
    changes = changes.select(F.col(key).alias("_key"), F.struct(*[F.col(c).cast(types[c]).alias(c) for c in values]).alias("_new"))
    near = {p for (p,) in changes.select(version.part_of(F.col("_key"))).distinct().collect()}
    stored = _read(spark, path, version, [p for p in version.parts if p.part in near])
    joined = stored.join(changes, F.col(key) == F.col("_key"))
    changed = joined.where(~F.struct(*values).eqNullSafe(F.col("_new")))
    result = f"{path}/changed/{uuid.uuid4().hex}"
    old = [F.col(c).alias(f"old_{c}") for c in values]
    changed.select(*[F.col(f"_new.{c}").alias(c) if c in values else F.col(c) for c in stored.columns], *old).write.parquet(result)
    changed = spark.read.parquet(result)

    touched = {p for (p,) in changed.select(version.part_of(F.col(key))).distinct().collect()}
    if touched:
        rows = _read(spark, path, version, [p for p in version.parts if p.part in touched])
        new = changed.select(F.col(key).alias("_key"), F.struct(*values).alias("_new")).distinct()
        rows = rows.join(new, F.col(key) == F.col("_key"), "left")
        hit = F.col("_key").isNotNull()
        rows = rows.select(*[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in stored.columns])
        kept = [p for p in version.parts if p.part not in touched]
        _commit(spark, path, _next(version, [*kept, *_write(rows, path, version)]))
    return changed


def lost_values(rows: DataFrame, column: str, to: str) -> int:
    """How many values of a column would not survive a change of its type.

    A value survives if it has a counterpart in the new type that converts back to the same value.
    """
    dtype, limit = _type(to)
    value = F.col(column)
    back = value.try_cast(dtype).cast(rows.schema[column].dataType)
    lost = value.isNotNull() & ~back.eqNullSafe(value)
    if limit is not None:
        lost = lost | (F.length(value.cast("string")) > limit)
    return rows.where(lost).count()


def _type(text: str) -> tuple[T.DataType, int | None]:
    """A type by its SQL name, and the limit of a varchar."""
    dtype = T.StructType.fromDDL(f"x {text}")[0].dataType
    return (T.StringType(), dtype.length) if isinstance(dtype, T.VarcharType) else (dtype, None)


def change_type(spark: SparkSession, path: str, column: str, to: str) -> int:
    """Change a column's type unless that loses values; return how many it would lose.

    No file is rewritten: those already stored are converted on reading, rows added later on writing.
    """
    version = open_version(spark, path)
    lost = lost_values(_read(spark, path, version, version.parts), column, to)
    if not lost:
        dtype, limit = _type(to)
        columns = [
            T.StructField(f.name, dtype, True, {} if limit is None else {LIMIT: limit}) if f.name == column else f for f in version.schema
        ]
        _commit(spark, path, _next(version, version.parts, T.StructType(columns)))
    return lost


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that do not occur equally often in two tables: ``copies_before`` and ``copies_after``.

    Both tables have the same columns; nulls are equal to each other. Copies of a row that is repeated
    often are counted before they are shuffled, so it costs one row for each task.
    """
    before, after = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = old.select("*", before.alias("_old"), after.alias("_new")).unionByName(new.select("*", after.alias("_old"), before.alias("_new")))
    counts = group_rare_keys(both, old.columns, F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after"))
    return counts.where("copies_before <> copies_after")


def compare_versions(spark: SparkSession, path: str, old: int, new: int) -> DataFrame:
    """:func:`compare_rows` of two versions of the table at ``path``.

    Files that both versions share are not read. Old values are compared in the newer types.
    """
    before, after = open_version(spark, path, old), open_version(spark, path, new)
    shared = {(p.part, p.write) for p in before.parts} & {(p.part, p.write) for p in after.parts}

    def own(version: Version) -> DataFrame:
        return _read(spark, path, after, [p for p in version.parts if (p.part, p.write) not in shared])

    return compare_rows(own(before), own(after))


def unused_folders(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of files that only versions older than the newest ``keep`` need, for you to delete."""
    listed = _versions(spark, path)
    numbers = sorted((n for (n,) in listed.select("number").collect()), reverse=True) if listed is not None else []
    used = [{f"{path}/data/{p.write}/_part={p.part}" for p in open_version(spark, path, n).parts} for n in numbers]
    return sorted(set().union(*used[keep:]) - set().union(*used[:keep]))
