"""Tables stored in ranges of their key: updates in part, type changes, versions. Rows are made up."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from brigade.sources import parts
from oracle import normalized_rows


@pytest.fixture
def table(spark):
    """A thousand rows in ten ranges, and one row without a key."""
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    rows = spark.range(1000).select("id", (F.col("id") % 7).cast("int").alias("qty"), F.lit("a").alias("note"))
    parts.create_parts(rows.unionByName(spark.createDataFrame([(None, 1, None)], "id long, qty int, note string")), path, "id", keys_per_part=100)
    return path


def files(path):
    return {f for f in Path(path, "data").rglob("*.parquet")}


def content(spark, path, number=None):
    return normalized_rows(parts.read_parts(spark, path, number).collect())


def test_an_update_rewrites_only_the_ranges_it_changes(spark, table):
    before, old = content(spark, table), files(table)
    changes = spark.createDataFrame([(205, None), (206, 9), (303, 303 % 7), (5000, 1), (None, 5)], "id long, qty int")
    changed = parts.update_rows(spark, table, changes)
    assert normalized_rows(changed.select("id", "qty", "note", "old_qty").collect()) == normalized_rows([(205, None, "a", 2), (206, 9, "a", 3)])
    assert {f.parent.name for f in files(table) - old} == {"_part=2"}
    want = [r if r[0] not in (205, 206) else (r[0], {205: None, 206: 9.0}[r[0]], "a") for r in before]
    assert content(spark, table) == normalized_rows(want)
    assert content(spark, table, 1) == before
    # The same changes again find nothing to do.
    assert parts.update_rows(spark, table, changes).count() == 0
    assert parts.open_version(spark, table).number == 2
    assert [Path(f).name for f in parts.unused_folders(spark, table)] == ["_part=2"]
    assert parts.unused_folders(spark, table, keep=2) == []


def test_an_interrupted_update_leaves_the_table_as_it_was(spark, table, monkeypatch):
    before = content(spark, table)
    changes = spark.createDataFrame([(1, 100), (901, 100)], "id long, qty int")
    with monkeypatch.context() as broken:
        broken.setattr(parts, "_commit", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            parts.update_rows(spark, table, changes)
    assert content(spark, table) == before
    assert parts.update_rows(spark, table, changes).count() == 2
    assert parts.read_parts(spark, table).where("qty = 100").count() == 2


def test_types_change_without_rewriting_files(spark, table):
    old = files(table)
    assert parts.change_type(spark, table, "qty", "decimal(12,2)") == 0
    assert parts.change_type(spark, table, "note", "varchar(3)") == 0
    assert parts.change_type(spark, table, "note", "int") == 1000
    assert files(table) == old
    now = parts.add_rows(spark, table, spark.createDataFrame([(1001, "1.25")], "id long, qty string"))
    assert dict(now.dtypes) == {"id": "bigint", "qty": "decimal(12,2)", "note": "string"}
    assert now.count() == 1002 and now.where("qty = 1.25 AND note IS NULL").count() == 1
    with pytest.raises(Exception, match="longer than 3"):
        parts.add_rows(spark, table, spark.createDataFrame([(1, "long")], "id long, note string"))
    assert parts.read_parts(spark, table).count() == 1002


@pytest.mark.parametrize("value, stored, to, lost", [
    ("417", "string", "int", 0), ("00417", "string", "int", 1), ("PX-12", "string", "int", 1), ("", "string", "int", 1),
    (None, "string", "int", 0), (2**31, "long", "int", 1), (-(2**31), "long", "int", 0), (7, "int", "decimal(2,1)", 0),
    (70, "int", "decimal(2,1)", 1), (dt.datetime(2020, 1, 2), "timestamp_ntz", "date", 0),
    (dt.datetime(2020, 1, 2, 0, 0, 1), "timestamp_ntz", "date", 1), (dt.date(2020, 1, 2), "date", "timestamp_ntz", 0),
    ("é" * 20, "string", "varchar(20)", 0), ("é" * 21, "string", "varchar(20)", 1),
])
def test_lost_values(spark, value, stored, to, lost):
    rows = spark.createDataFrame([(value,)] * 2, f"v {stored}")
    assert parts.lost_values(rows, "v", to) == 2 * lost


def test_versions_are_compared_with_repeats(spark, table):
    extra = spark.createDataFrame([(7, 0, "a"), (7, 0, "a"), (2000, None, None)], "id long, qty int, note string")
    parts.add_rows(spark, table, extra)
    parts.update_rows(spark, table, spark.createDataFrame([(950, 9)], "id long, qty int"))
    found = normalized_rows(parts.compare_versions(spark, table, 1, 3).collect())
    assert found == normalized_rows([(7, 0, "a", 0, 2), (2000, None, None, 0, 1), (950, 5, "a", 1, 0), (950, 9, "a", 0, 1)])
    assert parts.compare_versions(spark, table, 2, 2).count() == 0


def test_tables_without_rows_or_key(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    empty = spark.createDataFrame([], "id long, qty int")
    assert parts.create_parts(empty, path, "id").count() == 0
    assert parts.update_rows(spark, path, spark.createDataFrame([(1, 1)], empty.schema)).count() == 0
    assert parts.add_rows(spark, path, spark.createDataFrame([(1, 1)], empty.schema)).count() == 1
    assert parts.create_parts(empty.select("qty"), path).count() == 0
    with pytest.raises(ValueError):
        parts.update_rows(spark, path, empty)
    with pytest.raises(LookupError):
        parts.read_parts(spark, path, 17)
