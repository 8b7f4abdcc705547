"""Updates, inserts, type changes and upserts on small tables built here."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.operators.updates import (
    DuplicateKeys,
    alter_column,
    append_checked,
    insert_rows,
    merge_version,
    update_returning,
    update_where,
    upsert,
)
from brigade.sources.catalog import conform
from brigade.sources.schemas import EMPLOYEES, TableSchema
from brigade.sources.storage import read_version, write_table, write_version

SCHEMA = TableSchema(
    "t", (("id", T.LongType()), ("qty", T.IntegerType()), ("note", T.StringType())), "id",
    {"note": 4},
)


def test_insert_converts_like_a_sql_insert(spark):
    table = spark.createDataFrame([(1, 5, "a")], "id long, qty int, note string")
    rows = spark.createDataFrame(
        [("2", Decimal("4200.00")), ("3", Decimal("2.70")), ("4", Decimal("-2.50")),
         ("4", Decimal("-2.50"))],
        "id string, qty decimal(10,2)",
    )
    got = insert_rows(table, rows, SCHEMA).orderBy("id").collect()
    assert [tuple(r) for r in got] == [
        (1, 5, "a"), (2, 4200, None), (3, 3, None), (4, -3, None), (4, -3, None),
    ]


def test_insert_of_unreadable_text_fails(spark):
    table = spark.createDataFrame([], "id long, qty int, note string")
    rows = spark.createDataFrame([("x",)], "id string")
    with pytest.raises(Exception):
        insert_rows(table, rows, SCHEMA).collect()


def test_update_reads_old_values_and_skips_null_predicates(spark):
    df = spark.createDataFrame([(1, 5, "a"), (2, None, "b"), (3, 9, "c")],
                               "id long, qty int, note string")
    # Both assignments see the old row, as one SQL UPDATE does.
    changed = update_where(
        df,
        {"qty": F.col("qty") + 1, "note": F.concat(F.col("note"), F.col("qty").cast("string"))},
        F.col("qty") > 4,
    )
    assert [tuple(r) for r in changed.orderBy("id").collect()] == [
        (1, 6, "a5"), (2, None, "b"), (3, 10, "c9"),
    ]
    returned = update_returning(df, {"note": F.lit(None).cast("string")}, F.col("qty") > 6)
    assert [(r["id"], r["previous_note"], r["note"]) for r in returned.collect()] == [
        (3, "c", None)
    ]


def test_alter_column_changes_type_and_limit(spark):
    df = spark.createDataFrame([(1, 5, "abc")], "id long, qty int, note string")
    out, schema = alter_column(df, SCHEMA, "qty", T.LongType(), None)
    assert dict(out.dtypes)["qty"] == "bigint"
    _, wider = alter_column(df, SCHEMA, "note", limit=20)
    assert wider.limits["note"] == 20 and SCHEMA.limits["note"] == 4


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, 1, "old"), (2, 2, "keep")], "id long, qty int, note string")
    feed = spark.createDataFrame([(1, 10, "new"), (3, 3, "add")], "id long, qty int, note string")
    merged = upsert(target, feed, ["id"])
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, 10, "new"), (2, 2, "keep"), (3, 3, "add"),
    ]
    assert sorted(upsert(merged, feed, ["id"]).collect()) == sorted(merged.collect())


def test_upsert_refuses_or_resolves_repeated_keys(spark):
    target = spark.createDataFrame([(1, 1, "old")], "id long, qty int, note string")
    feed = spark.createDataFrame([(1, 5, "a"), (1, 7, "b")], "id long, qty int, note string")
    with pytest.raises(DuplicateKeys):
        upsert(target, feed, ["id"])
    latest = upsert(target, feed, ["id"], latest_by="qty").collect()
    assert [tuple(r) for r in latest] == [(1, 7, "b")]


def test_merge_replaces_adds_and_keeps_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    write_version(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), path)
    feed = spark.createDataFrame([(2, None), (3, "c")], "id long, v string")
    for _ in range(2):  # merging the same feed again changes nothing
        merged = merge_version(spark, path, feed, ["id"])
        assert sorted(merged.collect()) == [(1, "a"), (2, None), (3, "c")]


def test_an_interrupted_merge_leaves_the_table_as_it_was(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    write_version(spark.createDataFrame([(1, "a")], "id long, v string"), path)
    feed = spark.createDataFrame([(1, "b"), (2, "c")], "id long, v string")
    broken = feed.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        merge_version(spark, path, broken, ["id"])
    assert read_version(spark, path).collect() == [(1, "a")]
    assert sorted(merge_version(spark, path, feed, ["id"]).collect()) == [(1, "b"), (2, "c")]


def test_append_refuses_rows_that_break_keys_and_repeats_nothing(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = "employee_id long, first_name string, job_id int, salary int, manager_id long, department_id long"
    empty = spark.createDataFrame([], EMPLOYEES.struct)
    stored = conform(spark.createDataFrame([(1, "Ada", 1, 10, None, 1)], columns), EMPLOYEES)
    write_table(empty.unionByName(stored), f"{out}/employees")
    # Made up for the test; every value is text, as delivered.
    batch = spark.createDataFrame(
        [
            ("1", "Changed", "1", "99.00", None, "1"),  # stored already
            ("2", "Bo", "1", "20.50", "1", None),
            ("3", "Cy", "9", "30.00", None, "1"),  # no such job
            ("4", "Di", "1", "40.00", "3", "1"),  # its manager is refused
            ("5", "Ed", None, None, "4", "1"),  # and so is this one's
            ("6", "Fe", "1", "60.00", "7", "1"),  # these two manage each other
            ("7", "Gu", "1", "70.00", "6", "1"),
            ("8", "Ha", "1", "80.00", "99", "1"),  # no such manager
            ("9", "Io", "1", "90.00", None, "1"),
            ("9", "Jo", "1", "90.00", None, "1"),  # one id for two people
        ],
        "employee_id string, first_name string, job_id string, salary string, manager_id string, department_id string",
    )
    parents = {"jobs": spark.createDataFrame([(1,)], "job_id int"), "departments": spark.createDataFrame([(1,)], "department_id long")}
    for _ in range(2):
        table = append_checked(spark, f"{out}/employees", batch, EMPLOYEES, parents, f"{out}/refused")
        rows = sorted((r["employee_id"], r["first_name"], r["salary"]) for r in table.collect())
        assert rows == [(1, "Ada", 10), (2, "Bo", 21), (6, "Fe", 60), (7, "Gu", 70)]
        refused = {(r["employee_id"], r["reason"]) for r in spark.read.parquet(f"{out}/refused").collect()}
        assert refused == {
            (3, "unknown job_id"), (4, "refused manager_id"), (5, "refused manager_id"),
            (8, "unknown manager_id"), (9, "employee_id missing or repeated"),
        }
