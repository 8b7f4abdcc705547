"""Constraint checks find violations planted in small tables built here."""

from pyspark.sql import types as T

from brigade.operators import constraints
from brigade.sources.schemas import EMPLOYEES, ForeignKey, TableSchema


def test_primary_key_check_finds_repeats_and_nulls(spark):
    df = spark.createDataFrame(
        [("a@x",), ("a@x",), ("A@x",), (None,), (None,), ("b@x",)], "email string"
    )
    got = {(r["email"], r["rows"]) for r in constraints.check_primary_key(df, "email").collect()}
    assert got == {("a@x", 2), (None, 2)}


def test_foreign_key_check_counts_child_rows(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    got = {tuple(r) for r in constraints.check_foreign_key(child, "k", parent, "k").collect()}
    assert got == {(2, 2), (5, 1)}


def test_length_check_ignores_trailing_spaces_only(spark):
    df = spark.createDataFrame(
        [(1, "12345678   "), (2, " 12345678"), (3, "ééééééééé"), (4, None)], "id long, s string"
    )
    got = {tuple(r) for r in constraints.check_length(df, "s", 8, ["id"]).collect()}
    assert got == {(2, 9), (3, 9)}


def test_not_null_check_keeps_repeated_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5)], "id long, m long")
    assert [r[0] for r in constraints.check_not_null(df, "m", ["id"]).collect()] == [1, 1]


def test_table_violations_count_rows_once(spark):
    schema = TableSchema(
        "child",
        (("id", T.LongType()), ("a", T.LongType()), ("b", T.LongType()), ("s", T.StringType())),
        "id",
        {"s": 3},
        (ForeignKey("a", "parent", "id"), ForeignKey("b", "child", "id")),
    )
    child = spark.createDataFrame(
        [(1, 10, None, "abc"), (1, 99, 7, "abcd"), (2, None, 1, "x  "), (None, 10, 1, None)],
        "id long, a long, b long, s string",
    )
    parent = spark.createDataFrame([(10,)], "id long")
    got = constraints.table_violations(child, schema, {"parent": parent, "child": child}).first()
    assert got["rows"] == 4
    assert got["key_violations"] == 3  # two rows share id 1, one id is NULL
    assert got["orphan_rows"] == 1  # the second row breaks both keys but counts once
    assert got["length_violations"] == 1


def test_employee_schema_declares_its_keys():
    assert EMPLOYEES.key == "employee_id"
    assert {fk.column for fk in EMPLOYEES.foreign_keys} == {"job_id", "department_id",
                                                              "manager_id"}
