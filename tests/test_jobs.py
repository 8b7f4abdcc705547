"""Jobs that write tables: loads, snapshots, updates, merges and the end-to-end runs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from brigade.plans import jobs
from brigade.sources.catalog import TableSource
from brigade.sources.schemas import CLEAN_RUNNER_ORDERS
from brigade.sources.storage import read_version
from oracle import assert_same, duckdb_over


@pytest.fixture(scope="module")
def con001(sf001):
    return duckdb_over(sf001)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_manifests_match_sql(spark, odd_dir):
    con = duckdb_over(odd_dir)
    assert_same(jobs.hr_load(spark, odd_dir, fresh()), con, jobs.WORKFORCE_LOAD_SQL, "hr_load")
    assert_same(jobs.dl_load(spark, odd_dir, fresh()), con, jobs.DELIVERY_LOAD_SQL, "dl_load")


def test_workforce_load_writes_typed_tables_and_reports_violations(spark, sf001):
    out = fresh()
    first = {r["table_name"]: r for r in jobs.hr_load(spark, sf001, out).collect()}
    again = {r["table_name"]: r for r in jobs.hr_load(spark, sf001, out).collect()}
    assert first == again  # rerunning replaces rather than appends
    assert list(first) == ["regions", "countries", "locations", "departments", "jobs",
                           "employees"]
    for name, row in first.items():
        assert row["rows"] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == row["rows"]
    assert first["employees"]["orphan_rows"] > 0  # missing managers exist in the sample
    stored = spark.read.parquet(f"{out}/employees.parquet").schema
    assert stored["first_name"].metadata["max_length"] == 100
    assert dict(spark.read.parquet(f"{out}/employees.parquet").dtypes)["hire_date"] == (
        "timestamp_ntz"
    )


def test_delivery_load_has_no_key_for_items(spark, sf001):
    rows = {r["table_name"]: r for r in jobs.dl_load(spark, sf001, fresh()).collect()}
    assert rows["customer_orders"]["key_violations"] is None
    assert rows["runner_orders"]["key_violations"] == 0
    assert rows["customer_orders"]["orphan_rows"] > 0


def test_clean_snapshot_matches_sql_and_is_idempotent(spark, sf001, con001):
    out = fresh()
    clean = jobs.dl_clean(spark, sf001, out)
    assert_same(clean, con001, jobs.CLEAN_SQL, "dl_clean")
    assert [(f.name, f.dataType) for f in clean.schema] == [
        (f.name, f.dataType) for f in CLEAN_RUNNER_ORDERS
    ]
    src = TableSource.from_frames(spark, {"runner_orders": clean})
    again = jobs.dl_clean(spark, src, fresh())
    assert sorted(again.collect()) == sorted(clean.collect())


def test_clean_fails_on_text_it_cannot_read(spark, sf001):
    src = TableSource.from_path(spark, sf001)
    # One duration spelled in a way the order system never uses: made up for this test.
    bad = src.table("runner_orders").withColumn(
        "duration",
        F.when(F.col("order_id") == F.lit(1000003), F.lit("about 20")).otherwise(
            F.col("duration")
        ),
    )
    with pytest.raises(Exception, match="cannot parse duration"):
        jobs.dl_clean(spark, src.with_table("runner_orders", bad), fresh()).collect()


def test_cancellation_fix_returns_changed_rows_and_writes_snapshot(spark, sf001, con001):
    out = fresh()
    returned = jobs.dl_cancellation_fix_returning(spark, sf001, out)
    assert_same(returned, con001, jobs.CANCELLATION_FIX_RETURNING_SQL, "returning")
    updated = spark.read.parquet(f"{out}/runner_orders")
    raw = spark.read.parquet(f"{sf001}/runner_orders.parquet")
    assert updated.count() == raw.count()
    kept = updated.where(F.col("cancellation").isNotNull()).select("cancellation").distinct()
    assert {r[0] for r in kept.collect()} <= {"Restaurant Cancellation", "Customer Cancellation"}
    assert updated.drop("cancellation").exceptAll(raw.drop("cancellation")).count() == 0


def test_unit_normalization_records_the_wider_limit_and_is_idempotent(spark, sf001, con001):
    out = fresh()
    once = jobs.dl_normalize_units(spark, sf001, out)
    assert_same(once, con001, jobs.NORMALIZE_UNITS_SQL, "units")
    assert once.schema["duration"].metadata["max_length"] == 20
    raw = spark.read.parquet(f"{sf001}/runner_orders.parquet")
    rebuilt = raw.drop("distance", "duration").join(once, "order_id")
    twice = jobs.dl_normalize_units(
        spark, TableSource.from_frames(spark, {"runner_orders": rebuilt}), fresh()
    )
    assert sorted(twice.collect()) == sorted(once.collect())


def test_merge_equals_full_clean_and_rerun_is_a_no_op(spark, sf001, con001):
    out = fresh()
    merged = sorted(jobs.dl_runner_orders_merge(spark, sf001, out).collect())
    assert_same(read_version(spark, f"{out}/runner_orders_clean"), con001,
                jobs.RUNNER_ORDERS_MERGE_SQL, "merge")
    again = sorted(jobs.dl_runner_orders_merge(spark, sf001, out).collect())
    assert merged == again
    ids = [r["order_id"] for r in merged]
    assert len(ids) == len(set(ids))


def test_fact_tables(spark, sf001, con001):
    facts = jobs.hr_employee_facts(spark, sf001, fresh())
    assert_same(facts, con001, jobs.EMPLOYEE_FACTS_SQL, "employee facts")
    orders = jobs.dl_order_facts(spark, sf001, fresh())
    assert_same(orders, con001, jobs.ORDER_FACTS_SQL, "order facts")
    raw = spark.read.parquet(f"{sf001}/runner_orders.parquet")
    assert orders.count() == raw.count()
    not_delivered = orders.where(~F.col("delivered"))
    assert not_delivered.where(F.col("revenue") != 0).count() == 0


def test_end_to_end_runs_write_every_report(spark, sf001, con001):
    out = fresh()
    manifest = jobs.hr_lab_run(spark, sf001, out)
    assert_same(manifest, con001, jobs.LAB_RUN_SQL, "lab run")
    assert spark.read.parquet(f"{out}/reports/hr_bonus").count() > 0
    delivery = jobs.dl_case_study_run(spark, sf001, out)
    assert_same(delivery, con001, jobs.CASE_STUDY_RUN_SQL, "case study run")


def test_load_waves_put_parents_first():
    from brigade.sources.schemas import DELIVERY_TABLES, WORKFORCE_TABLES

    for schemas in (WORKFORCE_TABLES, DELIVERY_TABLES):
        seen: set = set()
        for wave in jobs.load_waves(schemas):
            for s in wave:
                assert {fk.parent for fk in s.foreign_keys} - {s.name} <= seen
            seen |= {s.name for s in wave}
        assert seen == {s.name for s in schemas}


def test_rerunning_a_run_replaces_its_outputs(spark, sf001):
    out = fresh()
    first = {r["report"]: r["rows"] for r in jobs.dl_case_study_run(spark, sf001, out).collect()}
    again = {r["report"]: r["rows"] for r in jobs.dl_case_study_run(spark, sf001, out).collect()}
    assert first == again
    for name, rows in first.items():
        assert spark.read.parquet(f"{out}/reports/{name}").count() == rows
