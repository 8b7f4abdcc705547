"""Jobs that write tables: typed loads, the cleaned order snapshot, updates, merges, wide
fact tables and the end-to-end runs of both case studies.

Every job takes an optional ``output`` folder; without one it writes under
:func:`brigade.sources.storage.output_dir`, keyed by the input it read. Rerunning a job
replaces what it wrote before. Each job returns what it wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.cleaning import (
    CANCELLATION_REASONS,
    clean_runner_orders,
    normalize_distance_text,
    normalize_duration_text,
)
from brigade.functions.dates import seconds_between
from brigade.operators.constraints import table_violations
from brigade.operators.updates import merge_version, update_returning, update_where
from brigade.plans import catalog
from brigade.plans.delivery import (
    CLEAN_TABLE,
    ITEM_CHOICES_TABLE,
    ITEM_STATUS_TABLE,
    PLACED_ORDERS_TABLE,
    clean_orders,
    item_choices,
    item_price,
    item_status,
    placed_orders,
)
from brigade.plans.sqltext import CLEAN_ORDERS_CTE
from brigade.plans.workforce import MANAGERS_TABLE, PAYROLL_TABLE, all_managers, payroll_by_department
from brigade.sources.catalog import TableSource, conform, open_source
from brigade.sources.schemas import (
    DELIVERY_TABLES,
    RUNNER_ORDERS,
    WORKFORCE_TABLES,
    TableSchema,
)
from brigade.sources.storage import output_dir, read_table, write_counted, write_table


def _out(spark: SparkSession, job: str, source, output: str | None) -> str:
    return (output or output_dir(spark, job, source)).rstrip("/")


def with_declared_limits(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Attach each column's declared text limit as column metadata (kept in the Parquet)."""
    return df.select(
        *[
            F.col(c).alias(c, metadata={"max_length": schema.limits[c]})
            if c in schema.limits
            else F.col(c)
            for c in df.columns
        ]
    )


def load_waves(schemas: tuple[TableSchema, ...]) -> list[list[TableSchema]]:
    """Tables grouped so that every table comes after all of its parents.

    A table's wave is one past the latest wave of the tables its foreign keys name (a key
    into the table itself does not count), so tables of one wave can be written together.
    """
    wave: dict[str, int] = {}
    for s in schemas:
        parents = [wave[fk.parent] for fk in s.foreign_keys if fk.parent != s.name]
        wave[s.name] = 1 + max(parents, default=-1)
    out: list[list[TableSchema]] = [[] for _ in range(max(wave.values(), default=-1) + 1)]
    for s in schemas:
        out[wave[s.name]].append(s)
    return out


def write_tables(
    spark: SparkSession, source, schemas: tuple[TableSchema, ...], out: str
) -> dict[str, DataFrame]:
    """Write each table typed, parents first; returns the copies by name.

    Tables whose parents are all written are written side by side.
    """
    src = open_source(spark, source)

    def write_one(schema: TableSchema) -> None:
        typed = with_declared_limits(conform(src.raw(schema.name), schema), schema)
        write_table(typed, f"{out}/{schema.name}.parquet")

    with ThreadPoolExecutor(max_workers=4) as pool:
        for wave in load_waves(schemas):
            list(pool.map(write_one, wave))
    return {s.name: read_table(spark, f"{out}/{s.name}.parquet") for s in schemas}


def _load(
    spark: SparkSession, source, schemas: tuple[TableSchema, ...], out: str
) -> DataFrame:
    """Write each table typed, then report its violations against the copies."""
    written = write_tables(spark, source, schemas, out)
    reports = [table_violations(written[s.name], s, written) for s in schemas]
    manifest = reports[0]
    for r in reports[1:]:
        manifest = manifest.unionByName(r)
    write_table(manifest.coalesce(1), f"{out}/_load_report")
    return read_table(spark, f"{out}/_load_report")


def hr_load(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Load the six workforce tables typed, parents first, and report their violations.

    Nothing is dropped, repaired or deduplicated: ``rows`` read equals rows written.
    """
    return _load(spark, source, WORKFORCE_TABLES, _out(spark, "hr_load", source, output))


def dl_load(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Load the six delivery tables typed, raw text kept as delivered, and report violations."""
    return _load(spark, source, DELIVERY_TABLES, _out(spark, "dl_load", source, output))


def write_clean_orders(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Clean raw order statuses and write them as a new table (never over the raw input)."""
    clean = clean_runner_orders(raw)
    write_table(clean, path)
    return read_table(spark, path)


def dl_clean(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Typed order table: real NULLs, numeric distance and duration, timestamp pickups.

    Text that fits no known form fails the job.
    """
    out = _out(spark, "dl_clean", source, output)
    raw = open_source(spark, source).table("runner_orders")
    return write_clean_orders(spark, raw, f"{out}/runner_orders_clean")


CLEAN_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM clean_orders"


def dl_cancellation_fix_returning(
    spark: SparkSession, source, output: str | None = None
) -> DataFrame:
    """Set cancellation to NULL unless it is a real reason; return the changed rows.

    The updated ``runner_orders`` is written as a new snapshot; the returned rows carry the
    old text as ``previous_value`` and the new value (always NULL).
    """
    out = _out(spark, "dl_cancellation_fix_returning", source, output)
    raw = open_source(spark, source).table("runner_orders")
    wrong = F.col("cancellation").isNotNull() & ~F.col("cancellation").isin(*CANCELLATION_REASONS)
    change = {"cancellation": F.lit(None).cast(T.StringType())}
    write_table(update_where(raw, change, wrong), f"{out}/runner_orders")
    write_table(update_returning(raw, change, wrong).select(
        "order_id", F.col("previous_cancellation").alias("previous_value"), "cancellation"
    ), f"{out}/returned")
    return read_table(spark, f"{out}/returned")


CANCELLATION_FIX_RETURNING_SQL = """SELECT order_id, cancellation AS previous_value,
    CAST(NULL AS VARCHAR) AS cancellation FROM runner_orders
    WHERE cancellation IS NOT NULL
      AND cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation')"""


NORMALIZED_DURATION_LIMIT = 20


def dl_normalize_units(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Distance and duration text in one spelling each ('20 km', '32 mins').

    The declared limit of ``duration`` is widened to 20 characters and stored with the table.
    """
    out = _out(spark, "dl_normalize_units", source, output)
    raw = open_source(spark, source).table("runner_orders")
    schema = RUNNER_ORDERS.with_limit("duration", NORMALIZED_DURATION_LIMIT)
    normalized = raw.select(
        "order_id",
        normalize_distance_text(F.col("distance")).alias("distance"),
        normalize_duration_text(F.col("duration")).alias("duration"),
    )
    too_long = F.length(F.col("duration")) > NORMALIZED_DURATION_LIMIT
    checked = normalized.withColumn(
        "duration",
        F.when(too_long, F.raise_error(F.lit("duration longer than its declared limit")))
        .otherwise(F.col("duration")),
    )
    write_table(with_declared_limits(checked, schema), f"{out}/runner_orders_units")
    return read_table(spark, f"{out}/runner_orders_units")


NORMALIZE_UNITS_SQL = """SELECT order_id,
    CASE WHEN distance IS NULL OR distance = 'null' THEN NULL
         ELSE replace(replace(distance, 'km', ''), ' ', '') || ' km' END AS distance,
    CASE WHEN duration IS NULL OR duration = 'null' THEN NULL
         ELSE regexp_extract(duration, '^([0-9]+)', 1) || ' mins' END AS duration
FROM runner_orders"""


def dl_runner_orders_merge(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Upsert cleaned order statuses into the order table by order_id.

    The feed is every order's current status in ``runner_orders``. A status replaces the stored
    one entirely, new orders are added, and orders absent from the feed stay; merging the same
    feed again changes nothing. Each merge writes one complete new version of the table, and
    readers go on with the version before until it is complete.
    """
    out = _out(spark, "dl_runner_orders_merge", source, output)
    feed = clean_runner_orders(open_source(spark, source).table("runner_orders"))
    return merge_version(spark, f"{out}/runner_orders_clean", feed, ["order_id"])


RUNNER_ORDERS_MERGE_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM clean_orders"


def employee_facts(src: TableSource) -> DataFrame:
    """One wide row per employee with job, department, location, country and region."""
    e = src.table("employees").select(
        "employee_id", "first_name", "last_name", "salary", "hire_date", "job_id",
        "manager_id", "department_id",
    )
    j = src.table("jobs").select("job_id", "job_title")
    loc = src.table("locations").select("location_id", "city", "country_id")
    c = src.table("countries").select("country_id", "country_name", "region_id")
    r = src.table("regions")
    # The dimension chain is joined first (departments grain), so the fact table is
    # joined only twice: once to jobs and once to the department chain.
    places = (
        src.table("departments")
        .join(loc, "location_id", "left")
        .join(c, "country_id", "left")
        .join(r, "region_id", "left")
    )
    return e.join(j, "job_id", "left").join(places, "department_id", "left").select(
        "employee_id", "first_name", "last_name", "salary", "hire_date", "job_id", "job_title",
        "manager_id", "department_id", "department_name", "location_id", "city", "country_id",
        "country_name", "region_id", "region_name",
    )


def hr_employee_facts(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write one wide reporting row per employee (every employee kept)."""
    out = _out(spark, "hr_employee_facts", source, output)
    write_table(employee_facts(open_source(spark, source)), f"{out}/employee_facts")
    return read_table(spark, f"{out}/employee_facts")


EMPLOYEE_FACTS_SQL = """SELECT e.employee_id, e.first_name, e.last_name, e.salary, e.hire_date,
    e.job_id, j.job_title, e.manager_id, e.department_id, d.department_name, d.location_id,
    l.city, l.country_id, c.country_name, c.region_id, r.region_name
FROM employees e LEFT JOIN jobs j ON e.job_id = j.job_id
LEFT JOIN departments d ON e.department_id = d.department_id
LEFT JOIN locations l ON d.location_id = l.location_id
LEFT JOIN countries c ON l.country_id = c.country_id
LEFT JOIN regions r ON c.region_id = r.region_id"""


def order_facts(src: TableSource) -> DataFrame:
    """One row per order: cleaned delivery, item count, customer, order time, wait, revenue."""
    items = src.table("customer_orders").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.sum(item_price(F.col("pizza_id"))).alias("_value"),
    )
    return fact_columns(clean_orders(src).join(items, "order_id", "left"))


def fact_columns(joined: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """The fact table's columns from a cleaned status and its items' totals, and those in ``keep``."""
    delivered = F.col("cancellation").isNull()
    return joined.select(
        "order_id",
        "runner_id",
        "customer_id",
        "order_time",
        F.coalesce(F.col("_items"), F.lit(0)).cast(T.LongType()).alias("items"),
        delivered.alias("delivered"),
        "pickup_time",
        seconds_between(F.col("order_time"), F.col("pickup_time")).alias("wait_seconds"),
        "distance",
        "duration",
        F.when(delivered, F.coalesce(F.col("_value"), F.lit(0))).otherwise(0)
        .cast(T.LongType())
        .alias("revenue"),
        *keep,
    )


def dl_order_facts(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write one reporting row per order joining its items and cleaned delivery."""
    out = _out(spark, "dl_order_facts", source, output)
    write_table(order_facts(open_source(spark, source)), f"{out}/order_facts")
    return read_table(spark, f"{out}/order_facts")


# ---------------------------------------------------------------- end-to-end runs


def _write_reports(
    spark: SparkSession, src: TableSource, reports: Mapping[str, tuple], out: str,
    parallel: int = 4,
) -> DataFrame:
    """Write each report to ``out/reports/<name>`` and a manifest of their row counts.

    Reports are independent, so up to ``parallel`` of them are submitted at once; Spark
    schedules their jobs side by side. Any failing report fails the run.
    """

    def write_one(name: str) -> tuple[str, int]:
        report = reports[name][0]
        path = f"{out}/reports/{name}"
        return name, write_counted(report(spark, src), path)

    with ThreadPoolExecutor(max_workers=max(parallel, 1)) as pool:
        rows = list(pool.map(write_one, list(reports)))
    manifest = spark.createDataFrame(rows, "report string, rows bigint")
    write_table(manifest.coalesce(1), f"{out}/manifest")
    return read_table(spark, f"{out}/manifest")


def _stored(spark: SparkSession, src: TableSource, name: str, rows: DataFrame, out: str) -> TableSource:
    """Write ``rows`` to ``out/<name>`` and return a source that has them under that name."""
    write_table(rows, f"{out}/{name}")
    return src.with_table(name, read_table(spark, f"{out}/{name}"))


def hr_lab_run(
    spark: SparkSession, source, output: str | None = None, parallel: int = 4
) -> DataFrame:
    """Load and check the workforce tables, then write every workforce report.

    Each department's payroll and the list of managers, which many reports need, are worked out once
    and stored before any report runs.
    Returns a manifest: one row per report with the number of rows it wrote.
    """
    out = _out(spark, "hr_lab_run", source, output)
    hr_load(spark, source, f"{out}/tables")
    loaded = TableSource.from_path(spark, f"{out}/tables")
    stored = _stored(spark, loaded, PAYROLL_TABLE, payroll_by_department(loaded), out)
    stored = _stored(spark, stored, MANAGERS_TABLE, all_managers(loaded), out)
    return _write_reports(spark, stored, catalog.WORKFORCE_RUN, out, parallel)


def dl_case_study_run(
    spark: SparkSession, source, output: str | None = None, parallel: int = 4
) -> DataFrame:
    """Load the delivery tables, clean orders once into a snapshot, then write every report.

    The cleaned snapshot is written before any report runs, and every report reads it. So are three
    tables that save reports a join or a scan of all items: the items with the status of their
    order, how often each choice of toppings was ordered, and the orders without their items.
    """
    out = _out(spark, "dl_case_study_run", source, output)
    dl_load(spark, source, f"{out}/tables")
    loaded = TableSource.from_path(spark, f"{out}/tables")
    clean = write_clean_orders(spark, loaded.table("runner_orders"), f"{out}/{CLEAN_TABLE}")
    cleaned = loaded.with_table(CLEAN_TABLE, clean)
    stored = _stored(spark, cleaned, ITEM_STATUS_TABLE, item_status(cleaned), out)
    stored = _stored(spark, stored, ITEM_CHOICES_TABLE, item_choices(stored.frames[ITEM_STATUS_TABLE]), out)
    stored = _stored(spark, stored, PLACED_ORDERS_TABLE, placed_orders(stored), out)
    return _write_reports(spark, stored, catalog.DELIVERY_RUN, out, parallel)


def _manifest_sql(reports: Mapping[str, tuple]) -> str:
    parts = [
        f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql.rstrip()})"
        for name, (_, sql) in reports.items()
    ]
    return "\nUNION ALL\n".join(parts)


LAB_RUN_SQL = _manifest_sql(catalog.WORKFORCE_RUN)
CASE_STUDY_RUN_SQL = _manifest_sql(catalog.DELIVERY_RUN)


def _load_sql(schemas: tuple[TableSchema, ...]) -> str:
    """The load manifest over the raw tables, written out from the declared schemas."""
    parts = []
    for s in schemas:
        if s.key is None:
            keys = "CAST(NULL AS BIGINT)"
        else:
            keys = (
                f"(SELECT CAST(coalesce(SUM(n), 0) AS BIGINT) FROM (SELECT {s.key}, COUNT(*) AS n"
                f" FROM {s.name} GROUP BY {s.key}) WHERE {s.key} IS NULL OR n > 1)"
            )
        orphans = " OR ".join(
            f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} "
            f"FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL))"
            for fk in s.foreign_keys
        ) or "false"
        longs = " OR ".join(
            f"coalesce(length(rtrim({c})) > {n}, false)" for c, n in sorted(s.limits.items())
        ) or "false"
        parts.append(
            f"SELECT '{s.name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, {keys} AS "
            f"key_violations, CAST(COUNT(CASE WHEN {orphans} THEN 1 END) AS BIGINT) AS "
            f"orphan_rows, CAST(COUNT(CASE WHEN {longs} THEN 1 END) AS BIGINT) AS "
            f"length_violations FROM {s.name}"
        )
    return "\nUNION ALL\n".join(parts)


WORKFORCE_LOAD_SQL = _load_sql(WORKFORCE_TABLES)
DELIVERY_LOAD_SQL = _load_sql(DELIVERY_TABLES)

ORDER_FACTS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
i AS (SELECT order_id, COUNT(*) AS items, MIN(customer_id) AS customer_id,
    MIN(order_time) AS order_time, SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS value
    FROM customer_orders GROUP BY order_id)
SELECT o.order_id, o.runner_id, i.customer_id, i.order_time,
    CAST(coalesce(i.items, 0) AS BIGINT) AS items, o.cancellation IS NULL AS delivered,
    o.pickup_time, CAST(epoch(o.pickup_time) - epoch(i.order_time) AS BIGINT) AS wait_seconds,
    o.distance, o.duration,
    CAST(CASE WHEN o.cancellation IS NULL THEN coalesce(i.value, 0) ELSE 0 END AS BIGINT)
        AS revenue
FROM clean_orders o LEFT JOIN i ON o.order_id = i.order_id"""
