"""Jobs that keep the stored tables usable: checked loads, named tables, clean places, histories.

As with the other writing jobs, each takes an ``output`` folder, replaces what an earlier run
wrote there and returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.cleaning import clean_runner_orders
from brigade.operators.constraints import constraint_violations
from brigade.plans.jobs import with_declared_limits, write_tables
from brigade.plans.sqltext import CLEAN_ORDERS_CTE
from brigade.sources.catalog import conform, open_source
from brigade.sources.parts import change_type, create_parts
from brigade.sources.schemas import DELIVERY_TABLES, WORKFORCE_TABLES, TableSchema
from brigade.sources.storage import output_dir, read_table, write_table


def _out(spark: SparkSession, job: str, source, output: str | None) -> str:
    return (output or output_dir(spark, job, source)).rstrip("/")


def hr_load_checked(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Load the workforce tables and count the rows that violate each constraint.

    Constraints that hold have no row, so every row returned is worth an alert.
    """
    out = _out(spark, "hr_load_checked", source, output)
    written = write_tables(spark, source, WORKFORCE_TABLES, out)
    found = None
    for schema in WORKFORCE_TABLES:
        rows = constraint_violations(written[schema.name], schema, written)
        found = rows if found is None else found.unionByName(rows)
    write_table(found.coalesce(1), f"{out}/_violations")
    return read_table(spark, f"{out}/_violations")


def _violations_sql(schemas: tuple[TableSchema, ...]) -> str:
    parts = []
    for s in schemas:
        checks = {
            f"primary key {s.key}": f"{s.key} IS NULL OR {s.key} IN "
            f"(SELECT {s.key} FROM {s.name} GROUP BY {s.key} HAVING COUNT(*) > 1)"
        }
        for fk in s.foreign_keys:
            checks[f"foreign key {fk.column}"] = (
                f"{fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} "
                f"FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
            )
        checks |= {f"length {c}": f"length(rtrim({c}, ' ')) > {n}" for c, n in s.limits.items()}
        parts += [
            f"SELECT '{s.name}' AS table_name, '{name}' AS constraint_name, COUNT(*) AS rows "
            f"FROM {s.name} WHERE {broken}"
            for name, broken in checks.items()
        ]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE rows > 0"


LOAD_CHECKED_SQL = _violations_sql(WORKFORCE_TABLES)

DATABASES = {"hr": WORKFORCE_TABLES, "delivery": DELIVERY_TABLES}

# Different values, over all columns counted in one scan, that a task may have to hold.
VALUES_AT_ONCE = 500_000


def publish_databases(
    spark: SparkSession, source, output: str | None = None,
    databases: Mapping[str, tuple[TableSchema, ...]] = DATABASES,
) -> DataFrame:
    """Store every table under a database and name, and profile each of its columns.

    Afterwards ``spark.table("hr.employees")`` reads the stored copy. The profile has the rows,
    NULLs and exact number of different values of each column.
    """
    out = _out(spark, "publish_databases", source, output)
    src = open_source(spark, source)
    profile = None
    for database, schemas in databases.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for schema in schemas:
            name = f"`{database}`.`{schema.name}`"
            typed = with_declared_limits(conform(src.raw(schema.name), schema), schema)
            estimates = Observation()
            about = [F.approx_count_distinct(c).alias(c) for c in typed.columns]
            typed.observe(estimates, *about).write.mode("overwrite").format("parquet").option(
                "path", f"{out}/{database}/{schema.name}"
            ).saveAsTable(name)
            columns = column_profile(spark.table(name), estimates.get).select(
                F.lit(database).alias("database_name"), F.lit(schema.name).alias("table_name"), "*"
            )
            profile = columns if profile is None else profile.unionByName(columns)
    write_table(profile.coalesce(1), f"{out}/_profile")
    return read_table(spark, f"{out}/_profile")


def column_profile(table: DataFrame, estimates: Mapping[str, int] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``position``, ``rows``, ``nulls``, ``distinct_values``.

    ``estimates`` tells about how many different values each column has. A task that counts them holds
    the values of every column in its scan, so columns with many are each counted in a scan of their
    own, which reads nothing but that column. The counts are exact either way.
    """
    profile = None
    for columns in counted_together(estimates or dict.fromkeys(table.columns, 0)):
        counts = _count_values(table, columns)
        profile = counts if profile is None else profile.unionByName(counts)
    return profile


def counted_together(estimates: Mapping[str, int]) -> list[list[str]]:
    """Columns by scan: those with few values share one, each of the others has its own."""
    shared, alone, total = [], [], 0
    for column in sorted(estimates, key=estimates.get):
        total += estimates[column]
        if total <= VALUES_AT_ONCE:
            shared.append(column)
        else:
            alone.append([column])
    return [shared, *alone] if shared else alone


def _count_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"filled_{c}") for c in columns],
        *[F.count_distinct(c).alias(f"distinct_{c}") for c in columns],
    )
    each = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(table.columns.index(c) + 1).alias("position"),
            F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"filled_{c}")).alias("nulls"),
            F.col(f"distinct_{c}").alias("distinct_values"),
        )
        for c in columns
    ])
    return counts.select(F.inline(each))


PUBLISH_DATABASES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{database}' AS database_name, '{s.name}' AS table_name, '{c}' AS column_name, "
    f"CAST({i} AS INTEGER) AS position, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"COUNT(DISTINCT {c}) AS distinct_values FROM {s.name}"
    for database, schemas in DATABASES.items()
    for s in schemas
    for i, c in enumerate(s.column_names, 1)
)


def geo_clean_locations(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Every location with one spelling of its city and a valid country.

    Spellings of a city that differ in case or outer spaces become the most common one, the first
    in code point order among equals. Locations whose country code is unknown lose it here and
    are listed as delivered in ``unknown_countries``.
    """
    out = _out(spark, "geo_clean_locations", source, output)
    src = open_source(spark, source)
    city = F.nullif(F.trim("city"), F.lit(""))
    places = src.table("locations").select(
        "location_id", city.alias("spelling"), F.lower(city).alias("place"),
        F.col("country_id").alias("delivered"), F.upper(F.trim("country_id")).alias("code"),
    )
    spellings = places.where("place IS NOT NULL").groupBy("place", "spelling").count()
    chosen = spellings.groupBy("place").agg(F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("city"))
    countries = src.table("countries").select("country_id", "country_name")
    joined = places.join(chosen, "place", "left").join(countries, F.col("code") == F.col("country_id"), "left")
    write_table(joined.select("location_id", "city", "country_id", "country_name"), f"{out}/locations")
    unknown = joined.where("delivered IS NOT NULL AND country_id IS NULL")
    write_table(unknown.select("location_id", "city", F.col("delivered").alias("country_id")), f"{out}/unknown_countries")
    return read_table(spark, f"{out}/locations")


CLEAN_LOCATIONS_SQL = """WITH p AS (SELECT location_id, nullif(trim(city, ' '), '') AS spelling,
    upper(trim(country_id, ' ')) AS code FROM locations),
k AS (SELECT lower(spelling) AS place, spelling, COUNT(*) AS uses FROM p WHERE spelling IS NOT NULL
    GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY place ORDER BY uses DESC, spelling COLLATE C) AS n FROM k)
SELECT p.location_id, s.spelling AS city, c.country_id, c.country_name
FROM p LEFT JOIN s ON lower(p.spelling) = s.place AND s.n = 1
LEFT JOIN countries c ON p.code = c.country_id"""


def dl_order_status_history(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """What was known about each order at any time, from the feed of its statuses.

    A status opens a new version only if its runner or a cleaned value differs from the status
    just before it. Late statuses take their place by the time they report.
    """
    out = _out(spark, "dl_order_status_history", source, output)
    feed = open_source(spark, source).table("status_feed")
    known = clean_runner_orders(feed, keep=("reported_at", "status_id"))
    in_order = Window.partitionBy("order_id").orderBy("reported_at", "status_id")
    values = ["runner_id", "pickup_time", "distance", "duration", "cancellation"]
    state = F.struct(*values)
    opened = known.withColumn("_before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("_before")))
    history = opened.select(
        "order_id",
        F.row_number().over(in_order).alias("version"),
        F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(in_order).alias("valid_to"),
        *values,
    )
    write_table(history, f"{out}/order_status_history")
    return read_table(spark, f"{out}/order_status_history")


ORDER_STATUS_HISTORY_SQL = f"""WITH {CLEAN_ORDERS_CTE.replace("SELECT order_id,", "SELECT status_id, reported_at, order_id,").replace("FROM runner_orders", "FROM status_feed")},
r AS (SELECT *, row_number() OVER w AS n, lag(runner_id) OVER w AS r0, lag(pickup_time) OVER w AS p0,
    lag(distance) OVER w AS d0, lag(duration) OVER w AS m0, lag(cancellation) OVER w AS c0
    FROM clean_orders WINDOW w AS (PARTITION BY order_id ORDER BY reported_at, status_id)),
o AS (SELECT * FROM r WHERE n = 1 OR runner_id IS DISTINCT FROM r0 OR pickup_time IS DISTINCT FROM p0
    OR distance IS DISTINCT FROM d0 OR duration IS DISTINCT FROM m0 OR cancellation IS DISTINCT FROM c0)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, reported_at AS valid_from,
    lead(reported_at) OVER w AS valid_to, runner_id, pickup_time, distance, duration, cancellation
FROM o WINDOW w AS (PARTITION BY order_id ORDER BY reported_at, status_id)"""


# Types that the tables outgrew, by table and column.
NEW_TYPES = (
    ("employees", "employee_id", "int"),
    ("employees", "salary", "decimal(12,2)"),
    ("employees", "hire_date", "date"),
    ("locations", "postal_code", "int"),
    ("runners", "registration_date", "timestamp_ntz"),
    ("runner_orders", "duration", "varchar(20)"),
)


def change_column_types(spark: SparkSession, source, output: str | None = None, changes=NEW_TYPES) -> DataFrame:
    """Store tables and change the types of some columns, refusing every change that would lose a value.

    One row per change tells how many values it would lose and whether it was applied. Stored files are
    not rewritten; they are converted on reading (see :mod:`brigade.sources.parts`).
    """
    out = _out(spark, "change_column_types", source, output)
    src = open_source(spark, source)
    for name in dict.fromkeys(table for table, *_ in changes):
        create_parts(src.table(name), f"{out}/{name}")
    rows = []
    for table, column, to in changes:
        lost = change_type(spark, f"{out}/{table}", column, to)
        rows.append((table, column, to, lost, lost == 0))
    columns = "table_name string, column_name string, new_type string, lost_values long, applied boolean"
    write_table(spark.createDataFrame(rows, columns).coalesce(1), f"{out}/_changes")
    return read_table(spark, f"{out}/_changes")


def _lost_sql(table: str, column: str, to: str) -> str:
    survives = f"length({column}) <= {to[8:-1]}" if to.startswith("varchar") else (
        f"CAST(TRY_CAST({column} AS {to.replace('timestamp_ntz', 'timestamp')}) AS VARCHAR) = {column}"
        if column == "postal_code" else f"TRY_CAST({column} AS {to.replace('timestamp_ntz', 'timestamp')}) = {column}"
    )
    lost = f"COUNT(*) FILTER ({column} IS NOT NULL AND NOT coalesce({survives}, false))"
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{to}' AS new_type, {lost} AS lost_values, {lost} = 0 AS applied FROM {table}"


CHANGE_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(_lost_sql(*change) for change in NEW_TYPES)
