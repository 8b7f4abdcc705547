"""The management tree and the geography tree.

The management tree is an adjacency list (``employees.manager_id``) of unknown depth, walked
level by level with :mod:`brigade.operators.hierarchy`. The geography tree has exactly three
levels (region, country, location), so it is three joins stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.text import full_name
from brigade.operators.hierarchy import chain_ends, subtree_totals, unreachable_nodes, walk_forest
from brigade.sources.catalog import open_source


def _org_nodes(spark: SparkSession, source) -> DataFrame:
    return open_source(spark, source).table("employees")


def hr_management_tree(spark: SparkSession, source) -> DataFrame:
    """Level and manager of every employee reachable from a root of the management tree."""
    e = _org_nodes(spark, source).select(
        "employee_id",
        "manager_id",
        full_name(F.col("first_name"), F.col("last_name"), strict=True).alias("employee_name"),
    )
    walked = walk_forest(e, "employee_id", "manager_id", carry=["employee_name"])
    return walked.select(
        "employee_id",
        "manager_id",
        "employee_name",
        F.col("parent_employee_name").alias("manager_name"),
        "level",
    )


MANAGEMENT_TREE_SQL = """WITH RECURSIVE t AS (
    SELECT employee_id, manager_id, first_name || ' ' || last_name AS employee_name,
        CAST(NULL AS VARCHAR) AS manager_name, 0 AS level
    FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, e.manager_id, e.first_name || ' ' || e.last_name, t.employee_name,
        t.level + 1
    FROM employees e JOIN t ON e.manager_id = t.employee_id)
SELECT employee_id, manager_id, employee_name, manager_name, CAST(level AS INTEGER) AS level
FROM t"""


def hr_management_chain(spark: SparkSession, source) -> DataFrame:
    """For every reachable employee, the ids from its root down to itself."""
    e = _org_nodes(spark, source).select("employee_id", "manager_id")
    walked = walk_forest(e, "employee_id", "manager_id", with_path=True)
    return walked.select(
        "employee_id",
        "root_id",
        "level",
        F.col("path").cast(T.ArrayType(T.LongType())).alias("chain"),
    )


MANAGEMENT_CHAIN_SQL = """WITH RECURSIVE t AS (
    SELECT employee_id, employee_id AS root_id, 0 AS level, [employee_id] AS chain
    FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, t.root_id, t.level + 1, list_append(t.chain, e.employee_id)
    FROM employees e JOIN t ON e.manager_id = t.employee_id)
SELECT employee_id, root_id, CAST(level AS INTEGER) AS level, chain FROM t"""


def hr_org_rollup(spark: SparkSession, source) -> DataFrame:
    """For every reachable employee: direct reports, all descendants and subtree payroll."""
    e = _org_nodes(spark, source).select("employee_id", "manager_id", "salary")
    walked = walk_forest(e, "employee_id", "manager_id", with_path=True)
    totals = subtree_totals(walked, "employee_id", "salary")
    direct = (
        e.where(F.col("manager_id").isNotNull())
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    return (
        walked.select("employee_id", "level")
        .join(totals, "employee_id")
        .join(direct, "employee_id", "left")
        .select(
            "employee_id",
            "level",
            F.coalesce(F.col("direct_reports"), F.lit(0)).cast(T.LongType()).alias(
                "direct_reports"
            ),
            F.col("subtree_size").cast(T.LongType()),
            "subtree_salary",
        )
    )


ORG_ROLLUP_SQL = """WITH RECURSIVE t AS (
    SELECT employee_id, 0 AS level, [employee_id] AS chain, salary
    FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, t.level + 1, list_append(t.chain, e.employee_id), e.salary
    FROM employees e JOIN t ON e.manager_id = t.employee_id),
credit AS (SELECT unnest(chain) AS employee_id, salary FROM t),
sub AS (SELECT employee_id, COUNT(*) - 1 AS subtree_size,
    CAST(coalesce(SUM(salary), 0) AS BIGINT) AS subtree_salary FROM credit GROUP BY employee_id),
direct AS (SELECT manager_id AS employee_id, COUNT(*) AS n FROM employees
    WHERE manager_id IS NOT NULL GROUP BY manager_id)
SELECT t.employee_id, CAST(t.level AS INTEGER) AS level,
    CAST(coalesce(direct.n, 0) AS BIGINT) AS direct_reports,
    CAST(sub.subtree_size AS BIGINT) AS subtree_size, sub.subtree_salary
FROM t JOIN sub ON t.employee_id = sub.employee_id
LEFT JOIN direct ON t.employee_id = direct.employee_id"""


def hr_hierarchy_anomalies(spark: SparkSession, source) -> DataFrame:
    """Employees no root reaches, and whether their chain ends at a missing manager or loops."""
    e = _org_nodes(spark, source).select("employee_id", "manager_id")
    reachable = walk_forest(e, "employee_id", "manager_id")
    return unreachable_nodes(e, "employee_id", "manager_id", reachable).select(
        "employee_id", "manager_id", "reason"
    )


HIERARCHY_ANOMALIES_SQL = """WITH RECURSIVE reach AS (
    SELECT employee_id FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id FROM employees e JOIN reach r ON e.manager_id = r.employee_id),
lost AS (SELECT employee_id, manager_id FROM employees
    WHERE employee_id NOT IN (SELECT employee_id FROM reach)),
orphan AS (
    SELECT employee_id FROM lost
    WHERE manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT l.employee_id FROM lost l JOIN orphan o ON l.manager_id = o.employee_id)
SELECT employee_id, manager_id,
    CASE WHEN employee_id IN (SELECT employee_id FROM orphan) THEN 'orphan' ELSE 'cycle' END
    AS reason
FROM lost"""


def hr_reporting_lines(spark: SparkSession, source) -> DataFrame:
    """Who stands at the top of each employee's line of managers, and how many levels up.

    ``ends`` tells lines that reach a root from those that break off at an unknown manager or go round
    in circles. However deep the tree is, this takes few rounds.
    """
    lines = chain_ends(_org_nodes(spark, source).select("employee_id", "manager_id"), "employee_id", "manager_id")
    return lines.select("employee_id", F.col("top").alias("top_id"), F.col("steps").alias("levels_up"), "ends")


REPORTING_LINES_SQL = """WITH RECURSIVE t AS (
    SELECT employee_id, employee_id AS top_id, 0 AS levels_up,
        CASE WHEN manager_id IS NULL THEN 'root' ELSE 'missing' END AS ends
    FROM employees WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, t.top_id, t.levels_up + 1, t.ends
    FROM employees e JOIN t ON e.manager_id = t.employee_id)
SELECT * FROM t UNION ALL SELECT employee_id, NULL, NULL, 'cycle' FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM t)"""


def hr_geography_tree(spark: SparkSession, source) -> DataFrame:
    """Regions (level 0), their countries (1) and those countries' locations (2) as one tree."""
    src = open_source(spark, source)
    r = src.table("regions")
    c = src.table("countries").select("country_id", "region_id")
    loc = src.table("locations").select("country_id", "city")
    null_text = F.lit(None).cast(T.StringType())
    level0 = r.select("region_id", "region_name", null_text.alias("country_id"),
                      null_text.alias("city"), F.lit(0).alias("level"))
    countries = c.join(r, "region_id")
    level1 = countries.select("region_id", "region_name", "country_id", null_text.alias("city"),
                              F.lit(1).alias("level"))
    level2 = loc.join(countries, "country_id").select(
        "region_id", "region_name", "country_id", "city", F.lit(2).alias("level")
    )
    return level0.unionByName(level1).unionByName(level2).withColumn(
        "level", F.col("level").cast(T.IntegerType())
    )


GEOGRAPHY_TREE_SQL = """SELECT region_id, region_name, CAST(NULL AS VARCHAR) AS country_id,
    CAST(NULL AS VARCHAR) AS city, 0 AS level FROM regions
UNION ALL
SELECT r.region_id, r.region_name, c.country_id, NULL, 1
    FROM countries c JOIN regions r ON c.region_id = r.region_id
UNION ALL
SELECT r.region_id, r.region_name, c.country_id, l.city, 2
    FROM locations l JOIN countries c ON l.country_id = c.country_id
    JOIN regions r ON c.region_id = r.region_id"""
