"""Workforce reports that put group or company figures beside each employee.

SQL writes these with ``OVER`` clauses. On Spark a window partitioned by a key sends each
group to one task, and a window with no partition sends the whole table to one task. So:

* group figures (a job's headcount, a department's payroll) are computed with ``groupBy`` —
  partial aggregation makes a hot group cheap — and joined back on the key, which is many to
  one; Spark broadcasts the figures when their measured size is small;
* company figures are scalar subqueries;
* company-wide ranks use the range-partitioned numbering of
  :mod:`brigade.operators.ranking`;
* "best row per group" is a ``min`` over a struct whose fields encode the order, which Spark
  aggregates partially like any other ``min``.
"""

from __future__ import annotations

from decimal import Decimal, ROUND_FLOOR

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.numbers import as_wide, int_div, mean_rounded, rounded_ratio
from brigade.functions.text import full_name
from brigade.operators.neighbours import best_of_each, next_lower
from brigade.operators.ranking import (
    count_at_least,
    dense_rank_by_value,
    global_row_number,
    ntile_bucket,
)
from brigade.plans.sqltext import full_name as sql_name
from brigade.plans.sqltext import round_ratio
from brigade.plans.workforce import company_payroll, payroll_by_department
from brigade.sources.catalog import open_source

DEC2 = T.DecimalType(16, 2)


def hr_job_context(spark: SparkSession, source) -> DataFrame:
    """Beside each employee, headcount and mean salary of everyone with the same job title."""
    src = open_source(spark, source)
    e = src.table("employees")
    j = src.table("jobs").select("job_id", "job_title")
    per_job = e.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(as_wide(F.col("salary"))).alias("_sum"),
        F.count("salary").alias("_n"),
    )
    per_title = (
        per_job.join(j, "job_id")
        .groupBy("job_title")
        .agg(
            F.sum("_rows").alias("headcount"),
            mean_rounded(F.sum("_sum"), F.sum("_n"), 2).cast(DEC2).alias("avg_salary"),
        )
    )
    rows = e.select("employee_id", "job_id").join(j, "job_id")
    return (
        rows.join(per_title, "job_title")
        .select("employee_id", "job_title", F.col("headcount").cast(T.LongType()), "avg_salary")
        .orderBy("job_title", "employee_id")
    )


JOB_CONTEXT_SQL = f"""WITH x AS (SELECT e.employee_id, j.job_title, e.salary
    FROM employees e JOIN jobs j ON e.job_id = j.job_id),
t AS (SELECT job_title, COUNT(*) AS headcount,
    {round_ratio("SUM(salary)", "COUNT(salary)", 2, "DECIMAL(16,2)")} AS avg_salary
    FROM x GROUP BY job_title)
SELECT x.employee_id, x.job_title, t.headcount, t.avg_salary
FROM x JOIN t ON x.job_title = t.job_title ORDER BY x.job_title"""


def hr_payroll_context(spark: SparkSession, source) -> DataFrame:
    """Each employee's salary beside the company's total salary."""
    src = open_source(spark, source)
    e = src.table("employees")
    total = company_payroll(src).select("total_salary").scalar()
    return e.select(
        "employee_id", "first_name", "last_name", "salary", total.alias("total_salary")
    )


PAYROLL_CONTEXT_SQL = """SELECT employee_id, first_name, last_name, salary,
    CAST(SUM(salary) OVER () AS BIGINT) AS total_salary FROM employees"""


def _deviation(total, count) -> F.Column:
    """salary - total/count, computed exactly and rounded once to two places."""
    return rounded_ratio(
        as_wide(F.col("salary")) * count - total, count, 2
    ).cast(DEC2)


def hr_company_deviation(spark: SparkSession, source) -> DataFrame:
    """Each salary against the company mean, both to two places."""
    src = open_source(spark, source)
    e = src.table("employees")
    pay = company_payroll(src)
    total = pay.select(as_wide(F.col("total_salary"))).scalar()
    count = pay.select("_salaries").scalar()
    return e.select(
        "employee_id",
        "first_name",
        "last_name",
        "salary",
        mean_rounded(total, count, 2).cast(DEC2).alias("avg_salary"),
        _deviation(total, count).alias("deviation"),
    )


COMPANY_DEVIATION_SQL = f"""WITH s AS (SELECT SUM(salary) AS t, COUNT(salary) AS n FROM employees)
SELECT employee_id, first_name, last_name, salary,
    {round_ratio("s.t", "s.n", 2, "DECIMAL(16,2)")} AS avg_salary,
    {round_ratio("salary * s.n - s.t", "s.n", 2, "DECIMAL(16,2)")} AS deviation
FROM employees, s"""


def hr_department_deviation(
    spark: SparkSession, source, department: str = "Data Services"
) -> DataFrame:
    """For staff of departments with this exact name, salary minus their pooled mean."""
    src = open_source(spark, source)
    d = src.table("departments").where(F.col("department_name") == department)
    kept = src.table("employees").join(d.select("department_id"), "department_id")
    stats = kept.agg(F.sum(as_wide(F.col("salary"))).alias("s"), F.count("salary").alias("n"))
    total = stats.select("s").scalar()
    count = stats.select("n").scalar()
    return kept.select(
        "employee_id", "first_name", "last_name", "salary",
        _deviation(total, count).alias("deviation"),
    )


DEPARTMENT_DEVIATION_SQL = f"""WITH k AS (SELECT e.* FROM employees e
    JOIN departments d ON e.department_id = d.department_id
    WHERE d.department_name = 'Data Services'),
s AS (SELECT SUM(salary) AS t, COUNT(salary) AS n FROM k)
SELECT employee_id, first_name, last_name, salary,
    {round_ratio("salary * s.n - s.t", "s.n", 2, "DECIMAL(16,2)")} AS deviation FROM k, s"""


def hr_high_earner_count(spark: SparkSession, source, over: int = 7000) -> DataFrame:
    """For employees earning over ``over``: how many of them earn at least as much."""
    e = open_source(spark, source).table("employees").where(F.col("salary") > over)
    counted = count_at_least(e, "salary")
    return counted.select(
        "employee_id", "first_name", "last_name", "salary", "running_count"
    ).orderBy(F.col("salary").desc(), F.col("employee_id"))


HIGH_EARNER_COUNT_SQL = """SELECT employee_id, first_name, last_name, salary,
    COUNT(*) OVER (ORDER BY salary DESC) AS running_count
    FROM employees WHERE salary > 7000 ORDER BY salary DESC"""


def hr_hire_month_cohorts(spark: SparkSession, source) -> DataFrame:
    """Each employee's hire month and how many were hired in that calendar month of any year."""
    e = open_source(spark, source).table("employees").withColumn(
        "hire_month", F.month("hire_date")
    )
    # At most 13 groups (12 months and NULL), so the counts are tiny.
    counts = e.groupBy(F.col("hire_month").alias("_month")).agg(
        F.count(F.lit(1)).alias("hire_count")
    )
    joined = e.join(F.broadcast(counts), F.col("hire_month").eqNullSafe(F.col("_month")))
    return joined.select(
        "employee_id", "first_name", "last_name", "hire_month", "hire_count"
    ).orderBy("hire_count", "employee_id")


HIRE_MONTH_COHORTS_SQL = """SELECT employee_id, first_name, last_name,
    CAST(month(hire_date) AS INTEGER) AS hire_month,
    COUNT(*) OVER (PARTITION BY month(hire_date)) AS hire_count
    FROM employees ORDER BY hire_count"""


def hr_cohort_top_earner(spark: SparkSession, source, sep: str = "") -> DataFrame:
    """The top earner of each (hire month, manager) group, with the manager's name.

    Order within a group: salary descending with NULL above every number, then the smaller
    employee_id. The order is encoded in a struct so one partial ``min`` finds the winner.
    """
    e = open_source(spark, source).table("employees")
    month = F.month("hire_date")
    best = F.min(
        F.struct(
            F.when(F.col("salary").isNull(), 0).otherwise(1).alias("k1"),
            (-F.coalesce(F.col("salary"), F.lit(0))).alias("k2"),
            F.col("employee_id").alias("employee_id"),
            F.col("first_name").alias("first_name"),
            F.col("last_name").alias("last_name"),
            F.col("salary").alias("salary"),
        )
    )
    winners = e.groupBy(month.alias("hire_month"), "manager_id").agg(best.alias("w"))
    names = e.select(
        F.col("employee_id").alias("_mid"),
        full_name(F.col("first_name"), F.col("last_name"), sep).alias("manager_name"),
    )
    return (
        winners.join(names, winners["manager_id"] == names["_mid"], "left")
        .select(
            F.col("w.employee_id").alias("employee_id"),
            F.col("w.first_name").alias("first_name"),
            F.col("w.last_name").alias("last_name"),
            F.col("hire_month").cast(T.IntegerType()),
            F.col("w.salary").alias("salary"),
            "manager_id",
            "manager_name",
        )
        .orderBy("manager_id", "hire_month")
    )


COHORT_TOP_EARNER_SQL = f"""WITH r AS (SELECT e.*, CAST(month(hire_date) AS INTEGER) AS hire_month,
    ROW_NUMBER() OVER (PARTITION BY month(hire_date), manager_id
                       ORDER BY salary DESC NULLS FIRST, employee_id) AS rn FROM employees e)
SELECT r.employee_id, r.first_name, r.last_name, r.hire_month, r.salary, r.manager_id,
    CASE WHEN m.employee_id IS NOT NULL THEN {sql_name("m.first_name", "m.last_name", "")} END
    AS manager_name
FROM r LEFT JOIN employees m ON r.manager_id = m.employee_id WHERE r.rn = 1
ORDER BY r.manager_id, r.hire_month"""


def hr_peer_counts(spark: SparkSession, source) -> DataFrame:
    """Per employee: colleagues in the same department and job, and in the same department."""
    src = open_source(spark, source)
    e = src.table("employees").select("employee_id", "job_id", "department_id")
    j = src.table("jobs").select("job_id", "job_title")
    d = src.table("departments").select("department_id", "department_name")
    joined = e.join(j, "job_id").join(d, "department_id")
    same_job = joined.groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("same_job"))
    same_dept = joined.groupBy("department_id").agg(F.count(F.lit(1)).alias("same_department"))
    return (
        joined.join(same_job, ["department_id", "job_id"])
        .join(same_dept, "department_id")
        .select("employee_id", "job_title", "department_name", "same_job", "same_department")
    )


PEER_COUNTS_SQL = """WITH x AS (SELECT e.employee_id, e.job_id, e.department_id, j.job_title,
    d.department_name FROM employees e JOIN jobs j ON e.job_id = j.job_id
    JOIN departments d ON e.department_id = d.department_id)
SELECT employee_id, job_title, department_name,
    COUNT(*) OVER (PARTITION BY department_id, job_id) AS same_job,
    COUNT(*) OVER (PARTITION BY department_id) AS same_department FROM x"""


def _department_totals(src) -> DataFrame:
    e = src.table("employees").select("employee_id", "salary", "department_id")
    d = src.table("departments").select("department_id", "department_name")
    joined = e.join(d, "department_id")
    totals = joined.groupBy("department_id").agg(F.sum("salary").alias("_total"))
    return joined.join(totals, "department_id")


def hr_salary_share(spark: SparkSession, source) -> DataFrame:
    """Salary divided by the department payroll in whole-number division (0 or 1)."""
    rows = _department_totals(open_source(spark, source))
    ratio = F.when(F.col("_total") != 0, int_div(F.col("salary"), F.col("_total")))
    return rows.select(
        "employee_id", "salary", "department_name", ratio.alias("ratio")
    ).orderBy("department_name", "employee_id")


SALARY_SHARE_SQL = """WITH x AS (SELECT e.employee_id, e.salary, d.department_name,
    SUM(e.salary) OVER (PARTITION BY e.department_id) AS total
    FROM employees e JOIN departments d ON e.department_id = d.department_id)
SELECT employee_id, salary, department_name, CAST(salary // total AS BIGINT) AS ratio FROM x
ORDER BY department_name"""


def hr_salary_share_exact(spark: SparkSession, source) -> DataFrame:
    """Each salary's exact share of its department payroll, to six places."""
    rows = _department_totals(open_source(spark, source))
    share = rounded_ratio(F.col("salary"), F.col("_total"), 6).cast(T.DecimalType(12, 6))
    return rows.select("employee_id", "salary", "department_name", share.alias("share"))


SALARY_SHARE_EXACT_SQL = f"""WITH x AS (SELECT e.employee_id, e.salary, d.department_name,
    SUM(e.salary) OVER (PARTITION BY e.department_id) AS total
    FROM employees e JOIN departments d ON e.department_id = d.department_id)
SELECT employee_id, salary, department_name,
    {round_ratio("salary", "total", 6, "DECIMAL(12,6)")} AS share FROM x"""


def salary_order() -> list:
    """Salary descending with NULL above every number, ties by the smaller employee id."""
    return [F.col("salary").desc_nulls_first(), F.col("employee_id").asc()]


def hr_top_earners(
    spark: SparkSession, source, fraction: Decimal = Decimal("0.2"), sep: str = ""
) -> DataFrame:
    """The best-paid ``fraction`` of all employees: the first floor(fraction x N) by salary."""
    e = open_source(spark, source).table("employees").select(
        "employee_id", "first_name", "last_name", "salary"
    )
    numbered, total = global_row_number(e, salary_order(), name="_rn")
    keep = int((Decimal(fraction) * total).to_integral_value(rounding=ROUND_FLOOR))
    return numbered.where(F.col("_rn") <= keep).select(
        "employee_id",
        full_name(F.col("first_name"), F.col("last_name"), sep).alias("name_employee"),
        "salary",
    )


TOP_EARNERS_SQL = f"""WITH r AS (SELECT e.*, ROW_NUMBER() OVER (ORDER BY salary DESC NULLS FIRST,
    employee_id) AS rn, COUNT(*) OVER () AS n FROM employees e)
SELECT employee_id, {sql_name("first_name", "last_name", "")} AS name_employee, salary
FROM r WHERE rn <= 0.2 * n"""


def hr_city_headcount_share(spark: SparkSession, source, city: str = "Port Averly") -> DataFrame:
    """For one city, each department name's headcount and share of the city's staff."""
    src = open_source(spark, source)
    loc = src.table("locations").where(F.col("city") == city).select("location_id", "city")
    d = src.table("departments").select("department_id", "department_name", "location_id")
    per_dept = payroll_by_department(src).select("department_id", F.col("_rows").alias("_n"))
    groups = (
        per_dept.join(d, "department_id")
        .join(loc, "location_id")
        .groupBy("city", "department_name")
        .agg(F.sum("_n").cast(T.LongType()).alias("headcount"))
    )
    city_total = groups.agg(F.sum("headcount")).scalar()
    percent = rounded_ratio(F.col("headcount") * 100, city_total, 2).cast(T.DecimalType(5, 2))
    return groups.select("city", "department_name", "headcount", percent.alias("percent"))


CITY_HEADCOUNT_SHARE_SQL = f"""WITH g AS (SELECT l.city, d.department_name, COUNT(*) AS headcount
    FROM employees e JOIN departments d ON e.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id WHERE l.city = 'Port Averly'
    GROUP BY l.city, d.department_name)
SELECT city, department_name, headcount,
    {round_ratio("headcount * 100", "SUM(headcount) OVER ()", 2, "DECIMAL(5,2)")} AS percent
FROM g"""


def hr_salary_bands(spark: SparkSession, source, bands: int = 3) -> DataFrame:
    """Company-wide dense salary rank and ``bands`` near-equal salary bands, highest first."""
    src = open_source(spark, source)
    e = src.table("employees").select("employee_id", "first_name", "last_name", "salary",
                                      "department_id")
    d = src.table("departments").select("department_id", "department_name")
    joined = e.join(d, "department_id")
    numbered, total = global_row_number(joined, salary_order(), name="_rn")
    ranked = dense_rank_by_value(numbered, "salary", descending=True, nulls_first=True,
                                 name="salary_rank")
    return ranked.select(
        "employee_id",
        "first_name",
        "last_name",
        "department_name",
        F.col("salary_rank").cast(T.LongType()),
        ntile_bucket(F.col("_rn"), total, bands).alias("band"),
    )


SALARY_BANDS_SQL = """SELECT e.employee_id, e.first_name, e.last_name, d.department_name,
    CAST(DENSE_RANK() OVER (ORDER BY e.salary DESC NULLS FIRST) AS BIGINT) AS salary_rank,
    CAST(NTILE(3) OVER (ORDER BY e.salary DESC NULLS FIRST, e.employee_id) AS INTEGER) AS band
    FROM employees e JOIN departments d ON e.department_id = d.department_id"""


def hr_country_salary_gaps(spark: SparkSession, source) -> DataFrame:
    """Per country: headcount, payroll, mean salary and the gap to the next country's mean."""
    src = open_source(spark, source)
    d = src.table("departments").select("department_id", "location_id")
    loc = src.table("locations").select("location_id", "country_id")
    c = src.table("countries").select("country_id", "country_name")
    per_country = (
        payroll_by_department(src).join(d, "department_id")
        .join(loc, "location_id")
        .join(c, "country_id")
        .groupBy("country_name")
        .agg(
            F.sum("_rows").cast(T.LongType()).alias("headcount"),
            F.sum("total_salary").cast(T.LongType()).alias("total_salary"),
            mean_rounded(F.sum("total_salary"), F.sum("_salaries"), 2).cast(DEC2).alias("avg_salary"),
        )
    )
    # One row per country name: bounded by the countries table, so one ordered window is fine.
    w = Window.orderBy(F.col("avg_salary").desc_nulls_first(), F.col("country_name").asc_nulls_last())
    gap = F.abs(F.lead("avg_salary").over(w) - F.col("avg_salary")).cast(DEC2)
    return per_country.select("*", gap.alias("gap"))


COUNTRY_SALARY_GAPS_SQL = f"""WITH g AS (SELECT c.country_name, COUNT(*) AS headcount,
    CAST(SUM(e.salary) AS BIGINT) AS total_salary,
    {round_ratio("SUM(e.salary)", "COUNT(e.salary)", 2, "DECIMAL(16,2)")} AS avg_salary
    FROM employees e JOIN departments d ON e.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id
    JOIN countries c ON l.country_id = c.country_id GROUP BY c.country_name)
SELECT *, CAST(abs(LEAD(avg_salary) OVER (ORDER BY avg_salary DESC NULLS FIRST,
    country_name ASC NULLS LAST) - avg_salary) AS DECIMAL(16,2)) AS gap FROM g"""


def hr_department_top_earners(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` best-paid employees of every department; the smaller id comes first among equals."""
    src = open_source(spark, source)
    staff = src.table("employees").where("department_id IS NOT NULL AND salary IS NOT NULL")
    staff = staff.select("department_id", "employee_id", "first_name", "last_name", "salary")
    best = best_of_each(staff, "department_id", [F.desc("salary"), F.asc("employee_id")], k, "place")
    names = src.table("departments").select("department_id", "department_name")
    return best.join(names, "department_id", "left").select(
        "department_id", "department_name", "place", "employee_id", "first_name", "last_name", "salary"
    )


DEPARTMENT_TOP_EARNERS_SQL = """SELECT e.department_id, d.department_name, CAST(e.place AS INTEGER) AS place,
    e.employee_id, e.first_name, e.last_name, e.salary
FROM (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY salary DESC, employee_id) AS place
    FROM employees WHERE department_id IS NOT NULL AND salary IS NOT NULL) e
LEFT JOIN departments d ON e.department_id = d.department_id WHERE e.place <= 5"""


def hr_salary_steps(spark: SparkSession, source) -> DataFrame:
    """Each employee's gap to the next lower salary that anyone in the company earns."""
    staff = open_source(spark, source).table("employees").where("salary IS NOT NULL").select("employee_id", "salary")
    return next_lower(staff, "salary", "next_salary").select("*", (F.col("salary") - F.col("next_salary")).alias("gap"))


SALARY_STEPS_SQL = """SELECT e.employee_id, e.salary, s.next_salary, e.salary - s.next_salary AS gap
FROM employees e JOIN (SELECT salary, lag(salary) OVER (ORDER BY salary) AS next_salary
    FROM (SELECT DISTINCT salary FROM employees WHERE salary IS NOT NULL)) s ON e.salary = s.salary"""
