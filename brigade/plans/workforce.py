"""Workforce reports: salaries, departments, jobs and managers.

Every report takes ``(spark, source)``, where ``source`` is a folder of Parquet tables or a
:class:`~brigade.sources.catalog.TableSource`, plus the parameters of its question. The fact
table (employees) is aggregated to department or job grain *before* it meets a dimension, so
joins see one row per key and a department holding a third of all staff costs one partial
aggregate per task instead of one oversized join partition. Whole-company figures are scalar
subqueries (one value, computed once), never a window over the whole table.

Each report has a DuckDB statement beside it (``*_SQL``) that states the same answer over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.numbers import mean_rounded, rounded_ratio
from brigade.functions.text import full_name
from brigade.operators.ranking import dense_rank_by_value
from brigade.plans.sqltext import full_name as sql_name
from brigade.plans.sqltext import round_ratio
from brigade.sources.catalog import TableSource, open_source

PAYROLL_TABLE = "department_payroll"
MANAGERS_TABLE = "managers"


def _src(spark: SparkSession, source) -> TableSource:
    return open_source(spark, source)


def department_payroll(employees: DataFrame) -> DataFrame:
    """Per department_id: staff, salary total, extremes and the count of known salaries."""
    return employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("employee_id").alias("headcount"),
        F.sum("salary").cast(T.LongType()).alias("total_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.count("salary").alias("_salaries"),
    )


def payroll_by_department(src: TableSource) -> DataFrame:
    """:func:`department_payroll` of all employees (as stored when the source has it)."""
    if PAYROLL_TABLE in src.frames:
        return src.frames[PAYROLL_TABLE]
    return department_payroll(src.table("employees"))


def company_payroll(src: TableSource) -> DataFrame:
    """The company's employees, salary total, extremes and count of known salaries in one row.

    They are added up from the departments when the source has those stored.
    """
    if PAYROLL_TABLE in src.frames:
        staff, rows, salaries = src.frames[PAYROLL_TABLE], F.sum("_rows"), F.sum("_salaries")
        total = F.sum("total_salary")
        highest, lowest = F.max("max_salary"), F.min("min_salary")
    else:
        staff, rows, salaries = src.table("employees"), F.count(F.lit(1)), F.count("salary")
        total = F.sum("salary")
        highest, lowest = F.max("salary"), F.min("salary")
    return staff.agg(
        F.coalesce(rows, F.lit(0)).alias("_rows"),
        total.cast(T.LongType()).alias("total_salary"),
        highest.alias("max_salary"),
        lowest.alias("min_salary"),
        F.coalesce(salaries, F.lit(0)).alias("_salaries"),
    )


def all_managers(src: TableSource) -> DataFrame:
    """:func:`managers` among all employees (as stored when the source has them)."""
    if MANAGERS_TABLE in src.frames:
        return src.frames[MANAGERS_TABLE]
    return managers(src.table("employees"))


def managers(employees: DataFrame) -> DataFrame:
    """Employees whose id is some employee's manager_id (each once)."""
    bosses = employees.select(F.col("manager_id").alias("_boss")).where(F.col("_boss").isNotNull()).distinct()
    return employees.join(bosses, employees["employee_id"] == bosses["_boss"], "left_semi")


def department_places(src: TableSource) -> DataFrame:
    """department_id with its name, location, city, country and region, by exact keys."""
    d = src.table("departments")
    loc = src.table("locations").select("location_id", "city", "country_id")
    c = src.table("countries").select("country_id", "country_name", "region_id")
    r = src.table("regions")
    return d.join(loc, "location_id").join(c, "country_id").join(r, "region_id")


# ---------------------------------------------------------------- aggregates


def hr_bonus(spark: SparkSession, source, rate: Decimal = Decimal("0.15")) -> DataFrame:
    """Each employee's salary and a bonus of ``rate`` times it, exact to the cent."""
    e = _src(spark, source).table("employees")
    bonus = (F.col("salary").cast(T.DecimalType(10, 0)) * F.lit(Decimal(rate))).cast(
        T.DecimalType(14, 2)
    )
    return e.select("employee_id", "first_name", "last_name", "salary", bonus.alias("bonus"))


BONUS_SQL = """SELECT employee_id, first_name, last_name, salary,
    CAST(salary * 0.15 AS DECIMAL(14,2)) AS bonus FROM employees"""


def hr_payroll(spark: SparkSession, source) -> DataFrame:
    """Total salary paid across all employees."""
    return company_payroll(_src(spark, source)).select("total_salary")


PAYROLL_SQL = "SELECT CAST(SUM(salary) AS BIGINT) AS total_salary FROM employees"


def hr_salary_summary(spark: SparkSession, source) -> DataFrame:
    """Highest, lowest and exact mean salary (two places) and headcount."""
    return company_payroll(_src(spark, source)).select(
        "max_salary",
        "min_salary",
        mean_rounded(F.col("total_salary"), F.col("_salaries"), 2)
        .cast(T.DecimalType(16, 2))
        .alias("avg_salary"),
        F.col("_rows").alias("headcount"),
    )


SALARY_SUMMARY_SQL = f"""SELECT MAX(salary) AS max_salary, MIN(salary) AS min_salary,
    {round_ratio("SUM(salary)", "COUNT(salary)", 2, "DECIMAL(16,2)")} AS avg_salary,
    COUNT(*) AS headcount FROM employees"""


def hr_job_list(spark: SparkSession, source) -> DataFrame:
    """Distinct (job_id, job_title) pairs as the job table holds them, by id."""
    j = _src(spark, source).table("jobs")
    return j.select("job_id", "job_title").distinct().orderBy("job_id", "job_title")


JOB_LIST_SQL = "SELECT DISTINCT job_id, job_title FROM jobs ORDER BY job_id"


def hr_job_max_salary(spark: SparkSession, source, title: str = "Data Wrangler") -> DataFrame:
    """Highest salary in the one job titled ``title`` (NULL if none; several titles fail)."""
    src = _src(spark, source)
    job = src.table("jobs").where(F.col("job_title") == title).select("job_id").scalar()
    e = src.table("employees")
    return e.where(F.col("job_id") == job).agg(F.max("salary").alias("max_salary"))


JOB_MAX_SALARY_SQL = """SELECT MAX(salary) AS max_salary FROM employees
    WHERE job_id = (SELECT job_id FROM jobs WHERE job_title = 'Data Wrangler')"""


def hr_salary_range(spark: SparkSession, source) -> DataFrame:
    """Highest minus lowest salary."""
    pay = company_payroll(_src(spark, source))
    return pay.select((F.col("max_salary") - F.col("min_salary")).alias("salary_range"))


SALARY_RANGE_SQL = "SELECT MAX(salary) - MIN(salary) AS salary_range FROM employees"


def hr_managers(spark: SparkSession, source) -> DataFrame:
    """Every employee who manages at least one employee."""
    return all_managers(_src(spark, source)).select("employee_id", "first_name", "last_name")


MANAGERS_SQL = """SELECT employee_id, first_name, last_name FROM employees
    WHERE employee_id IN (SELECT manager_id FROM employees)"""


def hr_team_min_salary(spark: SparkSession, source) -> DataFrame:
    """Lowest salary among the direct reports of each manager id."""
    e = _src(spark, source).table("employees")
    return (
        e.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.min("salary").alias("min_salary"))
    )


TEAM_MIN_SALARY_SQL = """SELECT manager_id, MIN(salary) AS min_salary FROM employees
    WHERE manager_id IS NOT NULL GROUP BY manager_id"""


def hr_costly_departments(spark: SparkSession, source, over: int = 30000) -> DataFrame:
    """Departments whose salary total exceeds ``over``, by department id."""
    src = _src(spark, source)
    pay = payroll_by_department(src).where(F.col("total_salary") > over)
    d = src.table("departments")
    return (
        d.join(pay, "department_id")
        .select("department_id", "department_name", "total_salary")
        .orderBy("department_id")
    )


COSTLY_DEPARTMENTS_SQL = """SELECT d.department_id, d.department_name,
    CAST(SUM(e.salary) AS BIGINT) AS total_salary
    FROM departments d JOIN employees e ON d.department_id = e.department_id
    GROUP BY d.department_id, d.department_name HAVING SUM(e.salary) > 30000
    ORDER BY d.department_id"""


def hr_staff_excluding(
    spark: SparkSession,
    source,
    titles: Sequence[str] = ("Data Wrangler", "Route Dispatcher"),
    salaries: Sequence[int] = (4500, 10000, 15000),
) -> DataFrame:
    """Employees outside the given job titles whose salary is none of the given values."""
    src = _src(spark, source)
    e = src.table("employees")
    j = src.table("jobs").select("job_id", "job_title")
    joined = e.join(j, "job_id")
    kept = joined.where(~F.col("job_title").isin(*titles) & ~F.col("salary").isin(*salaries))
    return kept.select(
        "employee_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "job_title",
        "salary",
    )


STAFF_EXCLUDING_SQL = f"""SELECT e.employee_id, {sql_name("e.first_name", "e.last_name")} AS name,
    j.job_title, e.salary
    FROM employees e JOIN jobs j ON e.job_id = j.job_id
    WHERE j.job_title NOT IN ('Data Wrangler', 'Route Dispatcher')
      AND e.salary NOT IN (4500, 10000, 15000)"""


def hr_large_departments(spark: SparkSession, source, over: int = 5) -> DataFrame:
    """Mean salary of each department with more than ``over`` employees."""
    src = _src(spark, source)
    pay = payroll_by_department(src).where(F.col("_rows") > over)
    mean = (F.col("total_salary") / F.col("_salaries")).cast(T.DoubleType())
    d = src.table("departments")
    return d.join(pay, "department_id").select("department_id", "department_name", mean.alias("avg_salary"))


LARGE_DEPARTMENTS_SQL = """SELECT d.department_id, d.department_name,
    CAST(AVG(e.salary) AS DOUBLE) AS avg_salary
    FROM employees e JOIN departments d ON e.department_id = d.department_id
    GROUP BY d.department_id, d.department_name HAVING COUNT(*) > 5"""


def hr_job_avg_salary(spark: SparkSession, source) -> DataFrame:
    """Mean salary per job title exactly as stored (jobs sharing a title are pooled)."""
    src = _src(spark, source)
    per_job = src.table("employees").groupBy("job_id").agg(
        F.sum("salary").alias("_sum"), F.count("salary").alias("_n")
    )
    j = src.table("jobs").select("job_id", "job_title")
    return (
        per_job.join(j, "job_id")
        .groupBy("job_title")
        .agg((F.sum("_sum") / F.sum("_n")).cast(T.DoubleType()).alias("avg_salary"))
    )


JOB_AVG_SALARY_SQL = """SELECT j.job_title, CAST(AVG(e.salary) AS DOUBLE) AS avg_salary
    FROM employees e JOIN jobs j ON e.job_id = j.job_id GROUP BY j.job_title"""


def hr_manager_locations(spark: SparkSession, source, sep: str = "") -> DataFrame:
    """Name, department and city of each manager that has both."""
    src = _src(spark, source)
    m = all_managers(src)
    d = src.table("departments").select("department_id", "department_name", "location_id")
    loc = src.table("locations").select("location_id", "city")
    return m.join(d, "department_id").join(loc, "location_id").select(
        "employee_id",
        full_name(F.col("first_name"), F.col("last_name"), sep).alias("name_manager"),
        "department_name",
        "city",
    )


MANAGER_LOCATIONS_SQL = f"""SELECT e.employee_id, {sql_name("e.first_name", "e.last_name", "")}
    AS name_manager, d.department_name, l.city
    FROM employees e JOIN departments d ON e.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id
    WHERE e.employee_id IN (SELECT manager_id FROM employees)"""


def hr_gap_to_lowest(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The ``k`` employees furthest above the lowest salary, with job title and name."""
    src = _src(spark, source)
    e = src.table("employees").where(F.col("salary").isNotNull())
    lowest = company_payroll(src).select("min_salary").scalar()
    j = src.table("jobs").select("job_id", "job_title")
    rows = e.join(j, "job_id", "left").select(
        "employee_id",
        "job_title",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        (F.col("salary") - lowest).cast(T.IntegerType()).alias("gap"),
    )
    return rows.orderBy(F.col("gap").desc(), F.col("employee_id").asc()).limit(k)


GAP_TO_LOWEST_SQL = f"""SELECT e.employee_id, j.job_title,
    {sql_name("e.first_name", "e.last_name")} AS name,
    CAST(e.salary - (SELECT MIN(salary) FROM employees) AS INTEGER) AS gap
    FROM employees e LEFT JOIN jobs j ON e.job_id = j.job_id
    WHERE e.salary IS NOT NULL ORDER BY gap DESC, e.employee_id LIMIT 3"""


# ---------------------------------------------------------------- CTE reports


def hr_department_profile(spark: SparkSession, source) -> DataFrame:
    """Per department with a location: city, headcount and salary statistics."""
    src = _src(spark, source)
    d = src.table("departments")
    loc = src.table("locations").select("location_id", "city")
    pay = payroll_by_department(src)
    return (
        d.join(loc, "location_id")
        .join(pay, "department_id", "left")
        .select(
            "department_id",
            "department_name",
            "city",
            F.coalesce(F.col("headcount"), F.lit(0)).alias("headcount"),
            "max_salary",
            "min_salary",
            (F.col("total_salary") / F.col("_salaries")).cast(T.DoubleType()).alias("avg_salary"),
            "total_salary",
        )
        .orderBy("department_id")
    )


DEPARTMENT_PROFILE_SQL = """SELECT d.department_id, d.department_name, l.city,
    COUNT(e.employee_id) AS headcount, MAX(e.salary) AS max_salary, MIN(e.salary) AS min_salary,
    CAST(AVG(e.salary) AS DOUBLE) AS avg_salary, CAST(SUM(e.salary) AS BIGINT) AS total_salary
    FROM departments d JOIN locations l ON d.location_id = l.location_id
    LEFT JOIN employees e ON e.department_id = d.department_id
    GROUP BY d.department_id, d.department_name, l.city ORDER BY d.department_id"""


def hr_regional_payroll(
    spark: SparkSession, source, region: str = "Northreach", over: int = 30000
) -> DataFrame:
    """Departments of one region whose payroll exceeds ``over``, highest payroll first."""
    src = _src(spark, source)
    places = department_places(src).where(F.col("region_name") == region)
    pay = payroll_by_department(src).where(F.col("total_salary") > over)
    return (
        places.join(pay, "department_id")
        .select("department_id", "department_name", "city", "headcount", "total_salary")
        .orderBy(F.col("total_salary").desc(), F.col("department_id"))
    )


REGIONAL_PAYROLL_SQL = """SELECT d.department_id, d.department_name, l.city,
    COUNT(e.employee_id) AS headcount, CAST(SUM(e.salary) AS BIGINT) AS total_salary
    FROM departments d JOIN locations l ON d.location_id = l.location_id
    JOIN countries c ON l.country_id = c.country_id JOIN regions r ON c.region_id = r.region_id
    LEFT JOIN employees e ON e.department_id = d.department_id
    WHERE r.region_name = 'Northreach'
    GROUP BY d.department_id, d.department_name, l.city HAVING SUM(e.salary) > 30000
    ORDER BY total_salary DESC"""


def hr_hires_in_month(
    spark: SparkSession, source, month: int = 6, city: str = "Port Averly"
) -> DataFrame:
    """Employees hired in ``month`` of any year whose department is not in ``city``."""
    src = _src(spark, source)
    e = src.table("employees")
    d = src.table("departments").select("department_id", "location_id")
    loc = src.table("locations").select("location_id", "city")
    kept = (
        e.where(F.month("hire_date") == month)
        .join(d, "department_id")
        .join(loc, "location_id")
        .where(F.col("city") != city)
    )
    return kept.select(*e.columns)


HIRES_IN_MONTH_SQL = """SELECT e.* FROM employees e
    JOIN departments d ON e.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id
    WHERE month(e.hire_date) = 6 AND l.city <> 'Port Averly'"""


def hr_top_paid_managers(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Managers paid one of the ``k`` highest distinct salaries, with job title."""
    src = _src(spark, source)
    e = src.table("employees")
    top = (
        e.where(F.col("salary").isNotNull())
        .select("salary")
        .distinct()
        .orderBy(F.col("salary").desc())
        .limit(k)
    )
    threshold = top.agg(F.min("salary")).scalar()
    j = src.table("jobs").select("job_id", "job_title")
    return (
        all_managers(src)
        .where(F.col("salary") >= threshold)
        .join(j, "job_id")
        .select("employee_id", "first_name", "salary", "job_title")
    )


TOP_PAID_MANAGERS_SQL = """SELECT e.employee_id, e.first_name, e.salary, j.job_title
    FROM employees e JOIN jobs j ON e.job_id = j.job_id
    WHERE e.employee_id IN (SELECT manager_id FROM employees)
      AND e.salary >= (SELECT MIN(salary) FROM (SELECT DISTINCT salary FROM employees
                       WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 5))"""


def _team_means(e: DataFrame) -> DataFrame:
    return e.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.avg("salary").alias("avg_salary")
    )


def _above_team_mean(e: DataFrame, chosen: DataFrame) -> DataFrame:
    """Reports of the chosen managers paid strictly above their team's mean."""
    means = _team_means(e).join(chosen, "manager_id", "left_semi")
    return (
        e.join(means, "manager_id")
        .where(F.col("salary") > F.col("avg_salary"))
        .select("employee_id", "first_name", "last_name", "salary", "avg_salary", "manager_id")
        .orderBy("manager_id", "employee_id")
    )


def hr_above_team_average(spark: SparkSession, source, country_id: str = "ZU") -> DataFrame:
    """Reports paid above their team mean, for managers with a report located in a country.

    A manager qualifies when one of its direct reports works in a department whose location
    is in ``country_id``; the team mean covers all of its direct reports wherever they are.
    """
    src = _src(spark, source)
    e = src.table("employees")
    d = src.table("departments").select("department_id", "location_id")
    loc = src.table("locations").select("location_id", "country_id")
    local_bosses = (
        e.join(d, "department_id")
        .join(loc.where(F.col("country_id") == country_id), "location_id")
        .select("manager_id")
        .where(F.col("manager_id").isNotNull())
        .distinct()
    )
    ids = e.select(F.col("employee_id").alias("manager_id"))
    chosen = local_bosses.join(ids, "manager_id", "left_semi")
    return _above_team_mean(e, chosen)


ABOVE_TEAM_AVERAGE_SQL = """WITH team AS (
    SELECT manager_id, AVG(salary) AS avg_salary FROM employees
    WHERE manager_id IS NOT NULL GROUP BY manager_id),
chosen AS (
    SELECT DISTINCT e.manager_id FROM employees e
    JOIN departments d ON e.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id
    WHERE l.country_id = 'ZU' AND e.manager_id IN (SELECT employee_id FROM employees))
SELECT e.employee_id, e.first_name, e.last_name, e.salary,
    CAST(t.avg_salary AS DOUBLE) AS avg_salary, e.manager_id
FROM employees e JOIN team t ON e.manager_id = t.manager_id
WHERE e.manager_id IN (SELECT manager_id FROM chosen) AND e.salary > t.avg_salary
ORDER BY e.manager_id"""


def hr_above_team_average_by_manager(
    spark: SparkSession, source, country_id: str = "ZU"
) -> DataFrame:
    """Reports paid above their team mean, for managers who themselves work in a country."""
    src = _src(spark, source)
    e = src.table("employees")
    d = src.table("departments").select("department_id", "location_id")
    loc = src.table("locations").select("location_id", "country_id")
    local = (
        all_managers(src)
        .join(d, "department_id")
        .join(loc.where(F.col("country_id") == country_id), "location_id")
        .select(F.col("employee_id").alias("manager_id"))
    )
    return _above_team_mean(e, local)


ABOVE_TEAM_AVERAGE_BY_MANAGER_SQL = """WITH team AS (
    SELECT manager_id, AVG(salary) AS avg_salary FROM employees
    WHERE manager_id IS NOT NULL GROUP BY manager_id),
chosen AS (
    SELECT m.employee_id AS manager_id FROM employees m
    JOIN departments d ON m.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id
    WHERE l.country_id = 'ZU' AND m.employee_id IN (SELECT manager_id FROM employees))
SELECT e.employee_id, e.first_name, e.last_name, e.salary,
    CAST(t.avg_salary AS DOUBLE) AS avg_salary, e.manager_id
FROM employees e JOIN team t ON e.manager_id = t.manager_id
WHERE e.manager_id IN (SELECT manager_id FROM chosen) AND e.salary > t.avg_salary"""


def hr_country_managers(spark: SparkSession, source, country_name: str = "Zerzu") -> DataFrame:
    """Managers with at least one direct report working in the named country."""
    src = _src(spark, source)
    e = src.table("employees")
    d = src.table("departments").select("department_id", "location_id")
    loc = src.table("locations").select("location_id", "country_id")
    c = src.table("countries").where(F.col("country_name") == country_name).select("country_id")
    bosses = (
        e.join(d, "department_id")
        .join(loc, "location_id")
        .join(c, "country_id")
        .select(F.col("manager_id").alias("employee_id"))
        .where(F.col("employee_id").isNotNull())
        .distinct()
    )
    return bosses.join(e.select("employee_id"), "employee_id", "left_semi")


COUNTRY_MANAGERS_SQL = """SELECT DISTINCT m.employee_id FROM employees m
    JOIN employees e ON e.manager_id = m.employee_id
    JOIN departments d ON e.department_id = d.department_id
    JOIN locations l ON d.location_id = l.location_id
    JOIN countries c ON l.country_id = c.country_id
    WHERE c.country_name = 'Zerzu'"""


def hr_salary_outside_job_range(spark: SparkSession, source) -> DataFrame:
    """Employees paid below their job's minimum or above its maximum (bounds inclusive)."""
    src = _src(spark, source)
    e = src.table("employees").where(F.col("salary").isNotNull())
    j = src.table("jobs").select("job_id", "min_salary", "max_salary")
    below = F.coalesce(F.col("salary") < F.col("min_salary"), F.lit(False))
    above = F.coalesce(F.col("salary") > F.col("max_salary"), F.lit(False))
    return (
        e.join(j, "job_id")
        .where(below | above)
        .select("employee_id", "job_id", "salary", "min_salary", "max_salary")
    )


SALARY_OUTSIDE_JOB_RANGE_SQL = """SELECT e.employee_id, e.job_id, e.salary, j.min_salary,
    j.max_salary FROM employees e JOIN jobs j ON e.job_id = j.job_id
    WHERE e.salary IS NOT NULL
      AND (coalesce(e.salary < j.min_salary, false) OR coalesce(e.salary > j.max_salary, false))"""


def hr_department_rankings(spark: SparkSession, source) -> DataFrame:
    """Departments ranked by payroll within their region (dense, NULL totals last)."""
    src = _src(spark, source)
    places = department_places(src)
    pay = payroll_by_department(src)
    rows = places.join(pay, "department_id", "left").select(
        "region_name",
        "department_id",
        "department_name",
        F.coalesce(F.col("headcount"), F.lit(0)).alias("headcount"),
        "total_salary",
    )
    ranked = dense_rank_by_value(
        rows, "total_salary", descending=True, nulls_first=False, name="payroll_rank",
        partition_by=["region_name"],
    )
    return ranked.withColumn("payroll_rank", F.col("payroll_rank").cast(T.LongType()))


DEPARTMENT_RANKINGS_SQL = """WITH pay AS (
    SELECT r.region_name, d.department_id, d.department_name,
        COUNT(e.employee_id) AS headcount, CAST(SUM(e.salary) AS BIGINT) AS total_salary
    FROM departments d JOIN locations l ON d.location_id = l.location_id
    JOIN countries c ON l.country_id = c.country_id JOIN regions r ON c.region_id = r.region_id
    LEFT JOIN employees e ON e.department_id = d.department_id
    GROUP BY r.region_name, d.department_id, d.department_name)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY region_name ORDER BY total_salary DESC NULLS LAST)
    AS BIGINT) AS payroll_rank FROM pay"""


SALARY_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def hr_salary_percentiles(
    spark: SparkSession, source, quantiles: Sequence[float] = SALARY_QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Salary distribution per department: quartiles and the 90th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a department with a
    third of all staff is summarised map-side like any other; a value's rank is off by at
    most ``1 / accuracy`` of the group's size.
    """
    src = _src(spark, source)
    e = src.table("employees").where(F.col("salary").isNotNull())
    per_dept = e.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("salaries"),
        F.percentile_approx("salary", list(quantiles), accuracy).alias("_q"),
    )
    d = src.table("departments").select("department_id", "department_name")
    return per_dept.join(d, "department_id", "left").select(
        "department_id",
        "department_name",
        "salaries",
        *[F.col("_q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)],
    )
