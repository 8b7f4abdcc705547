"""Workforce reports on a six-person company worked out by hand.

All rows are made up for this test. They hold NULL names and salaries, tied salaries, a NULL
hire date, a department with no location, an empty department, a city spelled two ways, a
country code in the wrong case and two job titles that differ only by case and a space.
"""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest

from brigade.plans import checks, org, workforce, workforce_windows
from brigade.sources.catalog import TableSource
from oracle import normalized_rows


@pytest.fixture(scope="module")
def company(spark):
    d = dt.datetime
    employees = spark.createDataFrame(
        [
            (1, "Ann", "Lee", 24000, None, 10, 1, d(2020, 6, 1)),
            (2, "Bo", None, 17000, 1, 10, 2, d(2019, 6, 15)),
            (3, "Cy", "Dee", 17500, 1, 20, 2, d(2018, 1, 10)),
            (4, None, "Eve", 4800, 2, 20, 3, d(2021, 6, 30)),
            (5, "Fay", "Gu", None, 2, 20, 3, None),
            (6, "Gil", "Ho", 4801, 3, 30, 4, d(2022, 3, 3)),
        ],
        "employee_id long, first_name string, last_name string, salary int, manager_id long, "
        "department_id long, job_id int, hire_date timestamp_ntz",
    )
    departments = spark.createDataFrame(
        [(10, "IT", 100), (20, "Data Services", 200), (30, "Data Services", None),
         (40, "Empty", 100)],
        "department_id long, department_name string, location_id long",
    )
    locations = spark.createDataFrame(
        [(100, "Port Averly", "ZU"), (200, "PORT AVERLY ", "zu")],
        "location_id long, city string, country_id string",
    )
    countries = spark.createDataFrame([("ZU", "Zerzu", 1)],
                                      "country_id string, country_name string, region_id int")
    regions = spark.createDataFrame([(1, "Northreach")], "region_id int, region_name string")
    jobs = spark.createDataFrame(
        [(1, "Chief", 20000, 30000), (2, "Data Wrangler", 9000, 17000),
         (3, "Route Dispatcher", 4000, None), (4, "data wrangler ", 5000, 6000)],
        "job_id int, job_title string, min_salary int, max_salary int",
    )
    return TableSource.from_frames(spark, {
        "employees": employees, "departments": departments, "locations": locations,
        "countries": countries, "regions": regions, "jobs": jobs,
    })


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_company_figures(spark, company):
    assert tuple(workforce.hr_salary_summary(spark, company).first()) == (
        24000, 4800, Decimal("13620.20"), 6,
    )
    assert workforce.hr_job_max_salary(spark, company).first()[0] == 17500
    assert rows(workforce.hr_managers(spark, company)) == [
        (1, "Ann", "Lee"), (2, "Bo", None), (3, "Cy", "Dee"),
    ]
    assert rows(workforce.hr_team_min_salary(spark, company)) == [(1, 17000), (2, 4800),
                                                                  (3, 4801)]
    assert [r[1] for r in rows(workforce.hr_staff_excluding(spark, company))] == [
        "Ann Lee", "Gil Ho",
    ]


def test_ranks_and_counts(spark, company):
    assert rows(workforce_windows.hr_high_earner_count(spark, company).select(
        "employee_id", "running_count")) == [(1, 1), (2, 3), (3, 2)]
    assert rows(workforce_windows.hr_top_earners(spark, company)) == [(5, "FayGu", None)]
    bands = {r[0]: (r[4], r[5]) for r in workforce_windows.hr_salary_bands(spark, company)
             .collect()}
    assert bands == {5: (1, 1), 1: (2, 1), 3: (3, 2), 2: (4, 2), 6: (5, 3), 4: (6, 3)}
    cohorts = {r[0]: (r[3], r[4]) for r in workforce_windows.hr_hire_month_cohorts(
        spark, company).collect()}
    assert cohorts == {1: (6, 3), 2: (6, 3), 4: (6, 3), 3: (1, 1), 5: (None, 1), 6: (3, 1)}


def test_departments_and_places(spark, company):
    profile = {r[0]: tuple(r[2:]) for r in workforce.hr_department_profile(spark, company)
               .collect()}
    assert profile == {
        10: ("Port Averly", 2, 24000, 17000, 20500.0, 41000),
        20: ("PORT AVERLY ", 3, 17500, 4800, 11150.0, 22300),
        40: ("Port Averly", 0, None, None, None, None),
    }
    assert rows(workforce_windows.hr_city_headcount_share(spark, company)) == [
        ("Port Averly", "IT", 2, Decimal("100.00")),
    ]
    assert [r[0] for r in workforce.hr_hires_in_month(spark, company).collect()] == [4]
    deviation = {r[0]: r[4] for r in workforce_windows.hr_department_deviation(
        spark, company).collect()}
    assert deviation == {3: Decimal("8466.33"), 4: Decimal("-4233.67"), 5: None,
                         6: Decimal("-4232.67")}


def test_managers_by_country(spark, company):
    assert rows(workforce.hr_country_managers(spark, company)) == [(1,)]
    above = rows(workforce.hr_above_team_average(spark, company))
    assert above == [(3, "Cy", "Dee", 17500, 17250.0, 1)]
    assert rows(workforce.hr_above_team_average_by_manager(spark, company)) == above


def test_shares_and_tree(spark, company):
    share = {r[0]: r[3] for r in workforce_windows.hr_salary_share(spark, company).collect()}
    assert share == {1: 0, 2: 0, 3: 0, 4: 0, 5: None, 6: 1}
    exact = {r[0]: r[3] for r in workforce_windows.hr_salary_share_exact(spark, company)
             .collect()}
    assert exact[1] == Decimal("0.585366") and exact[6] == Decimal("1.000000")
    tree = {r[0]: (r[2], r[3], r[4]) for r in org.hr_management_tree(spark, company).collect()}
    assert tree == {1: ("Ann Lee", None, 0), 2: (None, "Ann Lee", 1), 3: ("Cy Dee", "Ann Lee", 1),
                    4: (None, None, 2), 5: ("Fay Gu", None, 2), 6: ("Gil Ho", "Cy Dee", 2)}
    outside = rows(workforce.hr_salary_outside_job_range(spark, company))
    assert outside == [(3, 2, 17500, 9000, 17000), (6, 4, 4801, 5000, 6000)]


@pytest.mark.parametrize("report, want", [
    (workforce.hr_job_list, [(1, "Chief"), (2, "Data Wrangler"), (3, "Route Dispatcher"), (4, "data wrangler ")]),
    (workforce.hr_salary_range, [(19200,)]),
    (workforce.hr_costly_departments, [(10, "IT", 41000)]),
    (workforce.hr_large_departments, []),
    (workforce.hr_job_avg_salary, [("Chief", 24000), ("Data Wrangler", 17250), ("Route Dispatcher", 4800), ("data wrangler ", 4801)]),
    (workforce.hr_manager_locations, [
        (1, "AnnLee", "IT", "Port Averly"), (2, "Bo", "IT", "Port Averly"), (3, "CyDee", "Data Services", "PORT AVERLY ")]),
    (workforce.hr_gap_to_lowest, [(1, "Chief", "Ann Lee", 19200), (3, "Data Wrangler", "Cy Dee", 12700), (2, "Data Wrangler", "Bo ", 12200)]),
    (workforce.hr_regional_payroll, [(10, "IT", "Port Averly", 2, 41000)]),
    (workforce.hr_top_paid_managers, [(1, "Ann", 24000, "Chief"), (2, "Bo", 17000, "Data Wrangler"), (3, "Cy", 17500, "Data Wrangler")]),
    (org.hr_geography_tree, [
        (1, "Northreach", None, None, 0), (1, "Northreach", "ZU", None, 1), (1, "Northreach", "ZU", "Port Averly", 2)]),
    (workforce_windows.hr_job_context, [
        (1, "Chief", 1, 24000), (2, "Data Wrangler", 2, 17250), (3, "Data Wrangler", 2, 17250),
        (4, "Route Dispatcher", 2, 4800), (5, "Route Dispatcher", 2, 4800), (6, "data wrangler ", 1, 4801)]),
    (workforce_windows.hr_payroll_context, [
        (1, "Ann", "Lee", 24000, 68101), (2, "Bo", None, 17000, 68101), (3, "Cy", "Dee", 17500, 68101),
        (4, None, "Eve", 4800, 68101), (5, "Fay", "Gu", None, 68101), (6, "Gil", "Ho", 4801, 68101)]),
    (workforce_windows.hr_company_deviation, [
        (1, "Ann", "Lee", 24000, 13620.2, 10379.8), (2, "Bo", None, 17000, 13620.2, 3379.8), (3, "Cy", "Dee", 17500, 13620.2, 3879.8),
        (4, None, "Eve", 4800, 13620.2, -8820.2), (5, "Fay", "Gu", None, 13620.2, None), (6, "Gil", "Ho", 4801, 13620.2, -8819.2)]),
    (workforce_windows.hr_cohort_top_earner, [
        (1, "Ann", "Lee", 6, 24000, None, None), (2, "Bo", None, 6, 17000, 1, "AnnLee"), (3, "Cy", "Dee", 1, 17500, 1, "AnnLee"),
        (4, None, "Eve", 6, 4800, 2, "Bo"), (5, "Fay", "Gu", None, None, 2, "Bo"), (6, "Gil", "Ho", 3, 4801, 3, "CyDee")]),
    (workforce_windows.hr_peer_counts, [
        (1, "Chief", "IT", 1, 2), (2, "Data Wrangler", "IT", 1, 2), (3, "Data Wrangler", "Data Services", 1, 3),
        (4, "Route Dispatcher", "Data Services", 2, 3), (5, "Route Dispatcher", "Data Services", 2, 3),
        (6, "data wrangler ", "Data Services", 1, 1)]),
    (workforce.hr_department_rankings, [("Northreach", 10, "IT", 2, 41000, 1), ("Northreach", 40, "Empty", 0, None, 2)]),
    (checks.hr_countries_without_locations, []),
    (checks.geo_country_codes_union, [("ZU",), ("zu",)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_by_hand(spark, company, report, want):
    assert normalized_rows(report(spark, company).collect()) == normalized_rows(want)


ON_STORED_FIGURES = (
    workforce.hr_payroll, workforce.hr_salary_summary, workforce.hr_salary_range, workforce.hr_costly_departments,
    partial(workforce.hr_large_departments, over=1), workforce.hr_department_profile, partial(workforce.hr_regional_payroll, over=0),
    workforce_windows.hr_city_headcount_share, workforce_windows.hr_country_salary_gaps,
    workforce.hr_managers, workforce.hr_manager_locations,
)


@pytest.mark.parametrize("staff", ["all", "none"])
def test_reports_answer_the_same_from_stored_payroll_without_the_employees(spark, company, staff):
    employees = company.frames["employees"]
    # Department 50 is unknown and pays nobody; the last two rows repeat an employee.
    more = [(7, "Hal", "Io", None, 6, 50, 1, None), (8, "Ida", "Ja", 100, None, None, 1, None), (8, "Ida", "Ja", 100, None, None, 1, None)]
    employees = employees.union(spark.createDataFrame(more, employees.schema)) if staff == "all" else employees.where("false")
    src = company.with_table("employees", employees)
    stored = {workforce.PAYROLL_TABLE: workforce.payroll_by_department(src), workforce.MANAGERS_TABLE: workforce.all_managers(src)}
    rest = {name: table for name, table in company.frames.items() if name != "employees"}
    without_employees = TableSource.from_frames(spark, rest | stored)
    for report in ON_STORED_FIGURES:
        found, want = report(spark, without_employees), report(spark, src)
        assert found.dtypes == want.dtypes, report
        assert rows(found) == rows(want), report
