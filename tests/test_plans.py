"""Physical plans stay on the JVM, keep filters at the scan and never funnel a fact table."""

from pathlib import Path

import pytest

from brigade.plans.catalog import REPORTS

# Reports whose single-partition step sees one row per country or per top-k candidate.
SMALL_GLOBAL_STEPS = {"hr_country_salary_gaps"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_report_plans(spark, sf001, name):
    text = plan_text(REPORTS[name][0](spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_full_table_funnel(spark, sf001, name):
    text = plan_text(REPORTS[name][0](spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    if name not in SMALL_GLOBAL_STEPS:
        assert "SinglePartition" not in text or "Window" not in text, name


def test_filters_reach_the_scan(spark, sf001):
    df = REPORTS["hr_hires_in_month"][0](spark, sf001)
    pushed = [part for part in plan_text(df).split("PushedFilters: ")[1:]]
    assert any("Port Averly" in part.split("]")[0] for part in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(REPORTS["hr_payroll"][0](spark, sf001))
    assert "ReadSchema: struct<salary:int>" in text


def test_group_figures_follow_replaced_files(spark, scratch_dir):
    """Another program may rewrite the files between two reports of one session."""
    import pandas as pd

    from brigade.plans.workforce_windows import hr_salary_share_exact

    folder = Path(scratch_dir) / "replaced"
    folder.mkdir()
    people = {"employee_id": [1, 2], "department_id": [7, 7]}
    pd.DataFrame({"department_id": [7]}).to_parquet(folder / "departments.parquet")
    for salaries in ([100, 300], [900, 100]):
        pd.DataFrame({**people, "salary": salaries}).astype({"salary": "int32"}).to_parquet(folder / "employees.parquet")
        total = sum(salaries)
        shares = {float(share) for *_, share in hr_salary_share_exact(spark, str(folder)).collect()}
        assert shares == {s / total for s in salaries}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_a_source_of_dataframes_needs_an_output_folder(spark):
    from brigade.plans.jobs import dl_clean
    from brigade.sources.catalog import TableSource

    source = TableSource.from_frames(spark, {"runner_orders": spark.range(1)})
    with pytest.raises(ValueError, match="output folder"):
        dl_clean(spark, source)
