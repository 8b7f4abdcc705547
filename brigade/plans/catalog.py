"""The reports this library answers, with the DuckDB statement that states each answer.

The end-to-end runs use these lists to know which reports to write; the tests use the
statements to check every report against a second engine.
"""

from __future__ import annotations

from collections.abc import Callable

from brigade.plans import checks, delivery, org, workforce, workforce_windows

Report = Callable

# Aggregate questions about the workforce, with their statements.
WORKFORCE_AGGREGATES: dict[str, tuple[Report, str | None]] = {
    "hr_bonus": (workforce.hr_bonus, workforce.BONUS_SQL),
    "hr_payroll": (workforce.hr_payroll, workforce.PAYROLL_SQL),
    "hr_salary_summary": (workforce.hr_salary_summary, workforce.SALARY_SUMMARY_SQL),
    "hr_job_list": (workforce.hr_job_list, workforce.JOB_LIST_SQL),
    "hr_job_max_salary": (workforce.hr_job_max_salary, workforce.JOB_MAX_SALARY_SQL),
    "hr_salary_range": (workforce.hr_salary_range, workforce.SALARY_RANGE_SQL),
    "hr_managers": (workforce.hr_managers, workforce.MANAGERS_SQL),
    "hr_team_min_salary": (workforce.hr_team_min_salary, workforce.TEAM_MIN_SALARY_SQL),
    "hr_costly_departments": (workforce.hr_costly_departments, workforce.COSTLY_DEPARTMENTS_SQL),
    "hr_staff_excluding": (workforce.hr_staff_excluding, workforce.STAFF_EXCLUDING_SQL),
    "hr_large_departments": (workforce.hr_large_departments, workforce.LARGE_DEPARTMENTS_SQL),
    "hr_job_avg_salary": (workforce.hr_job_avg_salary, workforce.JOB_AVG_SALARY_SQL),
    "hr_manager_locations": (workforce.hr_manager_locations, workforce.MANAGER_LOCATIONS_SQL),
    "hr_gap_to_lowest": (workforce.hr_gap_to_lowest, workforce.GAP_TO_LOWEST_SQL),
}

# Window questions about the workforce.
WORKFORCE_WINDOWS: dict[str, tuple[Report, str | None]] = {
    "hr_job_context": (workforce_windows.hr_job_context, workforce_windows.JOB_CONTEXT_SQL),
    "hr_payroll_context": (
        workforce_windows.hr_payroll_context, workforce_windows.PAYROLL_CONTEXT_SQL),
    "hr_company_deviation": (
        workforce_windows.hr_company_deviation, workforce_windows.COMPANY_DEVIATION_SQL),
    "hr_department_deviation": (
        workforce_windows.hr_department_deviation, workforce_windows.DEPARTMENT_DEVIATION_SQL),
    "hr_high_earner_count": (
        workforce_windows.hr_high_earner_count, workforce_windows.HIGH_EARNER_COUNT_SQL),
    "hr_hire_month_cohorts": (
        workforce_windows.hr_hire_month_cohorts, workforce_windows.HIRE_MONTH_COHORTS_SQL),
    "hr_cohort_top_earner": (
        workforce_windows.hr_cohort_top_earner, workforce_windows.COHORT_TOP_EARNER_SQL),
    "hr_peer_counts": (workforce_windows.hr_peer_counts, workforce_windows.PEER_COUNTS_SQL),
    "hr_salary_share": (workforce_windows.hr_salary_share, workforce_windows.SALARY_SHARE_SQL),
    "hr_top_earners": (workforce_windows.hr_top_earners, workforce_windows.TOP_EARNERS_SQL),
    "hr_city_headcount_share": (
        workforce_windows.hr_city_headcount_share, workforce_windows.CITY_HEADCOUNT_SHARE_SQL),
    "hr_salary_bands": (workforce_windows.hr_salary_bands, workforce_windows.SALARY_BANDS_SQL),
    "hr_country_salary_gaps": (
        workforce_windows.hr_country_salary_gaps, workforce_windows.COUNTRY_SALARY_GAPS_SQL),
}

# Multi-table, CTE and hierarchy questions about the workforce.
WORKFORCE_STRUCTURE: dict[str, tuple[Report, str | None]] = {
    "hr_department_profile": (workforce.hr_department_profile, workforce.DEPARTMENT_PROFILE_SQL),
    "hr_regional_payroll": (workforce.hr_regional_payroll, workforce.REGIONAL_PAYROLL_SQL),
    "hr_hires_in_month": (workforce.hr_hires_in_month, workforce.HIRES_IN_MONTH_SQL),
    "hr_top_paid_managers": (workforce.hr_top_paid_managers, workforce.TOP_PAID_MANAGERS_SQL),
    "hr_above_team_average": (workforce.hr_above_team_average, workforce.ABOVE_TEAM_AVERAGE_SQL),
    "hr_management_tree": (org.hr_management_tree, org.MANAGEMENT_TREE_SQL),
    "hr_geography_tree": (org.hr_geography_tree, org.GEOGRAPHY_TREE_SQL),
    "hr_country_managers": (workforce.hr_country_managers, workforce.COUNTRY_MANAGERS_SQL),
}

# Further workforce questions.
WORKFORCE_EXTRA: dict[str, tuple[Report, str | None]] = {
    "hr_above_team_average_by_manager": (
        workforce.hr_above_team_average_by_manager, workforce.ABOVE_TEAM_AVERAGE_BY_MANAGER_SQL),
    "hr_salary_share_exact": (
        workforce_windows.hr_salary_share_exact, workforce_windows.SALARY_SHARE_EXACT_SQL),
    "hr_salary_outside_job_range": (
        workforce.hr_salary_outside_job_range, workforce.SALARY_OUTSIDE_JOB_RANGE_SQL),
    "hr_department_rankings": (
        workforce.hr_department_rankings, workforce.DEPARTMENT_RANKINGS_SQL),
    "hr_hierarchy_anomalies": (org.hr_hierarchy_anomalies, org.HIERARCHY_ANOMALIES_SQL),
    "hr_org_rollup": (org.hr_org_rollup, org.ORG_ROLLUP_SQL),
    "hr_management_chain": (org.hr_management_chain, org.MANAGEMENT_CHAIN_SQL),
    "hr_countries_without_locations": (
        checks.hr_countries_without_locations, checks.COUNTRIES_WITHOUT_LOCATIONS_SQL),
    "geo_country_codes_union": (checks.geo_country_codes_union, checks.COUNTRY_CODES_UNION_SQL),
    "check_not_null": (checks.check_not_null, checks.NOT_NULL_SQL),
    "check_primary_key": (checks.check_primary_key, checks.PRIMARY_KEY_SQL),
    "hr_salary_percentiles": (workforce.hr_salary_percentiles, None),
}

# The delivery case study's first questions: orders, runners and customers.
DELIVERY_METRICS: dict[str, tuple[Report, str | None]] = {
    "dl_item_count": (delivery.dl_item_count, delivery.ITEM_COUNT_SQL),
    "dl_order_count": (delivery.dl_order_count, delivery.ORDER_COUNT_SQL),
    "dl_runner_deliveries": (delivery.dl_runner_deliveries, delivery.RUNNER_DELIVERIES_SQL),
    "dl_product_mix": (delivery.dl_product_mix, delivery.PRODUCT_MIX_SQL),
    "dl_top_customer": (delivery.dl_top_customer, delivery.TOP_CUSTOMER_SQL),
    "dl_largest_order": (delivery.dl_largest_order, delivery.LARGEST_ORDER_SQL),
    "dl_weekday_volume": (delivery.dl_weekday_volume, delivery.WEEKDAY_VOLUME_SQL),
    "dl_weekly_signups": (delivery.dl_weekly_signups, delivery.WEEKLY_SIGNUPS_SQL),
    "dl_pickup_wait": (delivery.dl_pickup_wait, delivery.PICKUP_WAIT_SQL),
    "dl_customer_distance": (delivery.dl_customer_distance, delivery.CUSTOMER_DISTANCE_SQL),
    "dl_duration_range": (delivery.dl_duration_range, delivery.DURATION_RANGE_SQL),
    "dl_speed": (delivery.dl_speed, delivery.SPEED_SQL),
    "dl_success_rate": (delivery.dl_success_rate, delivery.SUCCESS_RATE_SQL),
}

# Toppings and revenue questions of the case study.
DELIVERY_INGREDIENTS: dict[str, tuple[Report, str | None]] = {
    "dl_recipes": (delivery.dl_recipes, delivery.RECIPES_SQL),
    "dl_top_extra": (delivery.dl_top_extra, delivery.TOP_EXTRA_SQL),
    "dl_top_exclusion": (delivery.dl_top_exclusion, delivery.TOP_EXCLUSION_SQL),
    "dl_ingredient_usage": (delivery.dl_ingredient_usage, delivery.INGREDIENT_USAGE_SQL),
    "dl_revenue": (delivery.dl_revenue, delivery.REVENUE_SQL),
    "dl_revenue_with_extras": (delivery.dl_revenue_with_extras, delivery.REVENUE_WITH_EXTRAS_SQL),
    "dl_net_revenue": (delivery.dl_net_revenue, delivery.NET_REVENUE_SQL),
}

# Further delivery questions.
DELIVERY_EXTRA: dict[str, tuple[Report, str | None]] = {
    "dl_pickup_wait_total": (delivery.dl_pickup_wait_total, delivery.PICKUP_WAIT_TOTAL_SQL),
    "dl_runner_deliveries_all": (
        delivery.dl_runner_deliveries_all, delivery.RUNNER_DELIVERIES_ALL_SQL),
    "dl_weekly_signups_anchored": (
        delivery.dl_weekly_signups_anchored, delivery.WEEKLY_SIGNUPS_ANCHORED_SQL),
    "dl_ingredient_usage_full": (
        delivery.dl_ingredient_usage_full, delivery.INGREDIENT_USAGE_FULL_SQL),
    "dl_customer_summary": (delivery.dl_customer_summary, delivery.CUSTOMER_SUMMARY_SQL),
    "dl_daily_volume": (delivery.dl_daily_volume, delivery.DAILY_VOLUME_SQL),
    "dl_runner_scorecard": (delivery.dl_runner_scorecard, delivery.RUNNER_SCORECARD_SQL),
    "dl_customers_two_products": (
        checks.dl_customers_two_products, checks.CUSTOMERS_TWO_PRODUCTS_SQL),
    "dl_duplicate_items": (checks.dl_duplicate_items, checks.DUPLICATE_ITEMS_SQL),
    "check_foreign_key": (checks.check_foreign_key, checks.FOREIGN_KEY_SQL),
    "check_length": (checks.check_length, checks.LENGTH_SQL),
    "dl_order_count_approx": (delivery.dl_order_count_approx, None),
    "dl_weekday_volume_approx": (delivery.dl_weekday_volume_approx, None),
    "dl_runner_wait_distribution": (delivery.dl_runner_wait_distribution, None),
}

WORKFORCE_RUN = {**WORKFORCE_AGGREGATES, **WORKFORCE_WINDOWS, **WORKFORCE_STRUCTURE}
DELIVERY_RUN = {**DELIVERY_METRICS, **DELIVERY_INGREDIENTS}

REPORTS: dict[str, tuple[Report, str | None]] = {
    **WORKFORCE_RUN,
    **WORKFORCE_EXTRA,
    **DELIVERY_RUN,
    **DELIVERY_EXTRA,
}
