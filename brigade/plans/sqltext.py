"""Fragments for the DuckDB statements that state what each report returns.

The statements run over the raw tables registered as views under their own names. Exact
rounding is spelled with integer arithmetic so that it means the same in every engine.
"""

from __future__ import annotations


def round_ratio(num: str, den: str, scale: int, out: str) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, cast to ``out``."""
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    num, den = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"CAST(CASE WHEN ({den}) <> 0 THEN CAST(sign({num}) * sign({den}) * "
        f"((2 * abs({num}) * {10**scale} + abs({den})) // (2 * abs({den}))) AS DECIMAL(38,0))"
        f" * {unit} END AS {out})"
    )


def full_name(first: str, last: str, sep: str = " ") -> str:
    """NULL parts read as empty text."""
    return f"(coalesce({first}, '') || '{sep}' || coalesce({last}, ''))"


# Cleaned runner_orders, with the same rules as the Spark cleaning job.
CLEAN_ORDERS_CTE = """clean_orders AS (
    SELECT order_id, runner_id,
        CASE WHEN pickup_time IS NULL OR pickup_time = 'null' THEN NULL
             ELSE strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        CASE WHEN distance IS NULL OR distance = 'null' THEN NULL
             ELSE CAST(replace(replace(distance, 'km', ''), ' ', '') AS DECIMAL(10,2)) END
             AS distance,
        CASE WHEN duration IS NULL OR duration = 'null' THEN NULL
             ELSE CAST(regexp_extract(duration, '^([0-9]+)', 1) AS INTEGER) END AS duration,
        CASE WHEN cancellation IN ('Restaurant Cancellation', 'Customer Cancellation')
             THEN cancellation END AS cancellation
    FROM runner_orders
)"""


def parse_list(col: str) -> str:
    """A comma-separated id list as INTEGER[]; NULL stays NULL and '' is empty."""
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN []::INTEGER[] ELSE "
        f"list_transform(string_split({col}, ','), lambda x: CAST(trim(x) AS INTEGER)) END)"
    )
