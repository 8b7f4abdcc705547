"""Exact arithmetic on columns.

Spark's ``avg`` over integers is a double and decimal division rounds at an intermediate
scale, so a mean "rounded to two places" can land on the wrong side of a half. These helpers
keep every step in integer decimals: the quotient is formed from a sum and a count and rounded
once, halves away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE = T.DecimalType(38, 0)


def as_wide(c: Column) -> Column:
    """An integer-valued column as a 38-digit decimal, so sums and products cannot overflow."""
    return c.cast(WIDE)


def int_div(a: Column, b: Column) -> Column:
    """Whole-number division truncated toward zero, as integer ``/`` behaves in SQL databases."""
    wa, wb = as_wide(a), as_wide(b)
    return ((wa - wa % wb) / wb).cast(T.LongType())


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded once to ``scale`` places, halves away from zero, with no float step.

    ``num`` and ``den`` must hold whole numbers. A zero or NULL ``den`` gives NULL.
    """
    n, d = as_wide(num), as_wide(den)
    an, ad = F.abs(n), F.abs(d)
    x = an * F.lit(2 * 10**scale) + ad
    y = ad * F.lit(2)
    magnitude = as_wide((x - x % y) / y)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    return F.when(d != 0, signed * unit)


def mean_rounded(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean from an integer sum and a row count, rounded to ``scale`` places."""
    return F.when(count > 0, rounded_ratio(total, count, scale))


def decimal_units(c: Column, scale: int) -> Column:
    """A decimal with at most ``scale`` places as a whole number of ``10**-scale`` units."""
    return as_wide(c.cast(T.DecimalType(38 - scale, scale)) * F.lit(10**scale))
