"""Text assembly with explicit NULL rules.

SQL offers two concatenations with different NULL behaviour: ``CONCAT`` reads a NULL argument
as empty text, while the ``||`` operator makes the whole result NULL. Reports here say which
one they want.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_nulls_empty(*cols: Column) -> Column:
    """Concatenate, reading NULL parts as empty text (the result is never NULL)."""
    return F.concat(*[F.coalesce(c, F.lit("")) for c in cols])


def concat_strict(*cols: Column) -> Column:
    """Concatenate; any NULL part makes the result NULL."""
    return F.concat(*cols)


def full_name(first: Column, last: Column, sep: str = " ", strict: bool = False) -> Column:
    """``first`` + ``sep`` + ``last``; NULL parts are empty unless ``strict``."""
    if strict:
        return concat_strict(first, F.lit(sep), last)
    return concat_nulls_empty(first, F.lit(sep), last)


def trimmed_length(c: Column) -> Column:
    """Length in characters (code points) after trailing spaces are dropped."""
    return F.length(F.rtrim(c))
