"""Counting, ratio and rounding helpers with exact decimal arithmetic.

Rates are computed in decimal and rounded half away from zero once, then cast
to double.  Rounding a double quotient instead gives wrong last digits (23/80
is 28.749999... as a double).  Division goes through ``try_divide`` so a zero
denominator yields NULL under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(18,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_sum(cond: Column) -> Column:
    """Number of rows where ``cond`` holds; NULL over no rows or only NULL conditions."""
    return F.sum(cond.cast("long"))


def ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places; NULL when ``den`` is 0."""
    q = F.try_divide(_col(num).cast(_COUNT), _col(den).cast(_COUNT))
    return F.round(q, scale).cast("double")


def pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    q = F.try_divide(_col(num).cast(_COUNT) * F.lit(100).cast("decimal(3,0)"), _col(den).cast(_COUNT))
    return F.round(q, scale).cast("double")


def exact_mean(c: str | Column, scale: int | None = 2) -> Column:
    """Mean of the non-NULL values of an integer column, computed exactly.

    Aggregate expression.  NULL when every value is NULL.  With ``scale``
    None the exact quotient is returned as the nearest double.
    """
    col = _col(c)
    q = F.try_divide(F.sum(col).cast("decimal(20,0)"), F.count(col).cast("decimal(20,0)"))
    if scale is None:
        return q.cast("double")
    return F.round(q, scale).cast("double")


def exact_mean_scaled(c: str | Column, divisor: int) -> Column:
    """Exact mean of an integer column divided by ``divisor`` (e.g. seconds to hours), as double."""
    col = _col(c)
    den = F.count(col).cast("decimal(20,0)") * F.lit(divisor).cast("decimal(10,0)")
    return F.try_divide(F.sum(col).cast("decimal(20,0)"), den).cast("double")
