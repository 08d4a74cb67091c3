"""Weighted sums and rates, the building blocks of every indicator.

An indicator is arithmetic over conditional weighted sums, so each output
table is a single ``groupBy().agg()``: Spark computes partial sums on the map
side and shuffles one small row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_total(weight: Column, predicate: Column | None = None) -> Column:
    """Sum of ``weight`` over rows where ``predicate`` holds; NULL weights and tests add nothing.

    NULL when no row contributes, like SQL ``SUM``.
    """
    if predicate is None:
        return F.sum(weight)
    return F.sum(F.when(predicate, weight))


def weighted_total_or_zero(weight: Column, predicate: Column | None = None) -> Column:
    """As :func:`weighted_total`, but 0 over no rows."""
    return F.coalesce(weighted_total(weight, predicate), F.lit(0.0))


def percent_or_zero(num: Column, den: Column) -> Column:
    """``100 * num / den``, or 0 when either side is NULL or ``den`` is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * num, den), F.lit(0.0))


def percent_rounded(num: Column, den: Column) -> Column:
    """``num * 100 / den`` rounded half-even to 2 decimals, NULL unless ``den > 0``.

    Rounding scales by 100 and rounds to the nearest integer (ties to even),
    the way NumPy rounds floats.
    """
    pct = num * F.lit(100.0) / den
    return F.when(den > 0, F.rint(pct * F.lit(100.0)) / F.lit(100.0))
