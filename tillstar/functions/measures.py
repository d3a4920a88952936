"""Measure expressions: period change and exact comparisons against means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY_SUM


def money_sum(col: Column) -> Column:
    """SUM of a DECIMAL(10,2) measure, typed DECIMAL(20,2); NULLs ignored."""
    return F.sum(col).cast(MONEY_SUM)


def period_change(current: Column, previous: Column) -> Column:
    """Signed percentage change from the previous period.

    0 when there is no previous period (``previous`` is NULL), NULL when the
    previous value is zero, else (current - previous) / previous * 100.
    """
    ratio = F.try_divide((current - previous).cast("double"), previous.cast("double"))
    return F.when(previous.isNull(), F.lit(0.0)).otherwise(ratio * 100.0)


def exceeds_mean(value: Column, group_sum: Column, group_count: Column,
                 factor) -> Column:
    """``value > factor * (group_sum / group_count)`` in exact arithmetic.

    Compared as ``value * count > factor * sum`` on decimals, so values exactly
    at the boundary are never labelled by a rounding error.
    """
    factor_col = F.lit(factor).cast("decimal(20,6)")
    return (value.cast("decimal(38,2)") * group_count.cast("decimal(20,0)")
            > factor_col * group_sum)


def mean_as_double(group_sum: Column, group_count: Column) -> Column:
    """Mean as DOUBLE; NULL when the group has no non-NULL values."""
    return F.when(group_count > 0, group_sum.cast("double") / group_count)
