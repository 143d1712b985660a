"""Exact money arithmetic and ratio helpers.

Money stays in decimals.  Sums are widened to ``decimal(18,2)``; averages
shown to people are doubles computed as sum / count; stored averages are
decimals rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(18,2)"


def total(col: Column | str) -> Column:
    """Exact sum of a money or distance column as ``decimal(18,2)``."""
    return F.sum(col).cast(TOTAL_TYPE)


def total_or_zero(col: Column | str) -> Column:
    """Exact sum where NULL adds 0; an empty group also gives 0."""
    value = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; a zero or NULL divisor gives NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def rounded_mean(total_col: Column, count_col: Column, scale: int = 2, precision: int = 6) -> Column:
    """``total / count`` rounded half up to ``scale`` places as a decimal;
    NULL when the count is 0 or NULL."""
    quotient = F.when(count_col != 0, total_col.cast(TOTAL_TYPE) / count_col.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def rounded_mean_or_zero(total_col: Column, count_col: Column) -> Column:
    """Stored average cost: rounded mean, and 0.00 when there are no trips."""
    return F.coalesce(rounded_mean(total_col, count_col), F.lit(0).cast("decimal(6,2)"))

