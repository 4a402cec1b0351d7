"""Missing-value rules.

The method distinguishes three sums: observed counts skip missing values and
give 0 when everything is missing; population sums are missing as soon as
one contributing value is missing; ratios guard their zero denominators
explicitly instead of producing infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, including null, pass through."""
    return F.when(~F.isnan(c), c)


def na_text_to_null(c: Column) -> Column:
    """The exact text 'NA' becomes null; every other text keeps its bytes."""
    return F.when(c != F.lit("NA"), c)


def fill_missing(c: Column, value: float = 0.0) -> Column:
    """Replace null and NaN by ``value``."""
    return F.coalesce(F.nanvl(c, F.lit(value)), F.lit(value))


def observed_sum(c: Column) -> Column:
    """Sum of observed counts: nulls skipped, 0 when all are null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def null_if_any_null_sum(c: Column) -> Column:
    """Sum that is null as soon as any contributing value is null."""
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def guarded_ratio(num: Column, den: Column, zero_den: Column | float | None = None) -> Column:
    """``num / den`` with explicit branches.

    Null when ``num`` or ``den`` is null; ``zero_den`` (null by default) when
    the denominator is 0; the plain quotient otherwise.
    """
    fallback = zero_den if isinstance(zero_den, Column) else F.lit(zero_den).cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, fallback)
        .otherwise(F.try_divide(num, den))
    )
