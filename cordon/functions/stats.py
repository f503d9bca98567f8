"""Ratios and statistics that return null when undefined, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, on a scale from 0 to 100."""
    return try_divide(part * 100.0, total)


def percent_change(before: Column, after: Column) -> Column:
    """Return the percentage change from ``before`` to ``after``."""
    return percent(after - before, before)


def to_cents(dollars: Column) -> Column:
    """Convert dollars to integer cents, rounding half away from zero. Return null on 64-bit overflow.

    Floating-point rounding is unreliable near half a cent and for very large amounts, so those use decimal arithmetic.
    """
    rounded_cents = rint(dollars * 100)
    is_float_safe = (F.abs(dollars * 100 - rounded_cents) < 0.49) & (
        F.abs(rounded_cents) < 1e13
    )
    exact_cents = (dollars.try_cast("decimal(20,2)") * 100).try_cast("long")
    return when(is_float_safe, rounded_cents.try_cast("long")).otherwise(exact_cents)


def sum_if(condition: Column, value: Column) -> Column:
    """Aggregate: sum ``value`` over the rows that match ``condition``, or return 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def has_variation(value: Column) -> Column:
    """Aggregate: check if any values differ. Variance is unreliable, as merging partial sums adds rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs; null with fewer than two pairs or a constant column."""
    both_not_null = x.isNotNull() & y.isNotNull()
    x = when(both_not_null, x)
    y = when(both_not_null, y)
    return when(
        has_variation(x) & has_variation(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
