"""Rounding, clipping, binning and safe division that tolerates a zero denominator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.literals import first_match
from swipewatch.rules import Bins


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy and pandas."""
    scale = float(10**decimals)
    # Small negative values round to -0.0; adding zero normalises that to 0.0.
    return F.rint(value * scale) / scale + 0.0


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high]. Nulls are preserved, unlike with ``least`` alone."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def bin_label(value: Column, bins: Bins, default: str | None = None) -> Column:
    """Return the label of the bin containing `value`, or `default` if it is null or out of range."""
    below_range = (
        value < bins.edges[0] if bins.include_lowest else value <= bins.edges[0]
    )
    cases = [
        (value <= edge, label)
        for edge, label in zip(bins.edges[1:], bins.labels, strict=True)
    ]
    return first_match([(below_range, default), *cases], default)


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Return ``numerator / denominator`` as a double, or `default` if the denominator is zero or null."""
    quotient = F.try_divide(numerator.cast("double"), denominator)
    return quotient if default is None else F.coalesce(quotient, F.lit(float(default)))


def percent(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or `default` if the denominator is zero or null."""
    return ratio(numerator * 100.0, denominator, default)


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, or null if the denominator is zero."""
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as decimal(5,2), rounded half up, or null if the denominator is zero.

    The division keeps 18 decimal places to avoid double-rounding errors in the final cast.
    """
    return F.try_divide(
        numerator.cast("decimal(22,2)"), denominator.cast("decimal(19,0)")
    ).cast("decimal(5,2)")


def decimal_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage as decimal(5,2), rounded half up, or null if the denominator is zero."""
    return decimal_ratio(numerator * 100, denominator)


def correlation(first: Column, second: Column) -> Column:
    """Compute the Pearson correlation aggregate over non-null pairs, or null if either column is constant."""
    both_not_null = first.isNotNull() & second.isNotNull()
    x = F.when(both_not_null, first)
    y = F.when(both_not_null, second)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
