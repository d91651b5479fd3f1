"""Aggregate expressions with exact, repeatable results.

``exact_mean`` sums in decimal, so the result does not depend on how rows are
partitioned or ordered; ``lower_median`` is the exact lower middle value and
keeps one count per distinct value per group, which stays small for readings
in tenths of a degree and is merged map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: Column | str, scale: int = 4) -> Column:
    """The value as a decimal if it has at most ``scale`` decimals and fits one, else null."""
    value = _name(c)
    x = value.try_cast(f"decimal(18,{scale})")
    return F.when(x.cast("double") == value.cast("double"), x)


def all_decimal(c: Column | str, scale: int = 4) -> Column:
    """Whether every non-null value of the group is one that :func:`as_decimal` keeps."""
    return F.bool_and(F.when(_name(c).isNotNull(), as_decimal(c, scale).isNotNull()))


def exact_sum(c: Column | str, scale: int = 4) -> Column:
    """Sum of the non-null values, exact under the same condition as :func:`exact_mean`."""
    return F.when(all_decimal(c, scale), F.sum(as_decimal(c, scale)).cast("double")).otherwise(F.sum(_name(c).cast("double")))


def exact_difference(a: Column | str, b: Column | str, scale: int = 4) -> Column:
    """a - b without the rounding errors of doubles where both are short decimals."""
    exact = (as_decimal(a, scale) - as_decimal(b, scale)).cast("double")
    return F.coalesce(exact, _name(a).cast("double") - _name(b).cast("double"))


def exact_mean(c: Column | str, scale: int = 4) -> Column:
    """Arithmetic mean of the non-null values; null when there are none.

    The sum is exact where every value of the group has at most ``scale`` decimals and
    fits a decimal. Otherwise the mean is the ordinary one of doubles.
    """
    x = as_decimal(c, scale)
    exact = F.sum(x).cast("double") / F.nullif(F.count(x), F.lit(0))
    return F.when(all_decimal(c, scale), exact).otherwise(F.avg(_name(c).cast("double"))).alias("mean")


def lower_median(column: str) -> Column:
    """The smallest value v with at least half of the non-null values at or below v.

    Of 1, 2, 3, 10 it is 2. Null when there are no values. Takes a column name.
    """
    return discrete_quantile(column, 0.5)


def discrete_quantile(column: str, q: float) -> Column:
    """The smallest value v whose share of non-null values at or below v is at least q."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{column}`)")


def approx_lower_median(c: Column | str, accuracy: int = 10000) -> Column:
    """A bounded-memory estimate of the lower median (rank error about n / accuracy)."""
    return F.percentile_approx(_name(c), 0.5, accuracy)


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; null (never an error or NaN) when n < 2 or a side is constant."""
    x, y = _name(x), _name(y)
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    r = F.try_divide(F.covar_samp(x, y), F.nullif(denom, F.lit(0.0)))
    return F.when(F.isnan(r), None).otherwise(r)


def celsius_label(c: Column | str) -> Column:
    """Two-decimal degree label such as ``-3.40 °C``; null stays null.

    The value, a decimal or a double by its shortest text, is rounded half away from zero.
    """
    v = F.round(_name(c), 2).try_cast("decimal(38,2)")
    return F.when(v.isNotNull(), F.concat(v.cast("string"), F.lit(" °C")))


def blank_missing(c: Column | str) -> Column:
    """A statistic as text for display, with a missing value shown as empty text.

    Works on numeric columns too (``fillna('')`` skips them).
    """
    return F.coalesce(_name(c).cast("string"), F.lit(""))
