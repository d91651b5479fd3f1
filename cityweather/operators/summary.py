"""Grouped daily statistics: one aggregate per table, exact mean and lower median.

Mean and median come from one ``groupBy().agg()``, so each table costs a
single shuffle of partial aggregates. Groups with a null key are dropped, as
they form no row of a published table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityweather.functions.stats import all_decimal, approx_lower_median, as_decimal, exact_mean, lower_median


def mean_median(
    df: DataFrame,
    keys: list[str],
    value: str = "mean_temperature",
    mean_name: str = "mean",
    median_name: str = "median",
) -> DataFrame:
    """Per group of ``keys``: the exact mean and lower median of non-null ``value``.

    Rows with a null in any key are dropped. A group whose values are all
    null keeps its row with null statistics. Columns: keys, median, mean.
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(
        lower_median(value).alias(median_name),
        exact_mean(value).alias(mean_name),
    )


def approx_median(
    df: DataFrame, keys: list[str], value: str = "mean_temperature", accuracy: int = 10000
) -> DataFrame:
    """Per group: a bounded-memory lower-median estimate and the exact mean."""
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(
        approx_lower_median(value, accuracy).alias("median"),
        exact_mean(value).alias("mean"),
    )


def exact_mean_decimal(c: str, scale: int = 4) -> Column:
    """The exact mean as a decimal (for presentation that must round exactly); null where values don't fit one."""
    x = as_decimal(c, scale)
    return F.when(all_decimal(c, scale), F.sum(x) / F.nullif(F.count(x), F.lit(0)))


def value_histogram(df: DataFrame, keys: list[str], value: str = "mean_temperature") -> DataFrame:
    """Per group and distinct value (null included): the number of rows.

    A histogram is a mergeable summary: histograms of parts add up to the
    histogram of the whole, so batches and micro-batches can be summarised
    apart and combined later. Columns: keys, value, n.
    """
    return df.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def stats_from_histogram(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Exact mean and lower median per group from a value histogram (keys, value, n).

    The lower median is the smallest value whose cumulative count reaches half
    of the group's non-null count. Groups with only null values keep a row with
    null statistics. Columns: keys, median, mean.
    """
    from pyspark.sql import Window

    summed = hist.groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    w_all = Window.partitionBy(*keys)
    w_cum = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))
    ranked = summed.select(
        *keys,
        "value",
        "n",
        F.sum(valued).over(w_all).alias("_total"),
        F.sum(valued).over(w_cum).alias("_cum"),
    )
    # exact where every value fits a decimal, as in exact_mean
    exact = F.sum(as_decimal("value") * F.col("n")).cast("double")
    total = F.when(all_decimal("value"), exact).otherwise(F.sum(F.col("value").cast("double") * F.col("n")))
    return ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("value").isNotNull() & (F.col("_cum") * 2 >= F.col("_total")), F.col("value"))).alias("median"),
        (total / F.nullif(F.sum(valued), F.lit(0))).alias("mean"),
    )
