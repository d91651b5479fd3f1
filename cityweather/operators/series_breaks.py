"""The day on which a station's readings shifted most against its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: a series whose values differ by no more than this is constant
CONSTANT = 1e-9
#: strengths closer than this share of the largest are equal but for rounding
SAME_STRENGTH = 1e-9


def strongest_break(series: DataFrame, key: str) -> DataFrame:
    """The strongest single shift in the mean of each series (standard normal homogeneity test).

    ``series`` has one row per ``key`` and date, with its value. Every date but the last may end the part before the
    shift. With c the running sum of the values less their mean, the mean after a shift at the k-th of n values
    is higher by -c (1/k + 1/(n-k)), and its strength is c² (1/k + 1/(n-k)) over the variance. One sort by date
    so gives all of them. Equally strong shifts go to the earliest date. Series that are constant or have
    one value only are left out. Output: key, days, break_date (the first day after the shift), strength and shift.
    """
    whole = Window.partitionBy(key)
    by_day = whole.orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    centred = series.select(
        key, "date", (F.col("value") - F.avg("value").over(whole)).alias("_off"), F.var_pop("value").over(whole).alias("_variance"),
        (F.max("value").over(whole) - F.min("value").over(whole)).alias("_range"), F.count(F.lit(1)).over(whole).alias("days"),
    ).where(F.col("_range") > CONSTANT)
    split = centred.select(
        key, "days", "_variance", F.lead("date").over(by_day).alias("break_date"),
        F.sum("_off").over(so_far).alias("_sum"), F.row_number().over(by_day).alias("_k"),
    ).where(F.col("_k") < F.col("days"))
    weight = 1 / F.col("_k") + 1 / (F.col("days") - F.col("_k"))
    shifts = split.select(
        key, "days", "break_date", (F.col("_sum") * F.col("_sum") * weight / F.col("_variance")).alias("strength"), (-F.col("_sum") * weight).alias("shift")
    ).withColumn("_most", F.max("strength").over(whole))
    first = F.min(F.struct("break_date", "strength", "shift")).alias("first")
    return shifts.where(F.col("strength") >= F.col("_most") * (1 - SAME_STRENGTH)).groupBy(key, "days").agg(first).select(key, "days", "first.*")
