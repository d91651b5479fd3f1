"""Statistics of areas from readings summed per cell.

All places in one cell match the same readings, and so do all areas that cover the same cells. Readings are
therefore summed per cell first, and these sums are added up once for each different set of covered cells. Pairs of places and
readings, whose number grows with the product of both where they are dense, are never formed.

An area is any set of place columns, such as a province and a city name. A reading counts once per place of
the area that it matches, or with ``once`` a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityweather.functions.stats import all_decimal, as_decimal
from cityweather.operators.spatial import join_on_cells, neighbour_cells, with_cell
from cityweather.operators.summary import stats_from_histogram

CELL = ["cell_lat", "cell_lng"]
# a set of cells is known by two 64-bit hashes of what it holds
COVER = ["_cover", "_cover2"]


def at_levels(places: DataFrame, levels: list[tuple[str, list[str]]], columns: list[str]) -> DataFrame:
    """Every place once per level, with those of ``columns`` that don't form the level's areas set to null."""
    entries = [
        F.struct(F.lit(name).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in columns])
        for name, kept in levels
    ]
    return places.select("latitude", "longitude", F.explode(F.array(*entries)).alias("_area")).select("latitude", "longitude", "_area.*")


def area_covers(places: DataFrame, area: list[str], once: bool = False) -> tuple[DataFrame, DataFrame]:
    """The areas, each with its cover, and the cells of every cover with the weight of their readings."""
    # equal structs may hold nulls
    key = F.struct(F.lit(True).alias("any"), *area).alias("_area")
    weight = F.lit(1).cast("bigint") if once else F.count(F.lit(1))
    cells = neighbour_cells(places.select(*area, "latitude", "longitude")).groupBy(key, *CELL).agg(weight.alias("weight"))
    marks = [F.bit_xor(F.xxhash64(F.lit(i), *CELL, "weight")).alias(name) for i, name in enumerate(COVER)]
    areas = cells.groupBy("_area").agg(*marks)
    covers = cells.join(areas, "_area").select(*COVER, *CELL, "weight").distinct()
    return areas.select(*COVER, *[F.col(f"_area.{c}").alias(c) for c in area]), covers


def area_histogram(readings: DataFrame, covers: DataFrame, by: list[str], value: str = "mean_temperature") -> DataFrame:
    """Per cover, ``by`` and distinct value (null included): how many readings have it, by weight. Columns: keys, value, n."""
    per_cell = with_cell(readings).groupBy(*CELL, *by, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return join_on_cells(per_cell, covers).groupBy(*COVER, *by, "value").agg(F.sum(F.col("n") * F.col("weight")).alias("n"))


def area_mean_median(places: DataFrame, readings: DataFrame, area: list[str], value: str = "mean_temperature") -> DataFrame:
    """Exact mean and lower median per area and date, over all pairs of places and readings. Columns: area, date, median, mean."""
    areas, covers = area_covers(places, area)
    hist = area_histogram(readings.where(F.col("date").isNotNull()), covers, ["date"], value)
    return areas.join(stats_from_histogram(hist, [*COVER, "date"]), COVER).select(*area, "date", "median", "mean")


def area_counts(places: DataFrame, readings: DataFrame, area: list[str], value: str = "mean_temperature") -> DataFrame:
    """Per area, date and distinct value: its number of pairs, a summary that adds up over batches. Columns: area, date, value, n."""
    areas, covers = area_covers(places, area)
    hist = area_histogram(readings.where(F.col("date").isNotNull()), covers, ["date"], value)
    return areas.join(hist, COVER).select(*area, "date", "value", "n")


def cell_weights(places: DataFrame) -> DataFrame:
    """One row per cell near any place: how many places its readings match. Columns: cell_lat, cell_lng, weight."""
    return neighbour_cells(places.select("latitude", "longitude")).groupBy(*CELL).agg(F.count(F.lit(1)).alias("weight"))


def daily_counts(places: DataFrame, readings: DataFrame, value: str = "mean_temperature") -> DataFrame:
    """Per date and distinct value: its number of pairs with any place, like :func:`area_counts` for all places together.

    A reading meets one row, that of its cell, and is counted where it is read. Columns: date, value, n.
    """
    matched = join_on_cells(with_cell(readings.where(F.col("date").isNotNull())), cell_weights(places))
    return matched.groupBy("date", F.col(value).alias("value")).agg(F.sum("weight").alias("n"))


def national_and_city(places: DataFrame) -> DataFrame:
    """Every place once for the country and, if it has a name, once for its city. Columns: latitude, longitude, level, city."""
    areas = at_levels(places, [("national", []), ("city", ["city"])], ["city"])
    return areas.where((F.col("level") == "national") | F.col("city").isNotNull())


def leveled_mean_median(places: DataFrame, readings: DataFrame) -> DataFrame:
    """The national and city daily statistics in one table. Columns: level, city, date, median, mean."""
    return area_mean_median(national_and_city(places), readings, ["level", "city"])


def total(measure: str) -> Column:
    """The sum of a measure in the output of :func:`area_sums`, exact like ``exact_sum``."""
    return F.when(F.col(f"{measure}_short"), F.col(f"{measure}_exact").cast("double")).otherwise(F.col(f"{measure}_sum"))


def mean(measure: str) -> Column:
    """The mean of a measure in the output of :func:`area_sums`, exact like ``exact_mean``."""
    return total(measure) / F.nullif(F.col(f"{measure}_n"), F.lit(0))


def added_up(measures: list[str], times: Column) -> list[Column]:
    """Aggregates that add up rows of such sums, each ``times`` over."""
    merged = [F.sum(F.col("readings") * times).alias("readings")]
    for m in measures:
        merged += [F.sum(F.col(f"{m}_{part}") * times).alias(f"{m}_{part}") for part in ("n", "exact", "sum")]
        merged.append(F.bool_and(f"{m}_short").alias(f"{m}_short"))
    return merged


def area_sums(places: DataFrame, readings: DataFrame, area: list[str], by: list[str], measures: list[str], once: bool = False) -> DataFrame:
    """Per area and ``by``: the number of readings, and the sums of each measure for :func:`total` and :func:`mean`."""
    areas, covers = area_covers(places, area, once)
    parts = [F.count(F.lit(1)).alias("readings")]
    for m in measures:
        parts += [
            F.count(m).alias(f"{m}_n"), F.sum(as_decimal(m)).alias(f"{m}_exact"),
            F.sum(F.col(m).cast("double")).alias(f"{m}_sum"), all_decimal(m).alias(f"{m}_short"),
        ]
    per_cell = with_cell(readings).groupBy(*CELL, *by).agg(*parts)
    sums = join_on_cells(per_cell, covers).groupBy(*COVER, *by).agg(*added_up(measures, F.col("weight")))
    return areas.join(sums, COVER).drop(*COVER)
