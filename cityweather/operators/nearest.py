"""The nearest reporting station of every place and day, and the stations around each station.

Nearest stations are searched in cubes of space: positions become points on the sphere in
kilometres, which have no date line and no poles. A place first looks at the stations in its own and the 26 cubes
around it. Everything outside lies farther away than one cube's edge, so a station within that distance is surely the
nearest. Days for which none is found look again in cubes ``WIDEN`` times as large. A place takes the daily readings of
only its few nearest stations there; days on which none of these reports look at more of them. So
the rows that are read grow with places and days, not with how many stations stand around a place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityweather.functions.geo import EARTH_RADIUS_KM, grid_cell, has_position, haversine_km
from cityweather.operators.spatial import bounded_broadcast
from cityweather.session import stored

#: edge of the first cubes, km
FIRST_CUBE_KM = 1.5625
WIDEN = 4
#: how many of its nearest stations a place asks first, and how many times as many when these leave days open
FIRST_SITES = 8
MORE_SITES = 8
#: stations this much farther away than the nearest count as equally near, km
SAME_DISTANCE_KM = 0.001

CUBE = ["cube_x", "cube_y", "cube_z"]
DAY_CELL = ["date", "cell_lat", "cell_lng"]


def space_cube(lat: str, lng: str, edge: float) -> list[Column]:
    """The cube that a position lies in, by its three numbers."""
    up, round_axis = F.radians(lat), F.radians(lng)
    point = [F.cos(up) * F.cos(round_axis), F.cos(up) * F.sin(round_axis), F.sin(up)]
    return [F.floor(p * EARTH_RADIUS_KM / edge).cast("int").alias(name) for p, name in zip(point, CUBE, strict=True)]


def with_cubes_around(df: DataFrame) -> DataFrame:
    """Every row once for its own cube and each of the 26 around it."""
    for name in CUBE:
        df = df.withColumn("_step", F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))).withColumn(name, F.col(name) + F.col("_step")).drop("_step")
    return df


def site_days(readings: DataFrame, *by: str) -> DataFrame:
    """Readings with a position, a day and a temperature, summed per position and day (and ``by``).

    Columns: by, latitude, longitude, date, readings and total.
    """
    usable = readings.where(has_position("latitude", "longitude") & F.col("date").isNotNull() & F.col("mean_temperature").isNotNull())
    return usable.groupBy(*by, "latitude", "longitude", "date").agg(F.count(F.lit(1)).alias("readings"), F.sum("mean_temperature").alias("total"))


def nearest_sites(spots: DataFrame, sites: DataFrame, edge: float, most: int) -> DataFrame:
    """The ``most`` nearest sites of each spot, among those nearer than ``edge``.

    Output: latitude, longitude, site_lat, site_lng, _km, whether the spot has more sites there, and reach_km: every
    site nearer than that is listed.
    """
    looking = spots.select("latitude", "longitude", *space_cube("latitude", "longitude", edge))
    near = with_cubes_around(looking).join(sites.select("*", *space_cube("site_lat", "site_lng", edge)), CUBE).select(
        "latitude", "longitude", "site_lat", "site_lng", haversine_km("latitude", "longitude", "site_lat", "site_lng").alias("_km")
    )
    reach = math.inf
    if edge < 2 * EARTH_RADIUS_KM:
        # the straight line to any station outside the cubes is longer than an edge
        reach = 2 * EARTH_RADIUS_KM * math.asin(edge / (2 * EARTH_RADIUS_KM))
        near = near.where(F.col("_km") < reach)
    spot = Window.partitionBy("latitude", "longitude")
    ranked = near.withColumn("_rank", F.row_number().over(spot.orderBy("_km", "site_lat", "site_lng"))).where(F.col("_rank") <= most + 1)
    beyond = F.min(F.when(F.col("_rank") > most, F.col("_km"))).over(spot)
    listed = ranked.withColumns({"more": beyond.isNotNull(), "reach_km": F.coalesce(beyond, F.lit(reach))})
    return listed.where(F.col("_rank") <= most).drop("_rank")


def nearest_daily(places: DataFrame, readings: DataFrame) -> DataFrame:
    """For every position of ``places`` and every day with a reading anywhere: the readings nearest to it.

    Output: latitude, longitude, date, distance_km to the nearest reading of the day, and the number and mean
    temperature (readings, mean) of all that lie at most ``SAME_DISTANCE_KM`` farther away.
    """
    days = stored(site_days(readings), "site-days")
    sites = stored(days.select(F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lng")).distinct(), "sites")
    at_site = days.withColumnsRenamed({"latitude": "site_lat", "longitude": "site_lng"})
    # one value per calendar day
    dates = [row["date"] for row in days.select("date").distinct().collect()]
    spots = places.where(has_position("latitude", "longitude")).select("latitude", "longitude").distinct()
    missing = stored(spots.withColumn("date", F.explode(F.lit(dates) if dates else F.array().cast("array<date>"))), "days-to-find")

    spot, key = ["latitude", "longitude"], ["latitude", "longitude", "date"]
    edge, most, looking, found = FIRST_CUBE_KM, FIRST_SITES, missing, []
    while not missing.isEmpty():
        near = stored(nearest_sites(looking.select(*spot).distinct(), sites, edge, most), "nearest-sites")
        daily = at_site.join(bounded_broadcast(near), ["site_lat", "site_lng"]).join(looking, key, "left_semi")
        nearest = daily.withColumn("distance_km", F.min("_km").over(Window.partitionBy(*key)))
        # stations beyond the reach may be as near
        last = F.col("distance_km") + SAME_DISTANCE_KM
        equal = nearest.where((last < F.col("reach_km")) & (F.col("_km") <= last))
        part = equal.groupBy(*key).agg(
            F.min("distance_km").alias("distance_km"), F.sum("readings").alias("readings"), (F.sum("total") / F.sum("readings")).alias("mean")
        )
        found.append(stored(part, "nearest-stations"))
        if not found[-1].isEmpty():
            missing = stored(missing.join(found[-1], key, "left_anti"), "days-to-find")
        looking = missing.join(near.where("more").select(*spot).distinct(), spot, "left_semi")
        most *= MORE_SITES
        if looking.isEmpty():
            edge, most, looking = edge * WIDEN, FIRST_SITES, missing
    if not found:
        return missing.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (("distance_km", "double"), ("readings", "bigint"), ("mean", "double"))])
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def sums_around(stations: DataFrame, by: list[str], n: str, total: str) -> DataFrame:
    """Per day and cell (and ``by``): the number of stations on the cell and the eight around it, and the sum of their temperatures."""
    sums = stations.groupBy(*by, *DAY_CELL).agg(F.count(F.lit(1)).alias(n), F.sum("temperature").alias(total))
    for name in DAY_CELL[1:]:
        sums = sums.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    return sums.groupBy(*by, *DAY_CELL).agg(F.sum(n).alias(n), F.sum(total).alias(total))


def neighbour_comparison(readings: DataFrame) -> DataFrame:
    """Each station's daily temperature beside the mean of the stations on its own and the eight cells around.

    No pairs are formed. Every cell's daily sum is added to the nine cells it is near, and the same is done for each
    station alone; the difference is what the other stations add. A crowded cell is one sum, however many stations it holds. A station
    that reports from one position on a day adds just its own temperature there.
    Output: climate_id, latitude, longitude, date, temperature, neighbours, neighbour_mean and deviation.
    """
    # one shuffle serves the sums per position and the number of positions
    together = readings.select("climate_id", "latitude", "longitude", "date", "mean_temperature").where("climate_id IS NOT NULL").repartition("climate_id", "date")
    stations = site_days(together, "climate_id").select(
        "climate_id", "latitude", "longitude", "date", (F.col("total") / F.col("readings")).alias("temperature"),
        grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lng"),
    )
    sites = F.count(F.lit(1)).over(Window.partitionBy("climate_id", "date"))
    stations = stored(stations.withColumn("_sites", sites), "station-days")
    alone = stations.where("_sites = 1").withColumns({"_own": F.lit(1).cast("bigint"), "_own_sum": F.col("temperature")})
    moved = stations.where("_sites > 1")
    moved = moved.join(sums_around(moved, ["climate_id"], "_own", "_own_sum"), ["climate_id", *DAY_CELL])
    both = alone.unionByName(moved).join(sums_around(stations, [], "_all", "_sum"), DAY_CELL)
    neighbours = F.col("_all") - F.col("_own")
    mean = (F.col("_sum") - F.col("_own_sum")) / neighbours
    return both.where(neighbours > 0).select(
        "climate_id", "latitude", "longitude", "date", "temperature",
        neighbours.alias("neighbours"), mean.alias("neighbour_mean"), (F.col("temperature") - mean).alias("deviation"),
    )
