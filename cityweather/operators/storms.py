"""Snowstorms: heavy snowfall reports joined into events through nearness in place and time.

Reports are not compared one with another. They first fall into cubes of space so small that all reports of one
cube and day are surely linked, and each cube and day becomes one node of a graph. Distances are taken only between
different positions in neighbouring cubes, once for the whole period, so their number depends on how densely stations
stand and not on how long or how often they report.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.functions.geo import EARTH_RADIUS_KM, has_position, haversine_km
from cityweather.operators.components import bipartite_components
from cityweather.operators.nearest import CUBE, space_cube, with_cubes_around
from cityweather.operators.spatial import neighbour_cells, with_cell
from cityweather.session import stored


def _links(spots: DataFrame, nodes: DataFrame, km: float, chord: float, days: int) -> DataFrame:
    """Pairs of linked nodes, each node with itself among them. Columns: node, other."""
    sites = spots.select("cube", "latitude", "longitude").distinct()
    first = sites.select(F.col("cube").alias("cube_a"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lng_a"),
                         *space_cube("latitude", "longitude", chord * (1 + 1e-9)))
    second = sites.select("*", *space_cube("latitude", "longitude", chord * (1 + 1e-9)))
    near = with_cubes_around(first).join(second, CUBE).where(
        (F.col("cube_a") < F.col("cube")) & (haversine_km("lat_a", "lng_a", "latitude", "longitude") <= km)
    ).select("cube_a", "lat_a", "lng_a", "latitude", "longitude")

    site_days = spots.select("cube", "latitude", "longitude", "date").distinct()
    at_first = site_days.select(F.col("latitude").alias("lat_a"), F.col("longitude").alias("lng_a"), F.col("date").alias("date_a"))
    nearby_days = at_first.join(near, ["lat_a", "lng_a"]).withColumn("date", F.explode(F.array(*[F.date_add("date_a", i) for i in range(-days, days + 1)])))
    across = nearby_days.join(site_days, ["latitude", "longitude", "date"]).select("cube_a", "date_a", "cube", "date").distinct()
    # a cube is linked with itself on the same day and the next ones
    within = nodes.select(F.col("cube").alias("cube_a"), F.col("date").alias("date_a"), "cube",
                          F.explode(F.array(*[F.date_add("date", i) for i in range(days + 1)])).alias("date"))
    start = nodes.select(F.col("cube").alias("cube_a"), F.col("date").alias("date_a"), "node")
    end = nodes.select("cube", "date", F.col("node").alias("other"))
    return across.unionByName(within).join(end, ["cube", "date"]).join(start, ["cube_a", "date_a"]).select("node", "other")


def find_snowstorms(readings: DataFrame, places: DataFrame, min_snow: float = 10.0, km: float = 50.0, days: int = 1) -> DataFrame:
    """Storms: largest possible sets of reports of at least ``min_snow`` cm that are linked directly or through others.

    Two reports are linked when they lie at most ``km`` apart and their dates differ by at most ``days``. Reports without
    snow, day or position take no part, and repeated reports change nothing. Output: storm_id (the smallest report_id),
    start_date, end_date, stations, peak_snow, and places: how many of ``places`` match one of its reports by cell.
    """
    spark = readings.sparkSession
    heavy = readings.where(has_position("latitude", "longitude") & F.col("date").isNotNull() & (F.col("snow") >= min_snow))
    # two points of one cube are never farther apart than its diagonal
    chord = 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
    cube = F.struct(*space_cube("latitude", "longitude", chord / math.sqrt(3) * (1 - 1e-9))).alias("cube")
    spots = heavy.groupBy("climate_id", "latitude", "longitude", "date").agg(F.min("report_id").alias("report_id"), F.max("snow").alias("snow"))
    spots = stored(spots.select("*", cube), "heavy-snow")
    nodes = stored(spots.groupBy("cube", "date").agg(F.min("report_id").alias("node")), "snow-days")

    storms = bipartite_components(spark, _links(spots, nodes, km, chord, days), "node", "other")
    member = stored(spots.join(nodes, ["cube", "date"]).join(storms, "node").withColumnRenamed("component_id", "storm_id"), "storm-reports")
    summary = member.groupBy("storm_id").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count_distinct("climate_id").alias("stations"), F.max("snow").alias("peak_snow"),
    )
    cells = with_cell(member).select("storm_id", "cell_lat", "cell_lng").distinct()
    hit = cells.join(neighbour_cells(places.select("place_id", "latitude", "longitude")), ["cell_lat", "cell_lng"])
    hit = hit.groupBy("storm_id").agg(F.count_distinct("place_id").alias("places"))
    return summary.join(hit, "storm_id", "left").withColumn("places", F.coalesce("places", F.lit(0).cast("bigint")))
