"""The place list: parsing populations, the urban rule and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityweather.functions.parse import parse_count, strip_ws

# the population rule: a place is urban when its proper population exceeds
# 50,000, or lies in 2,500-50,000 inclusive and equals the total population
URBAN_PROPER_ABOVE = 50_000
URBAN_PROPER_FROM = 2_500


def is_urban(
    population_proper: Column | str,
    population: Column | str,
    above: int = URBAN_PROPER_ABOVE,
    lower: int = URBAN_PROPER_FROM,
) -> Column:
    """The urban rule as a boolean Column; any comparison with a null is false."""
    pp = F.col(population_proper) if isinstance(population_proper, str) else population_proper
    p = F.col(population) if isinstance(population, str) else population
    rule = (pp > above) | (pp.between(lower, above) & (pp == p))
    return F.coalesce(rule, F.lit(False))


def classify_places(places: DataFrame) -> DataFrame:
    """Every place with parsed populations and its urban flag.

    Columns: place_id, city, lat, lng, admin, population, population_proper, urban.
    """
    parsed = places.select(
        "place_id",
        "city",
        "lat",
        "lng",
        "admin",
        parse_count("population").alias("population"),
        parse_count("population_proper").alias("population_proper"),
    )
    return parsed.withColumn("urban", is_urban("population_proper", "population"))


def urban_places(places: DataFrame) -> DataFrame:
    """The urban places: the city side of every match.

    Columns: place_id, city, latitude, longitude, population, population_proper.
    """
    return classify_places(places).where("urban").select(
        "place_id",
        "city",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        "population",
        "population_proper",
    )


def place_quarantine(places: DataFrame) -> DataFrame:
    """Places whose position, populations or name would mislead the urban rule or lookups.

    Columns: place_id, reasons (in a fixed order: no_position, bad_population,
    bad_population_proper, proper_above_total, padded_name). Only flagged rows.
    """
    pop = parse_count("population")
    proper = parse_count("population_proper")
    checks = [
        ("no_position", F.col("lat").isNull() | F.col("lng").isNull()),
        ("bad_population", F.col("population").isNotNull() & pop.isNull()),
        ("bad_population_proper", F.col("population_proper").isNotNull() & proper.isNull()),
        ("proper_above_total", F.coalesce(proper > pop, F.lit(False))),
        ("padded_name", F.coalesce(strip_ws("city") != F.col("city"), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return places.select("place_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def duplicate_city_names(places: DataFrame) -> DataFrame:
    """Names (trimmed, case-folded, accents kept) shared by several places.

    Columns: name_key, places, spellings, provinces, urban.
    """
    classified = classify_places(places)
    return (
        classified.withColumn("name_key", F.lower(strip_ws("city")))
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.count_distinct("city").alias("spellings"),
            F.count_distinct("admin").alias("provinces"),
            F.count_if("urban").alias("urban"),
        )
        .where("places >= 2")
    )
