"""The station feed: typed readings, validation, re-sends and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.functions.parse import parse_date_text, parse_measure, strip_ws

# typed measure name -> raw feed column
MEASURES = {
    "min_temp": "min_temperature",
    "max_temp": "max_temperature",
    "mean_temperature": "mean_temperature",
    "snow": "total_snow",
    "precipitation": "total_precipitation",
    "snow_on_ground": "snow_on_ground",
    "humidity": "rel_humidity",
    "wind": "wind_speed",
    "gust": "speed_max_gust",
}

# raw text columns checked by the feed validation summary, in report order
CHECKED_COLUMNS = [
    "local_date",
    "mean_temperature",
    "min_temperature",
    "max_temperature",
    "total_snow",
    "total_precipitation",
    "snow_on_ground",
    "rel_humidity",
    "wind_speed",
    "speed_max_gust",
]

# codes the feed uses for a missing value, a trace and a gust below the scale
FEED_CODES = ["M", "T", "<31"]


def typed_readings(observations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feed row typed, dropping none: parsed date, position and measures.

    Columns: report_id, climate_id, latitude, longitude, date, the nine
    measures of ``MEASURES``, then any raw columns listed in ``keep``.
    """
    cols = [
        "report_id",
        "climate_id",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        parse_date_text("local_date").alias("date"),
    ]
    cols += [parse_measure(raw).alias(name) for name, raw in MEASURES.items()]
    cols += list(keep)
    return observations.select(cols)


def normalize_observations(observations: DataFrame) -> DataFrame:
    """Typed readings with the columns of the published reading table."""
    return typed_readings(observations).select(
        "report_id",
        "climate_id",
        "latitude",
        "longitude",
        "date",
        "min_temp",
        "max_temp",
        "mean_temperature",
        "snow",
        "precipitation",
        "snow_on_ground",
        "humidity",
        "wind",
        "gust",
    )


def quarantine_reasons(observations: DataFrame) -> DataFrame:
    """Every feed row with the reasons it cannot serve the daily statistics.

    Reasons in order: bad_date, no_position, no_mean, min_above_max. Columns:
    the raw row's report_id, climate_id, local_date, a typed copy and reasons.
    """
    typed = typed_readings(observations, keep=("local_date",))
    checks = [
        ("bad_date", F.col("date").isNull()),
        ("no_position", F.col("latitude").isNull() | F.col("longitude").isNull()),
        ("no_mean", F.col("mean_temperature").isNull()),
        ("min_above_max", F.coalesce(F.col("min_temp") > F.col("max_temp"), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda r: r.isNotNull()
    )
    return typed.withColumn("reasons", reasons)


def feed_validation_summary(observations: DataFrame) -> DataFrame:
    """Counts of each kind of bad value per raw feed column.

    Kinds: null, blank, code (M, T, <31), padded (parses but has surrounding
    white space), unparsed (anything else that does not parse, NaN included).
    One pass: each column's kind is computed per row, then unpivoted and counted
    with map-side partial aggregation.
    """
    def kind(name: str):
        raw = F.col(name)
        trimmed = strip_ws(name)
        parsed = parse_date_text(raw) if name == "local_date" else parse_measure(raw)
        return (
            F.when(raw.isNull(), "null")
            .when(trimmed == "", "blank")
            .when(raw.isin(FEED_CODES), "code")
            .when(parsed.isNotNull() & (trimmed != raw), "padded")
            .when(parsed.isNull(), "unparsed")
        )

    kinds = observations.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), kind(c).alias("kind"))
                    for c in CHECKED_COLUMNS
                ]
            )
        ).alias("k")
    ).select("k.*")
    return kinds.where(F.col("kind").isNotNull()).groupBy("column_name", "kind").agg(
        F.count(F.lit(1)).alias("count")
    )


def duplicate_reports(observations: DataFrame) -> DataFrame:
    """Reports received more than once. Columns: report_id, climate_id, copies."""
    return (
        observations.groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("climate_id").alias("climate_id"))
        .where("copies > 1")
        .select("report_id", "climate_id", "copies")
    )


def impute_mean_temperature(observations: DataFrame) -> DataFrame:
    """Each row's daily mean, filled from (min + max) / 2 where the mean is missing.

    Columns: report_id, climate_id, date, filled_mean, source
    (reported, imputed or missing).
    """
    t = typed_readings(observations)
    both = F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull()
    return t.select(
        "report_id",
        "climate_id",
        "date",
        F.when(F.col("mean_temperature").isNotNull(), F.col("mean_temperature"))
        .when(both, (F.col("min_temp") + F.col("max_temp")) / 2)
        .alias("filled_mean"),
        F.when(F.col("mean_temperature").isNotNull(), "reported")
        .when(both, "imputed")
        .otherwise("missing")
        .alias("source"),
    )
