"""Names within a few typing errors of each other, found without comparing all with all.

A name is cut into one piece more than the errors allowed, so at least one piece is free of errors and stands in the
other name too, moved by no more places than there are errors. Names are joined on such pieces and the length of the name they come from;
only names that share one are compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """The name in lower case, without accents and outer white space; null stays null."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        parts = unicodedata.normalize("NFD", name)
        return "".join(c for c in parts if not unicodedata.category(c).startswith("M")).lower().strip()

    return names.map(plain)


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def nearest_names(typed: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """The ``known`` names nearest to each ``typed`` one, if at most ``max_distance`` characters differ.

    Both have a column ``name`` of distinct names. They are compared in lower case, without accents and outer white space.
    The distance counts characters to insert, delete or replace. All equally near names are given; typed
    names without a near one are left out. Output: name, suggestion and distance.
    """
    pieces = max_distance + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece")
    move = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    def plain(names: DataFrame, text: str) -> DataFrame:
        return names.where(F.col("name").isNotNull()).select("name", plain_name("name").alias(text))

    start, end = (_piece_start(F.col("length"), F.col("piece") + i, pieces) for i in (0, 1))
    cut = plain(known, "known_text").select(F.col("name").alias("suggestion"), "known_text", F.char_length("known_text").alias("length"), number)
    cut = cut.select("suggestion", "known_text", "length", "piece", F.substring("known_text", start + 1, end - start).alias("part"))

    sizes = plain(typed, "typed_text").select("name", "typed_text", F.explode(F.transform(move, lambda m: F.char_length("typed_text") + m)).alias("length"))
    places = sizes.where("length >= 0").select("*", number).select("*", F.explode(move).alias("move"))
    places = places.select("name", "typed_text", "length", "piece", (start + F.col("move")).alias("at"), (end - start).alias("size"))
    places = places.where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= F.char_length("typed_text")))
    parts = places.select("name", "typed_text", "length", "piece", F.substring("typed_text", F.col("at") + 1, F.col("size")).alias("part")).distinct()

    pairs = parts.join(cut, ["length", "piece", "part"]).select("name", "suggestion", F.levenshtein("typed_text", "known_text", max_distance).alias("distance"))
    near = pairs.where("distance >= 0").distinct()
    best = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return near.join(best, ["name", "distance"]).select("name", "suggestion", "distance")
