"""Read CSV drops by header name.

Each file of a drop may list its columns in its own order, write their names in any case and carry
extra columns. The first line of every file is its header; one distributed pass finds them. The
rows of all files are then read together by Spark's CSV reader and bound to names through the
header of their file, so no column is ever taken by position. The driver
sees each different header once, not the files.

Quoted fields may hold commas, doubled quotes and line breaks, which read as ``\\n`` however they are written. A file with line
breaks in fields can't be split, so it is one task. The pass that finds the headers also finds these files, and all others
are read in parts. ``line_breaks=False`` says that there are none.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# the CSV options used both to read drops and to write our own exports; a quote in a field is doubled
CSV_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first line of every file, and whether fields may hold line breaks: file, header and breaks."""
    # within a block of a file, ids follow the order of lines
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    # a field that goes on in the next line leaves its quote open
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.bool_or(quotes % 2 == 1).alias("breaks"))


def _places(header: str, columns: dict[str, str], names: dict[str, str]) -> dict[str, int | None]:
    """Where each column stands in a header line: the exact name if it is there, else one that differs in case."""
    found = next(csv.reader([header.removeprefix("\ufeff")]), [])
    lower = [name.lower() for name in found]
    wanted = {column: names.get(column, column) for column in columns}
    return {
        column: found.index(name) if name in found else lower.index(name.lower()) if name.lower() in lower else None
        for column, name in wanted.items()
    }


def read_csv_by_header(
    spark: SparkSession,
    paths: str | list[str],
    columns: dict[str, str],
    key_columns: tuple[str, ...],
    names: dict[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files whose headers may differ, binding ``columns`` by name.

    ``names`` maps a column to its name in the files where that differs by more than case. A
    file without one of ``key_columns`` raises an error. Other missing columns read as null, and unknown
    ones are ignored. Values are cast to the declared types with ``try_cast``, so bad text becomes null.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers = file_headers(spark, paths)
    # one row per different header, however many files share it
    known = headers.groupBy("header").agg(F.min("file").alias("file"), F.bool_or("breaks").alias("breaks")).orderBy("header").collect()
    if not known:
        return spark.createDataFrame([], ", ".join(f"`{c}` {kind}" for c, kind in columns.items()))
    places = [_places(row["header"], columns, names or {}) for row in known]
    for row, place in zip(known, places, strict=True):
        missing = [(names or {}).get(k, k) for k in key_columns if place[k] is None]
        if missing:
            raise ValueError(f"{row['file']} has no column {', '.join(missing)}")
    width = max(len(next(csv.reader([row["header"]]), [])) for row in known)
    reader = spark.read.schema(", ".join(f"_c{i} string" for i in range(width)))
    reader = reader.options(header="true", enforceSchema="true", **CSV_TEXT_OPTIONS)
    file = F.col("_metadata.file_path")
    whole = []
    if line_breaks and any(row["breaks"] for row in known):
        whole = [row["file"] for row in headers.where("breaks").select("file").collect()]
    rows = reader.csv(paths).where(~file.isin(whole)).withColumn("_file", file)
    if whole:
        rows = rows.unionByName(reader.option("multiLine", "true").csv(paths).where(file.isin(whole)).withColumn("_file", file))

    def bound(column: str):
        at = [place[column] for place in places]
        if len(set(at)) == 1:
            return F.lit(None) if at[0] is None else F.col(f"_c{at[0]}")
        value = F.lit(None).cast("string")
        for i in sorted({x for x in at if x is not None}):
            value = F.when(F.col("_layout").isin([k for k, x in enumerate(at) if x == i]), F.col(f"_c{i}")).otherwise(value)
        return value

    if len(known) > 1:
        layout = F.create_map(*[F.lit(x) for i, row in enumerate(known) for x in (row["header"], i)])
        layouts = headers.select(F.col("file").alias("_file"), layout[F.col("header")].alias("_layout"))
        # one short row per file
        rows = rows.join(F.broadcast(layouts), "_file")
    return rows.select(*[bound(c).try_cast(kind).alias(c) for c, kind in columns.items()])
