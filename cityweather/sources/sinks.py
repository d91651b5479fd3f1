"""Sinks for the published statistics: single CSV files, JSON records, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityweather.sources.csv_ingest import CSV_TEXT_OPTIONS


def write_single_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Overwrite ``path`` with exactly one header-first CSV file sorted by ``order``.

    The rows are a summary table (dates times cities), so one writer is the
    feature asked for; the sort is placed after the single-partition exchange
    so that file order is guaranteed.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(**CSV_TEXT_OPTIONS)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back one CSV file written by ``write_single_csv`` with 1-based line numbers.

    Splits of one file become partitions in file order, so positions in
    partition order are line numbers even when a large file is read by
    several tasks.
    """
    df = (
        spark.read.options(**CSV_TEXT_OPTIONS)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )
    from cityweather.operators.positions import with_positions

    return with_positions(df, "line")


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, nulls kept as explicit ``null`` fields, plus the schema.

    The schema goes to ``<path>/_schema.json`` as one JSON document.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )
    spark = df.sparkSession
    spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/_schema.json")


def write_partitioned_table(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``partition_by``."""
    (
        df.repartition(partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_by)
        .parquet(path)
    )
