"""Where jobs keep intermediate and output tables, and the session settings they expect."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# settings the jobs are designed for: adaptive execution re-plans joins and
# aggregates from measured sizes, splits skewed join partitions and sizes the
# shuffle output; timestamps are read and written in UTC
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder. Without either it raises an
    error, as a local folder would lose data on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path; any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/cityweather-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the work before the table. Values that depend on how rows were dealt over
    tasks are fixed from here on.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
