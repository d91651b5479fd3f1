"""Connected components of a bipartite graph by iterative minimum-label propagation.

Nodes on the left (places) are linked through shared right nodes (stations).
Each round sends every left node's label to its right nodes and back, keeping
minimums, then jumps each label to its own label's label, which shortens long
chains. Rounds repeat until no label changes. Every round's labels are written
as a table under the session's shared folder and read back, which cuts the
lineage and lets a lost executor recompute one round instead of all of them.
No group is collected: each round is a few joins and two aggregations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.session import new_run_dir


def bipartite_components(spark: SparkSession, edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every left node: the smallest left id linked to it.

    ``edges`` holds (left, right) pairs. Output: left, component_id.
    """
    work = new_run_dir(spark, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def pulled(labelled: DataFrame) -> DataFrame:
        """Per left node its own label (``old``) and the smallest one among the left nodes it shares a right node with."""
        least = labelled.groupBy(right).agg(F.min("label").alias("least"))
        return labelled.join(least, right).groupBy(left).agg(F.min("label").alias("old"), F.min("least").alias("label"))

    edges = kept(edges.select(left, right).dropna().distinct(), "edges")
    labels = kept(pulled(edges.withColumn("label", F.col(left))), "round=0")
    for i in count(1):
        if labels.where("label != old").limit(1).count() == 0:
            break
        labels = labels.select(left, "label")
        # pointer jump: follow the new label to that node's own label
        jump = labels.select(F.col("label").alias("_via"), F.col(left).alias("_to"))
        step = pulled(edges.join(labels, left)).join(jump, F.col("label") == F.col("_to"))
        labels = kept(step.select(left, "old", F.least("label", "_via").alias("label")), f"round={i}")
    return labels.select(left, F.col("label").alias("component_id"))
