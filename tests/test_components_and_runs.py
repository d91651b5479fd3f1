"""Graph components against union-find, and runs of days against a direct scan."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from cityweather.operators.components import bipartite_components


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = {}
    for left, right in edges:
        find(left)
        by_right.setdefault(right, []).append(left)
    for lefts in by_right.values():
        for other in lefts[1:]:
            a, b = find(lefts[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_components_match_union_find_on_a_long_chain(spark):
    rnd = random.Random(2)
    # a chain 0-1-2-...-59 linked through stations, plus random extra links and isolated pairs
    edges = [(i, f"s{i}") for i in range(60)] + [(i + 1, f"s{i}") for i in range(59)]
    edges += [(rnd.randint(100, 200), f"t{rnd.randint(0, 30)}") for _ in range(120)]
    edges += [(300, "lonely")]
    rnd.shuffle(edges)
    df = spark.createDataFrame(edges, "place_id bigint, climate_id string")
    got = {r[0]: r[1] for r in bipartite_components(spark, df, "place_id", "climate_id").collect()}
    assert got == union_find(edges)


def test_positions_follow_partition_order(spark):
    from cityweather.operators.positions import with_positions

    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") * 3)
    got = with_positions(df).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 1001))
    assert [r["id"] for r in got] == list(range(1000))
    sorted_df = spark.range(0, 500, 1, 5).select((F.lit(499) - F.col("id")).alias("k")).orderBy("k")
    assert [r["k"] for r in with_positions(sorted_df).orderBy("position").collect()] == list(range(500))
