"""Components and per-group values on graphs with one very large node."""

import random

from pyspark.sql import functions as F

from shelfwise.operators.graph import component_groups
from shelfwise.operators.partitioning import with_group_value


def test_components_equal_those_of_union_find(spark):
    rng = random.Random(5)
    links = [(f"n{rng.randrange(3000)}", f"n{rng.randrange(3000)}") for _ in range(1200)]
    links += [("hub", f"leaf{i}") for i in range(4000)] + [(None, "n1"), ("alone", "alone")]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    members = {}
    for node in parent:
        members.setdefault(root(node), []).append(node)
    want = {(n, r, len(group)) for r, group in members.items() for n in group}
    got = component_groups(spark.createDataFrame(links, "doc1 string, doc2 string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _rows_per_task(df, spark):
    """Rows of each task when Spark joins by shuffle and leaves it as it is."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = with_group_value(df, "k", F.max("v"), "top", 100)
        return [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_group_value_spreads_hot_keys_and_keeps_every_row(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", 1), ("cold", 1), ("cool", 7), (None, 3)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(8)
    got = with_group_value(df, "k", F.max("v"), "top", 100)
    values = {("hot", 4999), ("cold", 1), ("cool", 7), (None, None)}
    assert got.count() == len(rows)
    assert max(_rows_per_task(df, spark)) < len(rows) / 4
    assert {(r.k, r.top) for r in got.select("k", "top").distinct().collect()} == values
