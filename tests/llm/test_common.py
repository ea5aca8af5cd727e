"""Connected components against a plain search, and the filtered semi-join."""

import random

from pyspark.sql import functions as F

from carelens.llm import common, graph


def _plain(edges):
    label = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(-50, 400), rng.randrange(-50, 400)) for _ in range(200)]
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(5000, i) for i in range(5001, 5100)] + [(7, 7)]
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = _plain([e for e in edges if e[0] != e[1]])
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_only_wanted(spark):
    df = spark.range(5000).select("id", F.lit("x").alias("filter_at"))
    wanted = spark.createDataFrame([(3, ), (3, ), (77, ), (-1, ), (None, )], "id long")
    assert sorted(common.only_wanted(df, wanted, "id").collect()) == [(3, "x"), (77, "x")]


def test_unused_name(spark):
    assert common.unused_name(spark.range(1).select(F.lit(1).alias("A"), F.lit(1).alias("_a")), "a") == "__a"
