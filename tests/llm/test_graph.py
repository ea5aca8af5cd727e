"""Which pairs of nodes are compared when groups are linked."""

from itertools import combinations

from pyspark.sql import functions as F

from carelens.llm.common import stored
from carelens.llm.graph import FIRST_KEYS, likeliest_neighbours, linked_groups, pairs_apart


def _apart(a, b):
    return F.abs(a["at"] - b["at"])


def _sketches(spark, nodes):
    return spark.createDataFrame([(n, (n,)) for n in nodes], "node long, sketch struct<at long>")


def test_a_pair_that_shares_many_keys_comes_once(spark):
    nodes, keys = range(12), range(2 * FIRST_KEYS)
    # two more nodes share only their last key, and two share a component
    rows = [(k, n, n) for k in keys for n in nodes] + [(k, 100, 100) for k in range(200, 240)] + [(k, 101, 101) for k in range(239, 280)]
    rows += [(500, 200, 200), (500, 201, 200), (500, 202, 202)]
    member = spark.createDataFrame(rows, "key long, node long, component long")
    got = [tuple(r) for r in pairs_apart(member, _sketches(spark, [*nodes, 100, 101, 200, 201, 202]), _apart).collect()]
    assert sorted(got) == [*combinations(nodes, 2), (100, 101), (200, 202), (201, 202)]


def test_neighbours_are_few_and_new(spark):
    member = spark.createDataFrame([(k, n, n) for k in range(5) for n in range(100)], "key long, node long, component long")
    known = spark.createDataFrame([(a, a + 1) for a in range(99)], "a long, b long")
    got = likeliest_neighbours(member, known, _sketches(spark, range(100)), _apart).collect()
    assert 50 < len({r.b for r in got}) < len(got) == len(set(got)) < 200
    assert all(r.a + 1 < r.b for r in got)


def test_a_large_group_needs_few_comparisons(spark):
    size, compared = 300, []

    def compare(pairs):
        compared.append(pairs.count())
        return stored(pairs.filter("b - a < 200 AND a - b < 200 AND a != 0 AND b != 0"), "links")

    meeting = spark.createDataFrame([(k, n, 0) for k in range(20) for n in range(size)], "key long, node long, first long")
    groups = {r.node: r.component for r in linked_groups(meeting, compare, _sketches(spark, range(size)), _apart).collect()}
    assert groups == dict.fromkeys(range(1, size), 1)
    assert sum(compared) < 8 * size
