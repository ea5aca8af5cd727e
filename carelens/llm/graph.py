"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) for all nodes of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: hang a node's larger neighbours,
    then its smaller ones, below its smallest neighbour.  The number of rounds
    grows with the logarithm of the graph's size, and smallest neighbours are
    aggregated before the shuffle, so a node with very many links is no burden.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # a node's own link to its smallest neighbour stays
        large = large.union(least.filter("least < a")).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
                       .union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def meeting_nodes(keys: DataFrame) -> DataFrame:
    """``key``, ``node`` and the key's ``first`` node, once each, for the keys that more than one node has."""
    by_key = W.partitionBy("key").orderBy("node")
    ranked = keys.select("key", "node", F.first("node").over(by_key).alias("first"), F.lead("node").over(by_key).alias("next"))
    # the last of equal rows, where the key has more than one node
    return ranked.filter("(next IS NULL OR next != node) AND (first != node OR next IS NOT NULL)").select("key", "node", "first")


def _members(meeting: DataFrame, groups: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``component``; a node without links is its own component."""
    return meeting.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def likeliest_neighbours(member: DataFrame, known: DataFrame, sketches: DataFrame, distance: Callable[[Column, Column], Column]) -> DataFrame:
    """For nodes ``b`` the likeliest smaller partner ``a`` from another component among those next to it, and any other one.

    Each key puts its nodes in another order, so a node has about as many neighbours as keys, however
    large its group is.  The likeliest partners make trees, which the others connect.  Pairs in ``known`` don't count.
    """
    by_key = W.partitionBy("key").orderBy(F.xxhash64("key", "node"))
    beside = member.select("node", "component", F.lead(F.struct("node", "component")).over(by_key).alias("next")).filter("component != next.component")
    beside = beside.select(F.least("node", "next.node").alias("a"), F.greatest("node", "next.node").alias("b")).distinct().join(known, ["a", "b"], "left_anti")
    for side in "ab":
        beside = beside.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    near = beside.select("a", "b", distance(F.col("sketch_a"), F.col("sketch_b")).alias("distance")).filter("distance IS NOT NULL")
    two = near.groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("one"), F.min_by("a", F.xxhash64("a", "b")).alias("other"))
    return two.select(F.explode(F.array_distinct(F.array("one", "other"))).alias("a"), "b")


#: So many of its smallest keys each node brings along, to see whether two nodes have met before.
FIRST_KEYS = 16


def pairs_apart(member: DataFrame, sketches: DataFrame, distance: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes that share a key, but no component, where their ``distance`` isn't null.

    ``member`` has ``key``, ``node`` and ``component``.  Similar nodes share many keys.  Their pair comes from the
    smallest one; at a larger key it comes again only if the smaller ones they share aren't among the first of both.
    """
    shares = member.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    own = member.join(shares.select("key", "main"), "key").groupBy("node", "component").agg(F.sort_array(F.collect_list(F.struct("key", "main"))).alias("keys"))
    placed = own.join(sketches, "node").select("node", "component", "sketch", F.slice("keys.key", 1, FIRST_KEYS).alias("first"), F.posexplode("keys").alias("at", "own"))
    before = F.slice("first", F.lit(1), F.least("at", F.lit(FIRST_KEYS)))
    divided = stored(placed.select("own.*", "node", "component", "sketch", before.alias("before")), "divided")
    apart = divided.filter("component != main").select("key", *(F.col(c).alias(f"{c}_x") for c in ("node", "component", "sketch", "before")))
    met = apart.join(divided, "key").filter("component != component_x AND (component = main OR node_x < node)")
    once = met.filter(distance(F.col("sketch"), F.col("sketch_x")).isNotNull()).filter(~F.arrays_overlap("before", "before_x"))
    return once.select(F.least("node_x", "node").alias("a"), F.greatest("node_x", "node").alias("b"))


def linked_groups(meeting: DataFrame, compare: Callable[[DataFrame], DataFrame], sketches: DataFrame,
                  distance: Callable[[Column, Column], Column]) -> DataFrame:
    """``node`` and ``component`` of all nodes that links connect, where linked nodes share a key.

    ``meeting`` has the nodes of each key, as ``meeting_nodes`` gives them, stored.
    ``compare`` gets stored pairs ``a``, ``b`` and returns those that are linked,
    stored as well.  Groups of nodes with a common key are not expanded to all
    pairs: each node is first compared with the one partner it meets most often, and then with
    two of a few others, which settles most of a large group.
    Only nodes that still meet another component, apart from each key's largest
    one, are then compared with all they meet in other components.  ``sketches`` has a small struct
    ``sketch`` per ``node``; ``distance`` says how unlike two of them are, or null if their nodes can't be
    linked, so other pairs end here.  Components come out as if all pairs had been compared.
    """
    partners = meeting.filter("first != node").groupBy("node", "first").count()
    tried = stored(partners.groupBy(F.col("node").alias("b")).agg(F.max_by("first", F.struct("count", "first")).alias("a"))
                   .select("a", "b"), "tried")
    links = compare(tried)
    groups = connected_components(links)

    known = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    likely = stored(likeliest_neighbours(_members(meeting, groups), known, sketches, distance), "likely")
    links = stored(links.unionByName(compare(likely)), "links")

    known = known.union(likely.select(F.least("a", "b"), F.greatest("a", "b")))
    rest = pairs_apart(_members(meeting, stored(connected_components(links), "groups")), sketches, distance)
    rest = stored(rest.distinct().join(known, ["a", "b"], "left_anti"), "rest")
    return connected_components(links.unionByName(compare(rest)))
