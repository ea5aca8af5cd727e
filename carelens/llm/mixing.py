"""Mixing overlapping sources to target weights.

A document may belong to several sources.  Documents are first summed by their
membership pattern (the set of sources they belong to), so the decision is made
on a graph of patterns and sources, however many documents there are.  A flow
from patterns to sources fills each source's quota.  The n-th pass over a
pattern costs more than the pass before (a convex cost), so fresh text is used
up before anything is repeated.  Last, each pattern's flow is turned into whole
passes plus one part, and the part takes documents in a seeded random order.

The number of patterns and sources must fit the driver's memory; documents never
go there.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.llm.common import count_words, stored, unused_name
from carelens.sources.tables import read_table

MAX_PASSES = 3
SOURCE_WEIGHTS = (5, 2, 1)
SEED = 20_240_601
#: The random order falls into 2 ** 12 buckets, by the highest bits of a 64-bit hash.
BUCKET_SHIFT = 52

Pattern = tuple[str | None, ...]


def capped_targets(sizes: dict, weights: dict, total: int, max_passes: int = MAX_PASSES) -> dict:
    """Share ``total`` by ``weights``; no source gets over ``max_passes`` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    left, open_sources, targets = float(total), dict(weights), {}
    while open_sources:
        unit = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if unit * w > max_passes * sizes[s]]
        for s in full:
            targets[s] = float(max_passes * sizes[s])
            left -= targets[s]
            del open_sources[s]
        if not full:
            return targets | {s: unit * w for s, w in open_sources.items()}
    return targets


def route(sizes: dict[Pattern, int], quotas: dict, max_passes: int = MAX_PASSES) -> dict[Pattern, int]:
    """Words to take from each pattern: the cheapest largest flow from patterns to quotas.

    Only the edges into the patterns have costs, and they rise with each pass.
    So the shortest augmenting paths use all of one pass before the next one.
    """
    flow: dict[Pattern, dict] = {p: dict.fromkeys(p, 0) for p in sizes}
    givers: dict = {s: [p for p in sizes if s in p] for s in quotas}
    room = {s: int(round(q)) for s, q in quotas.items()}
    for _ in range(max_passes):
        for start, size in sizes.items():
            spare = size
            while spare > 0:
                # breadth first: pattern -> source -> a pattern that can move its flow elsewhere
                via, by, queue, end = {start: None}, {}, deque([start]), ()
                while queue and not end:
                    p = queue.popleft()
                    for s in p:
                        if s in by or s not in room:
                            continue
                        by[s] = p
                        if room[s] > 0:
                            end = (s,)
                            break
                        for other in givers[s]:
                            if flow[other][s] > 0 and other not in via:
                                via[other] = s
                                queue.append(other)
                if not end:
                    break
                (end,) = end
                path, p, s = [], by[end], end
                while p != start:
                    path.append((p, s, via[p]))
                    s = via[p]
                    p = by[s]
                amount = min([spare, room[end], *(flow[x][back] for x, _, back in path)])
                flow[start][s] += amount
                for x, to, back in path:
                    flow[x][to] += amount
                    flow[x][back] -= amount
                room[end] -= amount
                spare -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def _pattern(sources: Column) -> Column:
    """The set of sources in one order; no array at all counts as the null source."""
    return F.coalesce(F.array_sort(F.array_distinct(sources)), F.array(F.lit(None).cast("string")))


def mix_sources(df: DataFrame, sources: Column, size: Column, quotas: dict | None = None,
                weights=None, key: tuple[str, ...] = ("doc_id", "text"), max_passes: int = MAX_PASSES,
                seed: int = SEED, output: str = "copies") -> tuple[DataFrame, dict, dict]:
    """Add ``output`` (int), how often the mix takes each row, from 0 to ``max_passes``.

    ``sources`` is an array of names per row; null counts as a source of its
    own.  ``size`` is the row's non-negative size.  The quotas are given, or made
    by ``capped_targets`` from ``weights(names in order, null last)``.  Rows that
    agree in all ``key`` columns are taken or left together.  Returns the rows,
    the sources' sizes and their quotas.  An empty table gives an empty mix.
    """
    spark = df.sparkSession
    order = F.xxhash64(F.lit(seed), *(F.col(c) for c in key))
    slim = stored(df.select(_pattern(sources).alias("pattern"), order.alias("place"), size.cast("long").alias("size")), "mix")
    bucket = F.shiftrightunsigned("place", BUCKET_SHIFT)
    buckets = slim.groupBy("pattern", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    totals = {tuple(r.pattern): r.size for r in buckets.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}

    names = sorted({s for p in totals for s in p}, key=lambda s: (s is None, s or ""))
    source_sizes = {s: sum(n for p, n in totals.items() if s in p) for s in names}
    if quotas is None:
        quotas = capped_targets(source_sizes, weights(names), sum(totals.values()), max_passes) if names else {}
    taken = route(totals, quotas, max_passes)
    plan = [(list(p), n // totals[p] if totals[p] else 0, n % totals[p] if totals[p] else 0) for p, n in taken.items()]
    schema = "pattern array<string>, passes int, part long"
    plans = F.broadcast(spark.createDataFrame(plan, schema))

    # the part's last document: first the bucket of the random order in which it falls, then the place inside
    before = F.sum("size").over(W.partitionBy("pattern").orderBy("bucket")) - F.col("size")
    cut = (buckets.withColumn("before", before).join(plans, "pattern")
           .filter((F.col("before") < F.col("part")) & (F.col("part") <= F.col("before") + F.col("size")))
           .select("pattern", "bucket", "before", "part"))
    places = (slim.withColumn("bucket", bucket).join(F.broadcast(cut), ["pattern", "bucket"])
              .groupBy("pattern", "bucket", "before", "part", "place").agg(F.sum("size").alias("size")))
    # places are signed, the buckets are not: within one bucket the sign is the same
    upto = F.sum("size").over(W.partitionBy("pattern", "bucket").orderBy("place"))
    inside = (places.withColumn("middle", F.col("before") + upto - F.col("size") / 2)
              .filter(F.col("middle") <= F.col("part"))
              .groupBy("pattern").agg(F.max("place").alias("last")).collect())
    last = {tuple(r.pattern): r["last"] for r in inside}
    cuts = {tuple(r.pattern): r.bucket for r in cut.collect()}
    rows = [(p, passes, cuts.get(tuple(p), 0), last.get(tuple(p))) for p, passes, _ in plan]

    p, o, n, c, b = (unused_name(df, x) for x in ("mix_pattern", "mix_place", "mix_passes", "mix_bucket", "mix_last"))
    decided = F.broadcast(spark.createDataFrame(rows, f"{p} array<string>, {n} int, {c} long, {b} long"))
    own = F.shiftrightunsigned(o, BUCKET_SHIFT)
    extra = (own < F.col(c)) | ((own == F.col(c)) & F.coalesce(F.col(o) <= F.col(b), F.lit(False)))
    kept = [x for x in df.columns if x.lower() != output.lower()]
    mixed = (df.withColumns({p: _pattern(sources), o: order}).join(decided, p)
             .select(*kept, (F.col(n) + extra.cast("int")).alias(output)))
    return mixed, source_sizes, quotas


def repeating_weights(names: list) -> dict:
    """5, 2, 1, 5, 2, 1, ... for the sources in the given order."""
    return {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(names)}


def document_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    docs = stored(read_table(spark, root, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("text"), count_words(F.col("text")).alias("size")), "sizes")
    mixed, sizes, targets = mix_sources(docs, F.array("source"), F.col("size"), weights=repeating_weights)
    rows = [(s, sizes[s], float(targets[s])) for s in sizes]
    by_source = F.broadcast(spark.createDataFrame(rows, "name string, source_size long, target double"))
    return mixed.join(by_source, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
