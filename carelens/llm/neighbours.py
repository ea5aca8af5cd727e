"""Nearest neighbours by stable projections, a kd-tree and a chi-square stopping test.

Vectors are projected to a few dimensions with Gaussian weights.  The squared
projected distance of two vectors, divided by their squared distance, follows a
chi-square distribution whatever the vectors are.  So once the nearest
unverified projections are this far from the query, vectors closer than its
current k-th neighbour are unlikely to be left, and the search stops.

A kd-tree over the projections cuts the table into cells.  Each query first
searches its own cell, which bounds its k-th distance, and then all cells whose
box the test does not rule out.  Inside a cell, vectors are verified in the
order of their projected distance, until the test holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.llm.common import stored
from carelens.sources.tables import read_table

PROJECTED = 8
#: How sure the test is that a neighbour does not lie behind the last verified projection.
CONFIDENCE = 0.98
CELL_ROWS = 4096
MAX_CELLS = 4096
QUERY_BLOCK = 2048
SAMPLE_ROWS = 40_000
STEP = 256


def chi_square_quantile(p: float, freedom: int) -> float:
    """Where the chi-square distribution with an even number of degrees of freedom reaches ``p``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


def build_splits(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A kd-tree's inner nodes in level order: the dimension and the value each one splits at (the median of the widest)."""
    dims, values = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
    parts = {0: points}
    for node in range(len(dims)):
        own = parts.pop(node)
        if len(own):
            dims[node] = np.ptp(own, axis=0).argmax()
            values[node] = np.median(own[:, dims[node]])
        right = own[:, dims[node]] > values[node]
        parts[2 * node + 1], parts[2 * node + 2] = own[~right], own[right]
    return dims, values


def find_cells(points: np.ndarray, splits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of each point, counted from 0."""
    dims, values = splits
    node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    for _ in range(int(math.log2(len(dims) + 1))):
        node = 2 * node + 1 + (points[rows, dims[node]] > values[node])
    return node - len(dims)


def search_cell(ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, query: np.ndarray, query_projected: np.ndarray,
                k: int, bound: float, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of up to ``k`` nearest vectors, nearest first, verified in the order of their projections.

    ``bound`` is a distance within which ``k`` neighbours are known already, and
    ``limit`` the chi-square value at which the search stops.
    """
    gaps = np.square(projected - query_projected).sum(axis=1)
    order = np.argsort(gaps, kind="stable")
    best_ids, best = ids[:0], np.zeros(0)
    for start in range(0, len(order), STEP):
        if gaps[order[start]] > limit * bound * bound:
            break
        some = order[start:start + STEP]
        best = np.concatenate([best, np.sqrt(np.square(vectors[some] - query).sum(axis=1))])
        best_ids = np.concatenate([best_ids, ids[some]])
        nearest = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[nearest], best[nearest]
        if len(best) == k:
            bound = min(bound, best[-1])
    return best_ids, best


def _search(index: DataFrame, queries: DataFrame, k: int, limit: float) -> DataFrame:
    """Search each query's ``cell``; cells and queries meet in groups of bounded size."""
    blocks = max(1, -(-queries.select("query").distinct().count() // QUERY_BLOCK))

    def search(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(wanted):
            ids, vectors, projected = points["id"].to_numpy(), np.stack(points["vector"]), np.stack(points["projected"])
            for query, vector, own, bound in zip(wanted["query"], wanted["vector"], wanted["projected"], wanted["bound"]):
                near, distances = search_cell(ids, vectors, projected, vector, own, k, bound, limit)
                found.append(pd.DataFrame({"query": query, "id": near, "distance": distances}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "distance": []})

    data = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
    return (data.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block"))
            .applyInPandas(search, "query long, id long, distance double"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: query_id, rank, id, distance.

    Both tables have ``id`` (bigint) and ``vector`` (array of numbers).  A query
    never finds rows with its own id.  Ties go to the smaller id.  Vectors that
    are null, zero, or have null or non-finite components take no part, nor do
    rows without an id or with another length than most vectors.  The result
    misses a true neighbour with a probability of at most ``1 - CONFIDENCE``.
    """
    def clean(df: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        v = F.col("vector")
        return (df.select(F.col("id").cast("long").alias("id"), v.cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0)))

    # of equal vectors only the k + 1 smallest ids can be among anyone's k nearest
    usable, reach = clean(vectors).distinct(), k + 1
    place = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    table = stored(usable.withColumn("place", place).filter(F.col("place") <= reach).drop("place"), "vectors")
    sizes = table.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    if sizes is None:
        return empty
    width, rows = sizes
    table = table.filter(F.size("vector") == width)

    weights = np.random.default_rng(seed).standard_normal((width, PROJECTED))
    share = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sample = table.filter(share < SAMPLE_ROWS / rows).orderBy("id").select("vector").toPandas()["vector"]
    depth = min(max(0, math.ceil(math.log2(rows / CELL_ROWS))), int(math.log2(MAX_CELLS)))
    splits = build_splits(np.stack(sample) @ weights if len(sample) else np.zeros((0, PROJECTED)), depth)

    @F.arrow_udf("struct<projected:array<double>,cell:bigint>")
    def locate(column: pa.Array) -> pa.Array:
        points = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) @ weights
        offsets = pa.array(np.arange(len(points) + 1, dtype=np.int32) * PROJECTED)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(points.ravel())),
                                           pa.array(find_cells(points, splits))], ["projected", "cell"])

    located = lambda df: df.withColumn("at", locate(F.col("vector"))).select("*", "at.projected", "at.cell").drop("at")
    index = stored(located(table), "index")
    edges = [f(F.col("projected")[i]).alias(f"{f.__name__}_{i}") for f in (F.min, F.max) for i in range(PROJECTED)]
    boxes = index.groupBy("cell").agg(*edges).toPandas().sort_values("cell")
    cells, box = boxes["cell"].to_numpy(), boxes.drop(columns="cell").to_numpy()

    # equal query vectors search once
    asking = clean(queries).filter(F.size("vector") == width).distinct()
    distinct = asking.groupBy("vector").agg(F.min("id").alias("query"))
    wanted = stored(located(distinct), "queries")
    limit = chi_square_quantile(CONFIDENCE, PROJECTED)
    first = stored(_search(index, wanted.withColumn("bound", F.lit(float("inf"))), reach, limit), "near")

    @F.arrow_udf("array<bigint>")
    def open_cells(projected: pa.Array, bound: pa.Array, own: pa.Array) -> pa.Array:
        at = projected.flatten().to_numpy(zero_copy_only=False).reshape(-1, PROJECTED)
        out = []
        for p, b, c in zip(at, bound.to_numpy(zero_copy_only=False), own.to_numpy(zero_copy_only=False)):
            gap = np.maximum(np.maximum(box[:, :PROJECTED] - p, p - box[:, PROJECTED:]), 0)
            out.append(cells[(np.square(gap).sum(axis=1) <= limit * b * b) & (cells != c)])
        return pa.array(out, pa.list_(pa.int64()))

    known = first.groupBy("query").agg(F.max("distance").alias("far"), F.count("*").alias("found"))
    bound = F.when(F.col("found") >= reach, F.col("far")).otherwise(float("inf"))
    onward = (wanted.join(known, "query", "left").withColumn("bound", F.coalesce(bound, F.lit(float("inf"))))
              .withColumn("cell", F.explode(open_cells("projected", "bound", "cell")))
              .select("query", "vector", "projected", "bound", "cell"))
    found = first.unionByName(_search(index, stored(onward, "onward"), reach, limit))
    order = W.partitionBy("query").orderBy("distance", "id")
    nearest = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= reach).drop("place")

    who = asking.join(distinct, "vector").select(F.col("id").alias("query_id"), "query")
    answers = who.join(nearest, "query").filter(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(W.partitionBy("query_id", "query").orderBy("distance", "id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_neighbours(vectors, vectors.filter(F.col("id") % 100 == 0), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
