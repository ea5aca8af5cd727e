"""Nearest neighbours against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from carelens.llm import neighbours


def test_quantile():
    assert abs(neighbours.chi_square_quantile(0.95, 8) - 15.507) < 1e-3
    assert abs(neighbours.chi_square_quantile(0.99, 2) - 9.210) < 1e-3


def test_cells_are_even():
    points = np.random.default_rng(0).standard_normal((4096, 3))
    cells = neighbours.find_cells(points, neighbours.build_splits(points, 4))
    assert (np.bincount(cells, minlength=16) == 256).all()


def _brute(ids, vectors, query, k):
    distances = np.sqrt(np.square(vectors - vectors[ids.index(query)]).sum(axis=1))
    order = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:k]
    return [(ids[i], distances[i]) for i in order]


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").toPandas()
    ids, vectors = rows["vec_id"].tolist(), np.stack(rows["embedding"]).astype(float)
    out = neighbours.embedding_neighbours_job(spark, root).orderBy("query_id", "rank").toPandas()
    assert len(out) == 10 * len([i for i in ids if i % 100 == 0])
    hits = 0
    for query, group in out.groupby("query_id"):
        expected = dict(_brute(ids, vectors, query, 10))
        assert group["rank"].tolist() == list(range(1, 11)) and group["score"].is_monotonic_increasing
        own = vectors[ids.index(query)]
        assert all(abs(np.linalg.norm(vectors[ids.index(v)] - own) - s) < 1e-9 for v, s in zip(group["vec_id"], group["score"]))
        hits += len(expected.keys() & {*group["vec_id"]})
    assert hits / len(out) >= 0.95


def test_odd_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(50)] + [(100, [1.0, 3.0]), (100, [1.0, 3.0]), (101, None), (102, [0.0, 0.0]), (103, [1.0, None]),
                                                   (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]), (106, [1.0]), (None, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    out = neighbours.nearest_neighbours(vectors, vectors, 3).toPandas()
    answers = {q: g.sort_values("rank")["id"].tolist() for q, g in out.groupby("query_id")}
    assert answers.keys() == {*range(50), 100}
    assert answers[0] == [1, 2, 3] and answers[2] == [0, 1, 3] and answers[40] == answers[100] == [0, 1, 2]
    few = spark.createDataFrame(rows[49:51], vectors.schema)
    assert sorted(map(tuple, neighbours.nearest_neighbours(few, few, 3).collect())) == [(49, 1, 100, 1.0), (100, 1, 49, 1.0)]
    nothing = vectors.filter(F.col("id") > 1000)
    assert neighbours.nearest_neighbours(nothing, nothing, 3).collect() == []
