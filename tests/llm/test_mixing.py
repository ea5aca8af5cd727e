"""Mixing: targets by hand, the flow against all splits, and the selection's totals."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from carelens.llm import mixing


def test_targets_share_what_capped_sources_leave():
    sizes, weights = {"a": 10, "b": 100, "c": 890}, {"a": 5, "b": 2, "c": 1}
    assert mixing.capped_targets(sizes, weights, 1000) == {"a": 30.0, "b": 300.0, "c": 670.0}
    assert mixing.capped_targets({"a": 0}, {"a": 5}, 0) == {"a": 0.0}


def test_flow_moves_shared_documents_where_they_are_needed():
    # "b" has only shared documents, so the shared ones must leave "a" to its own
    sizes = {("a", ): 10, ("a", "b"): 10, ("c", ): 5}
    assert mixing.route(sizes, {"a": 10, "b": 10, "c": 15}, 3) == {("a", ): 10, ("a", "b"): 10, ("c", ): 15}


def test_flow_is_largest_and_repeats_least():
    rng = random.Random(3)
    patterns = [("a", ), ("a", "b"), ("b", "c"), ("c", )]
    for _ in range(15):
        sizes = {p: rng.randrange(4) for p in patterns}
        quotas = {s: rng.randrange(7) for s in "abc"}
        flow = mixing.route(sizes, quotas, 2)
        cost = lambda f: sum(max(0, f[p] - sizes[p]) for p in patterns)
        feasible = []
        for amounts in itertools.product(*(range(2 * sizes[p] + 1) for p in patterns)):
            a, ab, bc, c = amounts
            if any(a + x <= quotas["a"] and ab - x + y <= quotas["b"] and bc - y + c <= quotas["c"]
                   for x in range(ab + 1) for y in range(bc + 1)):
                feasible.append(dict(zip(patterns, amounts)))
        most = max(sum(f.values()) for f in feasible)
        assert sum(flow.values()) == most and flow in feasible
        assert cost(flow) == min(cost(f) for f in feasible if sum(f.values()) == most)


def _documents(spark, path):
    rng = random.Random(5)
    rows = [(i, " ".join(["word"] * rng.randrange(1, 60)), rng.choice(["big"] * 12 + ["mid"] * 3 + ["low", None]), "x") for i in range(4000)]
    rows += [(None, None, "big", "x"), (7, "", "mid", "x"), *[(9000, "same row", "mid", "x")] * 40]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").write.parquet(f"{path}/documents.parquet")
    return rows


def test_job_meets_targets(spark, tmp_path):
    rows = _documents(spark, tmp_path)
    out = mixing.document_mix_job(spark, str(tmp_path)).withColumn("key", F.concat_ws("|", "source_size", "target")).toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 3 * out["size"]).all()
    sizes = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in ("big", "low", "mid", None)}
    expected = mixing.capped_targets(sizes, {"big": 5, "low": 2, "mid": 1, None: 5}, sum(sizes.values()))
    groups = {g["source_size"].iloc[0]: (g["target"].iloc[0], g["taken"].sum()) for _, g in out.groupby("key")}
    for source, size in sizes.items():
        target, taken = groups[size]
        assert target == pytest.approx(expected[source]) and abs(taken - target) <= 80
    again = mixing.document_mix_job(spark, str(tmp_path)).toPandas()
    order = ["doc_id", "size", "taken"]
    assert again[order].sort_values(order).values.tolist()[:4000] == out[order].sort_values(order).values.tolist()[:4000]


def test_overlapping_sources_and_clashing_names(spark):
    rows = [(i, f"t{i}", ["a", "b"] if i % 2 else ["a"], 10, "kept", "kept") for i in range(200)] + [(999, "t", None, 10, "kept", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, n long, mix_pattern string, copies string")
    mixed, _, _ = mixing.mix_sources(docs, F.col("sources"), F.col("n"), {"a": 500, "b": 1500, None: 20})
    got = mixed.toPandas()
    assert set(got["mix_pattern"]) == {"kept"} and len(got) == 201
    assert got.loc[got.doc_id % 2 == 0, "copies"].sum() == 50
    assert got.loc[(got.doc_id % 2 == 1) & (got.doc_id != 999), "copies"].sum() == 150
    assert got.loc[got.doc_id == 999, "copies"].sum() == 2


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert mixing.document_mix_job(spark, str(tmp_path)).collect() == []
