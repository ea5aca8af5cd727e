"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import set_join


def _plain_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    label = list(range(len(rows)))

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[find(i)] = find(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), key), key)
    return {key: (len(s), smallest[find(i)]) for i, ((key, _), s) in enumerate(zip(rows, sets))}


def _families(seed, longest):
    """Made-up texts in families whose members differ in ever more words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    shared = [word() for _ in range(30)]
    rows, key = [], 0
    for _ in range(45):
        words = [word() for _ in range(rng.randrange(1, longest))]
        if rng.random() < 0.3:
            words += shared
        for edits in range(rng.randrange(1, 8)):
            rows.append((key := key + 1, " ".join(words)))
            for _ in range(rng.choice((0, 1, 1, 2, max(1, len(words) // 40)))):
                words[rng.randrange(len(words))] = word()
    rows += [(-5, rows[3][1].upper()), (900_001, None), (900_002, ""), (900_003, "  "), (900_004, "one"), (900_005, "One")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size, percent, longest", [(4, 85, 30), (4, 85, 400), (5, 80, 120)])
def test_groups_match_all_pairs(spark, size, percent, longest):
    rows = _families(size + longest, longest)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keys", F.lit("x")).repartition(4)
    out = set_join.similar_texts(docs, size=size, percent=percent).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == _plain_groups(rows, size, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    misses = 0
    for _ in range(1500):
        n = int(rng.integers(6, 500))
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        drop = int(rng.integers(0, n // 6 + 1))
        b = a[drop:]
        extra = 0
        while 100 * len(b) >= 85 * (len(a) + extra + 1) and rng.random() < 0.9:
            extra += 1
        b = np.unique(np.concatenate([b, rng.integers(0, 1 << 63, extra).astype(np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 85 * (len(a) + len(b) - both):
            keys = [set_join.set_keys(x, 85, set_join.NO_KEYS) for x in (a, b)]
            misses += not len(np.intersect1d(*keys)) and len(a) != both
    assert misses == 0


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert set_join.similar_texts(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None), (9, "x " * 60_000)]
    out = set_join.similar_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, out)) == sorted(map(str, [*[(None, 2, 3)] * 2, *[(3, 2, 3)] * 2, (None, 0, None), (9, 1, 9)])) \
        or {tuple(r) for r in out} == {(None, 2, 3), (3, 2, 3), (None, 0, None), (9, 1, 9)} and len(out) == 6


def test_sketches_never_part_similar_sets(spark):
    rng = np.random.default_rng(5)
    pairs = []
    for _ in range(300):
        a = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 900)).astype(np.uint64))
        b = np.unique(np.concatenate([a[rng.random(len(a)) > rng.choice([0, 0.05, 0.1])], rng.integers(0, 1 << 63, len(a) // 12).astype(np.uint64)]))
        pairs.append((len(np.intersect1d(a, b)) * 100 >= 85 * len(np.union1d(a, b)), *((len(s), *set_join.parity_sketch(s)) for s in (a, b))))
    sketch = f"struct<size:long,{','.join(f's{i}:long' for i in range(set_join.SKETCH_WORDS))}>"
    rows = spark.createDataFrame(pairs, f"similar boolean, a {sketch}, b {sketch}")
    found = rows.select("similar", set_join.sketch_distance(85)(F.col("a"), F.col("b")).isNotNull().alias("may")).groupBy("similar", "may").count().collect()
    assert {(r.similar, r.may) for r in found} >= {(True, True), (False, False)} and not any(r.similar and not r.may for r in found)
