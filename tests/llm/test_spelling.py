"""Spelling variants against a search through all pairs of words."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelens.llm.spelling import PositionIndex, group_spellings, near_in_place, places


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


words = st.lists(st.text("abé", min_size=1, max_size=9), min_size=2, max_size=30, unique=True)


@settings(max_examples=200, deadline=None)
@given(words)
def test_index_finds_words_one_edit_away(some):
    index = PositionIndex(some)
    for word in some:
        found = index.near(word)
        assert [w for i, w in enumerate(some) if found >> i & 1] == [w for w in some if one_edit(word, w)]


@settings(max_examples=200, deadline=None)
@given(words)
def test_each_pair_is_found_in_one_place(some):
    filed = {}
    for word in some:
        for place in places(word):
            filed.setdefault(place, []).append((1, word))
    near = dict.fromkeys(some, 0)
    for (length, piece, _), members in filed.items():
        for word, n, _, _ in near_in_place(length, piece, members):
            near[word] += n
    assert near == {w: sum(one_edit(w, x) for x in some) for w in some}


def expected(counts, times):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    counts = {}
    for stem in ("hospital", "übergang", "ordinary", "aaaaaaaa"):
        word, n = stem, 500
        while n >= 2:
            counts[word] = n
            for _ in range(3):  # ties among variants
                i = rng.randrange(len(word))
                counts.setdefault(word[:i] + rng.choice("aeé") + word[i + rng.randrange(2):], max(n // 20, 2))
            i = rng.randrange(len(word))
            word, n = word[:i] + "x" + word[i:], n // 11
    counts["z" * 3000], counts["z" * 3001] = 2, 40
    texts = [(" ".join([w.capitalize()] * n),) for w, n in counts.items()]
    texts += [(None,), ("",), ("short once-only words",), ("12 345 ---",)]
    got = group_spellings(spark.createDataFrame(texts, "text string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    lower = {w: n for w, n in counts.items() if len(w) >= 7}
    # capital letters outside A-Z stay as they are
    lower = {(w.capitalize() if w[0] > "z" else w): n for w, n in lower.items()}
    assert len(rows) == len(lower) and set(rows) == expected(lower, 10)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "text string, word long, n string")
    assert group_spellings(empty).collect() == []
    rows = spark.createDataFrame([("because because", 1, "x")] * 2, "text string, word long, n string")
    assert [tuple(r) for r in group_spellings(rows).collect()] == [("because", None, "because", 4, 0, None)]


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "text string"), times=1)
