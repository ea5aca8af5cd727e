"""Quality rules: counts against plain loops, the model as a distribution, and verdicts on texts made for the test."""

import math
import pickle
import random
import re

import numpy as np
import pytest

from carelens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts_match_plain_loops():
    rng = random.Random(1)
    letters = "ab  \n\n\t\x0b\x1c\x85é#|<中 "
    texts = [None, "", " \n ", "a a a a a", "x y z x y z", "\r\n\r\na\n\na"] + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(400)]
    for text in texts:
        assert quality.text_counts(*quality.split_words(text)) == _plain_counts(text), repr(text)


def test_model_is_a_distribution():
    rng = random.Random(2)
    words = [("".join(rng.choice("abc") for _ in range(rng.randrange(1, 7)))).encode() for _ in range(500)]
    keys, _ = quality.byte_windows(words)
    grams, counts = np.unique(keys, return_counts=True)
    model = quality.kneser_ney(grams, counts)
    for context in (b"    a", b"aabca", b"zzzzz", b"  abc"):
        start = int.from_bytes(context, "big") << 8
        everything = quality.log_probabilities(model, np.arange(start, start + 256, dtype=np.uint64))
        assert np.exp(everything).sum() == pytest.approx(1, abs=0.02)
    assert quality.log_probabilities(model, grams).mean() > -2.5


def test_shared_model_keeps_keys():
    keys, _ = quality.byte_windows([b"abc", b"ab", b"\xff\xfe", b"abd"])
    model = quality.kneser_ney(*np.unique(keys, return_counts=True))
    for ours, theirs in zip(model, pickle.loads(pickle.dumps(quality.SharedModel(model))).model):
        assert all(np.allclose(a, b, rtol=1e-6) if a.dtype == float else (a == b).all() for a, b in zip(ours, theirs))


def test_windows_end_at_each_byte():
    keys, word = quality.byte_windows([b"ab", b"c"])
    assert [int(k).to_bytes(quality.ORDER, "big") for k in keys] == [b"     a", b"    ab", b"   ab ", b"     c", b"    c "]
    assert word.tolist() == [0, 0, 0, 1, 1]


def test_verdicts(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice(["ra", "to", "mi", "len", "sa", "ku"]) for _ in range(rng.randrange(1, 5))) for _ in range(800)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    rows = [(i, prose(rng.randrange(60, 400)), "aa" if i % 3 else None, "x") for i in range(300)]
    noise = "".join(chr(rng.randrange(33, 126)) if rng.random() > 0.15 else " " for _ in range(3000))
    rows += [(1000, noise, "aa", "x"), (1001, prose(20), "aa", "x"), (1002, "one two three " * 50, "aa", "x"), (1003, None, "aa", "x"), (None, "", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").write.parquet(f"{tmp_path}/documents.parquet")
    out = quality.document_quality_job(spark, str(tmp_path)).toPandas()
    assert len(out) == len(rows)
    for doc_id, text, _, _ in rows:
        row = out[out.doc_id.isna()] if doc_id is None else out[out.doc_id == doc_id]
        assert tuple(row.iloc[0][["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]) == _plain_counts(text)
    kept = dict(zip(out.doc_id, out.kept))
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(1000, 1004))
    assert not out[out.doc_id == 1000].base_failed.iloc[0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, quality string")
    assert quality.judge_quality(docs).collect() == []


def test_word_order_changes_the_windows():
    windows = lambda text: sorted(quality.context_windows(quality.in_context(text.split()))[0].tolist())
    assert windows(b"ab cd ef") != windows(b"cd ab ef")


def test_running_text_has_the_windows_of_its_words():
    rng = random.Random(7)
    texts = [["".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))).encode() for _ in range(n)] for n in (0, 1, 30, 0, 2, 50, 0)]
    keys, sizes = quality.running_windows(texts)
    plain = [quality.context_windows(quality.in_context(words))[0] if words else [] for words in texts]
    assert keys.tolist() == [int(k) for windows in plain for k in windows] and sizes.tolist() == [*map(len, plain)]
    assert [len(a) for a in quality.running_windows([[]])] == [0, 1]


def test_received_model_agrees_with_the_built_one():
    rng = random.Random(8)
    words = lambda n: [bytes(rng.choice(b"abcd") for _ in range(rng.randrange(1, 7))) for _ in range(n)]
    model = quality.kneser_ney(*np.unique(quality.running_windows([words(500)])[0], return_counts=True))
    received = pickle.loads(pickle.dumps(quality.SharedModel(model)))
    keys, _ = quality.running_windows([words(500), [b"xyz"]])
    assert np.allclose(received.log_probabilities(keys), quality.log_probabilities(model, keys), rtol=1e-5)


def test_counts_add_up_over_blocks(spark, monkeypatch):
    """The counts are the same if a task passes them on many times."""
    rows = [(f"some words {i % 7}", "aa") for i in range(500)]
    monkeypatch.setattr(quality, "GRAMS_HELD", 10)
    counts = quality.ngram_counts(spark.createDataFrame(rows, "text string, lang string").coalesce(1), "text", "lang")
    assert counts.groupBy().sum("n").first()[0] == 500 * len("some words 0 ")


def _ordered_prose(rng, n):
    """Made-up text in which each word's end decides how the next one starts."""
    out, start = [], 0
    for _ in range(n):
        end = rng.randrange(6)
        out.append("bdfgkl"[start] + "".join(rng.choice(("ra", "to", "mi", "sa")) for _ in range(rng.randrange(1, 4))) + "mnprst"[end])
        start = end
    return out


def test_rejects_shuffled_words_lists_and_signs(spark):
    rng = random.Random(4)
    docs = [_ordered_prose(rng, rng.randrange(150, 400)) for _ in range(300)]
    rows = [(i, " ".join(words), "aa") for i, words in enumerate(docs)]
    shuffled = [rng.sample(words, len(words)) for words in docs[:10]]
    rows += [(1000 + i, " ".join(words), "aa") for i, words in enumerate(shuffled)]
    # lists and signs made up for the test, often enough to be learnt by the model
    rows += [(2000 + i, " | ".join(_ordered_prose(rng, 200)), "aa") for i in range(10)]
    rows += [(3000 + i, " ".join(w + rng.choice(("###", "$$$")) for w in _ordered_prose(rng, 200)), "aa") for i in range(10)]
    # a language with a small share of the corpus has its own complete model
    rows += [(4000 + i, " ".join(_ordered_prose(rng, 80)).upper(), "bb") for i in range(5)]
    out = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).select("doc_id", "quality.*").collect()
    assert not any(r.base_failed for r in out)
    assert {r.doc_id for r in out if r.kept} == {*range(300), *range(4000, 4005)}


def test_rare_ngrams_stay_in_the_model(spark):
    rows = [("only once", "bb"), ("many words " * 200_000, "aa")]
    models = quality.train_models(spark.createDataFrame(rows, "text string, lang string"))
    assert [len(model[-1][0]) for (lang, _), model in models.items() if lang == "bb"] == [len("only once ")]


def plain_perplexity(text, others):
    """Perplexity per letter of ``text`` by a plain reading of the formulas, from the texts ``others``."""
    n = quality.ORDER

    def spell(text):
        """The letters of each word and the space after it, behind the end of the word before."""
        words = text.split()
        placed = [before[2 - n:].rjust(n - 2) + f" {word} " for before, word in zip(["", *words], words)]
        return [word[i:i + n] for word in placed for i in range(len(word) - n + 1)]

    counts = [None] * (n + 1)
    counts[n] = {}
    for gram in (g for other in others for g in spell(other)):
        counts[n][gram] = counts[n].get(gram, 0) + 1
    raw = dict(counts[n])
    for k in range(n - 1, 0, -1):
        shorter, before = {}, {}
        for gram, c in raw.items():
            shorter[gram[1:]] = shorter.get(gram[1:], 0) + c
            before.setdefault(gram[1:], set()).add(gram[0])
        counts[k] = {g: c if k > 1 and g.startswith("  ") else len(before[g]) for g, c in shorter.items()}
        raw = shorter

    def discount(k, seen):
        r = [sum(c == i for c in counts[k].values()) for i in range(5)]
        i = min(seen, 3)
        y = r[1] / (r[1] + 2 * r[2]) if r[1] else 0.5
        return min(max(i - (i + 1) * y * r[i + 1] / r[i], 0.05), i - 0.05) if r[i] else 0.5

    def p(gram):
        if not gram:
            return 1 / 256
        same = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        total = sum(same.values())
        rest = sum(discount(len(gram), c) for c in same.values()) / total
        seen = same.get(gram, 0)
        return (seen - discount(len(gram), seen) if seen else 0) / total + rest * p(gram[1:])

    return math.exp(-sum(math.log(p(g)) for g in spell(text)) / sum(map(str.isalnum, text)))


def test_perplexity_matches_plain_formulas(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(("ab", "abba", "b", "a-b", "caba")) for _ in range(12)) for _ in range(8)]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string").withColumn("half", quality.half_of("text"))
    rows = quality.judge_quality(docs).collect()
    for row in rows:
        assert row.quality.perplexity == pytest.approx(plain_perplexity(row.text, [r.text for r in rows if r.half != row.half]))


def test_models_go_after_judging(spark, monkeypatch):
    train, models = quality.train_models, {}
    monkeypatch.setattr(quality, "train_models", lambda *args: models.update(train(*args)) or models)
    docs = spark.createDataFrame([(i, f"some words of text number {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    assert quality.judge_quality(docs).count() == 20 and models
    for model in models.values():
        with pytest.raises(FileNotFoundError):
            model.value
