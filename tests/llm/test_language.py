"""Language identification: gradients by finite differences, accuracy on rows that were held out."""

import os

import numpy as np
from pyspark.sql import functions as F

from carelens.llm import language


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    w = language.new_weights(3, states=4, dtype=np.float64)
    x, y = rng.integers(97, 101, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, gradients = language.loss_and_gradients(w, x, y)
    for name, weights in w.items():
        flat = weights.reshape(-1)
        used = np.flatnonzero(np.abs(gradients[name].reshape(-1)) > 1e-7)
        for i in rng.choice(used, 8):
            before, step = flat[i], 1e-5
            flat[i] = before + step
            up = language.loss_and_gradients(w, x, y)[0]
            flat[i] = before - step
            down = language.loss_and_gradients(w, x, y)[0]
            flat[i] = before
            assert abs((up - down) / (2 * step) - gradients[name].reshape(-1)[i]) < 1e-6, name


def test_prediction_uses_the_trained_states():
    w = language.new_weights(3, states=5)
    x = np.random.default_rng(0).integers(0, 256, (40, 7)).astype(np.uint8)
    states = language.read_layer(w["in_f"], w["re_f"], x, [])
    assert np.allclose(language.layer_scores(w["in_f"], w["re_f"], w["out"][:5], x), states @ w["out"][:5], atol=1e-5)


def test_probabilities_do_not_depend_on_the_batch():
    w = language.new_weights(3)
    texts = ["a" * 300, None, "", "é" * 70, "b" * 128, "some words " * 900]
    together = language.language_probabilities(w, texts)
    for text, row in zip(texts, together):
        assert np.allclose(language.language_probabilities(w, [text])[0], row, atol=1e-5)
        assert np.isclose(row.sum(), 1 if text else 0, atol=1e-4)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    out = language.document_languages_job(spark, root).join(truth, "doc_id").toPandas()
    held = out[out.held_out & out.lang.notna()]
    assert len(out) == 1000 and len(held) > 200
    assert (held.lang_pred == held.lang).mean() > 0.95
    assert out.score.between(0, 1).all()


def test_odd_rows(spark):
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, "123 !", "b", "x"), (None, "words here", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    languages, weights = language.fit_language_model(docs, F.col("doc_id"))
    assert (languages, weights) == ([], None)
    assert {r.language.lang for r in language.predict_language(docs, languages, weights).collect()} == {"und"}
    more = docs.union(spark.createDataFrame([(4, "abc abc", "a", "x"), (5, "xyz " * 999, "b", "x")], docs.schema))
    languages, weights = language.fit_language_model(more, F.col("doc_id"))
    got = {r.doc_id: r.language.lang for r in language.predict_language(more, languages, weights).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] == "a" and got[5] == "b" and got[None] in ("a", "b")
    assert language.predict_language(docs.limit(0), languages, weights).collect() == []
