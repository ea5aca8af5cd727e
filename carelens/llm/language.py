"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one from each side.  At
every position both states together give a probability for each language, and a
document's probabilities are the mean over all its positions.  The network is
trained here, in numpy, by back-propagation through time on a bounded sample of
labelled documents; prediction runs on whole texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.tables import read_table

STATES = 16
WINDOW = 128
BLOCK = 1024
TRAIN_WINDOW = 64
#: About so many documents of each language are learned from, with one passage each.
SAMPLE_PER_LANGUAGE = 1500
PASSAGE_CHARS = 260
EPOCHS = 4
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def new_weights(languages: int, states: int = STATES, seed: int = 1, dtype=np.float32) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda rows, cols: (rng.standard_normal((rows, cols)) / np.sqrt(states)).astype(dtype)
    return {"in_f": draw(256, 3 * states), "in_b": draw(256, 3 * states), "re_f": draw(states, 3 * states),
            "re_b": draw(states, 3 * states), "out": draw(2 * states, languages), "bias": np.zeros(languages, dtype)}


def read_layer(entry: np.ndarray, recurrent: np.ndarray, x: np.ndarray, keep: list) -> np.ndarray:
    """States of one gated layer after each byte of ``x`` (positions x texts); ``keep`` gets what the way back needs."""
    h = recurrent.shape[0]
    state = np.zeros((x.shape[1], h), entry.dtype)
    states = np.empty((*x.shape, h), entry.dtype)
    for t, byte in enumerate(x):
        a, g = entry[byte], state @ recurrent
        gates = _sigmoid(a[:, :2 * h] + g[:, :2 * h])
        z, r = gates[:, :h], gates[:, h:]
        n = np.tanh(a[:, 2 * h:] + r * g[:, 2 * h:])
        keep.append((state, z, r, n, g[:, 2 * h:]))
        state = states[t] = n + z * (state - n)
    return states


def layer_scores(entry: np.ndarray, recurrent: np.ndarray, out: np.ndarray, x: np.ndarray) -> np.ndarray:
    """What a layer's states add to the languages' scores at each byte of ``x``: the same states, in reused arrays.

    Half of each gate's input and of the state's share go into the weights, since
    a gate is ``(1 + tanh(input / 2)) / 2``.
    """
    h, texts = recurrent.shape[0], x.shape[1]
    half = np.repeat(np.array([0.5, 1.0], entry.dtype), [2 * h, h])
    gate_in, new_in = (np.ascontiguousarray(part) for part in np.split(entry * half, [2 * h], axis=1))
    gate_re, new_re = (np.ascontiguousarray(part) for part in np.split(recurrent * entry.dtype.type(0.5), [2 * h], axis=1))
    state, scores = np.zeros((texts, h), entry.dtype), np.empty((*x.shape, out.shape[1]), entry.dtype)
    gates, from_state = np.empty((texts, 2 * h), entry.dtype), np.empty((texts, 2 * h), entry.dtype)
    new, part = np.empty_like(state), np.empty_like(state)
    for t, byte in enumerate(x):
        np.take(gate_in, byte, axis=0, out=gates, mode="clip")
        np.matmul(state, gate_re, out=from_state)
        gates += from_state
        np.tanh(gates, out=gates)
        z, r = gates[:, :h], gates[:, h:]
        np.matmul(state, new_re, out=part)
        np.take(new_in, byte, axis=0, out=new, mode="clip")
        new += part
        part *= r
        new += part
        np.tanh(new, out=new)
        np.subtract(state, new, out=part)
        part *= z
        state += new
        state += part
        state *= 0.5
        np.matmul(state, out, out=scores[t])
    return scores


def _layer_gradients(recurrent: np.ndarray, x: np.ndarray, kept: list, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's entry table and recurrent weights, from those of its states ``up``."""
    back, d_recurrent = np.zeros_like(up[0]), np.zeros_like(recurrent)
    entries = np.empty((*x.shape, recurrent.shape[1]), up.dtype)
    for t in range(len(x) - 1, -1, -1):
        state, z, r, n, g = kept[t]
        d = up[t] + back
        dn = d * (1 - z) * (1 - n * n)
        dz = d * (state - n) * z * (1 - z)
        dr = dn * g * r * (1 - r)
        entries[t] = np.concatenate([dz, dr, dn], axis=1)
        dg = np.concatenate([dz, dr, dn * r], axis=1)
        d_recurrent += state.T @ dg
        back = d * z + dg @ recurrent.T
    one_hot = np.zeros((x.size, 256), up.dtype)
    one_hot[np.arange(x.size), x.ravel()] = 1
    return one_hot.T @ entries.reshape(x.size, -1), d_recurrent


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def loss_and_gradients(w: Weights, x: np.ndarray, y: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions of ``x`` (positions x texts) and its gradients."""
    kept_f, kept_b = [], []
    forward = read_layer(w["in_f"], w["re_f"], x, kept_f)
    backward = read_layer(w["in_b"], w["re_b"], x[::-1], kept_b)[::-1]
    both = np.concatenate([forward, backward], axis=2)
    p = _softmax(both @ w["out"] + w["bias"])
    texts = np.arange(x.shape[1])
    loss = -float(np.log(p[:, texts, y] + 1e-12).mean())
    p[:, texts, y] -= 1
    p /= x.size
    up = p @ w["out"].T
    h = w["re_f"].shape[0]
    in_f, re_f = _layer_gradients(w["re_f"], x, kept_f, up[:, :, :h])
    in_b, re_b = _layer_gradients(w["re_b"], x[::-1], kept_b, up[::-1, :, h:])
    flat = p.reshape(x.size, -1)
    return loss, {"in_f": in_f, "re_f": re_f, "in_b": in_b, "re_b": re_b,
                  "out": both.reshape(x.size, -1).T @ flat, "bias": flat.sum(axis=0)}


def train(texts: list[str], labels: np.ndarray, languages: int, epochs: int = EPOCHS, seed: int = 1) -> Weights:
    """Weights learned from all windows of the given texts (Adam, batches of 256 windows)."""
    rng = np.random.default_rng(seed)
    windows, owners = [], []
    for text, label in zip(texts, labels):
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        for start in range(0, max(len(raw) - TRAIN_WINDOW // 2, 1), TRAIN_WINDOW):
            piece = raw[start:start + TRAIN_WINDOW]
            windows.append(np.pad(piece, (0, TRAIN_WINDOW - len(piece)), constant_values=32))
            owners.append(label)
    x, y = np.stack(windows, axis=1), np.array(owners)
    w = new_weights(languages, seed=seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step, steps = 0, epochs * -(-len(y) // 256)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), 256):
            some = order[start:start + 256]
            _, gradients = loss_and_gradients(w, x[:, some], y[some])
            step += 1
            rate = 0.02 * (1 - 0.95 * step / steps)
            for k, g in gradients.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def language_probabilities(w: Weights, texts: list[str | None]) -> np.ndarray:
    """For each text, the mean of its positions' probabilities (zeros for an empty text)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    counts = -(-lengths // WINDOW)
    rows = np.frombuffer(b"".join(r.ljust(c * WINDOW) for r, c in zip(raw, counts.tolist())), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(raw)), counts)
    filled = np.minimum(lengths[owner] - (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * WINDOW, WINDOW)
    h, languages = w["re_f"].shape[0], len(w["bias"])
    sums = np.zeros((len(raw), languages))
    for start in range(0, len(rows), BLOCK):
        part = slice(start, start + BLOCK)
        x = np.ascontiguousarray(rows[part].T)
        scores = layer_scores(w["in_f"], w["re_f"], w["out"][:h], x)
        scores += layer_scores(w["in_b"], w["re_b"], w["out"][h:], x[::-1])[::-1]
        scores += w["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        scores *= (np.arange(WINDOW)[:, None] < filled[part])[:, :, None]
        of_window = scores.sum(axis=0)
        for k in range(languages):
            sums[:, k] += np.bincount(owner[part], of_window[:, k], minlength=len(raw))
    return sums / np.maximum(lengths, 1)[:, None]


def fit_language_model(df: DataFrame, key: Column, text: str = "text", lang: str = "lang",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], Weights | None]:
    """Learn from about ``per_language`` rows of each non-null ``lang``, chosen by a hash of ``key``.

    Each chosen row gives one passage, from a place in its text that the hash
    chooses too.  Returns the languages and the weights; none if nothing is labelled.
    """
    labelled = df.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(lang).cast("string")).count().collect()}
    if not counts:
        return [], None
    languages = sorted(counts)
    place = F.xxhash64(key)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, per_language / counts[k])))
    start = F.pmod(place, F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))) + 1
    rows = (labelled.filter(F.pmod(place, F.lit(1 << 30)) / (1 << 30) < share[F.col(lang).cast("string")])
            .select(F.col(lang).cast("string").alias("lang"), F.substring(F.col(text), start, F.lit(PASSAGE_CHARS)).alias("text"), place.alias("place"))
            .toPandas().sort_values(["place", "text"]))
    number = {k: i for i, k in enumerate(languages)}
    return languages, train(rows["text"].tolist(), rows["lang"].map(number).to_numpy(), len(languages))


def predict_language(df: DataFrame, languages: list[str], weights: Weights | None, text: str = "text",
                     output: str = "language") -> DataFrame:
    """Add the struct ``output`` with ``lang`` and ``score``, the mean probability of that language from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if nothing was learned.
    """
    shared = df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            p = language_probabilities(shared.value, texts.to_pylist())
            best = p.argmax(axis=1)
            score = np.clip(p[np.arange(len(p)), best], 0, 1)
            yield pa.StructArray.from_arrays([pa.array([languages[b] for b in best], pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if weights is None:
        return df.withColumn(output, unknown)
    return df.withColumn(output, F.when(F.col(text).rlike(r"\p{L}"), predict(F.col(text))).otherwise(unknown))


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, by a checksum of the id, is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = docs.filter(F.col("doc_id").isNotNull() & ~held_out)
    languages, weights = fit_language_model(known, F.col("doc_id"))
    return predict_language(docs.select("doc_id", "text"), languages, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
