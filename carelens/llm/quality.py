"""Quality rules for documents: counts per text, then bands of n-gram perplexity per language.

The language model is a modified Kneser-Ney model over the UTF-8 bytes of the running
text.  The bytes before a word's first ones are the end of the word before it, so the order
of the words counts.  Texts are dealt into two halves by a hash, and each language has a model of
each half.  A text is judged by the other half's model, which can't have learnt it by heart;
exact copies share a half.  Spark counts the n-grams of all documents, and all of them are in the
models, at any size of the corpus.  They are held in sorted arrays of integer keys and looked up by binary search.

Perplexity is taken per letter or digit: signs between or behind the words add to it,
however regular they are, but not to the letters.  A document is rejected if its perplexity
lies far outside its language's documents: text that is no language is too high,
endless repetition of a few common words too low.  Prose with common lines lies low as well,
so the band is wider on this side.
"""

from __future__ import annotations

import mmap
import zlib
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import MIX, stored, stored_meanwhile, unused_name
from carelens.sources.tables import read_table

ORDER = 6
#: How far documents may lie below and above the median, in distances from there to the quartile on that side.
BAND_BELOW, BAND_ABOVE = 15.0, 6.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalnum())
TWO_SPACES = 0x2020
TEXTS_AT_ONCE = 100
#: A task holds about so many counted n-grams before it passes them on.
GRAMS_HELD = 2_000_000

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


# ---------------------------------------------------------------- counts per text

def split_words(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text's bytes and its words; bytes split at the space and the ASCII controls from tab to carriage return."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return raw, raw.split()


def text_counts(raw: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    joined = np.frombuffer(b"".join(words), dtype=np.uint8)
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    return (len(words), int(np.count_nonzero((joined & 0xC0) != 0x80)), symbols, len(lines) - len(set(lines)),
            _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 1 << 20:  # three numbers would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    in_order = np.sort(windows)
    repeated = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(repeated):
        return 0
    twice = repeated[np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)] == windows
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= twice
    return int(covered.sum())


# ---------------------------------------------------------------- the language model

def in_context(words: list[bytes]) -> list[bytes]:
    """Each word behind the ``ORDER - 1`` bytes before it: the end of the word before, filled up with spaces, and a space."""
    ends = [b"", *(w[2 - ORDER:] for w in words[:-1])]
    return [end.rjust(ORDER - 2) + b" " + w for end, w in zip(ends, words)]


def byte_windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ``ORDER`` bytes that end at each byte of each word and at the space after it, as integers; and the word of each."""
    return context_windows([b" " * (ORDER - 1) + w for w in words])


def context_windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``byte_windows``, for words with the bytes before them as ``in_context`` gives them."""
    text = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2 - ORDER
    keys = np.zeros(max(len(text) - ORDER + 1, 0), np.uint64)
    for k in range(ORDER):
        keys |= text[k:len(keys) + k] << np.uint64(8 * (ORDER - 1 - k))
    starts = np.cumsum(lengths + ORDER - 1) - (lengths + ORDER - 1)
    word = np.repeat(np.arange(len(words)), lengths)
    within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return keys[starts[word] + within], word


#: For each number of hidden bytes at a window's start: the bits that stay, and the spaces instead of the others.
_SHOWN = np.array([(1 << (8 * (ORDER - k))) - 1 for k in range(ORDER)], np.uint64)
_SPACES = np.array([int.from_bytes(b" " * k + bytes(ORDER - k), "big") for k in range(ORDER)], np.uint64)


def running_windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts' words in context, in order, and how many each text has.

    They are those of ``context_windows``, read off the running text: what stands before the word before is hidden by spaces.
    """
    words = [w for text in texts for w in text]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    raw = np.frombuffer(b" " * (ORDER - 1) + b" ".join([*words, b""]), np.uint8).astype(np.uint64)
    keys = np.zeros(int(lengths.sum()), np.uint64)
    for k in range(ORDER):
        keys |= raw[k:len(keys) + k] << np.uint64(8 * (ORDER - 1 - k))
    starts = np.cumsum(lengths) - lengths
    shown_from = np.concatenate([starts[:1], starts[:-1]])
    n_words = np.fromiter(map(len, texts), np.int64, len(texts))
    first = (np.cumsum(n_words) - n_words)[n_words > 0]
    shown_from[first] = starts[first]
    hidden = np.clip(np.repeat(shown_from, lengths) - np.arange(len(keys)) + ORDER - 1, 0, ORDER - 1)
    some = np.flatnonzero(hidden)
    keys[some] = keys[some] & _SHOWN[hidden[some]] | _SPACES[hidden[some]]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_words)])]
    return keys, np.diff(ends)


def added_counts(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of several counts, sorted, and the sum of each one's counts."""
    grams, which = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
    return grams, np.bincount(which, np.concatenate([n for _, n in counted]), minlength=len(grams)).astype(np.int64)


def _suffix(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * order)) - 1)


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in the sorted ``table``, and which of them are there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each order from 1: sorted n-grams, their log-probabilities, sorted contexts and their log back-off weights.

    Discounts for n-grams seen once, twice and more come from the counts of
    counts.  Shorter n-grams count the different bytes before them, except behind
    filled-up spaces, where nothing else can stand before and they keep their counts.
    """
    levels = [(keys, counts.astype(np.float64), counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        longer, _, raw = levels[-1]
        shorter, which = np.unique(_suffix(longer, order), return_inverse=True)
        raw = np.bincount(which, raw)
        at_start = (shorter >> np.uint64(8 * (order - 2))) == TWO_SPACES if order > 1 else np.zeros(len(shorter), bool)
        levels.append((shorter, np.where(at_start, raw, np.bincount(which)), raw))
    model: list[tuple[np.ndarray, ...]] = []
    for order, (grams, seen, _) in enumerate(reversed(levels), 1):
        n = [0.0, *(float((seen == k).sum()) for k in (1, 2, 3, 4))]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        steps = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) if n[k] else 0.5 for k in (1, 2, 3)]
        discount = np.choose(np.minimum(seen, 3).astype(int) - 1, steps)
        contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
        total = np.bincount(which, seen)
        backoff = np.bincount(which, discount) / total
        if order == 1:
            lower = np.full(len(grams), 1 / 256)
        else:
            below, p = model[-1][:2]
            lower = np.exp(p[np.searchsorted(below, _suffix(grams, order - 1))])
        p = (seen - discount) / total[which] + backoff[which] * lower
        model.append((grams, np.log(p), contexts, np.log(backoff)))
    return model


def log_probabilities(model: list[tuple[np.ndarray, ...]], keys: np.ndarray) -> np.ndarray:
    """Log-probability of the last byte of each window, given the bytes before it."""
    out, open_ones = np.zeros(len(keys)), np.arange(len(keys))
    for order in range(len(model), 0, -1):
        grams, p, contexts, backoff = model[order - 1]
        own = _suffix(keys[open_ones], order)
        at, there = _find(own, grams)
        out[open_ones[there]] += p[at[there]]
        open_ones, own = open_ones[~there], own[~there]
        if not len(open_ones):
            return out
        at, known = _find(own >> np.uint64(8), contexts)
        out[open_ones[known]] += backoff[at[known]]
    out[open_ones] += np.log(1 / 256)
    return out


def _apart(values: np.ndarray) -> np.ndarray:
    """A copy in memory of its own, which goes back to the system with the array; a worker would keep it for later tasks."""
    own = np.frombuffer(mmap.mmap(-1, max(values.nbytes, 1)), values.dtype, len(values))
    own[:] = values
    return own


class SharedModel:
    """A model as workers receive it: small on disk, and unpacked once per worker.

    There, most of the longest n-grams have a slot of their own by a hash, which spares the binary search.
    """

    def __init__(self, model: list[tuple[np.ndarray, ...]]):
        self.model = model

    def __getstate__(self) -> list[tuple[bytes, bytes, bytes]]:
        # neighbouring keys are close, and contexts follow from the keys
        return [(zlib.compress(np.diff(grams, prepend=np.uint64(0)).tobytes(), 1), p.astype(np.float32).tobytes(), backoff.astype(np.float32).tobytes())
                for grams, p, _, backoff in self.model]

    def __setstate__(self, orders: list[tuple[bytes, bytes, bytes]]) -> None:
        self.model = []
        for steps, p, backoff in orders:
            grams = np.cumsum(np.frombuffer(zlib.decompress(steps), np.uint64), dtype=np.uint64)
            contexts = grams >> np.uint64(8)  # in order, as the n-grams are
            contexts = contexts[np.diff(contexts, prepend=~contexts[:1]) != 0]
            self.model.append(tuple(map(_apart, (grams, np.frombuffer(p, np.float32), contexts, np.frombuffer(backoff, np.float32)))))
        longest = self.model[-1][0]
        self.shift = np.uint64(64 - (2 * len(longest)).bit_length())
        self.slots = _apart(np.zeros(1 << (64 - int(self.shift)), np.int32))
        self.slots[longest * MIX >> self.shift] = np.arange(len(longest))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Like the function of this name, for a model that a worker received."""
        grams, p = self.model[-1][:2]
        at = self.slots[keys * MIX >> self.shift]
        out, rest = p[at].astype(np.float64), np.flatnonzero(grams[at] != keys)
        out[rest] = log_probabilities(self.model, keys[rest])
        return out


def half_of(text: str) -> Column:
    """0 or 1 by a hash of the text, so copies share a half."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def ngram_counts(df: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each byte n-gram occurs in the words of each language's halves: lang, half, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str | None, int], list[tuple[np.ndarray, np.ndarray]]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (language, half), counted in held.items():
                grams, n = counted[0]
                yield pa.RecordBatch.from_arrays([
                    pa.array([language] * len(grams), pa.string()), pa.array(np.full(len(grams), half, np.int32)),
                    pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "half", "gram", "n"])
            held.clear()

        size = 0
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):  # so that memory doesn't follow the batch's size
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts: dict[tuple[str | None, int], list[list[bytes]]] = {}
                for t, *part in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                    texts.setdefault(tuple(part), []).append(split_words(t.as_py())[1])
                for part, some in texts.items():
                    held.setdefault(part, []).append(np.unique(running_windows(some)[0], return_counts=True))
                    size += len(held[part][-1][0])
                if size > GRAMS_HELD:
                    held.update({part: [added_counts(counted)] for part, counted in held.items()})
                    size = sum(len(counted[0][0]) for counted in held.values())
                    if size > GRAMS_HELD // 2:
                        yield from passed_on()
                        size = 0
        held.update({part: [added_counts(counted)] for part, counted in held.items()})
        yield from passed_on()

    rows = df.select(F.col(text), F.col(lang).cast("string"), half_of(text)).mapInArrow(count, "lang string, half int, gram long, n long")
    return rows.groupBy("lang", "half", "gram").agg(F.sum("n").alias("n"))


def train_models(df: DataFrame, text: str = "text", lang: str = "lang", keep: Callable = lambda model: model) -> dict[tuple[str | None, int], Any]:
    """One model per language (null is one too) and half, from the n-grams of the whole table, as ``keep`` returns it."""
    with stored_meanwhile(ngram_counts(df, text, lang), "ngrams") as counts:
        models = {}
        for language, half in counts.select("lang", "half").distinct().collect():
            own = counts.filter(F.col("lang").eqNullSafe(F.lit(language)) & (F.col("half") == half)).select("gram", "n").toArrow()
            grams, n = (own.column(c).to_numpy() for c in ("gram", "n"))
            order = np.argsort(grams)
            models[language, half] = keep(kneser_ney(grams[order].astype(np.uint64), n[order]))
    return models


# ---------------------------------------------------------------- verdicts

def score_texts(df: DataFrame, models: dict[tuple[str | None, int], Broadcast], text: str, lang: str, output: str) -> DataFrame:
    """Add the struct ``output``: the counts per text and ``log_perplexity`` per letter by the other half's model (null without words or model)."""

    @F.arrow_udf(f"struct<{STATS.replace(' long', ':bigint')},log_perplexity:double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, languages, halves in batches:
            rows = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                split = [split_words(t.as_py()) for t in texts.slice(start, TEXTS_AT_ONCE)]
                their = [(x, 1 - h) for x, h in zip(*(c.slice(start, TEXTS_AT_ONCE).to_pylist() for c in (languages, halves)))]
                totals: list[float | None] = [None] * len(split)
                for part in models.keys() & set(their):
                    own = [i for i, x in enumerate(their) if x == part and split[i][1]]
                    if own:
                        keys, sizes = running_windows([split[i][1] for i in own])
                        sums = np.add.reduceat(models[part].value.log_probabilities(keys), np.cumsum(sizes) - sizes)
                        for i, total in zip(own, sums.tolist()):
                            totals[i] = -total
                for (raw, words), total in zip(split, totals):
                    letters = max(len(raw.translate(None, NO_LETTERS)), 1)
                    rows.append((*text_counts(raw, words), None if total is None else total / letters))
            columns = list(zip(*rows)) if rows else [()] * 6
            names = [c.split()[0] for c in STATS.split(", ")] + ["log_perplexity"]
            kinds = [*repeat(pa.int64(), 5), pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return df.withColumn(output, score(F.col(text), F.col(lang).cast("string"), half_of(text)))


def judge_quality(df: DataFrame, text: str = "text", lang: str = "lang", output: str = "quality") -> DataFrame:
    """Add the struct ``output`` with the counts per text, ``perplexity``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    3-word windows.  Texts that pass are kept if their perplexity per letter lies within
    the band around the median of their language's passing documents.  It is wider for
    texts shorter than their median, as averages over few words vary more.  A null text has no words and fails; a null
    language is a language of its own.  The result is stored, so later uses
    don't judge again.
    """
    context = df.sparkSession.sparkContext
    # each model is packed as soon as it is built, so that only one is whole at a time
    models = train_models(df, text, lang, lambda model: context.broadcast(SharedModel(model)))
    scored = stored(score_texts(df, models, text, lang, output), "quality")
    for model in models.values():
        model.destroy()  # executors would keep them in memory and on disk
    stat = lambda name: F.col(f"`{output}`.{name}")
    failed = (stat("n_words") < MIN_WORDS) | (100 * stat("n_repeat_words") > MAX_REPEATED_PERCENT * stat("n_words"))
    language, band = unused_name(df, "band_lang"), unused_name(df, "band")
    bands = (scored.filter(~failed).groupBy(F.col(lang).cast("string").alias(language))
             .agg(F.struct(F.percentile_approx(stat("log_perplexity"), F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias("quartiles"),
                           F.percentile_approx(stat("n_words"), F.lit(0.5), 10_000).alias("n_words")).alias(band)))
    low, middle, high = (F.col(band)["quartiles"][i] for i in range(3))
    wider = F.greatest(F.lit(1.0), F.sqrt(F.col(band)["n_words"] / F.greatest(stat("n_words"), F.lit(1))))
    below, above = (width * wider * F.greatest(side, F.lit(0.005)) for width, side in ((BAND_BELOW, middle - low), (BAND_ABOVE, high - middle)))
    inside = F.coalesce(stat("log_perplexity").between(middle - below, middle + above), F.lit(True))
    joined = scored.join(bands, F.col(lang).cast("string").eqNullSafe(F.col(language)), "left")
    verdict = F.struct(*(stat(c.split()[0]).alias(c.split()[0]) for c in STATS.split(", ")),
                       F.exp(stat("log_perplexity")).alias("perplexity"), failed.alias("base_failed"),
                       (~failed & inside).alias("kept"))
    return joined.select(*(F.col(c) for c in df.columns if c.lower() != output.lower()), verdict.alias(output))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity")
