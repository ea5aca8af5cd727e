"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.current import mark_likely
from carelens.session import new_run_folder, remove_own_folder, stored_meanwhile, write_table

#: Words are runs of anything but the space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


#: How many words a cache holds before it starts again.
CACHED_WORDS = 250_000


class WordCache(dict):
    """Word -> what ``compute`` returns for it; starts again when it is full."""

    def __init__(self, compute, seed: dict | None = None):
        super().__init__(seed or {})
        self.compute, self.seed = compute, seed or {}

    def __missing__(self, word: str):
        if len(self) >= CACHED_WORDS + len(self.seed):
            self.clear()
            self.update(self.seed)
        self[word] = value = self.compute(word)
        return value


_word_hashes = WordCache(xxhash.xxh3_64_intdigest)
MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * _MIX2
    return x ^ (x >> np.uint64(29))


def word_grams(text: str | None, size: int) -> np.ndarray:
    """The 64-bit hashes of the text's word n-grams, in order.

    ASCII letters count as lower case.  A text with fewer words is one n-gram;
    a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    n = min(size, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        grams = grams * MIX + hashes[k:len(words) - n + 1 + k]
    return mixed(grams)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: The folders of tables that go when the innermost ``steps`` block ends.
_steps: list[list[tuple[SparkSession, str]]] = []


def stored(df: DataFrame, name: str, step: bool = True) -> DataFrame:
    """Write ``df`` to a new folder that the whole cluster shares, and read it back.

    Later steps then start from the files, also when executors are lost.  The result of a
    ``steps`` block is no ``step`` and stays.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_folder(spark, name)
    if step and _steps:
        _steps[-1].append((spark, path))
    return write_table(df, path)


@contextmanager
def steps() -> Iterator[None]:
    """Remove the tables that ``stored`` writes in the block at its end; what is read from them must be stored by then."""
    _steps.append([])
    try:
        yield
    finally:
        for spark, path in _steps.pop():
            remove_own_folder(spark, path)


def count_words(text: Column) -> Column:
    """Number of words of a text as bigint; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def likely_wanted(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``wanted``, and a few others, without shuffling ``df``."""
    mark = unused_name(df, "wanted_mark")
    return mark_likely(df, wanted, key, mark).filter(mark).select(*df.columns)


def only_wanted(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``wanted``; most others are dropped before the shuffle."""
    return likely_wanted(df, wanted, key).join(wanted.select(key), key, "left_semi")
