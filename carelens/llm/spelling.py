"""Grouping spelling variants: rare words one edit away from a much more frequent word.

Two words of different spelling are near if one letter inserted, deleted or replaced
turns one into the other.  The shorter word (or either, if equally long) is cut into
pieces; the edit lies in one of them, so near words agree in all other letters.  Each
word is filed once for every piece left out, and only words filed together are
compared.  As pieces have about three letters, what is filed together stays small
however large the vocabulary is.

Words filed together are compared all at once by a bit-sliced index: for each position
and letter, one integer has a bit for every word with that letter there.  Walking
through a word, bitwise operations keep the set of words that equal it so far and the
sets one edit away, which look one position further or back once a letter was
inserted or deleted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.common import stored

#: Letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_PIECES = 16
ROWS_AT_ONCE = 10_000


def count_spellings(df: DataFrame, text: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``min_chars`` letters occurs in all texts; only A-Z become lower case."""
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    return df.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def cuts(length: int) -> list[int]:
    """Where a word of this length is cut into pieces, its start and end included."""
    pieces = max(1, min(-(-length // 3), MOST_PIECES))
    return [i * length // pieces for i in range(pieces + 1)]


def places(word: str) -> Iterator[tuple[int, int, int]]:
    """Where a word is filed: the shorter word's length, the piece left out, and a hash of the rest."""
    for length in (len(word), len(word) - 1):  # with words as long or longer, then with shorter ones
        at = cuts(length)
        for piece in range(len(at) - 1 if length else 0):
            rest = f"{word[:at[piece]]} {word[at[piece + 1] + len(word) - length:]}"
            yield length, piece, xxhash.xxh3_64_intdigest(rest.encode("utf-8")) - (1 << 63)


class PositionIndex:
    """Bitsets over a list of words, one for each position and letter."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.long: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.long[len(word)] |= 1 << i
            for place in enumerate(word):
                self.at[place] |= 1 << i
        self.all = (1 << len(words)) - 1

    def near(self, word: str, start: int = 0, end: int | None = None) -> int:
        """The words exactly one edit away, as bits; only those whose first difference lies from ``start`` to before ``end``."""
        at = self.at.get
        equal, replaced, longer, shorter, wanted = self.all, 0, 0, 0, self.all
        for i, letter in enumerate(word):
            if i == start:
                wanted = equal
            if i == end:
                wanted &= ~equal
            here = at((i, letter), 0)
            replaced = replaced & here | equal & ~here
            longer = (longer | equal) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | equal
            equal &= here
        size = len(word)
        long = self.long.get
        return (replaced & long(size, 0) | (longer | equal) & long(size + 1, 0) | shorter & long(size - 1, 0)) & wanted


def near_in_place(length: int, piece: int, words: list[tuple[int, str]]) -> Iterator[tuple[str, int, int, str]]:
    """For the (n, word) pairs filed in one place: each word with near ones, their number, and the most frequent one's n and word.

    A pair is found in one place only: where the piece left out holds the first difference.
    """
    words = sorted(set(words), key=lambda x: (-x[0], x[1]))  # so the lowest bit is the most frequent word
    index, at = PositionIndex([w for _, w in words]), cuts(length)
    others = index.long.get(length, 0)
    for _, word in words:
        found = index.near(word, at[piece], at[piece + 1] if piece + 2 < len(at) else None)
        if len(word) > length:
            found &= others
        if found:
            yield word, found.bit_count(), *words[(found & -found).bit_length() - 1]


def nearest_spellings(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and ``best`` (the most frequent near word as ``neg_n`` and ``word``) of every word in ``vocabulary``."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*place, n, word) for word, n in zip(*(c.to_pylist() for c in batch.columns)) for place in places(word)]
            yield _batch(rows, filed)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), []
        for (length, piece, _), together in groupby(rows, lambda row: row[:3]):
            members = [row[3:] for row in together]
            if len(members) > 1:
                out += near_in_place(length, piece, members)
                if len(out) >= ROWS_AT_ONCE:
                    yield _batch(out, found)
                    out = []
        yield _batch(out, found)

    filed = {"length": pa.int32(), "piece": pa.int32(), "rest": pa.int64(), "n": pa.int64(), "word": pa.string()}
    found = {"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()}
    place = ["length", "piece", "rest"]
    together = (vocabulary.select("word", "n").mapInArrow(file, "length int, piece int, rest long, n long, word string")
                .repartition(*place).sortWithinPartitions(*place))
    near = together.mapInArrow(compare, "word string, n_near long, near_n long, near string")
    best = F.struct((-F.col("near_n")).alias("neg_n"), F.col("near").alias("word"))
    every = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<neg_n:bigint,word:string>").alias("best"))
    return (every.unionByName(near.select("word", F.lit(None).cast("long").alias("n"), "n_near", best.alias("best")))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.values())], list(columns))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead in the end; each pass doubles the steps taken, until nothing changes."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.select("word", "root").join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")


def group_spellings(df: DataFrame, text: str = "text", min_chars: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of the texts with the more frequent word that it is a variant of.

    Words are runs of at least ``min_chars`` letters that occur ``min_count`` times or more.
    ``form`` is the word's most frequent near word (ties: the first in code-point order) if
    that is at least ``times`` (2 or more) as frequent, else null; ``root`` is where forms lead in the
    end, the word itself without one.  Also ``n``, ``n_near`` (number of near words) and
    ``form_n``.  Null and empty texts have no words; repeated rows count as often as they occur.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in a circle")
    vocabulary = stored(count_spellings(df, text, min_chars, min_count), "vocabulary")
    is_variant = -F.col("best.neg_n") >= times * F.col("n")
    words = stored(nearest_spellings(vocabulary).select(
        "word", F.when(is_variant, F.col("best.word")).alias("form"), "n", "n_near", F.when(is_variant, -F.col("best.neg_n")).alias("form_n")), "spellings")
    roots = follow_forms(words.filter("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
