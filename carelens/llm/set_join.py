"""Joining texts whose word n-gram sets are similar, exactly, by partitioning the universe of n-grams.

A text's set holds the 64-bit hashes of its word n-grams.  If two sets of given
sizes are similar enough, they differ in at most H elements.  The range of hashes
is cut into segments, more than H of them, so two similar sets agree in at least
one whole segment (pigeonhole), and it is enough to compare texts that share
one.  How segments are cut depends on the set's size band:

* Large sets use H + 1 segments and a few spare ones.  Each set leaves out as many
  segments as there are spares: empty ones first, then those that a sample shows to
  be frequent.  At least one shared segment stays on both sides, as all sets
  rank the segments alike.
* Small sets, and the rare sets with more empty segments than spares, use half as
  many segments, but also look one deletion away from each: if all segments
  differed by two elements or more, the sets would differ by more than H.

Texts that share a segment are first compared with one common partner each, which
settles most groups; then pairs are compared that could still link two groups.
The comparison is exact on the hashed sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import MIX, WORD, likely_wanted, mixed, steps, stored, stored_meanwhile, unused_name, word_grams
from carelens.llm.graph import linked_groups, meeting_nodes
from carelens.sources.tables import read_table

BAND_RATIO = 1.5
#: Sets below this size look one deletion away instead of using many tiny segments.
SMALL_SET = 40
SAMPLE_TEXTS = 20_000
FREQUENT_IN_SAMPLE = 4


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted, distinct hashes of the text's word n-grams."""
    return np.unique(word_grams(text, size))


class Segments:
    """How sets of one size band are cut for a similarity in percent."""

    def __init__(self, low: int, high: int, percent: int, number: int):
        largest = high - 1
        both = largest + 100 * largest // percent
        self.differ = (100 - percent) * both // (100 + percent)
        self.small = low < SMALL_SET
        self.spares = 1 + self.differ // 12
        self.many, self.few = self.differ + 1 + self.spares, self.differ // 2 + 1
        salt = np.uint64(number * 2_000_003)
        self.many_salts = mixed((np.arange(self.many, dtype=np.uint64) + salt) * MIX)
        self.few_salts = mixed((np.arange(self.few, dtype=np.uint64) + salt + np.uint64(1_000_003)) * MIX)
        self.many_edges, self.few_edges = (
            np.array([(i << 64) // n for i in range(1, n)], np.uint64) for n in (self.many, self.few))

    def _cut(self, sizes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each segment starts and ends in the sorted set, and the sum of its mixed elements."""
        bounds = np.concatenate([[0], np.searchsorted(sizes, edges), [len(sizes)]])
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sizes * MIX))])
        return bounds, running[bounds[1:]] - running[bounds[:-1]]

    def neighbourhoods(self, s: np.ndarray) -> np.ndarray:
        """Keys of the few segments and of all that one deletion makes of them."""
        bounds, sums = self._cut(s, self.few_edges)
        segment = np.repeat(np.arange(self.few), np.diff(bounds))
        shorter = sums[segment] - mixed(s * MIX)
        return np.concatenate([mixed(sums + self.few_salts), mixed(shorter + self.few_salts[segment])])

    def keys(self, s: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The keys under which the set ``s`` meets all sets that may be similar to it."""
        if self.differ == 0:
            return np.zeros(0, np.uint64)  # only equal sets are similar
        if self.small:
            return self.neighbourhoods(s)
        bounds, sums = self._cut(s, self.many_edges)
        filled, keys = np.diff(bounds) > 0, mixed(sums + self.many_salts)
        if (~filled).sum() > self.spares:
            return np.concatenate([keys[filled], self.neighbourhoods(s)])
        cost = np.where(filled, 0, np.iinfo(np.int64).max)
        if len(frequent[0]):
            at = np.minimum(np.searchsorted(frequent[0], keys), len(frequent[0]) - 1)
            cost = np.where(filled & (frequent[0][at] == keys), frequent[1][at], cost)
        return keys[np.lexsort((keys, cost))[:self.differ + 1]]


@lru_cache(maxsize=4096)
def _segments(number: int, low: int, high: int, percent: int) -> Segments:
    return Segments(low, high, percent, number)


def set_keys(s: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Keys of a set in its own size band and in those of all smaller sets that may be similar to it."""
    smallest, found, low, number = -(-len(s) * percent // 100), [], 1, 0
    while low <= len(s):
        high = max(low + 1, int(low * BAND_RATIO))
        if high > smallest:
            found.append(_segments(number, low, high, percent).keys(s, frequent))
        low, number = high, number + 1
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


#: Words of the sketch, of 64 bits each.
SKETCH_WORDS = 8


def parity_sketch(s: np.ndarray) -> list[int]:
    """Which of the sketch's bits an odd number of elements fall on.  Each element in which two sets differ changes one bit."""
    odd = np.bincount((s & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def sketch_distance(percent: int) -> Callable[[Column, Column], Column]:
    """Bits in which two sketches (``size`` and words ``s0``, ``s1`` ...) differ; null if their sets can't overlap by ``percent``."""

    def check(a: Column, b: Column) -> Column:
        both, smaller, larger = a["size"] + b["size"], F.least(a["size"], b["size"]), F.greatest(a["size"], b["size"])
        bits = reduce(add, (F.bit_count(a[f"s{i}"].bitwiseXOR(b[f"s{i}"])) for i in range(SKETCH_WORDS)))
        return F.when((100 * smaller >= percent * larger) & ((100 + percent) * bits <= (100 - percent) * both), bits)

    return check


def _set_id(s: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)


NO_KEYS = (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _described(texts: DataFrame, size: int, percent: int, frequent: tuple[np.ndarray, np.ndarray] = NO_KEYS) -> DataFrame:
    """Per row its set's id and size, and the set's keys where its task meets it first."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, keys, sketches = [], [], [], []
            for text in batch.column(2):
                s = shingle_set(text.as_py(), size)
                ids.append(_set_id(s))
                sizes.append(len(s))
                keys.append(None if ids[-1] in seen else set_keys(s, percent, shared.value).view(np.int64))
                sketches.append(None if ids[-1] in seen else parity_sketch(s))
                seen.add(ids[-1])
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in (keys, sketches))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "id", "set_id", "n_shingles", "keys", "sketch"])

    return texts.select("row", "id", "text").mapInArrow(describe, "row long, id long, set_id long, n_shingles long, keys array<long>, sketch array<long>")


def _compared(pairs: DataFrame, places: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose sets are similar enough.

    Texts travel instead of their sets, which are larger and don't compress.
    """

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        last, b, verdicts = None, None, []
        for x, y in zip(one, other.to_pylist()):
            a = shingle_set(x.as_py(), size)
            last, b = (last, b) if y == last else (y, shingle_set(y, size))
            common = len(np.intersect1d(a, b, assume_unique=True))
            verdicts.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(verdicts, pa.bool_())

    wanted = places.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    found = likely_wanted(texts.select("row", "text"), wanted, "row").join(wanted, "row").dropDuplicates(["row"])
    with stored_meanwhile(found.select("node", "text"), "texts") as found:
        one, other = (found.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ba")
        return stored(pairs.join(one, "b").join(other, "a").filter(similar("text_b", "text_a")).select("a", "b"), "links")


def _grouped(df: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per row of ``df``: ``row`` (a hash of key and text), ``id``, ``n_shingles`` and ``component``, null for texts without words."""
    with steps():
        return stored(_linked_rows(df, key, text, size, percent), "grouped", step=False)


def _linked_rows(df: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    texts = df.select(F.xxhash64(key, text).alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    total = texts.count()
    part = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / (1 << 30)
    sample = _described(texts.filter(part < SAMPLE_TEXTS / max(total, 1)), size, percent).select(F.explode("keys").alias("key"))
    common = sample.groupBy("key").count().filter(F.col("count") >= FREQUENT_IN_SAMPLE).toPandas()
    names, counts = common["key"].to_numpy(np.int64).view(np.uint64), common["count"].to_numpy(np.int64)
    order = np.argsort(names)

    with stored_meanwhile(_described(texts, size, percent, (names[order], counts[order])), "described") as described:
        rows = stored(described.drop("keys", "sketch"), "rows")
        words = F.struct(F.col("n_shingles").alias("size"), *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)))
        sketches = stored(described.filter("sketch IS NOT NULL").select(F.col("set_id").alias("node"), words.alias("sketch")).dropDuplicates(["node"]), "sketches")
        meeting = stored(meeting_nodes(described.filter("n_shingles > 0").select(F.col("set_id").alias("node"), F.explode("keys").alias("key"))), "meeting")
    places = rows.groupBy(F.col("set_id").alias("node")).agg(F.min("row").alias("row"))
    groups = linked_groups(meeting, lambda pairs: _compared(pairs, places, texts, size, percent), sketches, sketch_distance(percent))
    rows = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return rows.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))


def similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``df`` whose sets of ``size``-word n-grams overlap by ``percent`` of their union or more.

    Returns one row per input row: ``key``, ``n_shingles`` and ``component_id``,
    the smallest key that links reach from it, itself included.  ``key`` is a
    bigint; rows without one can link others, but name no group, so a group of such
    rows alone has a null component.  Texts without words are alone.
    """
    rows = _grouped(df, key, text, size, percent)
    smallest = rows.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    group = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))
    return rows.join(smallest, "component", "left").select(F.col("id").alias(key), "n_shingles", group.alias("component_id"))


def drop_similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``df`` with one row of each group of ``similar_texts``: the one with the smallest key, null last.

    Texts without words are no group, and all stay.
    """
    rows = _grouped(df, key, text, size, percent)
    own = unused_name(df, "own_row")
    place = F.struct(F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "row")
    first = rows.filter("component IS NOT NULL").groupBy("component").agg(F.min(place)["row"].alias(own)).select(own)
    marked = df.withColumn(own, F.xxhash64(key, text))
    has_words = F.coalesce(F.col(text), F.lit("")).rlike(WORD)
    kept = marked.filter(has_words).join(first, own, "left_semi").dropDuplicates([own])
    return kept.unionByName(marked.filter(~has_words)).select(*df.columns)


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its set of 4-word n-grams and its group at 85 % overlap."""
    return similar_texts(read_table(spark, root, "documents").select("doc_id", "text"), size=4, percent=85)
