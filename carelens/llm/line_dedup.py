"""Removing lines that repeat, also with a few edits, across all documents.

If two lines are at most ``EDITS`` edits apart and one is cut into ``EDITS + 1``
segments, at least one segment stands unchanged in the other, shifted by no more
than the edits before it.  So each line is filed under its own segments, and
looks for the segments of equally long and slightly shorter lines at the few
places where they can be.  Lines that meet are compared with an edit distance
that keeps only a band around the diagonal, as bits of an integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import only_wanted, steps, stored, unused_name
from carelens.llm.graph import linked_groups, meeting_nodes
from carelens.sources.tables import read_table

EDITS = 2
#: A few edits can turn a shorter line into one that says something else, so only its exact copies go.
MIN_CHARS = 40
#: Still shorter lines, such as list marks and short headings, may repeat.
MIN_EXACT_CHARS = 8
#: Lines of so many texts are described at a time, so that memory doesn't follow the batch's size.
TEXTS_AT_ONCE = 200


@lru_cache(maxsize=8192)
def _places(length: int, edits: int) -> list[tuple[bytes, int, int]]:
    """Where a line of this length looks: a mark for the length and segment looked for, and the piece's bytes."""
    parts, found = edits + 1, []
    for shorter in range(length - edits, length + 1):
        more, start = length - shorter, 0
        for i in range(parts):
            size = shorter // parts + (i >= parts - shorter % parts)
            first = max(start - i, start + more - (edits - i), 0)
            last = min(start + i, start + more + (edits - i), length - size)
            found += [(b"%d %d " % (shorter, i), 4 * at, 4 * (at + size)) for at in range(first, last + 1)]
            start += size
    return found


def line_keys(line: str, edits: int) -> list[int]:
    """Keys that a line shares with every line at most ``edits`` edits away."""
    raw = line.encode("utf-32-le", "surrogatepass")
    # its own segments are among the places for its own length
    return [xxhash.xxh3_64_intdigest(mark + raw[a:b]) for mark, a, b in _places(len(line), edits)]


def letter_sketch(line: str) -> tuple[int, int]:
    """The sketches of one line."""
    return tuple(int(x[0]) for x in letter_sketches([line]))


def letter_sketches(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per line, which letters, and which pairs of neighbouring letters, occur an odd number of times, hashed to 64 bits each.

    An edit changes two bits of the first and four of the second at most.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends, some = np.cumsum(lengths), lengths > 0
    letters, pairs = np.int64(1) << (codes & 63), np.zeros(len(codes), np.int64)
    pairs[:-1] = np.int64(1) << ((codes[:-1] * 0x9E3779B1 + codes[1:] * 0x85EBCA77 & 0xFFFFFFFF) >> 26)
    pairs[ends[some] - 1] = 0  # a line's last letter has no neighbour
    found = np.zeros((2, len(lines)), np.int64)
    if some.any():
        found[:, some] = np.bitwise_xor.reduceat([letters, pairs], (ends - lengths)[some], axis=1)
    return found[0], found[1]


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Bit ``n`` of the vectors stands for the row ``n - edits`` below the diagonal.
    They hold where a column's values rise or fall from row to row; the value on
    the diagonal that ends in the last cell never falls, so it is all that is counted.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < end - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[start:len(a) - tail], b[start:len(b) - tail]
    width, rows = 2 * edits + 1, {}
    full = (1 << width) - 1
    for i, c in enumerate(a, edits + 1):
        rows[c] = rows.get(c, 0) | 1 << i
    rising, falling = full >> (edits + 1) << (edits + 1), 0
    goal = 1 << (edits + len(a) - len(b))
    distance = max(0, len(a) - len(b))
    for j, c in enumerate(b, 1):
        rising, falling = rising >> 1 | 1 << (width - 1), falling >> 1
        equal = rows.get(c, 0) >> j & full
        straight = ((equal & rising) + rising ^ rising | equal | falling) & full
        right, left = (falling | ~(straight | rising)) & full, rising & straight
        distance += not straight & goal
        if distance > edits:
            return False
        right, left = (right << 1 | 1) & full, left << 1 & full
        rising, falling = (left | ~(straight | right)) & full, straight & right
    return True


def _lines(texts: DataFrame, edits: int, min_chars: int, min_exact_chars: int) -> DataFrame:
    """All long enough lines by document and number, and where their task meets them first, the keys of those that edits may link."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows, new, keys, ends = [], [], [], [0]
            for row, place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= min(min_chars, min_exact_chars):
                        line_id = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)
                        first = len(line) >= min_chars and line_id not in seen
                        rows.append((row, place, number, line_id, len(new) if first else None))
                        if first:
                            new.append(line)
                            keys += line_keys(line, edits)
                            ends.append(len(keys))
                        seen.add(line_id)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            *columns, at = (pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds))
            of_new = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(keys, np.uint64).view(np.int64)))
            columns += (c.take(at) for c in (of_new, *map(pa.array, letter_sketches(new))))
            yield pa.RecordBatch.from_arrays(columns, ["row", "place", "number", "node", "keys", "letters", "pairs"])

    return texts.mapInArrow(describe, "row long, place long, number int, node long, keys array<long>, letters long, pairs long")


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, min_chars: int = MIN_CHARS,
                        min_exact_chars: int = MIN_EXACT_CHARS, dropped: str | None = None) -> DataFrame:
    """``df`` without the lines that repeat an earlier one, exactly or with up to ``edits`` edits.

    Lines end at line feeds.  Lines of at least ``min_chars`` characters that are
    linked by such repeats form a group; the one that comes first, by ``key``
    (a bigint, null last) and line number, stays, and the others go with their line ends.
    Of shorter lines, down to ``min_exact_chars`` characters, only exact copies go.
    Rows with equal key and text count as one document and keep the same lines.
    Null texts stay null.  ``dropped`` names an optional column for the number of lines removed.
    """
    row = F.xxhash64(key, text)
    r, n, o = (unused_name(df, x) for x in ("repeat_row", "repeat_numbers", "repeat_own"))
    with steps():
        numbers = stored(_repeated_lines(df, key, text, edits, min_chars, min_exact_chars).select(F.col("row").alias(r), F.col("numbers").alias(n)),
                         "repeated-lines", step=False)
    joined = df.withColumn(o, row).join(numbers, F.col(o) == F.col(r), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(n, i)), "\n")
    out = joined.withColumn(text, F.when(F.col(n).isNull(), F.col(text)).otherwise(kept))
    if dropped:
        out = out.withColumn(dropped, F.coalesce(F.size(n), F.lit(0)))
        return out.select(*(c for c in df.columns if c.lower() != dropped.lower()), dropped)
    return out.select(*df.columns)


def _repeated_lines(df: DataFrame, key: str, text: str, edits: int, min_chars: int, min_exact_chars: int) -> DataFrame:
    """The ``numbers`` of the lines that go, per ``row`` (a hash of key and text) that has any."""
    row = F.xxhash64(key, text)
    texts = df.select(row.alias("row"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("place"), F.col(text).alias("text"))
    lines = stored(_lines(texts, edits, min_chars, min_exact_chars), "lines")

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([within_edits(x.as_py(), y.as_py(), edits) for x, y in zip(a, b)], pa.bool_())

    def compare(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        places = lines.join(wanted, "node").groupBy("node").agg(F.min(F.struct("row", "number")).alias("at")).select("node", "at.*")
        split = only_wanted(texts, places, "row").select("row", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        found = stored(split.join(places, ["row", "number"]).select("node", "line").dropDuplicates(["node"]), "line-texts")
        one, other = (found.select(F.col("node").alias(n), F.col("line").alias(f"line_{n}")) for n in "ab")
        return stored(pairs.join(one, "a").join(other, "b").filter(near("line_a", "line_b")).select("a", "b"), "links")

    meeting = stored(meeting_nodes(lines.select("node", F.explode("keys").alias("key"))), "meeting")
    differ = lambda a, b: F.bit_count(a.bitwiseXOR(b))
    distance = lambda a, b: F.when((differ(a["letters"], b["letters"]) <= 2 * edits) & (differ(a["pairs"], b["pairs"]) <= 4 * edits),
                                   differ(a["letters"], b["letters"]) + differ(a["pairs"], b["pairs"]))
    sketches = lines.filter("keys IS NOT NULL").select("node", F.struct("letters", "pairs").alias("sketch")).distinct()
    groups = linked_groups(meeting, compare, sketches, distance)
    grouped = lines.drop("keys", "letters", "pairs").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    place = F.struct("place", "row", "number")
    first = grouped.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("times")).filter("times > 1")
    gone = grouped.join(first, "component").filter(place != F.col("first"))
    return gone.groupBy("row").agg(F.collect_set("number").alias("numbers"))


def document_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its repeated lines, and how many were removed."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"), dropped="n_dropped_lines")
