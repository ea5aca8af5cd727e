"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A text is split into short words; each word starts as single bytes and joins
its adjacent parts in order of merge rank.  The ranks of adjacent parts are
held in one array next to the part boundaries: the smallest entry is found by
scanning, the boundary behind it is deleted and only the two neighbouring ranks
are looked up again.  Words longer than ``SCAN_LIMIT`` parts use a heap over the
same boundaries, which gives the same parts without a quadratic scan.

The vocabulary file is read once by the caller and broadcast; its size does not
depend on the data.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import WordCache
from carelens.sources.tables import read_table

SCAN_LIMIT = 128
NO_RANK = 1 << 60
# how byte-level vocabularies split a text: contractions, then letters, digits or signs with one leading space
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _compiled(pattern: str) -> regex.Pattern:
    # the vocabularies' white space is Unicode's property, without the ASCII separators 1C to 1F
    return regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}"))


class Vocabulary:
    """Words, merges and special strings of one vocabulary file (tokenizers' JSON)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special strings that absorb their surroundings are not supported")
        longest = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None
        self.steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if not {*self.steps} <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unknown normalisation: {self.steps}")
        split = [p for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        self.words = _compiled(split[0]["pattern"]["Regex"] if split else BYTE_LEVEL_WORDS)

        symbols = byte_symbols()
        self.byte_ids = [ids[s] for s in symbols]
        self.last_byte_ids = [ids[s + self.suffix] for s in symbols]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.bytes_of: dict[int, bytes] = {i: s.encode() for s, i in self.special.items()}
        for s, i in ids.items():
            body = s.removesuffix(self.suffix) if self.suffix else s
            self.bytes_of[i] = bytes(byte_of[c] for c in body) + (b" " if self.suffix and s != body else b"")
        self.id_bytes = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self._encoded = WordCache(lambda w: array("i", self.encode_word(w)).tobytes())

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word's parts after all merges."""
        raw = word.encode("utf-8", "surrogatepass")
        parts = [self.byte_ids[b] for b in raw]
        parts[-1] = self.last_byte_ids[raw[-1]]
        if len(parts) > SCAN_LIMIT:
            return self._encode_long(parts)
        rank_of = self.ranks.get
        ranks = [*map(rank_of, zip(parts, parts[1:]), repeat(NO_RANK)), NO_RANK]
        while (lowest := min(ranks)) != NO_RANK:
            i = ranks.index(lowest)
            parts[i] = new = self.merged[lowest]
            del parts[i + 1], ranks[i]
            if i + 1 < len(parts):
                ranks[i] = rank_of((new, parts[i + 1]), NO_RANK)
            else:
                ranks[i] = NO_RANK
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], new), NO_RANK)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with the ranks in a heap and the boundaries as links."""
        n = len(parts)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            right[i] = after = right[j]
            if after < n:
                left[after] = i
            for x, y in ((left[i], i), (i, after)):
                if x >= 0 and y < n and (pair := (parts[x], parts[y])) in ranks:
                    heapq.heappush(heap, (ranks[pair], x, *pair))
        return [p for p in parts if p >= 0]

    def split(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """The text in order: (id, []) for a special string, (None, words) for what lies between."""
        pieces = self.special_split.split(text) if self.special_split else [text]
        for k, piece in enumerate(pieces):
            if k % 2:
                yield self.special[piece], []
            elif piece:
                yield None, self.words.findall(self.normalise(piece))

    def normalise(self, text: str) -> str:
        """Unicode composition and lower case where the file asks for them (white space is dropped later)."""
        if "NFC" in self.steps:
            text = unicodedata.normalize("NFC", text)
        # letter by letter, so a final sigma has no form of its own
        return text.replace("Σ", "σ").lower() if "Lowercase" in self.steps else text

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as int32."""
        out = []
        for special, words in self.split(text):
            out.append(array("i", [special]).tobytes() if special is not None
                       else b"".join(map(self._encoded.__getitem__, words)))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are no text become U+FFFD."""
        return b"".join(map(self.id_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[str, Vocabulary] = {}


class SharedVocabulary:
    """A vocabulary file's content, broadcast once and parsed once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.key = hashlib.sha256(text.encode()).hexdigest()
        self.content = spark.sparkContext.broadcast(text)

    def get(self) -> Vocabulary:
        if self.key not in _loaded:
            _loaded[self.key] = Vocabulary(self.content.value)
        return _loaded[self.key]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add ``output`` (array<int>), the ids of the whole column ``text``.

    ``vocabulary`` is the path of a JSON vocabulary file.  A null text counts
    as empty and gives an empty array.  Special strings inside a text become
    their own ids.  Columns that exist keep their values, except ``output``.
    """
    shared = SharedVocabulary(df.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocab = shared.get()
        ids = [vocab.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))

    # marked so that the optimiser runs it once, not once for each later use of its result
    return df.withColumn(output, encode.asNondeterministic()(F.col(text)))


def decode_tokens(df: DataFrame, vocabulary: str, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add ``output``, the text that the ids in ``token_ids`` stand for (null or no ids: empty)."""
    shared = SharedVocabulary(df.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        vocab = shared.get()
        return pa.array([vocab.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else "" for r in rows], pa.string())

    return df.withColumn(output, decode(F.col(token_ids)))


def encoding_digests_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests to compare runs by."""
    path = vocabulary_path("byte_bpe_50k.json", folder)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
