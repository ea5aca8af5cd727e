"""Encoding, decoding and counting against the tokenizers library on texts made for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from carelens.llm import bpe, token_counts

TEXTS = [
    None, "", " ", "\n\n\n  x  \t", "It's the patients' 2nd visit, isn't it?  Yes.", "café café Über ΣΣΣ İx",
    "<|endoftext|>a<|endoftext|> b<|startoftext|>", "<|endoftext", "日本語 \U0001f469‍\U0001f4bb  x\x1c\x1f\x85y", "a" * 5000, "ab " * 3000,
    "\x00\x01 �", "1234 56½ ٣", "don't DON'T 'll'", "<|ENDOFTEXT|>", "the" * 300, "ẞﬁǄ",
]


def _random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = "aeiou nstrhl\n\t .,'!éßİΣ中́\U0001f600 0123 ​"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_library(name):
    path = bpe.vocabulary_path(name)
    library, own = Tokenizer.from_file(path), bpe.Vocabulary(open(path, encoding="utf-8").read())
    for text in [t or "" for t in TEXTS] + _random_texts(1):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_and_counts(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS + _random_texts(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_from string").repartition(3)
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    out = bpe.decode_tokens(bpe.encode_texts(docs, path), path).collect()
    assert len(out) == len(rows)
    for row in out:
        assert row.decoded == (row.text or "") and row.decoded_from == "kept"
        assert library.decode(row.token_ids, skip_special_tokens=False) == row.decoded
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(bpe.vocabulary_path(name))
        for row in token_counts.count_tokens(docs, bpe.vocabulary_path(name)).collect():
            assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), repr(row.text)


def test_partial_characters_decode_to_replacements(spark):
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = library.encode("\U0001f469 中", add_special_tokens=False).ids
    rows = [(ids[:k], ) for k in range(len(ids) + 1)] + [(None, )]
    for row in bpe.decode_tokens(spark.createDataFrame(rows, "token_ids array<int>"), path).collect():
        assert row.decoded == library.decode(row.token_ids or [], skip_special_tokens=False)


def test_whole_tokens_are_single():
    vocab = bpe.Vocabulary(open(bpe.vocabulary_path("word_bpe_49k.json"), encoding="utf-8").read())
    whole = token_counts.whole_tokens(vocab)
    assert len(whole) > 20_000 and "the" in whole


def test_jobs_cover_every_document(spark, tmp_path):
    spark.createDataFrame([(1, "Two words"), (1, "Two words"), (2, None), (None, "x")], "doc_id long, text string") \
        .write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert sorted(r.n_tokens for r in bpe.encoding_digests_job(spark, str(tmp_path)).collect()) == [0, 1, 2, 2]
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_token_counts_job(spark, str(tmp_path)).collect()) \
        == [(0, 0, False), (1, 1, False), (9, 2, False), (9, 2, False)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, bpe.vocabulary_path("byte_bpe_50k.json")).collect() == []
