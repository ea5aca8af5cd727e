"""Counting the tokens of whole texts without building them.

Most words of a text are a single entry of the vocabulary.  Which vocabulary
strings encode alone as one token is proved once, by running the merges on each
of them; such words then count as one by a look-up.  Only the rest is merged.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.bpe import SharedVocabulary, Vocabulary, vocabulary_path
from carelens.llm.common import WordCache
from carelens.sources.tables import read_table

CONTEXT_TOKENS = 2048

_counters: dict[str, WordCache] = {}


def whole_tokens(vocab: Vocabulary) -> list[str]:
    """The words that the merges turn into exactly one token, proved word by word."""
    found = []
    for token_id, raw in vocab.bytes_of.items():
        try:
            word = raw.decode().removesuffix(" ") if vocab.suffix else raw.decode()
        except UnicodeDecodeError:
            continue
        if word and vocab.encode_word(word) == [token_id]:
            found.append(word)
    return found


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add ``output`` (bigint), the number of tokens of the whole column ``text``.

    ``vocabulary`` is the path of a JSON vocabulary file.  A null text counts as
    empty and has no tokens; a special string inside a text is one token.
    """
    spark = df.sparkSession
    shared = SharedVocabulary(spark, vocabulary)
    whole = spark.sparkContext.broadcast(whole_tokens(shared.get()))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        vocab = shared.get()
        if shared.key not in _counters:
            _counters[shared.key] = WordCache(lambda w: len(vocab.encode_word(w)), dict.fromkeys(whole.value, 1))
        known = _counters[shared.key].__getitem__
        return pa.array([sum(1 if special is not None else sum(map(known, words))
                             for special, words in vocab.split(t.as_py() or "")) for t in texts], pa.int64())

    return df.withColumn(output, count(F.col(text)))


def document_token_counts_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(sized, vocabulary_path("word_bpe_49k.json", folder))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
