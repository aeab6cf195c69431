"""Count tokens with a two-tier table of piece lengths.

The first tier is a broadcast table with the lengths of frequent pieces: those
that made it into the tokenizer's own vocabulary as whole words. It has at
most as many entries as the vocabulary, whatever the corpus. The second is a
cache in each Python worker for all other pieces. No piece is ever shuffled.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pretokens import PieceSplitter, Remembered, tokenizer_from
from quarry.sources.tables import read_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
LIMIT = 2048
_WORD_END = "</w>"


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the pieces that are whole words of the vocabulary."""
    tokenizer = tokenizer_from(definition)
    words = [w.removesuffix(_WORD_END) for w in tokenizer.get_vocab()
             if w.endswith(_WORD_END) and w.isascii() and w != _WORD_END]
    words = [w for w in words if w.isalpha() and w.islower()]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words))}


class _Counter:
    def __init__(self, definition: str, first: dict[str, int]):
        self._tokenizer = tokenizer_from(definition)
        self._split = PieceSplitter(self._tokenizer, PIECES, lower=True).split
        self._lengths = Remembered(self._encoded, first)

    def _encoded(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        pieces = self._split(text or "")
        if pieces is None:
            return self._encoded(text)
        return sum(map(self._lengths.__getitem__, pieces))


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function from a text column to its number of tokens (0 for null or empty).

    ``tokenizer_path`` names a lower-casing word tokenizer in JSON. Only the
    driver reads the file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_worker_counter(*shared.value).count).astype("int64")

    return count


_COUNTERS: dict[int, _Counter] = {}


def _worker_counter(definition: str, first: dict[str, int]) -> _Counter:
    key = hash(definition)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = _Counter(definition, first)
    return _COUNTERS[key]


def token_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                 limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    count = token_counter(spark, path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
