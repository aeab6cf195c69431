"""Align the tokens that two tokenizers make of the same texts.

Tokens of both sides end at byte offsets. Where both end, the text is cut into
groups, and within a group every token of one side is linked with every token
of the other. All texts of a batch are merged in lockstep: one vector of
pointers per side advances by a token in each step, wherever it lies behind,
and texts that are done leave the vectors. Long texts take part in several
lanes, split after words, where both tokenizers always end a token.

How many documents link two ids is counted over the whole collection. The
most frequent pairs go to the workers in a table of bounded size; the others
are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.packing import PIECES
from quarry.llm.pretokens import PieceSplitter, Remembered, byte_letters, piece_encoder
from quarry.llm.rows import column, stored
from quarry.sources.tables import read_table

#: Bytes of text that are aligned together, unless a single text is longer.
CHUNK = 4 << 20
#: Bytes of text in a lane, up to the end of a word.
LANE = 1024
#: Links that are listed at a time.
LINKS = 1 << 22
#: Most pairs of ids in the table that every worker gets.
TABLE = 1 << 21
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


class ByteTokens:
    """Ids of a byte-level vocabulary; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self._tokenizer, self._split = tokenizer, PieceSplitter(tokenizer, PIECES).split
        encode = piece_encoder(definition)
        self._ids = Remembered(lambda piece: array("i", encode(piece)).tobytes())
        letters, vocabulary = byte_letters(), tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token) if set(token) <= letters.keys() else len(token.encode())

    def encode(self, text: str) -> bytes:
        pieces = self._split(text)
        if pieces is None:
            return array("i", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self._ids.__getitem__, pieces))


class PieceTokens:
    """Ids of a vocabulary whose pieces hold spaces at their start only.

    So no piece reaches across the start of a word, and words are encoded one
    by one. A word that its pieces don't spell exactly gets no ids.
    """

    _WORDS = re.compile(" *[^ ]+| +").findall

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach across words")
        self._bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i)
                       else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self._bytes], np.int64)
        self._ids = Remembered(self._encode)

    def _encode(self, word: str) -> bytes:
        # The model adds the first space, but not to an empty text.
        ids = self._model.encode(word[1:], num_threads=1) or [self._model.piece_to_id("▁")]
        exact = b"".join(map(self._bytes.__getitem__, ids)) == word.encode()
        return array("i", ids).tobytes() if exact else b""

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, which starts with a space."""
        return b"".join(map(self._ids.__getitem__, self._WORDS(text)))


def _lanes(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Ends of lanes in the joined texts: all ends of texts, and some ends of words."""
    words = np.flatnonzero(_ALNUM[data[:-1]] & (data[1:] == 32)) + 1
    spaced = words[np.flatnonzero(np.diff(words // LANE, prepend=-1))]
    return np.union1d(spaced, text_ends)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, lane_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides that end each group, in order.

    Token ends ascend over all texts, and both sides have a token that ends
    with each lane.
    """
    a_stop, b_stop = np.searchsorted(a_ends, lane_ends) + 1, np.searchsorted(b_ends, lane_ends) + 1
    a, b = np.append(0, a_stop[:-1]), np.append(0, b_stop[:-1])
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while len(a):
        ahead = a_ends[a] - b_ends[b]
        cut = ahead == 0
        a_cuts[a[cut]] = True
        b_cuts[b[cut]] = True
        a = a + (ahead <= 0)
        b = b + (ahead >= 0)
        going = a < a_stop
        if not going.all():
            a, b, a_stop = a[going], b[going], a_stop[going]
    return np.flatnonzero(a_cuts), np.flatnonzero(b_cuts)


def _linked(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray,
            group_text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs of ids in every text: the text, ``a * width + b``, and the links."""
    a_first, b_first = np.append(0, a_last[:-1] + 1), np.append(0, b_last[:-1] + 1)
    b_size = b_last - b_first + 1
    ends = np.cumsum((a_last - a_first + 1) * b_size)
    keys, counts, start = [], [], 0
    span = np.int64(width) * (int(a.max(initial=0)) + 1)
    while start < ends[-1]:
        link = np.arange(start, min(start + LINKS, ends[-1]))
        group = np.searchsorted(ends, link, side="right") if len(keys) or ends[-1] > LINKS else \
            np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        place = link - np.append(0, ends[:-1])[group]
        pair = a[a_first[group] + place // b_size[group]].astype(np.int64) * width \
            + b[b_first[group] + place % b_size[group]]
        key, count = np.unique(group_text[group] * span + pair, return_counts=True)
        keys.append(key)
        counts.append(count)
        start += LINKS
    key, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, np.concatenate(counts)).astype(np.int64)
    return key // span, key % span, total


class _Spelling:
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3`` for many texts at once."""

    def __init__(self, ids: int):
        texts = [f"{i}{mark}".encode() for mark in ",|;" for i in range(ids)]
        self._ids = ids
        self._table = np.array(texts).view(np.uint8).reshape(len(texts), -1)
        self._sizes = np.array([len(t) for t in texts])

    def digests(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray,
                last_groups: np.ndarray) -> list[str]:
        """SHA-256 of the groups of each text; ``last_groups`` are the texts' last groups."""
        codes = np.empty(len(a) + len(b), np.int64)
        a_first, b_first = np.append(0, a_last[:-1] + 1), np.append(0, b_last[:-1] + 1)
        codes[np.arange(len(a)) + np.repeat(b_first, a_last - a_first + 1)] = a
        codes[np.arange(len(b)) + np.repeat(a_last + 1, b_last - b_first + 1)] = b
        codes[a_last + b_first] += self._ids
        codes[a_last + b_last + 1] += 2 * self._ids
        spelled = self._table[codes].ravel()
        spelled = spelled[spelled > 0]
        ends = np.cumsum(self._sizes[codes])[(a_last + b_last + 1)[last_groups]].tolist()
        return [hashlib.sha256(spelled[start:end - 1]).hexdigest()
                for start, end in zip([0, *ends], ends)]


class Aligner:
    """Aligns batches of texts between a byte-level and a piece vocabulary."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._a, self._b = ByteTokens(a_definition), PieceTokens(b_model)
        self.width = len(self._b.sizes)
        self._spelling = _Spelling(max(len(self._a.sizes), self.width))

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Counts, digest and distinct linked pairs of every text."""
        n = len(texts)
        used, data, a_ids, b_ids = [], [], [], []
        for i, text in enumerate(texts):
            if text:
                spaced = " " + text
                raw, b = spaced.encode(), np.frombuffer(self._b.encode(spaced), np.int32)
                if self._b.sizes[b].sum() == len(raw):
                    used.append(i)
                    data.append(raw)
                    a_ids.append(np.frombuffer(self._a.encode(spaced), np.int32))
                    b_ids.append(b)
        columns = {c: np.zeros(n, np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
        digests = np.full(n, "", object)
        none = np.empty(0, np.int64)
        columns |= {"digest": digests, "pair_text": none, "pair": none, "links": none}
        if not used:
            return columns
        columns["n_a"][used], columns["n_b"][used] = [len(x) for x in a_ids], [len(x) for x in b_ids]
        text_ends = np.cumsum([len(d) for d in data])
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_ends, b_ends = np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b])
        a_last, b_last = merge(
            a_ends, b_ends, _lanes(np.frombuffer(b"".join(data), np.uint8), text_ends))
        group_text = np.searchsorted(text_ends, a_ends[a_last])
        columns["n_groups"][used] = np.bincount(group_text)
        digests[used] = self._spelling.digests(
            a, b, a_last, b_last, np.flatnonzero(np.diff(group_text, append=len(used))))
        text, columns["pair"], columns["links"] = _linked(a, b, a_last, b_last, group_text, self.width)
        columns["pair_text"] = np.array(used)[text]
        columns["n_links"] = np.bincount(columns["pair_text"], columns["links"], n).astype(np.int64)
        return columns


_ALIGNERS: dict[int, Aligner] = {}


def _worker_aligner(a_definition: str, b_model: bytes) -> Aligner:
    key = hash((a_definition, b_model))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(a_definition, b_model)
    return _ALIGNERS[key]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)


def _align(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        sizes = np.cumsum(batch.column(2).to_numpy())
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = max(int(np.searchsorted(sizes, before + CHUNK)), start + 1)
            part = batch.slice(start, stop - start)
            found = aligner.align(part.column(1).to_pylist())
            ends = np.searchsorted(found["pair_text"], np.arange(len(part)), side="right")
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(row + np.arange(len(part))),
                 *(pa.array(found[c]) for c in ("n_a", "n_b", "n_groups", "n_links")),
                 pa.array(found["digest"], pa.string()), _lists(found["pair"], ends),
                 _lists(found["links"].astype(np.int32), ends)],
                names=["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])
            row += len(part)
            start = stop


def _frequent(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs are in as many documents."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n_docs")).alias("size")).count().collect())
    total, size = 0, max(sizes, default=0) + 1
    while size > 0 and total + sizes.get(size - 1, 0) <= most:
        size -= 1
        total += sizes.get(size, 0)
    return 1 << size


def _score(batches: Iterator[pa.RecordBatch], table: tuple) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the pairs in ``table``; list the pairs that it lacks."""
    known, n_docs, best = table
    for batch in batches:
        lists, links = batch.column(1), batch.column(2).flatten().to_numpy().astype(np.int64)
        pairs = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        found = known[at] == pairs
        sums = np.zeros(len(batch), np.int64)
        np.add.at(sums, owner[found], (n_docs[at] * links)[found])
        bests = np.bincount(owner, np.where(found & best[at], links, 0), len(batch)).astype(np.int64)
        ends = np.cumsum(np.bincount(owner[~found], minlength=len(batch)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(bests), pa.array(sums), _lists(pairs[~found], ends),
             _lists(links[~found], ends)], names=["row", "n_best", "count_sum", "pairs", "links"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id",
                 text_col: str = "text", most: int = TABLE) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut every text, and how often they link two ids.

    ``a_path`` names a byte-level tokenizer in JSON, ``b_path`` a piece model
    that adds a space before each text; the other side gets that space too.
    The first table has one row per row of ``docs``: the id column, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links to the id that
    the most documents link with theirs), ``count_sum`` (documents of each
    link's pair, added up) and ``groups_sha256``. A text that is null, empty or
    not spelled exactly by its pieces has zeros and an empty digest. The second
    table has ``a``, ``b``, ``n_docs`` and ``best`` for every linked pair of ids.
    """
    spark = docs.sparkSession
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        shared = spark.sparkContext.broadcast((a_file.read(), b_file.read()))
    width = SentencePieceProcessor(model_proto=shared.value[1]).vocab_size()
    text = column(text_col).cast("string")
    picked = docs.select(column(id_col).alias("id"), text.alias("text"),
                         F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    kind = picked.schema["id"].dataType.simpleString()
    aligned = stored(spark, picked.mapInArrow(
        lambda batches: _align(batches, _worker_aligner(*shared.value)),
        f"id {kind}, row long, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, pairs array<long>, links array<int>"), "aligned-texts")

    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
              .agg(F.count(F.lit(1)).alias("n_docs"))
              .withColumn("a", F.floor(F.col("pair") / width)))
    counts = stored(spark, counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    counts = stored(spark, counts.join(highest, "a").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "linked-pairs")

    least = _frequent(counts, most)
    top = counts.where(F.col("n_docs") >= least).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(
        tuple(np.append(top[c].to_numpy(), last) for c, last in (("pair", 1 << 62), ("n_docs", 0), ("best", False))))
    scored = stored(spark, aligned.select("row", "pairs", "links").mapInArrow(
        lambda batches: _score(batches, table.value),
        "row long, n_best long, count_sum long, pairs array<long>, links array<long>"), "scored-texts")
    rare = (scored.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("rare"))
            .select("row", F.col("rare.pairs").alias("pair"), F.col("rare.links").alias("links"))
            .join(counts.where(F.col("n_docs") < least), "pair")
            .select("row", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"),
                    (F.col("links") * F.col("n_docs")).alias("count_sum")))
    sums = (scored.select("row", "n_best", "count_sum").unionAll(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    texts = aligned.drop("pairs", "links").join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        "groups_sha256")
    return texts, counts.select(F.floor(F.col("pair") / width).alias("a"),
                                (F.col("pair") % width).alias("b"), "n_docs", "best")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document.

    The tokenizers' folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts, _ = align_tokens(read_table(spark, data_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
    return texts
