"""Pack documents into token windows of fixed length, in their order.

The tokens of consecutive documents form one stream. Dynamic programming
chooses where to cut it into windows: the cost is the padding of every window
plus a penalty for each cut that does not fall on the end of a document (small
at the end of a sentence, larger elsewhere). The best start of the window that
ends at a position is the cheapest cut within reach, which a monotone queue
keeps at its front, so the time is linear in the number of possible cuts.

Every task packs the rows it reads. Nothing is shuffled, and a task that is
run again gives the same windows.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.pretokens import PieceSplitter, Remembered, piece_encoder, tokenizer_from
from quarry.llm.rows import column, map_batches
from quarry.sources.tables import read_table

PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+"
          r"|[{S}]+(?![^{S}])|[{S}]+")
WINDOW = 2048
END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 4
BREAK_PENALTY = 16
#: Where no sentence ends for this many tokens, a cut is possible anyway.
LONGEST_UNCUT = 32
#: Tokens that are packed together; the last window of a block opens the next one.
BLOCK = 1 << 19

OUTPUT = T.StructType([
    *(T.StructField(name, T.LongType())
      for name in ("id", "start", "length", "doc_tokens", "sequence_id", "offset")),
    T.StructField("ids", T.BinaryType())])


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Indices into ``positions`` of the cheapest cuts; the last position is always one.

    ``positions`` ascend from above 0, and no two neighbours (nor 0 and the
    first) lie more than ``window`` apart. The window between two cuts i < j
    costs ``window - (p[j] - p[i]) + penalty[j]``; the last one isn't padded.
    """
    where = [0, *positions.tolist()]
    price = [0, *penalties.tolist()]
    best, start = [0] * len(where), [0] * len(where)
    queue: deque[int] = deque([0])
    for j in range(1, len(where)):
        here = where[j]
        while where[queue[0]] < here - window:
            queue.popleft()
        start[j] = i = queue[0]
        best[j] = cost = best[i] + where[i] + window - here + price[j]
        value = cost + here
        while queue and best[queue[-1]] + where[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(j - 1)
        j = start[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a token stream where a window may end, and the penalty of each."""
    price = np.full(len(ids) + 1, BREAK_PENALTY, np.int32)
    sentences = np.flatnonzero(sentence_end[ids]) + 1
    price[sentences] = SENTENCE_PENALTY
    price[doc_ends] = 0
    natural = np.union1d(sentences, doc_ends)
    before = np.concatenate(([0], natural[:-1]))
    wide = np.flatnonzero(natural - before > LONGEST_UNCUT)
    extra = [np.arange(before[i] + LONGEST_UNCUT, natural[i], LONGEST_UNCUT) for i in wide]
    positions = np.union1d(natural, np.concatenate(extra)) if extra else natural
    return positions, price[positions]


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = tokenizer_from(definition)
        self._split = PieceSplitter(self._tokenizer, PIECES).split
        encode = piece_encoder(definition)
        self._bytes = Remembered(lambda piece: array("I", encode(piece)).tobytes())
        vocabulary = self._tokenizer.get_vocab()
        self.sentence_end = np.zeros(max(vocabulary.values()) + 1, bool)
        # A line break is spelled Ċ in byte-level vocabularies.
        self.sentence_end[[i for t, i in vocabulary.items() if t[-1] in ".!?" or "Ċ" in t]] = True

    def encode(self, text: str | None) -> np.ndarray:
        pieces = self._split(text or "")
        if pieces is None:
            data = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        else:
            data = b"".join(map(self._bytes.__getitem__, pieces))
        return np.frombuffer(data + END_OF_DOCUMENT.to_bytes(4, "little"), "<u4")


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> _Encoder:
    """One encoder for all tasks of a worker, with what it remembers."""
    return _Encoder(definition)


def _last_windows(first: int, last: int) -> list[int]:
    """Ends that cut the rest of a task's tokens into powers of two, which need no padding."""
    ends, rest = [], last - first
    while rest:
        size = 1 << (rest.bit_length() - 1)
        first, rest = first + size, rest - size
        ends.append(first)
    return ends


def _pack(batches: Iterator[pa.RecordBatch], definition: str, window: int
          ) -> Iterator[pa.RecordBatch]:
    encoder = _worker_encoder(definition)
    sequence = TaskContext.get().partitionId() << 40
    docs: list[tuple] = []  # id, tokens, how many of them are packed already
    held, id_type = 0, pa.int64()

    def pack(final: bool) -> pa.RecordBatch:
        nonlocal docs, held, sequence
        stream = np.concatenate([ids[done:] for _, ids, done in docs])
        ends = np.cumsum([len(ids) - done for _, ids, done in docs])
        positions, prices = possible_cuts(stream, ends, encoder.sentence_end)
        cuts = positions[choose_cuts(positions, prices, window)].tolist()
        last = cuts[-2] if len(cuts) > 1 else 0
        cuts = cuts[:-1] + (_last_windows(last, len(stream)) if final else [])
        stop = cuts[-1] if cuts else 0
        bounds = np.union1d(ends, cuts)
        bounds = bounds[bounds <= stop]
        starts = np.concatenate(([0], bounds[:-1])).astype(np.int64)
        doc = np.searchsorted(ends, starts, side="right")
        doc_start = np.array([e - len(ids) for e, (_, ids, _) in zip(ends, docs)], np.int64)
        place = np.searchsorted(cuts, starts, side="right")
        window_start = np.concatenate(([0], cuts)).astype(np.int64)[place]
        data = stream.tobytes()
        rows = [
            pa.array([docs[d][0] for d in doc], id_type),
            pa.array(starts - doc_start[doc]), pa.array(bounds - starts),
            pa.array([len(docs[d][1]) for d in doc], pa.int64()),
            pa.array(sequence + place), pa.array(starts - window_start),
            pa.array([data[4 * a:4 * b] for a, b in zip(starts, bounds)], pa.binary())]
        sequence += len(cuts)
        left = np.searchsorted(ends, stop, side="right")
        docs = [(i, ids, max(stop - int(s), 0)) for (i, ids, _), s in
                zip(docs[left:], doc_start[left:])]
        held = len(stream) - stop
        return pa.RecordBatch.from_arrays(rows, names=OUTPUT.fieldNames())

    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = encoder.encode(text.as_py())
            docs.append((doc_id.as_py(), ids, 0))
            held += len(ids)
            if held >= BLOCK:
                yield pack(final=False)
    if held:
        yield pack(final=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut and pack the tokens of all ``docs`` into windows of at most ``window`` tokens.

    ``tokenizer_path`` names a byte-level tokenizer in JSON, read by the
    driver alone. Each document ends with token 1; a null or empty text is
    that token only. One row per piece: the id column, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (where it begins in its window) and ``ids`` (little-endian
    unsigned 32-bit integers). Other input columns are left out. Rows keep
    their order, and equal rows are packed each on their own. The last window
    of a task is cut into powers of two instead of being padded.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    picked = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    out = T.StructType([picked.schema["id"], *OUTPUT.fields[1:]])
    packed = map_batches(picked, lambda batches: _pack(batches, definition.value, window), out)
    return packed.withColumnRenamed("id", id_col)


def packed_windows(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
                   ) -> DataFrame:
    """Every piece of every document with its place in a window and a checksum of its tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
