"""Find rows with equal texts while only suspects' texts cross the network.

Rows are fingerprinted in blocks where they are read. Every block sends its
fingerprints, sorted and Golomb-coded, to the owners of their ranges. An owner
answers with one bitmap per block that marks what other blocks hold as well.
Only texts with a marked fingerprint are then shuffled, and grouped by their
bytes. Copies within a task are merged before that, so a text that fills a
third of the table costs no more than a row per task. The tasks that read the
texts know the marked ones by a bitmap of fixed size. Beyond some ten
million different texts with copies it lets others pass as well; they cost a
longer way but end in no wrong group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import SLOT_BITS, column, likely, stored
from quarry.sources.tables import read_table

#: Rows whose fingerprints are sent together.
BLOCK = 1 << 17
#: Rows for which there is one owner, on average.
OWNED = 1 << 22
#: Bits of a fingerprint; texts that share one by chance only cost a comparison.
BITS = 48
_DIGEST = 32

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Ascending non-negative integers as Rice codes of their gaps: remainder bits and code.

    All remainders come first, then all quotients in unary.
    """
    gaps = np.diff(values, prepend=0)
    bits = max(int(gaps.mean()).bit_length() - 1, 0) if len(gaps) else 0
    remainders = (gaps[:, None] >> np.arange(bits)) & 1
    ends = np.cumsum((gaps >> bits) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    return bits, np.packbits(np.concatenate((remainders.ravel().astype(np.uint8), unary))).tobytes()


def golomb_decode(bits: int, n: int, code: bytes) -> np.ndarray:
    """The ``n`` integers that :func:`golomb_encode` turned into ``code``."""
    data = np.unpackbits(np.frombuffer(code, np.uint8))
    remainders = data[:n * bits].reshape(n, bits) @ (1 << np.arange(bits, dtype=np.int64))
    ends = np.flatnonzero(data[n * bits:])[:n]
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << bits) + remainders)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    held, n = [], 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        ids = rows.column(0).combine_chunks()
        digests = b"".join(rows.column(1).to_pylist())
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([digests])], names=["block", "ids", "digests"])

    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= BLOCK:
            yield block()
            held, n, number = [], 0, number + 1
    if n:
        yield block()


def _fingerprints(digests: bytes) -> np.ndarray:
    firsts = np.frombuffer(digests, ">u8").reshape(-1, _DIGEST // 8)[:, 0]
    return (firsts >> np.uint64(64 - BITS)).astype(np.int64)


def _messages(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """The distinct fingerprints of every block, split by owner."""
    span = -(-(1 << BITS) // owners)
    for batch in batches:
        for block, digests in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            values = np.unique(_fingerprints(digests))
            owner = values // span
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            rows = []
            for own, part in zip(owner[firsts].tolist(), np.split(values, firsts[1:])):
                rows.append((own, block, len(part), *golomb_encode(part - own * span)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows)], names=["owner", "block", "n", "bits", "code"])


def _answers(messages: pa.Table) -> pa.Table:
    """For every block's message, a bitmap of the fingerprints that other blocks sent too."""
    parts = [golomb_decode(bits, n, code) for n, bits, code in zip(
        *(messages[c].to_pylist() for c in ("n", "bits", "code")))]
    _, which, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(times[which] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": messages["block"], "owner": messages["owner"], "n": messages["n"],
                     "bitmap": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def _marked(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The rows of a block; a row is suspect if its fingerprint occurs elsewhere or twice here."""
    answers = answers.sort_by("owner")
    shared = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(
        answers["bitmap"].to_pylist(), answers["n"].to_pylist())])
    digests = blocks["digests"][0].as_py()
    _, which, times = np.unique(_fingerprints(digests), return_inverse=True, return_counts=True)
    n = len(which)
    return pa.table({
        "id": blocks["ids"][0].values,
        "row": pa.array((blocks["block"][0].as_py() << 20) + np.arange(n)),
        "digest": pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(_DIGEST), n, [None, pa.py_buffer(digests)]).cast(pa.binary()),
        "suspect": pa.array((shared[which] > 0) | (times[which] > 1))})


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _slot(digest: Column) -> Column:
    first = F.conv(F.substring(F.hex(digest), 1, 8), 16, 10).cast("long")
    return F.shiftright(first, 32 - SLOT_BITS)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column of every row, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Rows with equal texts form a group; a null counts as empty. The row with
    the largest id stays, one of them if that id is repeated; a null id is
    smaller than any other. ``digest`` is the SHA-256 of the text.
    """
    spark = docs.sparkSession
    picked = docs.select(column(id_col).alias("id"),
                         F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    blocks = stored(spark, picked.select("id", _digest(F.col("text"))).mapInArrow(
        _blocks, f"block long, ids array<{kind}>, digests binary"), "fingerprint-blocks")
    n = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
    owners = n // OWNED + 1
    answers = (blocks.select("block", "digests").mapInArrow(
        lambda batches: _messages(batches, owners),
        "owner long, block long, n long, bits long, code binary")
        .groupBy("owner").applyInArrow(_answers, "block long, owner long, n long, bitmap binary"))
    rows = stored(spark, blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _marked, f"id {kind}, row long, digest binary, suspect boolean"), "marked-rows")

    largest = (rows.where("suspect").groupBy("digest")
               .agg(F.max(F.struct("id", "row")).alias("largest")))
    suspects = stored(spark, largest, "suspects")
    equal = (likely(picked.select("text", _digest(F.col("text")).alias("digest")), suspects,
                    _slot(F.col("digest")))
             .join(suspects.select("digest"), "digest")
             .groupBy("text").agg(F.count(F.lit(1)).alias("group_size"))
             .select(_digest(F.col("text")).alias("digest"), "group_size"))
    groups = stored(spark, suspects.join(equal, "digest"), "equal-texts")
    keep = F.col("largest")
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(keep.isNull(), F.col("id")).otherwise(keep["id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(keep["row"] == F.col("row"), F.lit(True)).alias("kept"), "digest")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and how many copies there are."""
    marked = mark_copies(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
