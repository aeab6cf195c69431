"""Rank documents for texts by the terms that they share.

Documents are indexed in shards, each by the task that reads them. A shard
keeps one posting list per term, cut into compressed blocks whose headers hold
the largest term count and the shortest document of the block. These bound
what any of its documents can score, whatever the weights turn out to be.

A shard is searched by Block-Max MaxScore. The bounds of whole lists split the
terms of a query: documents that hold none of the essential terms can't reach
the best found so far. For the other terms, the bounds of blocks reject most
candidates before their blocks are decompressed. The best of all shards are
merged at the end, so no task ever sees more than its own shard.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Terms are told apart by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.rows import column, stored
from quarry.llm.shingles import mix
from quarry.sources.tables import read_table

RESULTS = 20
#: Terms, repeats included, after which a task closes a shard and opens the next.
SHARD_TERMS = 1 << 22
#: Postings in a compressed block.
BLOCK = 128
#: Queries that are sent to the shards at a time.
QUERIES = 1000

_RANDOM = np.random.Generator(np.random.PCG64(31)).integers(0, 2 ** 64, 257, np.uint64) | np.uint64(1)
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE = _RANDOM[:256].copy()
_BYTE[65:91] = _BYTE[97:123]
_BYTE[~_IN_TERM] = 0
_CHUNK = 1 << 20

#: Header of a block: its last document, bounds, and bytes per document gap and per count.
_HEADER = np.dtype([("last", "<i4"), ("most", "<i4"), ("shortest", "<i4"),
                    ("gap_bytes", "u1"), ("count_bytes", "u1")])


def _chunk_terms(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    inside = _IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = bounds[:-1][bounds[:-1] < len(data)]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        yield from (np.empty(0, np.uint64) for _ in bounds[1:])
        return
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.full(int(place.max()) + 1, _RANDOM[256], np.uint64)
    powers[0] = 1
    values = _BYTE[data[starts[0]:]] * np.multiply.accumulate(powers)[place]
    terms = mix(np.add.reduceat(values, starts - starts[0]), 5)
    edges = np.searchsorted(starts, bounds).tolist()
    yield from (terms[a:b] for a, b in zip(edges, edges[1:]))


def term_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The terms of every text, in order and with repeats; none for a null."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + _CHUNK)) - 1, first + 1)
        last = min(last, len(texts))
        bounds = offsets[first:last + 1]
        yield from _chunk_terms(data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = last


def _byte_widths(largest: np.ndarray) -> np.ndarray:
    return np.select([largest < 1 << 8, largest < 1 << 16, largest < 1 << 24], [1, 2, 3], 4)


def _write(buffer: np.ndarray, at: np.ndarray, values: np.ndarray, widths: np.ndarray) -> None:
    for i in range(4):
        wide = widths > i
        buffer[at[wide] + i] = (values[wide] >> (8 * i)) & 255


def _read(buffer: np.ndarray, at: np.ndarray, widths: np.ndarray) -> np.ndarray:
    values = buffer[at].astype(np.int64)
    for i in range(1, int(widths.max(initial=1))):
        wide = widths > i
        values[wide] |= buffer[at[wide] + i].astype(np.int64) << (8 * i)
    return values


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive slices of ``data``, up to each of ``ends``, as binary values."""
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def compress(terms: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Posting lists of a shard from its terms and the document that each stands in.

    ``docs`` ascend and number the entries of ``lengths``. Returns, for every
    distinct term, its hash, number of documents, end of its headers and end
    of its postings, and then all headers and all postings as bytes.
    """
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], docs[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(terms))
    terms, docs = terms[starts], docs[starts]

    list_starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    sizes = np.diff(list_starts, append=len(terms))
    place = np.arange(len(terms)) - np.repeat(list_starts, sizes)
    gaps = np.diff(docs, prepend=0)
    gaps[list_starts] = docs[list_starts]

    block_starts = np.flatnonzero(place % BLOCK == 0)
    block_sizes = np.diff(block_starts, append=len(terms))
    headers = np.empty(len(block_starts), _HEADER)
    headers["last"] = docs[block_starts + block_sizes - 1]
    headers["most"] = np.maximum.reduceat(counts, block_starts)
    headers["shortest"] = np.minimum.reduceat(lengths[docs], block_starts)
    headers["gap_bytes"] = _byte_widths(np.maximum.reduceat(gaps, block_starts))
    headers["count_bytes"] = _byte_widths(headers["most"])

    block_bytes = block_sizes * (headers["gap_bytes"].astype(np.int64) + headers["count_bytes"])
    block_at = np.cumsum(block_bytes) - block_bytes
    gap_at, gap_bytes, count_at, count_bytes = _places(headers, block_sizes, block_at)
    buffer = np.zeros(int(block_bytes.sum()), np.uint8)
    _write(buffer, gap_at, gaps, gap_bytes)
    _write(buffer, count_at, counts, count_bytes)

    last_blocks = np.cumsum(-(-sizes // BLOCK)) - 1
    return (terms[list_starts], sizes, (last_blocks + 1) * _HEADER.itemsize,
            (block_at + block_bytes)[last_blocks], headers.view(np.uint8), buffer)


def _places(headers: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the gap and the count of every posting stand, and how many bytes they take."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    gap_bytes = np.repeat(headers["gap_bytes"], sizes)
    count_bytes = np.repeat(headers["count_bytes"], sizes)
    counts_at = np.repeat(at + sizes * headers["gap_bytes"], sizes)
    return (np.repeat(at, sizes) + place * gap_bytes, gap_bytes,
            counts_at + place * count_bytes, count_bytes)


@dataclass(frozen=True)
class Scoring:
    """Sizes of the whole collection, which every score depends on."""

    docs: int
    terms: int

    def weight(self, holders: int) -> int:
        """Weight of a term that ``holders`` documents hold."""
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holders + 1)))

    def impact(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds per weight; grows with its count and falls with the document's length."""
        norm = 75 + 25 * lengths.astype(np.int64) * self.docs // self.terms
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


class PostingList:
    """One term's documents in a shard."""

    def __init__(self, size: int, headers: bytes, postings: bytes, lengths: np.ndarray,
                 scoring: Scoring):
        self._headers = np.frombuffer(headers, _HEADER)
        self._postings = np.frombuffer(postings, np.uint8)
        self._lengths, self._scoring = lengths, scoring
        self._sizes = np.full(len(self._headers), BLOCK)
        self._sizes[-1] = size - BLOCK * (len(self._headers) - 1)
        each = self._sizes * (self._headers["gap_bytes"].astype(np.int64) + self._headers["count_bytes"])
        self._at = np.cumsum(each) - each
        self.last = self._headers["last"]
        self.block_bounds = scoring.impact(self._headers["most"], self._headers["shortest"])
        self.bound = int(self.block_bounds.max())

    def decompress(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in the given ascending blocks, and the term's impact on each."""
        sizes = self._sizes[blocks]
        gap_at, gap_bytes, count_at, count_bytes = _places(self._headers[blocks], sizes, self._at[blocks])
        gaps = _read(self._postings, gap_at, gap_bytes)
        before = np.where(blocks > 0, self.last[blocks - 1], 0)
        total, starts = np.cumsum(gaps), np.cumsum(sizes) - sizes
        docs = total + np.repeat(before - total[starts] + gaps[starts], sizes)
        counts = _read(self._postings, count_at, count_bytes)
        return docs, self._scoring.impact(counts, self._lengths[docs])

    @cached_property
    def all(self) -> tuple[np.ndarray, np.ndarray]:
        return self.decompress(np.arange(len(self._headers)))


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def best_documents(query: list[tuple[PostingList, int]], n_docs: int, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores above 0, and these scores.

    ``query`` holds posting lists with their weights. Of equal scores, the
    lower document number comes first.
    """
    query = sorted((q for q in query if q[1] > 0), key=lambda q: -q[0].bound * q[1])
    bounds = [p.bound * weight for p, weight in query]
    rest = np.cumsum([0, *bounds[::-1]])[::-1].tolist()
    scores, least, i = np.zeros(n_docs, np.int64), 1, 0
    while i < len(query) and rest[i] >= least:
        docs, impacts = query[i][0].all
        scores[docs] += impacts * query[i][1]
        i += 1
        least = max(least, _kth(scores, k))
    found = np.flatnonzero(scores)
    totals = scores[found]
    for (postings, weight), after in zip(query[i:], rest[i + 1:]):
        block = np.searchsorted(postings.last, found)
        bound = np.append(postings.block_bounds, 0)[block] * weight
        able = totals + bound + after >= least
        found, totals, block = found[able], totals[able], block[able]
        wanted = np.unique(block[block < len(postings.last)])
        if len(wanted):
            docs, impacts = postings.decompress(wanted)
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            totals = totals + np.where(docs[at] == found, impacts[at] * weight, 0)
            least = max(least, _kth(totals, k))
    order = np.lexsort((found, -totals))[:k]
    return found[order], totals[order]


def _shard(number: int, ids: list[pa.Array], terms: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    ids = pa.concat_arrays(ids)
    order = pc.sort_indices(ids, null_placement="at_start")
    terms = [terms[i] for i in order.to_pylist()]
    lengths = np.array([len(t) for t in terms], np.int32)
    ids = ids.take(order)
    one = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([None], pa.int64()), pa.array([int((lengths > 0).sum())]),
         pa.array([int(lengths.sum())]), one, pa.array([None], pa.binary()),
         pa.array([lengths.tobytes()])], names=_COLUMNS)
    if lengths.any():
        hashes, sizes, header_ends, ends, headers, postings = compress(
            np.concatenate(terms), np.repeat(np.arange(len(terms)), lengths), lengths)
        none = pa.nulls(len(hashes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(hashes), number)), pa.array(hashes.view(np.int64)),
             pa.array(sizes.astype(np.int64)), none.cast(pa.int64()), none.cast(one.type),
             _binary(headers, header_ends), _binary(postings, ends)], names=_COLUMNS)


_COLUMNS = ["shard", "term", "n_docs", "n_terms", "ids", "headers", "postings"]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids, terms, held = [], [], 0
    for batch in batches:
        start = 0
        for i, found in enumerate(term_hashes(batch.column(1)), 1):
            terms.append(found)
            held += len(found)
            if held >= SHARD_TERMS:
                yield from _shard(number, [*ids, batch.column(0)[start:i]], terms)
                ids, terms, held, start, number = [], [], 0, i, number + 1
        ids.append(batch.column(0)[start:])
    if terms:
        yield from _shard(number, ids, terms)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An index of all terms of ``docs``, written to the shared folder.

    One row per shard and term with its compressed posting list, and one row
    per shard without a term, which holds the ids and lengths of its documents.
    Null and empty texts are kept but hold no term. Other columns are left out.
    """
    picked = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    rows = picked.mapInArrow(_index, f"shard long, term long, n_docs long, n_terms long, "
                                     f"ids array<{kind}>, headers binary, postings binary")
    return stored(docs.sparkSession, rows, "term-index")


def _query_blocks(items: DataFrame) -> Iterator[pa.Table]:
    blocks = items.count() // QUERIES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        yield items.where(block == i).toArrow()


def search_index(index: DataFrame, items: DataFrame, k: int = RESULTS, item_id_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents of ``index`` with the highest scores above 0 for each of ``items``.

    Rows (``item_id``, ``rank``, ``doc_id``, ``score``); equal scores rank by
    ascending id. Repeats of a term in an item count each time. Items without
    a known term have no rows, and items that repeat in id and text are
    searched once. Items travel to the shards in blocks of bounded size.
    """
    spark = index.sparkSession
    shards = index.where(F.col("term").isNull())
    docs, terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    scoring = Scoring(docs or 0, terms or 0)
    items = items.select(column(item_id_col).alias("item_id"), column(item_text_col).alias("text")).distinct()
    doc_id = index.schema["ids"].dataType.elementType
    out = T.StructType([items.schema["item_id"], T.StructField("query", T.LongType()),
                        T.StructField("doc_id", doc_id), T.StructField("score", T.LongType())])

    def searched(rows: pa.Table, number: int) -> DataFrame:
        hashes = term_hashes(rows["text"].combine_chunks())
        queries = [Counter(h.view(np.int64).tolist()) for h in hashes]
        known = spark.createDataFrame([(t,) for t in set().union(*queries)], "term long")
        lists = stored(spark, index.join(F.broadcast(known), "term").select(index.columns), "query-terms")
        weights = {r["term"]: scoring.weight(r["n"])
                   for r in lists.groupBy("term").agg(F.sum("n_docs").alias("n")).collect()}
        shared = spark.sparkContext.broadcast(
            (rows["item_id"].combine_chunks(),
             [[(t, n * weights[t]) for t, n in q.items() if t in weights] for q in queries]))

        def search(shard: pa.Table) -> pa.Table:
            item_ids, queries = shared.value
            own = shard.filter(pc.is_null(shard["term"]))
            ids, lengths = own["ids"][0].values, np.frombuffer(own["postings"][0].as_py(), np.int32)
            shard = shard.filter(pc.is_valid(shard["term"]))
            lists = {t: PostingList(n, h, p, lengths, scoring) for t, n, h, p in zip(
                *(shard[c].to_pylist() for c in ("term", "n_docs", "headers", "postings")))}
            found, scores = [], []
            for query in queries:
                best = best_documents([(lists[t], w) for t, w in query if t in lists], len(lengths), k)
                found.append(best[0])
                scores.append(best[1])
            which = np.repeat(np.arange(len(queries)), [len(f) for f in found])
            return pa.table([
                item_ids.take(pa.array(which)),
                pa.array(which + (number << 32)), ids.take(pa.array(np.concatenate(found))),
                pa.array(np.concatenate(scores))], names=out.fieldNames())

        return lists.unionAll(shards).groupBy("shard").applyInArrow(search, out)

    blocks = [searched(rows, i) for i, rows in enumerate(_query_blocks(items)) if len(rows)]
    if not blocks:
        return spark.createDataFrame([], out).select("item_id", F.lit(0).alias("rank"), "doc_id", "score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, blocks).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search_index(index, read_table(spark, data_dir, "benchmark"))
