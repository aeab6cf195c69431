"""Find benchmark items inside documents.

The containment of an item in a document is the share of the item's word
shingles that the document has, however long the document is. MinHash
estimates it one-sidedly: each hash function picks one shingle of the item,
and the share of picked shingles that a document holds estimates the
containment. Items are partitioned by size; each partition has as many hash
functions as it takes to miss a contained item less than once in a million, and
of items with no more shingles than that, all are picked. A document that holds
any picked shingle is a candidate and is verified with all shingles of the item.

An item of fewer words than a shingle is looked for as a sequence of its own
length. So short a phrase doesn't condemn a document: :func:`drop_contaminated`
drops a document for it only when the phrase is all that the document has.

Items go to the workers in blocks of bounded size, and every document is
searched where it is read, so nothing is shuffled and no passage is hot.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.rows import SPACES, column, map_batches
from quarry.llm.shingles import WORDS, mix, shingle_hashes
from quarry.sources.tables import read_table

CONTAINMENT = 0.75
MISS_RATE = 1e-6
#: Text of benchmark items, in bytes, that is broadcast at a time.
BLOCK_BYTES = 32 << 20
_BITS = 20


def hash_functions(size: int, containment: float = CONTAINMENT) -> int:
    """Hash functions for items of up to ``size`` shingles.

    Each misses a contained item with probability ``1 - containment``; no more
    than all shingles are worth picking.
    """
    return min(size, math.ceil(math.log(MISS_RATE) / math.log(max(1 - containment, 1e-9))))


@dataclass
class ItemIndex:
    """Benchmark items, with their picked shingles sorted for lookup."""

    ids: list
    shingles: list[np.ndarray]
    picked: np.ndarray
    owner: np.ndarray
    seen: np.ndarray
    #: Numbers of words of the items that are shorter than a shingle.
    short: list[int]

    @classmethod
    def build(cls, ids: list, texts: list[str | None], containment: float) -> ItemIndex:
        shingles = [np.unique(h) for h in shingle_hashes(pa.array(texts, pa.string()))]
        picked, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for i, own in enumerate(shingles):
            if len(own):
                upper = 1 << (len(own) - 1).bit_length()  # the item's size partition
                functions = hash_functions(upper, containment)
                chosen = own if len(own) <= functions else np.unique(
                    [own[np.argmin(mix(own, seed))] for seed in range(1, functions + 1)])
                picked.append(chosen)
                owner.append(np.full(len(chosen), i))
        picked, owner = np.concatenate(picked), np.concatenate(owner)
        order = np.argsort(picked, kind="stable")
        seen = np.zeros(1 << _BITS, bool)
        seen[picked >> np.uint64(64 - _BITS)] = True
        words = {len(re.findall(f"[^{SPACES}]+", text or "")) for text in texts}
        return cls(ids, shingles, picked[order], owner[order], seen,
                   sorted(n for n in words if 0 < n < WORDS))

    def hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The shingles of every text, and its sequences as long as the short items."""
        widths = (shingle_hashes(texts, width) for width in (WORDS, *self.short))
        return map(np.concatenate, zip(*widths))

    def matches(self, hashes: np.ndarray, containment: float) -> list[tuple]:
        """Items contained in a document: id, shared shingles, shingles of the item."""
        likely = hashes[self.seen[hashes >> np.uint64(64 - _BITS)]]
        first = np.searchsorted(self.picked, likely, "left")
        last = np.searchsorted(self.picked, likely, "right")
        candidates = {int(i) for a, b in zip(first[last > first], last[last > first])
                      for i in self.owner[a:b]}
        if not candidates:
            return []
        document = np.unique(hashes)
        found = []
        for i in sorted(candidates):
            own = self.shingles[i]
            shared = int(np.isin(own, document, assume_unique=True).sum())
            if shared >= containment * len(own):
                found.append((self.ids[i], shared, len(own)))
        return found


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        rows = items.where(block == i).collect()
        yield [r["item_id"] for r in rows], [r["text"] for r in rows]


def _indexes(items: DataFrame, id_col: str, text_col: str, containment: float) -> Iterator:
    spark = items.sparkSession
    picked = items.select(column(id_col).alias("item_id"), column(text_col).alias("text"))
    for ids, texts in _item_blocks(picked):
        yield spark.sparkContext.broadcast(ItemIndex.build(ids, texts, containment))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and item it contains: the document's id column,
    ``item_id``, ``shared`` and ``item_shingles``.

    An item counts as contained when the document has at least ``containment``
    of its distinct shingles, or the whole item in a row if that has under five words. Null and empty texts contain nothing and are
    contained nowhere. Repeated rows give repeated results.
    """
    picked = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    item_id = T.StructField("item_id", items.schema[item_id_col].dataType)
    out = T.StructType([picked.schema["id"], item_id, T.StructField("shared", T.LongType()),
                        T.StructField("item_shingles", T.LongType())])

    def searched(index) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                rows = [(doc_id.as_py(), *match)
                        for doc_id, hashes in zip(batch.column(0), known.hashes(batch.column(1)))
                        for match in known.matches(hashes, containment)]
                if rows:
                    doc_ids, item_ids, shared, sizes = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, batch.column(0).type), pa.array(item_ids),
                         pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())],
                        names=out.fieldNames())
        return picked.mapInArrow(search, out)

    found = [searched(i) for i in _indexes(items, item_id_col, item_text_col, containment)]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    place = docs.columns.index(text_col)
    for index in _indexes(items, item_id_col, item_text_col, containment):
        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not index.value.matches(h, containment)
                         for h in shingle_hashes(batch.column(place))]
                yield batch.filter(pa.array(clean, pa.bool_()))
        docs = map_batches(docs, keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that is there."""
    found = contained_items(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "benchmark").select("item_id", "text"))
    return found.withColumn("containment", F.col("shared") / F.col("item_shingles"))
