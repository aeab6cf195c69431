"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits that number a place in the bitmap of :func:`likely`, which takes 8 MB.
SLOT_BITS = 26


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(docs: DataFrame, *names: str) -> Column:
    """All columns but ``names`` as one struct, so that none can clash with a helper column."""
    rest = [column(c) for c in docs.columns if c not in names]
    return F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside array functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def stored(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back.

    The copy survives lost executors, and its measured size lets Spark choose
    between a broadcast and a shuffle join.
    """
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def hash_slot(*columns: Column) -> Column:
    """The place of these values in the bitmap of :func:`likely`."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - SLOT_BITS)


def likely(rows: DataFrame, wanted: DataFrame, slot: Column) -> DataFrame:
    """The ``rows`` whose ``slot`` some row of ``wanted`` has too, and so few others before a join.

    Both frames have the columns that ``slot`` is made of. Tasks know the
    wanted slots by a broadcast bitmap of fixed size, so only these rows need
    to be shuffled. With many more wanted rows than slots, most rows pass.
    """
    bitmaps = (wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")))
    place = F.bitmap_bit_position(slot)
    byte = F.substring("bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int"))
    return (rows.withColumn("bucket", F.bitmap_bucket_number(slot))
            .join(F.broadcast(bitmaps), "bucket").where(bit == 1).select(rows.columns))


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | T.StructType) -> DataFrame:
    """``mapInArrow``, after which each worker gives back the memory that Arrow would keep.

    Workers serve one stage after another, so what they keep adds up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)
