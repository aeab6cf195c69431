"""Tables saved in key order, so that a key or a range of keys opens few files.

Rows are split into slices by key range and every slice gets a folder. The
first and last key of each slice are saved beside them. A lookup reads these
first and then only the slices that can hold its keys. Keys are strings and
compare by the bytes of their UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_sorted(rows: DataFrame, path: str, key: str, *order: str, slices: int | None = None) -> None:
    """Save ``rows`` by ``key``; rows of a key are sorted by ``order``.

    All rows of a key are in one slice. ``slices`` defaults to the number of
    shuffle partitions, fewer for a small table.
    """
    ranged = rows.repartitionByRange(slices, key) if slices else rows.repartitionByRange(key)
    (ranged.withColumn("slice", F.spark_partition_id())
     .sortWithinPartitions("slice", key, *order)
     .write.partitionBy("slice").parquet(f"{path}/rows"))
    # A table without rows has no slice that would tell its columns.
    rows.limit(0).write.parquet(f"{path}/columns")
    (_rows(rows.sparkSession, path).groupBy("slice")
     .agg(F.min(key).alias("first"), F.max(key).alias("last"))
     .coalesce(1).write.parquet(f"{path}/slices"))


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    schema = T.StructType([*columns, T.StructField("slice", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{path}/rows")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """All saved rows."""
    return _rows(spark, path).drop("slice")


def _near(spark: SparkSession, path: str, wanted: Column) -> DataFrame:
    found = [r["slice"] for r in spark.read.parquet(f"{path}/slices").where(wanted).collect()]
    return _rows(spark, path).where(F.col("slice").isin(found)).drop("slice")


def read_range(spark: SparkSession, path: str, key: str, start: str, stop: str) -> DataFrame:
    """Rows with ``start <= key < stop``; none if ``stop`` isn't above ``start``."""
    near = _near(spark, path, (F.col("last") >= start) & (F.col("first") < stop))
    return near.where((F.col(key) >= start) & (F.col(key) < stop))


def read_key(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Rows whose ``key`` is exactly ``value``."""
    near = _near(spark, path, (F.col("first") <= value) & (F.col("last") >= value))
    return near.where(F.col(key) == value)
