"""Shared pieces of the streaming jobs.

Sink layout: every micro-batch writes its rows into ``<table>/batch_id=<N>``
with overwrite.  After a failure Spark replays a batch with the same id and
the same input, so the replay replaces its own earlier, partial output and
the sink stays exactly-once without any external transaction.  Readers
combine the batch partitions: the newest row per key for running values,
a sum for deltas, a maximum for version-resolved cells.

Progress (source offsets, and state for stateful aggregations) lives in the
checkpoint folder, which must be on storage shared by the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(rows: DataFrame, table: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def read_batches(spark: SparkSession, table: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """All batch partitions of ``table`` (only ids below ``before`` if given)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def newest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values written by the highest batch id."""
    best = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                         for v in values])


def file_stream(spark: SparkSession, source_dir: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle`` per micro-batch; wait when draining available input.

    ``available_now`` processes everything present and stops (a scheduled,
    restartable run); otherwise the query keeps running on
    ``processing_time`` triggers and is returned to the caller.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "30 seconds").start()
