"""Keep the current-cell table up to date while writes arrive as files.

Per micro-batch: writes to undeclared families go to ``<table>/rejects``;
the rest are resolved per cell (highest version, then greatest value) and
written to ``<table>/cells``.  Resolution is a maximum, so the current table
is the same maximum over all batch partitions, whatever the arrival order
and however late an old version arrives.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quarry.operators.cells import CELL_COLUMNS, declared_writes, family_rejects, resolve
from quarry.streaming.common import file_stream, read_batches, run, write_batch

WRITES_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def cell_upsert_stream(spark: SparkSession, source_dir: str, families: DataFrame, table: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Apply arriving writes of declared families; quarantine the others."""
    writes = file_stream(spark, source_dir, WRITES_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(family_rejects(batch, families), f"{table}/rejects", batch_id)
            write_batch(resolve(declared_writes(batch, families)), f"{table}/cells", batch_id)
        finally:
            batch.unpersist()

    return run(writes, handle, checkpoint, "append", available_now)


def current_cells(spark: SparkSession, table: str) -> DataFrame:
    """``row_key, family, qualifier, value, version`` after every finished batch."""
    rows = read_batches(spark, f"{table}/cells", WRITES_SCHEMA).drop("batch_id")
    return resolve(rows).select(*CELL_COLUMNS)


def rejected_writes(spark: SparkSession, table: str) -> DataFrame:
    """Every write kept out so far."""
    return read_batches(spark, f"{table}/rejects", WRITES_SCHEMA).drop("batch_id")
