"""Validate raw activity lines as files arrive: typed rows and a quarantine.

Stateless: each micro-batch is classified once (kept in memory for its two
writes) and written to ``<table>/typed`` and ``<table>/quarantine``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.activity import ACTIVITY_FIELDS, classify_lines
from quarry.streaming.common import file_stream, read_batches, run, write_batch
from quarry.streaming.words import LINES_SCHEMA

TYPED_SCHEMA = "source string, line_no bigint, " + ", ".join(
    f"{name} {kind}" for name, kind in ACTIVITY_FIELDS)
QUARANTINE_SCHEMA = "source string, line_no bigint, line string, reason string"


def activity_validation_stream(spark: SparkSession, source_dir: str, table: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Append typed rows and rejected lines of arriving files to their tables."""
    lines = file_stream(spark, source_dir, LINES_SCHEMA, max_files_per_trigger)
    classified = classify_lines(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed = batch.where(F.col("reason").isNull()).drop("line", "reason")
            rejected = batch.where(F.col("reason").isNotNull()).select(
                "source", "line_no", "line", "reason")
            write_batch(typed, f"{table}/typed", batch_id)
            write_batch(rejected, f"{table}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return run(classified, handle, checkpoint, "append", available_now)


def typed_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every typed row written so far."""
    return read_batches(spark, f"{table}/typed", TYPED_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """Every rejected line written so far, with its reason."""
    return read_batches(spark, f"{table}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
