"""Running word counts over a corpus arriving as files of lines.

A stateful ``groupBy(word).count()``: Spark keeps the running count of every
word in its checkpointed state store and, in update mode, emits the new
running count of each word seen in a micro-batch.  Those rows go to the
batch's partition; the current count of a word is its newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import kept_words
from quarry.streaming.common import file_stream, newest_per_key, read_batches, run, write_batch

LINES_SCHEMA = "source string, line_no bigint, line string"


def word_count_stream(spark: SparkSession, source_dir: str, stop_words: DataFrame | None,
                      table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, fold_case: bool = False):
    """Count kept words of arriving lines; running counts go to ``table``."""
    lines = file_stream(spark, source_dir, LINES_SCHEMA, max_files_per_trigger)
    counts = (kept_words(lines, stop_words, fold_case=fold_case)
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return run(counts, handle, checkpoint, "update", available_now)


def current_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """``word, n``: the newest running count of every word."""
    return newest_per_key(read_batches(spark, table, "word string, n bigint"), ["word"], ["n"])
