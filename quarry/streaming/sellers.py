"""Distinct buyers and purchases per seller, kept current over an arriving log.

Spark's state store remembers which buyer-seller pairs were seen, so a batch
yields only its new pairs. Each micro-batch writes what it adds to each
seller's totals and reads nothing that earlier batches wrote; its work does
not grow with the age of the stream. Readers add up the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.activity import PURCHASE
from quarry.streaming.common import file_stream, read_batches, run, write_batch
from quarry.streaming.items import LOG_SCHEMA

TOTALS_SCHEMA = "seller_id bigint, n_buyers bigint, n_purchases bigint"


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("seller_id").agg(F.sum("n_buyers").alias("n_buyers"),
                                         F.sum("n_purchases").alias("n_purchases"))


def seller_buyers_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Write each batch's new buyers and purchases per seller to ``table``."""
    rows = file_stream(spark, source_dir, LOG_SCHEMA, max_files_per_trigger)
    purchases = rows.where(F.col("action_type") == PURCHASE).select("seller_id", "user_id")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    buyers = purchases.dropDuplicates().select(
        "seller_id", one.alias("n_buyers"), none.alias("n_purchases"))
    both = buyers.unionByName(purchases.select(
        "seller_id", none.alias("n_buyers"), one.alias("n_purchases")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_totals(batch), table, batch_id)

    return run(both, handle, checkpoint, "append", available_now)


def current_seller_buyers(spark: SparkSession, table: str) -> DataFrame:
    """``seller_id, n_buyers, n_purchases`` as of the last finished micro-batch."""
    return _totals(read_batches(spark, table, TOTALS_SCHEMA))
