"""The top items by non-click actions, kept current over an arriving activity log.

Running counts per item come from Spark's state store (update mode).  The
ranking is rewritten after every micro-batch from the previous ranking and
the items the batch touched only: counts never fall, so an item that is
neither in the old top k nor touched cannot enter the new top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.activity import non_click_counts
from quarry.operators.ranking import top_k
from quarry.streaming.common import file_stream, read_batches, run, write_batch

LOG_SCHEMA = ("user_id bigint, item_id bigint, cat_id bigint, seller_id bigint, "
              "brand_id bigint, time_stamp string, action_type int")
RANKING_SCHEMA = "rank int, item_id bigint, n bigint"


def _latest_ranking(spark: SparkSession, ranking: str, before: int | None = None) -> DataFrame:
    rows = read_batches(spark, ranking, RANKING_SCHEMA, before)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id") if last is not None \
        else rows.drop("batch_id")


def item_popularity_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                           k: int = 100, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Keep the top-``k`` ranking in ``<table>/ranking`` current."""
    rows = file_stream(spark, source_dir, LOG_SCHEMA, max_files_per_trigger)
    counts = non_click_counts(rows, "item_id")
    ranking_table = f"{table}/ranking"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = _latest_ranking(spark, ranking_table, before=batch_id)
        candidates = (previous.select("item_id", "n")
                      .unionByName(batch.select("item_id", "n"))
                      .groupBy("item_id").agg(F.max("n").alias("n")))
        ranked = top_k(candidates, [F.col("n").desc(), F.col("item_id").asc()], k)
        write_batch(ranked.select("rank", "item_id", "n"), ranking_table, batch_id)

    return run(counts, handle, checkpoint, "update", available_now)


def current_ranking(spark: SparkSession, table: str) -> DataFrame:
    """``rank, item_id, n`` as of the last finished micro-batch."""
    return _latest_ranking(spark, f"{table}/ranking")
