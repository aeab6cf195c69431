"""Bounded-memory summaries: heavy hitters and distinct counts.

``approx_distinct`` uses the HyperLogLog sketches of ``hll_sketch_agg`` and
merges them in two levels, so no single task receives one buffer from every
input task.

``heavy_hitters`` finds frequent values in two passes whose memory does not
grow with the data.  Pass one builds frequent-items sketches (one per task,
merged in two levels; the estimate of any value is within about 0.04% of
the rows) and keeps the ``1 / support`` values with the largest estimates:
every value above ``support`` plus that error is among them.  Pass two
counts only those candidates, tagged through an ``IN`` set, plus one group
for every other row; so its aggregation has at most ``1 / support + 1``
groups, and the reported counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ITEMS = 8192  # items tracked per frequent-items sketch: error about 0.04% of the rows
SKETCH_FAN_IN = 256  # task buckets whose sketches are merged before the final merge
DEFAULT_LG_K = 14  # 16,384 registers: about 0.8% relative standard error
FAN_IN = 1024  # task buckets merged separately before the final union


def frequent_key_candidates(df: DataFrame, key: str,
                            support: float = 0.001) -> list:
    """Non-null values of ``key`` that the merged frequent-items sketch finds frequent.

    At most ``1 / support`` values come back, the most frequent first.
    """
    keys = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    # Merging zero sketches fails, so an input without keys stops here.
    if keys.limit(1).count() == 0:
        return []
    limit = max(1, int(round(1 / support)))
    bucket = F.pmod(F.spark_partition_id(), F.lit(SKETCH_FAN_IN)).alias("_bucket")
    per_bucket = (keys.select("_key", bucket)
                  .groupBy("_bucket")
                  .agg(F.expr(f"approx_top_k_accumulate(_key, {SKETCH_ITEMS})").alias("_sk")))
    merged = per_bucket.agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sk), {limit})").alias("_top"))
    top = merged.first()
    items = top["_top"] if top is not None and top["_top"] is not None else []
    return [r["item"] for r in items if r["item"] is not None]


def heavy_hitters(values: DataFrame, col: str, report_share: float = 0.005,
                  support: float = 0.001, estimate_col: str = "n_estimate") -> DataFrame:
    """Values of ``col`` holding at least ``report_share`` of the rows, with counts.

    ``support`` must be well below ``report_share``: the sketch finds every
    value whose share exceeds ``support`` plus the sketch error.
    """
    if support >= report_share:
        raise ValueError("support must be below report_share")
    candidates = frequent_key_candidates(values, col, support)
    if not candidates:
        return values.select(col, F.lit(None).cast("bigint").alias(estimate_col)).limit(0)
    tagged = values.select(F.when(F.col(col).isin(candidates), F.col(col)).alias(col))
    counts = tagged.groupBy(col).agg(F.count(F.lit(1)).alias(estimate_col))
    total = F.sum(estimate_col).over(Window.partitionBy())  # over at most 1/support + 1 rows
    return (counts.withColumn("_total", total)
            .where(F.col(col).isNotNull()
                   & (F.col(estimate_col) >= F.lit(report_share) * F.col("_total")))
            .drop("_total"))


def approx_distinct(values: DataFrame, col: str, lg_config_k: int = DEFAULT_LG_K,
                    name: str = "estimate", by: Sequence[str] = ()) -> DataFrame:
    """HyperLogLog estimate of the distinct values of ``col`` (per ``by`` group if given).

    Each input task builds one sketch per group (sketches of few values stay
    small).  The sketches are first merged per group and task bucket
    (``spark_partition_id`` modulo ``FAN_IN``), so a group present in every
    task, or the single group of a global count, is merged by up to
    ``FAN_IN`` tasks; then the at most ``FAN_IN`` sketches per group are
    unioned and estimated.  ``lg_config_k`` sets the register count
    ``2**lg_config_k``; 14 gives a relative standard error of about 0.8%.
    """
    bucket = F.pmod(F.spark_partition_id(), F.lit(FAN_IN)).alias("_bucket")
    partial = (values.select(*by, col, bucket)
               .groupBy(*by, "_bucket")
               .agg(F.hll_sketch_agg(col, lg_config_k).alias("_sketch")))
    union = F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(name)
    if by:
        return partial.groupBy(*by).agg(union)
    return partial.agg(union)
