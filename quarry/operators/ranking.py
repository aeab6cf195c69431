"""Rankings: top-k reports and full, distributed row numbering.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its k best
rows and only k rows per task reach the final merge, so no full sort runs.

``number_rows`` numbers every row of a large result without moving it to
one partition (a window with no partition would).  It range-partitions and
sorts, tags each row with its partition and position, counts the rows per
partition (one small row per partition reaches the driver), and adds the
running offsets back with a broadcast of that bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int = 100,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k (ties get distinct numbers).

    ``order`` must be a total order (end with a unique key) for the result
    to be repeatable.
    """
    best = df.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` without a single-partition window.

    The sorted, tagged rows are checkpointed to the shared checkpoint folder
    so the partition sizes counted here are exactly those numbered later,
    even if executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mono"), _POSITION_BITS)
    sizes = (tagged.groupBy(part.alias("_part")).count()
             .orderBy("_part").collect())
    starts = [0, *accumulate(row["count"] for row in sizes)][:-1]
    offsets = spark.createDataFrame(
        [(row["_part"], start) for row, start in zip(sizes, starts)],
        "_part bigint, _offset bigint")
    index = F.col("_mono") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + index + 1))
            .drop("_mono", "_part", "_offset"))
