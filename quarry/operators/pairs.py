"""All unordered pairs of members within each group, without a hot-group straggler.

A group of ``d`` members yields ``d(d-1)/2`` pairs.  A plain self-join on
the group key makes one task produce all of them, so one person listing
100,000 friends stalls the job.  Here a group larger than ``block`` members
is cut into ``b = ceil(d / block)`` hash blocks of its members; the pair
``(x, y)`` with ``x < y`` is produced by the join key ``(group, block(x),
block(y))``.  Each member row is copied ``b`` times on each side, so each
join key produces about ``block**2`` pairs and a hot group spreads over
``b**2`` tasks.  Groups up to ``block`` members keep ``b = 1``: one key, no
copies.

Group sizes are counted with a partial aggregation and joined back; adaptive
execution splits that join where a group is hot.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def pairs_within_groups(members: DataFrame, group: list[str], member: str,
                        size_col: str | None = None,
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """``group..., a, b`` for every two different members ``a < b`` of a group.

    ``members`` must hold distinct ``(group..., member)`` rows.  When the
    rows already carry their group's size in ``size_col`` (as when a group
    is one input line), no counting pass runs; otherwise ``group`` must be
    a single column.
    """
    if size_col is None:
        if len(group) != 1:
            raise ValueError("counting group sizes needs a single group column")
        sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
        tagged = members.join(sizes, group[0])
    else:
        tagged = members.withColumn("_size", F.col(size_col))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block))).cast("int")
    tagged = (tagged.withColumn("_blocks", blocks)
              .withColumn("_blk", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = tagged.select(*group, F.col("_blk").alias("_bl"), every_block.alias("_br"),
                         F.col(member).alias("a"))
    right = tagged.select(*group, every_block.alias("_bl"), F.col("_blk").alias("_br"),
                          F.col(member).alias("b"))
    return (left.join(right, [*group, "_bl", "_br"])
            .where(F.col("a") < F.col("b"))
            .select(*group, "a", "b"))


def lists_within_groups(members: DataFrame, group: list[str], member: str,
                        size_col: str | None = None,
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """``group..., these, those``: sorted lists of members, of at most about ``block`` each.

    Every ordered pair of a group's members stands in exactly one row, its
    first member in ``these`` and its second in ``those``; so does every
    member with itself. A list takes far less room in a shuffle than its
    pairs. A group up to ``block`` members has one row, made without a join.
    Groups with a null key have none. ``members`` and ``size_col`` are as in
    ``pairs_within_groups``.
    """
    if size_col is None:
        sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
        tagged = members.join(sizes, group)
    else:
        tagged = members.withColumn("_size", F.col(size_col))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block))).cast("int")
    lists = (tagged.withColumn("_blocks", blocks)
             .withColumn("_blk", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
             .groupBy(*group, "_blocks", "_blk")
             .agg(F.sort_array(F.collect_list(member)).alias("_list")))
    named = reduce(and_, (F.col(c).isNotNull() for c in group))
    whole = lists.where((F.col("_blocks") == 1) & named).select(
        *group, F.col("_list").alias("these"), F.col("_list").alias("those"))
    cut = lists.where(F.col("_blocks") > 1)
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = cut.select(*group, F.col("_blk").alias("_bl"), every_block.alias("_br"),
                      F.col("_list").alias("these"))
    right = cut.select(*group, every_block.alias("_bl"), F.col("_blk").alias("_br"),
                       F.col("_list").alias("those"))
    crossed = left.join(right, [*group, "_bl", "_br"]).select(*group, "these", "those")
    return whole.unionByName(crossed)
