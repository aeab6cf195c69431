"""Joins with a hot key, and the sketch that finds frequent values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.activity import attach_profiles, chosen_profile
from quarry.operators.sketches import frequent_key_candidates
from tests.helpers import assert_same_rows, spark_rows

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40000",
}


@pytest.fixture
def small_partitions(spark):
    before = {key: spark.conf.get(key) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_hot_user_is_split_over_tasks(spark, small_partitions):
    # User 7 holds a third of the log.
    user = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("user_id")
    columns = ("item_id", "cat_id", "seller_id", "brand_id", "time_stamp", "action_type")
    log = spark.range(0, 200_000, 1, 8).select(user, *[F.col("id").alias(c) for c in columns])
    info = spark.range(5000).select(F.col("id").alias("user_id"), F.lit(1).alias("age_range"),
                                    F.lit(0).alias("gender"))
    flat = attach_profiles(log, info)
    assert len(flat.collect()) == 200_000
    assert "SortMergeJoin(skew=true)" in flat._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_log_row_gets_its_profile(spark, data_root, folder):
    log, info = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet"))
                 for t in ("user_log", "user_info"))
    chosen = {r.user_id: (r.age_range, r.gender) for r in chosen_profile(info, ["user_id"]).collect()}
    expected = [(r.user_id, *chosen.get(r.user_id, (None, None)), r.item_id) for r in log.collect()]
    got = attach_profiles(log, info).select("user_id", "age_range", "gender", "item_id")
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_finds_every_frequent_user(spark, data_root, folder):
    log = spark.read.parquet(os.path.join(data_root, folder, "user_log.parquet"))
    total = log.count()
    exact = {r.user_id for r in log.groupBy("user_id").count()
             .where(F.col("count") >= 0.001 * total).collect()}
    found = set(frequent_key_candidates(log, "user_id", 0.001))
    assert exact <= found
    assert len(found) <= 1000


def test_inputs_without_keys(spark):
    empty = spark.createDataFrame([], "k bigint, v bigint")
    # Made-up rows whose keys are all missing.
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "k bigint, v bigint")
    for rows in (empty, nulls):
        assert frequent_key_candidates(rows, "k") == []
