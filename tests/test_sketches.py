"""Approximate activity summaries against brute-force exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import activity as act
from quarry.operators.sketches import heavy_hitters
from quarry.plans import activity


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_top_items_error_bounds(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "user_log.parquet"))
    acted = log.where(F.col("action_type").isNotNull() & (F.col("action_type") != 0))
    total = acted.count()
    exact = {r.item_id: r.n for r in acted.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    got = {r.item_id: r.n_estimate for r in activity.approx_top_items(spark, data_dir).collect()}
    must = {i for i, n in exact.items() if n >= 0.005 * total}
    assert must <= set(got)
    for item, estimate in got.items():
        assert exact[item] >= 0.0025 * total
        assert exact[item] <= estimate <= exact[item] + 0.001 * total


def test_approx_distinct_buyers_within_five_percent(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "user_log.parquet"))
    exact = {r.seller_id: r.n_buyers for r in act.seller_buyer_counts(log).collect()}
    got = {r.seller_id: r.buyers_estimate
           for r in activity.approx_distinct_buyers_by_seller(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for seller, n in exact.items():
        assert abs(got[seller] - n) <= 0.05 * n


def test_repeated_rows_do_not_change_distinct_estimate(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "user_log.parquet"))
    once = {r.seller_id: r.buyers_estimate for r in act.approx_distinct_buyers(log).collect()}
    twice = {r.seller_id: r.buyers_estimate
             for r in act.approx_distinct_buyers(log.unionByName(log)).collect()}
    assert once == twice


def test_heavy_hitters_on_made_up_skew(spark):
    # Made-up values: 5 holds 40% of the rows, 6 holds 1%, the rest are spread thin.
    rows = [(5,)] * 400 + [(6,)] * 10 + [(1000 + i,) for i in range(590)]
    df = spark.createDataFrame(rows, "v bigint")
    got = {r.v: r.n_estimate for r in heavy_hitters(df, "v", report_share=0.005,
                                                    support=0.001).collect()}
    assert got == {5: 400, 6: 10}


def test_heavy_hitters_without_values(spark):
    empty = spark.createDataFrame([], "v bigint")
    # Made-up rows whose values are all missing.
    nulls = spark.createDataFrame([(None,), (None,)], "v bigint")
    for df in (empty, nulls):
        out = heavy_hitters(df, "v")
        assert out.dtypes == [("v", "bigint"), ("n_estimate", "bigint")]
        assert out.collect() == []
