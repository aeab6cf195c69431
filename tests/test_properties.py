"""Laws that hold whatever the data: order independence, sums, and graph identities."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import activity as act
from quarry.operators import graph
from quarry.operators import text
from quarry.sources.activity import accepted_activity
from tests.helpers import assert_same_rows, spark_rows


def _table(spark, sf_dir, name):
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _shuffled(df, seed=3):
    """The same rows in another order and another number of partitions."""
    return df.orderBy(F.rand(seed)).repartition(5)


def test_rankings_ignore_row_order(spark, sf001):
    lines = _table(spark, sf001, "activity_lines")
    for ranking in (act.popular_items, act.popular_sellers):
        a = ranking(accepted_activity(lines), 100)
        b = ranking(accepted_activity(_shuffled(lines)), 100)
        assert [tuple(r) for r in a.orderBy("rank").collect()] == \
            [tuple(r) for r in b.orderBy("rank").collect()]


def test_features_and_shares_ignore_row_order(spark, sf001):
    rows = accepted_activity(_table(spark, sf001, "activity_lines"))
    moved = accepted_activity(_shuffled(_table(spark, sf001, "activity_lines")))
    assert_same_rows(spark_rows(act.user_seller_features(rows)),
                     spark_rows(act.user_seller_features(moved)))
    assert_same_rows(spark_rows(act.buyer_shares(rows, ["gender"])),
                     spark_rows(act.buyer_shares(moved, ["gender"])))


def test_common_friends_and_words_ignore_row_order(spark, sf001):
    lines = _table(spark, sf001, "friend_lines")
    assert_same_rows(spark_rows(graph.common_friends(graph.friend_edges(lines))),
                     spark_rows(graph.common_friends(graph.friend_edges(_shuffled(lines)))))
    corpus, stop = _table(spark, sf001, "text_lines"), _table(spark, sf001, "stop_words")
    assert_same_rows(spark_rows(text.word_counts(corpus, stop)),
                     spark_rows(text.word_counts(_shuffled(corpus), stop)))


@pytest.mark.parametrize("by", [["gender"], ["age_range"], ["age_range", "gender"]])
def test_buyer_shares_sum_to_one(spark, sf001, by):
    rows = accepted_activity(_table(spark, sf001, "activity_lines"))
    shares = act.buyer_shares(rows, by).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-9


def test_known_buyer_shares_sum_to_one(spark, sf001):
    log, info = _table(spark, sf001, "user_log"), _table(spark, sf001, "user_info")
    for by in ("gender", "age_range"):
        shares = act.known_buyer_shares(log, info, by).collect()
        assert abs(sum(r.share for r in shares) - 1.0) < 1e-9


def test_action_counts_add_up(spark, sf001):
    log = _table(spark, sf001, "user_log")
    counted = act.action_type_counts(log).agg(F.sum("n_rows")).first()[0]
    assert counted == log.count()
    rows = accepted_activity(_table(spark, sf001, "activity_lines"))
    feats = act.user_seller_features(rows)
    total = feats.agg(F.sum(F.col("action0") + F.col("action1") + F.col("action2")
                            + F.col("action3"))).first()[0]
    assert total == rows.where(F.col("action_type").isin(0, 1, 2, 3)).count()


def test_mirrored_common_friends_are_list_intersections(spark):
    # A made-up random graph of 40 people with one-way listings.
    rng = random.Random(7)
    people = [str(100 + i) for i in range(40)]
    lists = {p: rng.sample([q for q in people if q != p], rng.randint(0, 8)) for p in people}
    rows = [("made_up", i, f"{p}, " + " ".join(fs)) for i, (p, fs) in enumerate(lists.items())]
    lines = spark.createDataFrame(rows, "source string, line_no bigint, line string")
    got = {(r.person_a, r.person_b): r.common for r in graph.common_friends(
        graph.symmetric_edges(graph.friend_edges(lines))).collect()}
    neighbours = {p: set() for p in people}
    for p, fs in lists.items():
        for f in fs:
            neighbours[p].add(f)
            neighbours[f].add(p)
    expected = {}
    for a, b in combinations(sorted(people), 2):
        both = neighbours[a] & neighbours[b]
        if both:
            expected[(a, b)] = sorted(both)
    assert got == expected
