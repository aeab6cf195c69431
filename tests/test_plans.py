"""Physical plan checks: JVM-only operators, partial top-k, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from quarry.plans import activity, cells, classify, clustering, graph, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

QUERIES = [
    activity.popular_items, activity.popular_sellers, activity.popular_brands,
    activity.popular_categories, activity.buyer_gender_shares,
    activity.known_buyer_gender_shares, activity.flatten_activity,
    activity.seller_buyer_counts, activity.daily_activity,
    classify.user_seller_features, classify.training_set, classify.score_with_weights,
    text.top_words, text.word_counts, text.approx_distinct_words,
    graph.common_friends, graph.friend_recommendations, graph.top_common_friend_pairs,
    clustering.nearest_centre, clustering.point_centre_distances,
    cells.cell_latest, cells.cell_rows, cells.home_report,
]
TOP_K = [activity.popular_items, activity.popular_sellers, activity.popular_brands,
         activity.popular_categories, text.top_words, graph.top_common_friend_pairs]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("query", TOP_K, ids=[q.__name__ for q in TOP_K])
def test_top_k_keeps_k_rows_per_task(spark, tiny, query):
    assert "TakeOrderedAndProject" in _plan(query(spark, tiny))


def test_scans_read_only_needed_columns(spark, tiny):
    formatted = _formatted(activity.popular_brands(spark, tiny))
    assert "ReadSchema: struct<brand_id:bigint,action_type:int>" in formatted


def test_filters_reach_the_scan(spark, tiny):
    formatted = _formatted(activity.known_buyer_gender_shares(spark, tiny))
    assert "EqualTo(action_type,2)" in formatted
    assert "Not(EqualTo(gender,2))" in formatted


def test_stop_words_are_broadcast(spark, tiny):
    assert "BroadcastExchange" in _plan(text.top_words(spark, tiny))
