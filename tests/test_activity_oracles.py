"""Activity queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quarry.plans import activity as plan
from tests.helpers import assert_matches_sql, duck

CASES = [
    (plan.activity_reader, plan.ACTIVITY_READER_SQL),
    (plan.activity_rejects, plan.ACTIVITY_REJECTS_SQL),
    (plan.popular_items, plan.POPULAR_ITEMS_SQL),
    (plan.popular_sellers, plan.POPULAR_SELLERS_SQL),
    (plan.popular_sellers_missing_age, plan.POPULAR_SELLERS_MISSING_AGE_SQL),
    (plan.popular_categories, plan.POPULAR_CATEGORIES_SQL),
    (plan.item_scores, plan.ITEM_SCORES_SQL),
    (plan.popular_brands, plan.POPULAR_BRANDS_SQL),
    (plan.action_type_counts, plan.ACTION_TYPE_COUNTS_SQL),
    (plan.daily_activity, plan.DAILY_ACTIVITY_SQL),
    (plan.flatten_activity, plan.FLATTEN_ACTIVITY_SQL),
    (plan.buyer_gender_shares, plan.BUYER_GENDER_SHARES_SQL),
    (plan.buyer_age_shares, plan.BUYER_AGE_SHARES_SQL),
    (plan.buyer_age_gender_shares, plan.BUYER_AGE_GENDER_SHARES_SQL),
    (plan.known_buyer_gender_shares, plan.KNOWN_BUYER_GENDER_SHARES_SQL),
    (plan.known_buyer_age_shares, plan.KNOWN_BUYER_AGE_SHARES_SQL),
    (plan.profile_conflicts, plan.PROFILE_CONFLICTS_SQL),
    (plan.orphan_log_users, plan.ORPHAN_LOG_USERS_SQL),
    (plan.seller_buyer_counts, plan.SELLER_BUYER_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck(sf001), sql)
