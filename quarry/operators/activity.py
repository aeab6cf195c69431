"""Shopping-activity operators: rankings, demographics, features and profile checks.

Inputs are typed activity rows (see ``quarry.sources.activity``) with the
columns ``user_id, age_range, gender, item_id, cat_id, seller_id, brand_id,
time_stamp, action_type``, and profile rows ``user_id, age_range, gender``.

Codes: action 0 click, 1 add to cart, 2 purchase, 3 favourite; gender 0
female, 1 male, 2 unknown; age_range 0 unknown, 1 to 3 under 30.

Every aggregate here is partial-then-final, so a hot seller or a crawler
account is collapsed on the map side before the shuffle.  Joins against
profiles first reduce the log to distinct users or per-user counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ordering import packed_codes, unpacked_codes
from quarry.operators.pairs import pairs_within_groups
from quarry.operators.ranking import number_rows, top_k
from quarry.session import checkpoint_root

CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
UNKNOWN_GENDER = 2
UNKNOWN_AGE = 0
YOUNG_AGES = (0, 3)  # age codes counted as "under 30", unknown (0) included
ACTION_CODES = (CLICK, CART, PURCHASE, FAVOURITE)
GENDER_CODES = (0, 1, 2)


def non_click_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` with a non-zero, non-null action; null keys ignored."""
    return (rows.where((F.col("action_type") != CLICK) & F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n")))


def ranked_by_count(counts: DataFrame, key: str, k: int | None = 100) -> DataFrame:
    """``rank, key, n`` by n descending then key; ``k=None`` ranks every row."""
    order = [F.col("n").desc(), F.col(key).asc()]
    if k is None:
        return (number_rows(counts, order).withColumn("rank", F.col("rank").cast("int"))
                .select(key, "n", "rank"))
    return top_k(counts, order, k).select("rank", key, "n")


def popular_items(rows: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` items by non-click actions; every row counts, no date filter."""
    return ranked_by_count(non_click_counts(rows, "item_id"), "item_id", k)


def young_filter(include_missing_age: bool = False) -> Column:
    lo, hi = YOUNG_AGES
    young = F.col("age_range").between(lo, hi)
    if include_missing_age:
        return young | F.col("age_range").isNull()
    return F.coalesce(young, F.lit(False))


def popular_sellers(rows: DataFrame, k: int = 100,
                    include_missing_age: bool = False) -> DataFrame:
    """Top ``k`` sellers by non-click actions of users with age code 0 to 3.

    ``include_missing_age`` also counts rows whose age is missing.
    """
    young = rows.where(young_filter(include_missing_age))
    return ranked_by_count(non_click_counts(young, "seller_id"), "seller_id", k)


def action_type_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct users per action type, null being its own group."""
    return log.groupBy("action_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"))


def daily_activity(log: DataFrame) -> DataFrame:
    """Rows, clicks, purchases and distinct users per ``time_stamp`` day."""
    return log.groupBy("time_stamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("action_type") == CLICK).alias("n_clicks"),
        F.count_if(F.col("action_type") == PURCHASE).alias("n_purchases"),
        F.countDistinct("user_id").alias("n_users"))


def chosen_profile(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """One ``(age_range, gender)`` per key: the smallest pair, nulls last in each part."""
    pick = F.min(packed_codes("age_range", "gender")).alias("_pick")
    age, gender = unpacked_codes(F.col("_pick"))
    return (profiles.groupBy(*keys).agg(pick)
            .select(*keys, age.alias("age_range"), gender.alias("gender")))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share = n / total n``; the window sees one row per group."""
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def buyers(rows: DataFrame) -> DataFrame:
    """One row per purchasing user whose gender is not 2 (a missing gender passes)."""
    purchases = rows.where((F.col("action_type") == PURCHASE)
                           & ~F.col("gender").eqNullSafe(UNKNOWN_GENDER)
                           & F.col("user_id").isNotNull())
    return chosen_profile(purchases, ["user_id"])


def buyer_shares(rows: DataFrame, by: list[str]) -> DataFrame:
    """Distinct buyers and their share per value of ``by`` (nulls are groups)."""
    counts = buyers(rows).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return with_shares(counts).orderBy("share", *by)


def known_buyer_shares(log: DataFrame, info: DataFrame, by: str) -> DataFrame:
    """Buyers of known gender and age, from the log joined to profiles.

    A user with two different qualifying profiles counts once per profile.
    The log is first reduced to distinct purchasing users, so a hot account
    never reaches the join as many rows.
    """
    purchasers = (log.where(F.col("action_type") == PURCHASE)
                  .select("user_id").distinct())
    known = info.where((F.col("gender") != UNKNOWN_GENDER)
                       & (F.col("age_range") != UNKNOWN_AGE))
    combos = (known.join(purchasers, "user_id", "left_semi")
              .select("user_id", "gender", "age_range").distinct())
    counts = combos.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    return with_shares(counts).orderBy("share", by)


def attach_profiles(log: DataFrame, info: DataFrame) -> DataFrame:
    """The flat log: each log row with its user's chosen ``age_range`` and ``gender``.

    The profile side has one row per user.  If a user holds a large share of
    the log, adaptive execution splits their rows over several join tasks.
    """
    flat = log.join(chosen_profile(info, ["user_id"]), "user_id", "left")
    return flat.select("user_id", "age_range", "gender", "item_id", "cat_id",
                       "seller_id", "brand_id", "time_stamp", "action_type")


def profile_conflicts(info: DataFrame) -> DataFrame:
    """Users with two or more distinct ``(age_range, gender)`` profile rows."""
    return (info.groupBy("user_id")
            .agg(F.countDistinct(F.struct("age_range", "gender")).alias("n_profiles"))
            .where(F.col("n_profiles") >= 2))


def orphan_log_users(log: DataFrame, info: DataFrame) -> DataFrame:
    """Log users with no profile row, with their row and purchase counts."""
    per_user = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("action_type") == PURCHASE).alias("n_purchases"))
    return per_user.join(info.select("user_id"), "user_id", "left_anti")


def seller_buyer_counts(log: DataFrame) -> DataFrame:
    """Distinct buyers and purchase rows per seller."""
    return (log.where(F.col("action_type") == PURCHASE)
            .groupBy("seller_id")
            .agg(F.countDistinct("user_id").alias("n_buyers"),
                 F.count(F.lit(1)).alias("n_purchases")))


def approx_distinct_buyers(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per seller.

    ``lg_config_k=14`` keeps a relative standard error of about 0.8%, so a
    5% error is six deviations away.  Sketches are merged in two levels, so
    the seller present in every task is not merged by one task alone.
    """
    from quarry.operators.sketches import approx_distinct

    purchases = log.where(F.col("action_type") == PURCHASE)
    return approx_distinct(purchases, "user_id", lg_config_k, "buyers_estimate",
                           by=["seller_id"])


def approx_top_items(log: DataFrame, report_share: float = 0.005,
                     support: float = 0.001) -> DataFrame:
    """Items above ``report_share`` of the non-click rows, found in bounded memory."""
    from quarry.operators.sketches import heavy_hitters

    acted = log.where(F.col("action_type") != CLICK).select("item_id")
    return heavy_hitters(acted, "item_id", report_share, support)


def user_seller_features(rows: DataFrame) -> DataFrame:
    """One row per (user, seller): chosen age and gender, action counts, gender indicators.

    One grouped aggregation: the profile choice is a ``min`` of one
    packed number and each action count a conditional count, so the hot seller is
    combined on the map side.
    """
    pairs = rows.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
    feats = pairs.groupBy("user_id", "seller_id").agg(
        F.min(packed_codes("age_range", "gender")).alias("_pick"),
        *[F.count_if(F.col("action_type") == code).alias(f"action{code}")
          for code in ACTION_CODES])
    age, gender = unpacked_codes(F.col("_pick"))
    return feats.select(
        "user_id", "seller_id",
        age.alias("age_range"), gender.alias("gender"),
        *[f"action{code}" for code in ACTION_CODES],
        *[gender.eqNullSafe(code).cast("int").alias(f"gender{code}") for code in GENDER_CODES])


def bought_together(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` item pairs with most common buyers, and their lift over chance.

    The distinct purchases are read several times, so they are stored once in
    the shared checkpoint folder. Item counts are joined to the ``k`` pairs only.
    """
    checkpoint_root(log.sparkSession)
    bought = (log.where((F.col("action_type") == PURCHASE) & F.col("user_id").isNotNull()
                        & F.col("item_id").isNotNull())
              .select("user_id", "item_id").distinct().checkpoint(eager=True))
    n_users = bought.select("user_id").distinct().count()
    counts = (pairs_within_groups(bought, ["user_id"], "item_id")
              .groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
              .agg(F.count(F.lit(1)).alias("n_buyers")))
    best = top_k(counts, [F.col("n_buyers").desc(), F.col("item_a"), F.col("item_b")], k)
    per_item = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    lift = F.col("n_buyers") * F.lit(float(n_users)) / (F.col("n_a") * F.col("n_b"))
    return (best
            .join(per_item.select(F.col("item_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
            .join(per_item.select(F.col("item_id").alias("item_b"), F.col("n").alias("n_b")), "item_b")
            .select("rank", "item_a", "item_b", "n_buyers", "n_a", "n_b", lift.alias("lift"))
            .orderBy("rank"))


def interest_conversion(log: DataFrame) -> DataFrame:
    """Per seller, shoppers with a cart or favourite action and those who bought there since.

    A shopper converts when their last purchase is not earlier than their
    first sign of interest, so one aggregation per shopper and seller decides.
    """
    action, day = F.col("action_type"), F.col("time_stamp")
    shoppers = (log.where(action.isin(CART, PURCHASE, FAVOURITE))
                .groupBy("seller_id", "user_id")
                .agg(F.min(F.when(action != PURCHASE, day)).alias("start"),
                     F.max(F.when(action == PURCHASE, day)).alias("bought"))
                .where(F.col("start").isNotNull()))
    return (shoppers.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_interested"),
                 F.count_if(F.col("bought") >= F.col("start")).alias("n_converted"))
            .withColumn("share", F.col("n_converted") / F.col("n_interested")))


def seller_buyer_growth(log: DataFrame) -> DataFrame:
    """Per seller and day with purchases: buyers, first-time buyers, and all buyers so far.

    A buyer is new on the day of their first purchase at the seller. Both
    counts come from one aggregation over visits; the running total adds up
    one row per day.
    """
    days = (log.where(F.col("action_type") == PURCHASE)
            .groupBy("seller_id", "user_id", "time_stamp").agg(F.lit(1).alias("visit")))
    first = (log.where(F.col("action_type") == PURCHASE)
             .groupBy("seller_id", "user_id").agg(F.min("time_stamp").alias("time_stamp")))
    events = days.select("seller_id", "time_stamp", "visit", F.lit(0).alias("new")).unionAll(
        first.select("seller_id", "time_stamp", F.lit(0), F.lit(1)))
    so_far = Window.partitionBy("seller_id").orderBy("time_stamp")
    return (events.groupBy("seller_id", "time_stamp")
            .agg(F.sum("visit").alias("n_buyers"), F.sum("new").alias("n_new"))
            .withColumn("n_so_far", F.sum("n_new").over(so_far)))


def item_recommendations(log: DataFrame, companions: int = 10, k: int = 10) -> DataFrame:
    """Up to ``k`` items per buyer that they haven't bought, from what others bought too.

    Every item has at most ``companions`` companions: the items with most
    common buyers. A candidate's score adds up the common buyers over all
    bought items that it accompanies. Ties go to the lower item.
    """
    checkpoint_root(log.sparkSession)
    bought = (log.where((F.col("action_type") == PURCHASE) & F.col("user_id").isNotNull()
                        & F.col("item_id").isNotNull())
              .select("user_id", "item_id").distinct().checkpoint(eager=True))
    pairs = (pairs_within_groups(bought, ["user_id"], "item_id").groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("n")))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("other"), "n"),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("other"), "n"))))
    closest = Window.partitionBy("item_id").orderBy(F.desc("n"), "other")
    near = both.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= companions)
    scores = (bought.join(near, "item_id").groupBy("user_id", F.col("other").alias("item_id"))
              .agg(F.sum("n").alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (scores.join(bought, ["user_id", "item_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "item_id", "score"))
