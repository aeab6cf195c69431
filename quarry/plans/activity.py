"""Shopping-activity jobs: bound to the ``activity_lines``, ``user_log`` and
``user_info`` tables of a data folder, or to explicit input and output paths.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their names; the test suite runs it in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import activity as act
from quarry.sources.activity import (accepted_activity, classify_lines, read_lines,
                                     rejected_activity)
from quarry.session import scratch_path
from quarry.sources.profiles import load_profiles
from quarry.sources.sinks import (read_csv_with_header, read_numbered_lines, write_csv_rows,
                                  write_csv_with_header, write_key_counts)
from quarry.sources.tables import read_table


def activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted lines of ``activity_lines``."""
    return accepted_activity(read_table(spark, data_dir, "activity_lines"))


# --- queries over a data folder -------------------------------------------

def activity_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed raw activity line, repeats kept."""
    return activity_rows(spark, data_dir)


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw activity line the reader rejects, with ``field_count`` or ``action``."""
    return rejected_activity(read_table(spark, data_dir, "activity_lines"))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 items by non-click actions in the raw activity log."""
    return act.popular_items(activity_rows(spark, data_dir), 100)


def popular_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 sellers by non-click actions of users with age code 0 to 3."""
    return act.popular_sellers(activity_rows(spark, data_dir), 100)


def popular_sellers_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``popular_sellers``, counting users of unknown age as young too."""
    return act.popular_sellers(activity_rows(spark, data_dir), 100, include_missing_age=True)


def popular_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 categories by non-click actions in the raw activity log."""
    counts = act.non_click_counts(activity_rows(spark, data_dir), "cat_id")
    return act.ranked_by_count(counts, "cat_id", 100)


def item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item ranked by non-click actions, for joining to other tables."""
    counts = act.non_click_counts(activity_rows(spark, data_dir), "item_id")
    return act.ranked_by_count(counts, "item_id", None)


def popular_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 brands by non-click actions in the ``user_log`` table."""
    log = read_table(spark, data_dir, "user_log")
    return act.ranked_by_count(act.non_click_counts(log, "brand_id"), "brand_id", 100)


def action_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per action type of ``user_log``."""
    return act.action_type_counts(read_table(spark, data_dir, "user_log"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks, purchases and distinct users per day of ``user_log``."""
    return act.daily_activity(read_table(spark, data_dir, "user_log"))


def flatten_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat nine-field log: ``user_log`` rows with their chosen profile."""
    return act.attach_profiles(read_table(spark, data_dir, "user_log"),
                               read_table(spark, data_dir, "user_info"))


def buyer_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per gender (gender 2 excluded) and their share."""
    return act.buyer_shares(activity_rows(spark, data_dir), ["gender"])


def buyer_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per age code (gender 2 excluded) and their share."""
    return act.buyer_shares(activity_rows(spark, data_dir), ["age_range"])


def buyer_age_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per (age code, gender) and their share."""
    return act.buyer_shares(activity_rows(spark, data_dir), ["age_range", "gender"])


def known_buyer_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of known gender and age per gender, log joined to profiles."""
    return act.known_buyer_shares(read_table(spark, data_dir, "user_log"),
                                  read_table(spark, data_dir, "user_info"), "gender")


def known_buyer_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of known gender and age per age code, log joined to profiles."""
    return act.known_buyer_shares(read_table(spark, data_dir, "user_log"),
                                  read_table(spark, data_dir, "user_info"), "age_range")


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose profile rows disagree on age or gender."""
    return act.profile_conflicts(read_table(spark, data_dir, "user_info"))


def orphan_log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log users without any profile row."""
    return act.orphan_log_users(read_table(spark, data_dir, "user_log"),
                                read_table(spark, data_dir, "user_info"))


def seller_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers and purchases per seller."""
    return act.seller_buyer_counts(read_table(spark, data_dir, "user_log"))


def approx_distinct_buyers_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per seller."""
    return act.approx_distinct_buyers(read_table(spark, data_dir, "user_log"))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items above 0.5% of the non-click rows of ``user_log``, in bounded memory."""
    return act.approx_top_items(read_table(spark, data_dir, "user_log"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 item pairs most often bought by the same people, with their lift."""
    return act.bought_together(read_table(spark, data_dir, "user_log"), 100)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten items per buyer that buyers of the same items bought too."""
    return act.item_recommendations(read_table(spark, data_dir, "user_log"))


def seller_buyer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people have bought at each seller, day by day, each counted once."""
    return act.seller_buyer_growth(read_table(spark, data_dir, "user_log"))


def profile_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed buyer profiles from CSV lines, with the bad lines beside them."""
    return load_profiles(spark, read_table(spark, data_dir, "profile_lines"),
                         scratch_path(spark, "profiles"))


def seller_ranking_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seller ranking as read back from its CSV file."""
    path = scratch_path(spark, "seller-ranking")
    ranked = popular_sellers(spark, data_dir)
    write_csv_with_header(ranked.select(F.col("seller_id").alias("0"), F.col("n").alias("1")), path,
                          order=[F.col("1").desc(), F.col("0")], single_file=True)
    fields = F.split("line", ",")
    return (read_numbered_lines(spark, path).where(F.col("position") > 1)
            .select((F.col("position") - 1).alias("rank"), fields[0].cast("bigint").alias("seller_id"),
                    fields[1].cast("bigint").alias("n")))


def item_ranking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the item ranking's text file, in order."""
    path = scratch_path(spark, "item-ranking")
    write_key_counts(popular_items(spark, data_dir), "item_id", path)
    return read_numbered_lines(spark, path)


def interest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interested shoppers per seller, and how many of them went on to buy there."""
    return act.interest_conversion(read_table(spark, data_dir, "user_log"))


# --- jobs with explicit paths ---------------------------------------------

def validate_activity_job(spark: SparkSession, lines_path: str, out_path: str) -> dict:
    """Split raw activity lines into typed rows and a quarantine, in one pass.

    Writes one Parquet table partitioned by ``status``: ``status=accepted``
    holds the typed rows, ``status=rejected`` the rejected lines and their
    reason.  Returns the numbers of lines read and dropped.
    """
    seen = Observation("activity_lines")
    rows = classify_lines(read_lines(spark, lines_path)).observe(
        seen, F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("dropped"))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    (rows.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
     .withColumn("status", status)
     .write.mode("overwrite").partitionBy("status").parquet(out_path))
    return dict(seen.get)


def read_validated(spark: SparkSession, out_path: str, accepted: bool = True) -> DataFrame:
    """Typed rows (or the quarantine) written by ``validate_activity_job``."""
    table = spark.read.parquet(out_path)
    if accepted:
        return table.where(F.col("status") == "accepted").drop("line", "reason", "status")
    return (table.where(F.col("status") == "rejected")
            .select("source", "line_no", "line", "reason"))


def popular_items_job(spark: SparkSession, lines_path: str, out_path: str,
                      k: int = 100) -> None:
    """Rank items from raw activity lines; write ``item<TAB>count`` lines."""
    ranked = act.popular_items(accepted_activity(read_lines(spark, lines_path)), k)
    write_key_counts(ranked, "item_id", out_path)


def popular_sellers_job(spark: SparkSession, lines_path: str, out_path: str,
                        k: int = 100, include_missing_age: bool = False) -> None:
    """Rank sellers for young users from raw lines; write ``seller<TAB>count`` lines."""
    ranked = act.popular_sellers(accepted_activity(read_lines(spark, lines_path)), k,
                                 include_missing_age)
    write_key_counts(ranked, "seller_id", out_path)


def flatten_activity_job(spark: SparkSession, log_path: str, info_path: str,
                         out_path: str) -> None:
    """Write the flat log as headerless comma-separated lines, nulls as ``""``."""
    flat = act.attach_profiles(spark.read.parquet(log_path), spark.read.parquet(info_path))
    write_csv_rows(flat, out_path)


LOG_TYPES = {"user_id": "bigint", "item_id": "bigint", "cat_id": "bigint",
             "seller_id": "bigint", "brand_id": "bigint", "time_stamp": "string",
             "action_type": "int"}
INFO_TYPES = {"user_id": "bigint", "age_range": "int", "gender": "int"}


def known_buyer_report_job(spark: SparkSession, log_path: str, info_path: str,
                           by: str = "gender", fmt: str = "parquet",
                           out_path: str | None = None) -> DataFrame:
    """Register the log and profiles as views and return the share report.

    ``fmt`` is ``parquet`` or ``csv`` (files with a header line, converted
    by column name).  The views ``user_log`` and ``user_info`` stay
    queryable in SQL.  With ``out_path`` the report is also written as one
    CSV file with a header, smallest share first.
    """
    if fmt == "csv":
        log = read_csv_with_header(spark, log_path, LOG_TYPES)
        info = read_csv_with_header(spark, info_path, INFO_TYPES)
    elif fmt == "parquet":
        log, info = spark.read.parquet(log_path), spark.read.parquet(info_path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    log.createOrReplaceTempView("user_log")
    info.createOrReplaceTempView("user_info")
    report = act.known_buyer_shares(spark.table("user_log"), spark.table("user_info"), by)
    if out_path is not None:
        write_csv_with_header(report, out_path, order=[F.col("share"), F.col(by)],
                              single_file=True)
    return report


_KNOWN_BUYERS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION known_buyers(report STRING)
RETURNS TABLE (report STRING, code INT, n BIGINT, share DOUBLE)
RETURN
  WITH combinations AS (
    SELECT DISTINCT p.user_id, p.gender, p.age_range
    FROM buyer_profiles p LEFT SEMI JOIN buyer_log l
      ON l.user_id = p.user_id AND l.action_type = 2
    WHERE p.gender <> 2 AND p.age_range <> 0),
  counts AS (
    SELECT CASE known_buyers.report WHEN 'gender' THEN gender WHEN 'age' THEN age_range END AS code,
           count(*) AS n
    FROM combinations GROUP BY 1)
  SELECT known_buyers.report, code, n, n / sum(n) OVER () FROM counts WHERE code IS NOT NULL
"""


def register_buyer_reports(spark: SparkSession, log_path: str, profile_lines: DataFrame,
                           out_path: str) -> None:
    """Make ``known_buyers('gender')`` and ``known_buyers('age')`` callable from SQL.

    ``log_path`` holds CSV files with a header. Profiles come from the lines
    of CSV files; good ones and bad lines are written to ``out_path``. Both
    inputs are registered as the views ``buyer_log`` and ``buyer_profiles``.
    """
    read_csv_with_header(spark, log_path, LOG_TYPES).createOrReplaceTempView("buyer_log")
    profiles = load_profiles(spark, profile_lines, out_path).where(F.col("bad_line").isNull())
    profiles.createOrReplaceTempView("buyer_profiles")
    spark.sql(_KNOWN_BUYERS_FUNCTION)


def ranking_csv_job(spark: SparkSession, lines_path: str, out_path: str,
                    key: str = "item_id", k: int = 100) -> None:
    """Rank items (or sellers, ``key="seller_id"``) from raw lines into a CSV with a header.

    The columns are ``rank``, the key and ``n``; one file, in rank order.
    """
    rows = accepted_activity(read_lines(spark, lines_path))
    if key == "item_id":
        ranked = act.popular_items(rows, k)
    elif key == "seller_id":
        ranked = act.popular_sellers(rows, k)
    else:
        raise ValueError(f"cannot rank by {key!r}")
    write_csv_with_header(ranked.select("rank", key, "n"), out_path,
                          order=[F.col("rank")], single_file=True)


def shopping_report_job(spark: SparkSession, lines_path: str, out_path: str) -> dict:
    """Item and seller rankings and buyers by gender and age, from one set of raw lines.

    The accepted rows are written once to ``<out>/rows`` and read by every
    report. Each report goes to a folder of its own, ``<out>/items``,
    ``sellers``, ``gender`` and ``age``, as ``rank, code, n, share``. Returns
    the numbers of lines read and dropped.
    """
    seen = Observation("activity_lines")
    classified = classify_lines(read_lines(spark, lines_path)).observe(
        seen, F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("dropped"))
    (classified.where(F.col("reason").isNull()).drop("line", "reason")
     .write.mode("overwrite").parquet(f"{out_path}/rows"))
    rows = spark.read.parquet(f"{out_path}/rows")
    no_share = F.lit(None).cast("double")
    reports = {
        "items": act.popular_items(rows).withColumn("share", no_share),
        "sellers": act.popular_sellers(rows).withColumn("share", no_share)}
    for name, code in (("gender", "gender"), ("age", "age_range")):
        smallest = Window.orderBy("n", F.col(code).asc_nulls_last())  # one row per code
        reports[name] = act.buyer_shares(rows, [code]).withColumn(
            "rank", F.row_number().over(smallest))
    codes = {"items": "item_id", "sellers": "seller_id", "gender": "gender", "age": "age_range"}
    for name, report in reports.items():
        (report.select("rank", F.col(codes[name]).cast("bigint").alias("code"), "n", "share")
         .write.mode("overwrite").parquet(f"{out_path}/{name}"))
    return dict(seen.get)


def read_shopping_report(spark: SparkSession, out_path: str) -> DataFrame:
    """The four reports written by ``shopping_report_job`` as one table."""
    parts = [spark.read.parquet(f"{out_path}/{name}").select(
        F.lit(name).alias("report"), "rank", "code", "n", "share")
        for name in ("items", "sellers", "gender", "age")]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])


# --- reference SQL ----------------------------------------------------------

ACCEPTED_ACTIVITY_SQL = """
SELECT source, line_no,
  CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS age_range,
  CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS gender,
  CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS item_id,
  CASE WHEN regexp_full_match(p[5], '[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS cat_id,
  CASE WHEN regexp_full_match(p[6], '[0-9]+') THEN TRY_CAST(p[6] AS BIGINT) END AS seller_id,
  CASE WHEN regexp_full_match(p[7], '[0-9]+') THEN TRY_CAST(p[7] AS BIGINT) END AS brand_id,
  CASE WHEN p[8] NOT IN ('""', '') THEN p[8] END AS time_stamp,
  CASE WHEN regexp_full_match(p[9], '[0-9]+') THEN TRY_CAST(p[9] AS INTEGER) END AS action_type
FROM (SELECT source, line_no, string_split(line, ',') AS p FROM activity_lines)
WHERE len(p) = 9 AND regexp_full_match(p[9], '[0-9]+')
"""

ACTIVITY_READER_SQL = ACCEPTED_ACTIVITY_SQL

ACTIVITY_REJECTS_SQL = """
SELECT source, line_no, line,
  CASE WHEN len(string_split(line, ',')) <> 9 THEN 'field_count' ELSE 'action' END AS reason
FROM activity_lines
WHERE len(string_split(line, ',')) <> 9
   OR NOT regexp_full_match(string_split(line, ',')[9], '[0-9]+')
"""


def top_by_count_sql(rows: str, key: str, where: str, limit: str = "LIMIT 100") -> str:
    return f"""
WITH acc AS ({rows}),
counts AS (SELECT {key}, count(*) AS n FROM acc
           WHERE action_type <> 0 AND {key} IS NOT NULL AND ({where}) GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INTEGER) AS rank, {key}, n
FROM counts ORDER BY n DESC, {key} {limit}
"""


POPULAR_ITEMS_SQL = top_by_count_sql(ACCEPTED_ACTIVITY_SQL, "item_id", "TRUE")
POPULAR_SELLERS_SQL = top_by_count_sql(ACCEPTED_ACTIVITY_SQL, "seller_id",
                               "age_range BETWEEN 0 AND 3")
POPULAR_SELLERS_MISSING_AGE_SQL = top_by_count_sql(
    ACCEPTED_ACTIVITY_SQL, "seller_id", "age_range IS NULL OR age_range BETWEEN 0 AND 3")
POPULAR_CATEGORIES_SQL = top_by_count_sql(ACCEPTED_ACTIVITY_SQL, "cat_id", "TRUE")
ITEM_SCORES_SQL = f"""
SELECT item_id, n, rank FROM ({top_by_count_sql(ACCEPTED_ACTIVITY_SQL, "item_id", "TRUE", limit="")})
"""
POPULAR_BRANDS_SQL = top_by_count_sql("SELECT * FROM user_log", "brand_id", "TRUE")

ACTION_TYPE_COUNTS_SQL = """
SELECT action_type, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM user_log GROUP BY action_type
"""

DAILY_ACTIVITY_SQL = """
SELECT time_stamp, count(*) AS n_rows,
  count(*) FILTER (WHERE action_type = 0) AS n_clicks,
  count(*) FILTER (WHERE action_type = 2) AS n_purchases,
  count(DISTINCT user_id) AS n_users
FROM user_log GROUP BY time_stamp
"""

_CHOSEN_PROFILE_SQL = """
SELECT user_id, age_range, gender FROM (
  SELECT user_id, age_range, gender, row_number() OVER (
    PARTITION BY user_id ORDER BY age_range ASC NULLS LAST, gender ASC NULLS LAST) AS rn
  FROM ({rows})) WHERE rn = 1
"""

FLATTEN_ACTIVITY_SQL = f"""
WITH prof AS ({_CHOSEN_PROFILE_SQL.format(rows="SELECT * FROM user_info")})
SELECT l.user_id, p.age_range, p.gender, l.item_id, l.cat_id, l.seller_id, l.brand_id,
       l.time_stamp, l.action_type
FROM user_log l LEFT JOIN prof p ON l.user_id = p.user_id
"""

_BUYERS_SQL = f"""
WITH acc AS ({ACCEPTED_ACTIVITY_SQL}),
b AS ({_CHOSEN_PROFILE_SQL.format(rows='''SELECT * FROM acc WHERE action_type = 2
      AND gender IS DISTINCT FROM 2 AND user_id IS NOT NULL''')})
"""


def _shares_sql(prefix: str, by: str) -> str:
    return f"""{prefix}
SELECT {by}, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM b GROUP BY {by}
"""


BUYER_GENDER_SHARES_SQL = _shares_sql(_BUYERS_SQL, "gender")
BUYER_AGE_SHARES_SQL = _shares_sql(_BUYERS_SQL, "age_range")
BUYER_AGE_GENDER_SHARES_SQL = _shares_sql(_BUYERS_SQL, "age_range, gender")

_KNOWN_BUYERS_SQL = """
WITH b AS (
  SELECT DISTINCT i.user_id, i.gender, i.age_range
  FROM user_log l JOIN user_info i ON l.user_id = i.user_id
  WHERE l.action_type = 2 AND i.gender IS NOT NULL AND i.gender <> 2
    AND i.age_range IS NOT NULL AND i.age_range <> 0)
"""

KNOWN_BUYER_GENDER_SHARES_SQL = _shares_sql(_KNOWN_BUYERS_SQL, "gender")
KNOWN_BUYER_AGE_SHARES_SQL = _shares_sql(_KNOWN_BUYERS_SQL, "age_range")

PROFILE_CONFLICTS_SQL = """
SELECT user_id, count(*) AS n_profiles
FROM (SELECT DISTINCT user_id, age_range, gender FROM user_info)
GROUP BY user_id HAVING count(*) >= 2
"""

ORPHAN_LOG_USERS_SQL = """
SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE action_type = 2) AS n_purchases
FROM user_log WHERE user_id NOT IN (SELECT user_id FROM user_info)
GROUP BY user_id
"""

SELLER_BUYER_COUNTS_SQL = """
SELECT seller_id, count(DISTINCT user_id) AS n_buyers, count(*) AS n_purchases
FROM user_log WHERE action_type = 2 GROUP BY seller_id
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE action_type = 2),
c AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_buyers DESC, item_a, item_b) AS INTEGER) AS rank,
       item_a, item_b, n_buyers, ca.n AS n_a, cb.n AS n_b,
       n_buyers * (SELECT count(DISTINCT user_id) FROM b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.item_id = item_a JOIN c cb ON cb.item_id = item_b
ORDER BY rank LIMIT 100
"""

INTEREST_CONVERSION_SQL = """
WITH s AS (
  SELECT seller_id, user_id, min(time_stamp) AS start FROM user_log
  WHERE action_type IN (1, 3) GROUP BY ALL),
c AS (
  SELECT DISTINCT s.seller_id, s.user_id FROM s JOIN user_log l
  ON l.seller_id = s.seller_id AND l.user_id = s.user_id
  WHERE l.action_type = 2 AND l.time_stamp >= s.start)
SELECT s.seller_id, count(*) AS n_interested, count(c.user_id) AS n_converted,
       count(c.user_id) / count(*) AS share
FROM s LEFT JOIN c ON c.seller_id = s.seller_id AND c.user_id = s.user_id
GROUP BY s.seller_id
"""

SELLER_BUYER_GROWTH_SQL = """
WITH p AS (SELECT DISTINCT seller_id, user_id, time_stamp FROM user_log WHERE action_type = 2),
d AS (SELECT *, time_stamp = min(time_stamp) OVER (PARTITION BY seller_id, user_id) AS new FROM p),
c AS (SELECT seller_id, time_stamp, count(*) AS n_buyers, count(*) FILTER (WHERE new) AS n_new
      FROM d GROUP BY seller_id, time_stamp)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY seller_id ORDER BY time_stamp) AS BIGINT) AS n_so_far
FROM c
"""

ITEM_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_log
           WHERE action_type = 2 AND user_id IS NOT NULL AND item_id IS NOT NULL),
pairs AS (SELECT x.item_id, y.item_id AS other, count(*) AS n FROM b x
          JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
near AS (SELECT * FROM pairs
         QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other) <= 10),
scores AS (SELECT b.user_id, near.other AS item_id, CAST(sum(n) AS BIGINT) AS score
           FROM b JOIN near USING (item_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER best AS INTEGER) AS rank, item_id, score
FROM scores ANTI JOIN b USING (user_id, item_id)
WINDOW best AS (PARTITION BY user_id ORDER BY score DESC, item_id)
QUALIFY rank <= 10
"""

PROFILE_READER_SQL = """
WITH f AS (SELECT *, string_split(line, ',') AS p FROM profile_lines),
h AS (SELECT source, p AS header FROM f
      WHERE line_no = 1 AND list_sort(p) = ['age_range', 'gender', 'user_id']),
v AS (
  SELECT source, line_no, line, len(p) = 3 AND header IS NOT NULL AS whole,
    p[list_position(header, 'user_id')] AS u, p[list_position(header, 'age_range')] AS a,
    p[list_position(header, 'gender')] AS g
  FROM f LEFT JOIN h USING (source) WHERE header IS NULL OR line_no <> 1),
t AS (
  SELECT source, line_no, line, whole, a IN ('', '""') AS no_a, g IN ('', '""') AS no_g,
    CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age_range,
    CASE WHEN regexp_full_match(g, '[0-9]+') THEN TRY_CAST(g AS INTEGER) END AS gender FROM v),
r AS (SELECT *, coalesce(whole AND user_id IS NOT NULL AND (age_range IS NOT NULL OR no_a)
                         AND (gender IS NOT NULL OR no_g), FALSE) AS good FROM t)
SELECT source, line_no, CASE WHEN good THEN user_id END AS user_id,
  CASE WHEN good THEN age_range END AS age_range, CASE WHEN good THEN gender END AS gender,
  CASE WHEN NOT good THEN line END AS bad_line
FROM r
"""

BUYER_REPORT_SQL = f"""
WITH c AS (
  SELECT DISTINCT user_id, gender, age_range FROM ({PROFILE_READER_SQL})
  WHERE bad_line IS NULL AND gender <> 2 AND age_range <> 0
    AND user_id IN (SELECT user_id FROM user_log WHERE action_type = 2))
SELECT 'gender' AS report, gender AS code, count(*) AS n, count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY gender
UNION ALL
SELECT 'age', age_range, count(*), count(*) / (SELECT count(*) FROM c) FROM c GROUP BY age_range
"""

SELLER_RANKING_CSV_SQL = POPULAR_SELLERS_SQL
ITEM_RANKING_LINES_SQL = f"""
SELECT rank AS position, concat(item_id, chr(9), n) AS line FROM ({POPULAR_ITEMS_SQL})
"""
