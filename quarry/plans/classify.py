"""Feature and classifier jobs over ``activity_lines`` and ``pair_labels``.

Defaults: a 70/30 split with seed 10; ten iterations per fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import activity as act
from quarry.operators import classify as clf
from quarry.operators.descent import steps_frame, svm_steps
from quarry.plans.activity import ACCEPTED_ACTIVITY_SQL, activity_rows
from quarry.sources.activity import accepted_activity, read_lines
from quarry.sources.sinks import read_csv_rows, write_csv_rows, write_csv_with_header
from quarry.sources.tables import read_table

FRACTION = 0.7
SEED = 10
SEEDS = (10,)
#: Days between which returning buyers are learnt from; the forecast starts at the second.
FORECAST_TRAINING = ("0901", "1001")
# A fixed weight vector for scoring: age_range, action0..action3, gender0..gender2.
EXAMPLE_WEIGHTS = (0.1, -0.02, 0.3, 0.5, 0.2, -0.4, -0.3, -0.5)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_seller_features(activity_rows(spark, data_dir))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "pair_labels")
    # Features of unlabelled pairs are never needed here.
    labelled = activity_rows(spark, data_dir).join(
        labels.select(*clf.KEYS), clf.KEYS, "left_semi")
    return clf.training_set(labels, act.user_seller_features(labelled))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.train_test_split(_training(spark, data_dir), FRACTION, SEED)


def user_seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per user and seller of the raw activity log."""
    return _features(spark, data_dir)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs with features and a known age."""
    return _training(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set with a repeatable 70/30 ``split`` column."""
    return _split(spark, data_dir)


def _fitted(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    train = _split(spark, data_dir).where("split = 'train'").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return clf.weights_frame(spark, fit(train))
    finally:
        train.unpersist()


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of a logistic regression fitted on the train part."""
    return _fitted(spark, data_dir, clf.fit_logistic)


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of a linear SVM fitted on the train part."""
    return _fitted(spark, data_dir, clf.fit_linear_svm)


def classifier_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error, rows and positives of both models on the train and test parts."""
    split_rows = _split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = clf.fit_both(split_rows)
        report = clf.error_report(split_rows, models)
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        split_rows.unpersist()


def model_comparison_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of both models for each split seed."""
    return clf.compare_by_seed(_training(spark, data_dir), SEEDS, FRACTION)


def score_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored with a fixed weight vector."""
    return clf.score(_training(spark, data_dir), EXAMPLE_WEIGHTS)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labels are usable for training, and why the rest are not."""
    return clf.label_coverage(read_table(spark, data_dir, "pair_labels"),
                              _features(spark, data_dir))


def classifier_report_job(spark: SparkSession, lines_path: str, labels_path: str,
                          out_path: str, seed: int = SEED) -> dict[str, list[float]]:
    """Fit both models on raw activity lines and labels; write the error report.

    The split rows are kept in memory for both fits and released after.  The
    report is written as one CSV file with a header; the fitted weights are
    returned.
    """
    features = act.user_seller_features(accepted_activity(read_lines(spark, lines_path)))
    rows = clf.training_set(spark.read.parquet(labels_path), features)
    split_rows = clf.train_test_split(rows, FRACTION, seed).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        models = clf.fit_both(split_rows)
        write_csv_with_header(clf.error_report(split_rows, models), out_path,
                              order=[F.col("model"), F.col("split")], single_file=True)
    finally:
        split_rows.unpersist()
    return models


def svm_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and objective of a support vector machine after each of ten descent steps."""
    return steps_frame(spark, svm_steps(_training(spark, data_dir), clf.FEATURES))


def repeat_buyer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from September's returning buyers who comes back in the weeks after."""
    flat = act.attach_profiles(read_table(spark, data_dir, "user_log"),
                               read_table(spark, data_dir, "user_info"))
    learnt = clf.purchase_examples(flat, *FORECAST_TRAINING).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = clf.fit_logistic(learnt)
    finally:
        learnt.unpersist()
    return clf.forecast(clf.purchase_examples(flat, FORECAST_TRAINING[1]), weights)


def features_job(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """Write user-seller features from raw activity lines as headerless CSV."""
    feats = act.user_seller_features(accepted_activity(read_lines(spark, lines_path)))
    write_csv_rows(feats, output_path)


FEATURE_COLUMNS = ("user_id bigint, seller_id bigint, age_range int, gender int, action0 bigint, "
                   "action1 bigint, action2 bigint, action3 bigint, gender0 int, gender1 int, "
                   "gender2 int")
LABEL_COLUMNS = "user_id bigint, seller_id bigint, label int"


def score_unlabelled_job(spark: SparkSession, features_path: str, labels_path: str,
                         out_path: str) -> list[float]:
    """Train on saved features and labels, then score the buyers that have no label.

    Both inputs are headerless comma-separated files, the features as
    ``features_job`` writes them. Scores go to ``<out>/scores``, the weights to
    ``<out>/weights``; the weights are returned too.
    """
    features = read_csv_rows(spark, features_path, FEATURE_COLUMNS)
    labels = read_csv_rows(spark, labels_path, LABEL_COLUMNS)
    train = clf.training_set(labels, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = clf.fit_logistic(train)
    finally:
        train.unpersist()
    clf.weights_frame(spark, weights).write.mode("overwrite").parquet(f"{out_path}/weights")
    open_pairs = features.where((F.col("action2") > 0) & F.col("age_range").isNotNull()).join(
        labels, clf.KEYS, "left_anti")
    scored = open_pairs.select(*clf.KEYS, clf.margin(weights).alias("margin"))
    (scored.withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))
     .withColumn("prediction", (F.col("margin") > 0).cast("int"))
     .write.mode("overwrite").parquet(f"{out_path}/scores"))
    return weights


# --- reference SQL ----------------------------------------------------------

_FEATURES_SQL = f"""
WITH acc AS ({ACCEPTED_ACTIVITY_SQL}),
p AS (SELECT * FROM acc WHERE user_id IS NOT NULL AND seller_id IS NOT NULL),
chosen AS (
  SELECT user_id, seller_id, age_range, gender FROM (
    SELECT user_id, seller_id, age_range, gender, row_number() OVER (
      PARTITION BY user_id, seller_id ORDER BY age_range NULLS LAST, gender NULLS LAST) AS rn
    FROM p) WHERE rn = 1),
counts AS (
  SELECT user_id, seller_id,
    count(*) FILTER (WHERE action_type = 0) AS action0,
    count(*) FILTER (WHERE action_type = 1) AS action1,
    count(*) FILTER (WHERE action_type = 2) AS action2,
    count(*) FILTER (WHERE action_type = 3) AS action3
  FROM p GROUP BY user_id, seller_id),
f AS (
  SELECT c.user_id, c.seller_id, h.age_range, h.gender, action0, action1, action2, action3,
    CAST(h.gender IS NOT DISTINCT FROM 0 AS INTEGER) AS gender0,
    CAST(h.gender IS NOT DISTINCT FROM 1 AS INTEGER) AS gender1,
    CAST(h.gender IS NOT DISTINCT FROM 2 AS INTEGER) AS gender2
  FROM counts c JOIN chosen h ON c.user_id = h.user_id AND c.seller_id = h.seller_id)
"""

USER_SELLER_FEATURES_SQL = _FEATURES_SQL + "SELECT * FROM f"

_TRAINING_SQL = _FEATURES_SQL + """,
t AS (
  SELECT l.user_id, l.seller_id, l.label, f.age_range, f.action0, f.action1, f.action2,
         f.action3, f.gender0, f.gender1, f.gender2
  FROM pair_labels l JOIN f ON l.user_id = f.user_id AND l.seller_id = f.seller_id
  WHERE f.age_range IS NOT NULL)
"""

TRAINING_SET_SQL = _TRAINING_SQL + "SELECT * FROM t"

TRAIN_TEST_SPLIT_SQL = _TRAINING_SQL + f"""
SELECT *, CASE WHEN CAST('0x' || substr(md5('{SEED}:' || user_id || ':' || seller_id), 1, 8)
                    AS BIGINT) / 4294967296.0 < {FRACTION} THEN 'train' ELSE 'test' END AS split
FROM t
"""

_MARGIN_SQL = " + ".join(f"{name} * {w}" for name, w in zip(clf.FEATURES, EXAMPLE_WEIGHTS))

SCORE_WITH_WEIGHTS_SQL = _TRAINING_SQL + f"""
SELECT user_id, seller_id, label, m AS margin, CAST(m > 0 AS INTEGER) AS prediction,
       CAST(CAST(m > 0 AS INTEGER) <> label AS INTEGER) AS wrong
FROM (SELECT *, CAST({_MARGIN_SQL} AS DOUBLE) AS m FROM t)
"""

LABEL_COVERAGE_SQL = _FEATURES_SQL + """
SELECT count(*) AS n_labels,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, seller_id FROM pair_labels)) AS n_pairs,
  count(*) FILTER (WHERE f.user_id IS NULL) AS n_no_features,
  count(*) FILTER (WHERE f.user_id IS NOT NULL AND f.age_range IS NULL) AS n_no_age,
  count(*) FILTER (WHERE f.age_range IS NOT NULL) AS n_usable,
  count(*) FILTER (WHERE f.age_range IS NOT NULL AND l.label = 1) AS n_positive
FROM pair_labels l LEFT JOIN f ON l.user_id = f.user_id AND l.seller_id = f.seller_id
"""
