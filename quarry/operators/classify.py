"""Linear classifiers on user-seller features.

Features, unscaled and in this order: ``age_range, action0..action3,
gender0..gender2``.  Both models have no intercept.  Fitting uses
``pyspark.ml`` (distributed L-BFGS / OWL-QN: one aggregation over the
training rows per iteration); scoring with fixed weights is a plain
arithmetic projection, so reports and comparisons need no model objects.

The train/test split hashes ``(seed, user_id, seller_id)`` with MD5, so a
pair always lands in the same part for a seed, however the rows are
partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.activity import PURCHASE, user_seller_features

FEATURES = ["age_range", "action0", "action1", "action2", "action3",
            "gender0", "gender1", "gender2"]
KEYS = ["user_id", "seller_id"]
_HASH_SPACE = float(1 << 32)


def training_set(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Label rows with a feature row whose age is known; repeated labels stay repeated."""
    return (labels.join(features.where(F.col("age_range").isNotNull()), KEYS, "inner")
            .select(*KEYS, "label", *FEATURES))


def split_fraction(seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the pair."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                      F.col("seller_id").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(_HASH_SPACE)


def train_test_split(rows: DataFrame, fraction: float = 0.7, seed: int = 10) -> DataFrame:
    """Add ``split``: ``train`` for about ``fraction`` of the pairs, else ``test``."""
    part = F.when(split_fraction(seed) < fraction, "train").otherwise("test")
    return rows.withColumn("split", part)


def _vectors(rows: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.select(F.col("label").cast("double").alias("label"),
                    *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    return assembled.select("label", "features")


def _require_rows(train: DataFrame) -> None:
    if train.limit(1).count() == 0:
        raise ValueError("no training rows: a model cannot be fitted on an empty train part")


def fit_logistic(train: DataFrame, max_iter: int = 10) -> list[float]:
    """Binary logistic regression, no intercept, no penalty."""
    _require_rows(train)
    model = LogisticRegression(maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
                               fitIntercept=False, family="binomial").fit(_vectors(train))
    return [float(w) for w in model.coefficients]


def fit_linear_svm(train: DataFrame, max_iter: int = 10, reg: float = 0.01) -> list[float]:
    """Hinge loss plus ``reg / 2`` times the squared weights, no intercept, unscaled."""
    _require_rows(train)
    model = LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=False,
                      standardization=False).fit(_vectors(train))
    return [float(w) for w in model.coefficients]


def weights_frame(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    """``position, feature, weight`` rows, positions 1..8."""
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(zip(FEATURES, weights))]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def margin(weights: Sequence[float]) -> Column:
    """The weighted feature sum."""
    total = F.lit(0.0)
    for name, w in zip(FEATURES, weights):
        total = total + F.col(name).cast("double") * F.lit(float(w))
    return total


def score(rows: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``user_id, seller_id, label, margin, prediction, wrong``; a margin of 0 predicts 0."""
    m = margin(weights)
    pred = (m > 0).cast("int")
    return rows.select(*KEYS, "label", m.alias("margin"), pred.alias("prediction"),
                       (pred != F.col("label")).cast("int").alias("wrong"))


def error_report(split_rows: DataFrame, models: Mapping[str, Sequence[float]]) -> DataFrame:
    """``model, split, n_rows, n_label_positive, n_predicted_positive, error``.

    All models are scored in one pass over the split rows.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_label_positive")]
    for name, weights in models.items():
        pred = (margin(weights) > 0).cast("int")
        aggs += [F.sum(pred).cast("bigint").alias(f"{name}__pos"),
                 F.avg((pred != F.col("label")).cast("double")).alias(f"{name}__err")]
    per_split = split_rows.groupBy("split").agg(*aggs)
    parts = [per_split.select(F.lit(name).alias("model"), "split", "n_rows", "n_label_positive",
                              F.col(f"{name}__pos").alias("n_predicted_positive"),
                              F.col(f"{name}__err").alias("error"))
             for name in models]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fit_both(split_rows: DataFrame) -> dict[str, list[float]]:
    """Fit both models on the ``train`` rows, kept in memory for both fits.

    The two fits are independent, so they run side by side from two driver
    threads (as ``CrossValidator`` does with its ``parallelism``); each
    iteration is a small job, and the two models' jobs share the cluster.
    """
    train = split_rows.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _require_rows(train)
        with ThreadPoolExecutor(max_workers=2) as pool:
            logistic = pool.submit(fit_logistic, train)
            svm = pool.submit(fit_linear_svm, train)
            return {"logistic": logistic.result(), "svm": svm.result()}
    finally:
        train.unpersist()


def compare_by_seed(rows: DataFrame, seeds: Sequence[int] = (10,),
                    fraction: float = 0.7) -> DataFrame:
    """``sample_seed, svm_error, lr_error``: test error of both models per split seed."""
    spark = rows.sparkSession
    results = []
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for seed in seeds:
            split_rows = train_test_split(cached, fraction, seed)
            models = fit_both(split_rows)
            report = {(r.model, r.split): r.error
                      for r in error_report(split_rows, models).collect()}
            results.append((int(seed), report.get(("svm", "test")),
                            report.get(("logistic", "test"))))
    finally:
        cached.unpersist()
    return spark.createDataFrame(results, "sample_seed int, svm_error double, lr_error double")


def purchase_examples(log: DataFrame, day: str, until: str | None = None) -> DataFrame:
    """Buyers of a seller before ``day``, with features up to then and whether they came back.

    ``label`` is 1 if they bought there again from ``day`` on, but before
    ``until`` if that is given. Days are ``MMdd`` text. Pairs without a known
    age are left out.
    """
    before = user_seller_features(log.where(F.col("time_stamp") < day)).where(
        (F.col("action2") > 0) & F.col("age_range").isNotNull())
    later = (F.col("action_type") == PURCHASE) & (F.col("time_stamp") >= day)
    if until is not None:
        later &= F.col("time_stamp") < until
    back = log.where(later).select(*KEYS).distinct().withColumn("back", F.lit(1))
    return before.join(back, KEYS, "left").select(
        *KEYS, F.coalesce("back", F.lit(0)).alias("label"), *FEATURES)


def forecast(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``user_id, seller_id, probability, returned``: the model's forecast beside the label."""
    return examples.select(*KEYS, (1 / (1 + F.exp(-margin(weights)))).alias("probability"),
                           F.col("label").alias("returned"))


def label_coverage(labels: DataFrame, features: DataFrame) -> DataFrame:
    """One row: labels, distinct pairs, and why labels cannot be used."""
    joined = labels.join(features.select(*KEYS, F.lit(True).alias("_has"), "age_range"),
                         KEYS, "left")
    no_features = F.col("_has").isNull()
    no_age = ~no_features & F.col("age_range").isNull()
    usable = ~no_features & F.col("age_range").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.countDistinct("user_id", "seller_id").alias("n_pairs"),
        F.count_if(no_features).alias("n_no_features"),
        F.count_if(no_age).alias("n_no_age"),
        F.count_if(usable).alias("n_usable"),
        F.count_if(usable & (F.col("label") == 1)).alias("n_positive"))
