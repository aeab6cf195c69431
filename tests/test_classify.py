"""Features and classifiers: reference SQL, hand-made rows, and the fitting laws."""

from __future__ import annotations

import math

import pytest

from quarry.operators import activity as act
from quarry.operators import classify as clf
from quarry.plans import classify as plan
from quarry.sources.activity import accepted_activity
from tests.helpers import assert_matches_sql, duck

CASES = [
    (plan.user_seller_features, plan.USER_SELLER_FEATURES_SQL),
    (plan.training_set, plan.TRAINING_SET_SQL),
    (plan.train_test_split, plan.TRAIN_TEST_SPLIT_SQL),
    (plan.score_with_weights, plan.SCORE_WITH_WEIGHTS_SQL),
    (plan.label_coverage, plan.LABEL_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck(sf001), sql)


FLAT = ["1,2,0,10,5,100,7,0501,0", "1,2,0,10,5,100,7,0501,2", "1,2,0,11,5,100,7,1111,2",
        "2,5,1,10,5,200,7,1111,2", '3,"",1,11,5,200,7,0602,3', "4,0,2,12,6,200,8,0602,2",
        '5,3,"",12,6,100,8,0603,2', "6,3,0,13,6,300,8,0603,1", "7,3,0,13,6,300,8,0603,x",
        "8,3,0,13"]


def _flat(spark):
    return accepted_activity(spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(FLAT)],
        "source string, line_no bigint, line string"))


def test_features_of_small_log(spark):
    got = {(r.user_id, r.seller_id): tuple(r)[2:]
           for r in act.user_seller_features(_flat(spark)).collect()}
    assert got == {
        (1, 100): (2, 0, 1, 0, 2, 0, 1, 0, 0), (2, 200): (5, 1, 0, 0, 1, 0, 0, 1, 0),
        (3, 200): (None, 1, 0, 0, 0, 1, 0, 1, 0), (4, 200): (0, 2, 0, 0, 1, 0, 0, 0, 1),
        (5, 100): (3, None, 0, 0, 1, 0, 0, 0, 0), (6, 300): (3, 0, 0, 1, 0, 0, 1, 0, 0)}


def test_training_set_keeps_known_ages(spark):
    labels = spark.createDataFrame([(1, 100, 1), (3, 200, 0), (5, 100, 1), (9, 900, 0)],
                                   "user_id bigint, seller_id bigint, label int")
    rows = clf.training_set(labels, act.user_seller_features(_flat(spark))).collect()
    assert sorted((r.user_id, r.seller_id) for r in rows) == [(1, 100), (5, 100)]


def _separable(spark):
    # Invented rows labelled by action2 > action0, ties left out.
    rows = []
    for i in range(400):
        a0, a2 = i % 7, (i * 3) % 5
        if a0 == a2:
            continue
        rows.append((i, 1, int(a2 > a0), i % 8, a0, i % 2, a2, i % 3, 1, 0, 0))
    return spark.createDataFrame(rows, "user_id bigint, seller_id bigint, label int, "
                                 "age_range int, action0 bigint, action1 bigint, "
                                 "action2 bigint, action3 bigint, gender0 int, gender1 int, "
                                 "gender2 int")


def _log_loss(rows, w):
    total = 0.0
    for r in rows:
        m = sum(wi * float(getattr(r, f)) for wi, f in zip(w, clf.FEATURES))
        p = 1.0 / (1.0 + math.exp(-max(min(m, 50), -50)))
        total += -math.log(max(p if r.label == 1 else 1 - p, 1e-300))
    return total / len(rows)


def _hinge_objective(rows, w):
    loss = sum(max(0.0, 1 - (2 * r.label - 1) *
                   sum(wi * float(getattr(r, f)) for wi, f in zip(w, clf.FEATURES)))
               for r in rows) / len(rows)
    return loss + 0.005 * sum(x * x for x in w)


def test_models_learn_separable_rows(spark):
    train = _separable(spark)
    rows = train.collect()
    w_lr = clf.fit_logistic(train)
    w_svm = clf.fit_linear_svm(train)
    assert _log_loss(rows, w_lr) < math.log(2)
    assert _hinge_objective(rows, w_svm) < 1.0
    report = {(r.model, r.split): r.error for r in clf.error_report(
        clf.train_test_split(train, 0.7, 1), {"logistic": w_lr, "svm": w_svm}).collect()}
    assert report[("logistic", "train")] < 0.2


def test_fit_laws_on_tables(spark, sf001):
    train = plan.train_test_split(spark, sf001).where("split = 'train'")
    rows = train.collect()
    w_lr = [r.weight for r in plan.logistic_regression_fit(spark, sf001).orderBy("position")
            .collect()]
    w_svm = [r.weight for r in plan.linear_svm_fit(spark, sf001).orderBy("position").collect()]
    assert len(w_lr) == len(w_svm) == 8
    assert _log_loss(rows, w_lr) < math.log(2)
    assert _hinge_objective(rows, w_svm) < 1.0


def test_error_report_laws(spark, sf001):
    report = plan.classifier_error_report(spark, sf001).collect()
    total = plan.training_set(spark, sf001).count()
    assert len(report) == 4
    for model in ("logistic", "svm"):
        parts = {r.split: r for r in report if r.model == model}
        assert parts["train"].n_rows + parts["test"].n_rows == total
        assert all(0.0 <= r.error <= 1.0 for r in parts.values())


def test_split_is_repeatable(spark, sf001):
    a = plan.train_test_split(spark, sf001)
    b = clf.train_test_split(plan.training_set(spark, sf001).repartition(5), 0.7, 10)
    key = ["user_id", "seller_id", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_model_comparison(spark, sf001):
    rows = plan.model_comparison_by_seed(spark, sf001).collect()
    assert [r.sample_seed for r in rows] == [10]
    assert 0 <= rows[0].svm_error <= 1 and 0 <= rows[0].lr_error <= 1


def test_fitting_no_rows_is_a_clear_error(spark):
    empty = spark.createDataFrame([], "user_id bigint, seller_id bigint, label int, "
                                      + ", ".join(f"{c} int" for c in clf.FEATURES))
    for fit in (clf.fit_logistic, clf.fit_linear_svm):
        with pytest.raises(ValueError, match="no training rows"):
            fit(empty)
