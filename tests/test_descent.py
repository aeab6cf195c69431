"""Gradient descent and topics against the same arithmetic in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import classify as clf
from quarry.operators.descent import svm_steps
from quarry.plans import classify, clustering
from quarry.sources.tables import read_table


def descent(x, y, steps=10):
    w, rows = np.zeros(x.shape[1]), []
    for t in range(1, steps + 1):
        short = y * (x @ w) < 1
        gradient = -(y[:, None] * x * short[:, None]).mean(0)
        w = (1 - 0.01 / np.sqrt(t)) * w - gradient / np.sqrt(t)
        rows.append((np.maximum(0, 1 - y * (x @ w)).mean() + 0.005 * (w @ w), w))
    return rows


def test_svm_steps_equal_numpy(spark, sf0001):
    rows = classify.training_set(spark, sf0001).toPandas()
    expected = descent(rows[clf.FEATURES].to_numpy(float), np.where(rows["label"] == 1, 1.0, -1.0))
    got = classify.svm_gradient_descent(spark, sf0001).orderBy("step").collect()
    assert [r.step for r in got] == list(range(1, 11))
    for r, (objective, weights) in zip(got, expected):
        assert r.objective == pytest.approx(objective, rel=1e-9)
        assert r.weights == pytest.approx(weights.tolist(), rel=1e-9, abs=1e-12)


def test_svm_without_rows_fails(spark):
    with pytest.raises(ValueError, match="no training rows"):
        svm_steps(spark.createDataFrame([], "label int, x double"), ["x"])


def topics(ids, vectors, k, steps):
    centres = vectors[np.argsort(ids)[:k]]
    for _ in range(steps + 1):
        label = np.linalg.norm(vectors[:, None] - centres, axis=2).argmin(1)
        last, centres = centres, np.array([
            vectors[label == i].mean(0) if (label == i).any() else centres[i] for i in range(k)])
    for i in range(k):
        own = vectors[label == i]
        direction = own.mean(0) / np.linalg.norm(own.mean(0))
        likeness = own @ direction / np.linalg.norm(own, axis=1)
        yield i + 1, len(own), direction, int(ids[label == i][likeness.argmax()])


def test_topics_equal_numpy(spark, sf001):
    table = read_table(spark, sf001, "embeddings").toPandas().sort_values("vec_id")
    table = table[[v is not None and len(v) == 64 and bool(np.isfinite(np.array(v, float)).all())
                   for v in table["embedding"]]]
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    expected = list(topics(table["vec_id"].to_numpy(), vectors, 5, 3))
    got = clustering.embedding_topics(spark, sf001).orderBy("cluster_id").collect()
    for r, (cluster, n, direction, typical) in zip(got, expected, strict=True):
        assert (r.cluster_id, r.n_vectors, r.typical_id) == (cluster, n, typical)
        assert r.direction == pytest.approx(direction.tolist(), abs=1e-9)


def test_odd_vectors(spark, tmp_out):
    # Made-up vectors: unusable ones, equal ones, a zero vector, and a mean of zero.
    nan, inf = float("nan"), float("inf")
    rows = [(0, None), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, [None, 1.0]), (4, [1.0]),
            (5, [9.0, 0.0]), (6, [-1.0, 0.0]), (7, [1.0, 0.0]), (8, [0.0, 0.0]), (9, [9.0, 0.0])]
    table = spark.createDataFrame(rows, "id bigint, v array<double>")
    got = clustering.topics_job(spark, table, "id", "v", f"{tmp_out}/a", k=2, steps=2, size=2).collect()
    assert {tuple(r) if r.direction is None else (r.cluster_id, r.n_vectors, *r.direction, r.typical_id)
            for r in got} == {(1, 2, 1.0, 0.0, 5), (2, 3, None, None)}
    with pytest.raises(ValueError, match="usable vectors"):
        clustering.topics_job(spark, table, "id", "v", f"{tmp_out}/b", k=6, size=2)
