"""A linear support vector machine trained by gradient descent.

Each step is one aggregation over all rows. It returns the gradient at the
current weights and the loss there, so a fit of n steps reads the rows n + 1
times and moves a few numbers per task, however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS_SCHEMA = "step int, objective double, weights array<double>"


def _loss_and_gradient(rows: DataFrame, features: Sequence[str], weights: Sequence[float]
                       ) -> tuple[float, list[float]]:
    """Mean hinge loss and its gradient; a row whose margin is 1 or more adds nothing."""
    margin = F.col("y") * sum((F.col(f) * w for f, w in zip(features, weights)), F.lit(0.0))
    short = margin < 1
    means = rows.agg(
        F.avg(F.when(short, 1 - margin).otherwise(0.0)),
        *[F.avg(F.when(short, -F.col("y") * F.col(f)).otherwise(0.0)) for f in features]).first()
    if means[0] is None:
        raise ValueError("no training rows: a model cannot be fitted on an empty set")
    return means[0], list(means[1:])


def svm_steps(rows: DataFrame, features: Sequence[str], label_col: str = "label", steps: int = 10,
              reg: float = 0.01) -> list[tuple[int, float, list[float]]]:
    """Step number, objective and weights after each of exactly ``steps`` steps.

    Labels are 0 and 1, weights start at zero and there is no intercept. Step
    ``t`` has length ``1 / sqrt(t)``. The objective is the mean hinge loss plus
    half of ``reg`` times the squared weights.
    """
    signed = rows.select(F.when(F.col(label_col) == 1, 1.0).otherwise(-1.0).alias("y"),
                         *[F.col(f).cast("double").alias(f) for f in features])
    signed = signed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, done = [0.0] * len(features), []
        _, gradient = _loss_and_gradient(signed, features, weights)
        for t in range(1, steps + 1):
            slower = math.sqrt(t)
            weights = [(1 - reg / slower) * w - g / slower for w, g in zip(weights, gradient)]
            loss, gradient = _loss_and_gradient(signed, features, weights)
            done.append((t, loss + reg / 2 * sum(w * w for w in weights), weights))
        return done
    finally:
        signed.unpersist()


def steps_frame(spark: SparkSession, steps: Sequence[tuple[int, float, list[float]]]) -> DataFrame:
    """The steps of a fit as ``step, objective, weights``."""
    return spark.createDataFrame(steps, STEPS_SCHEMA)
