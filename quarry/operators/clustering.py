"""K-means with every step's centres kept, and point-to-centre distance tables.

Each step brings its ``k`` centres to the driver and puts them into the next
step as one literal array.  The plan therefore grows neither with the number
of steps nor with ``k``, and assigning a point is a projection over the
point's partition: the nearest centre is the smallest of the
``(distance, cluster_id)`` structs, so ties go to the lowest id.  The means
are one grouped aggregation with ``k`` groups, combined on the map side.

Rules: a point joins the centre at the smallest Euclidean distance, the
lowest ``cluster_id`` winning a tie; a cluster with no members keeps its
centre with ``n_points`` 0; exactly the requested number of steps run.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import euclidean, hamming, sign_pattern, squared_distance

HISTORY_SCHEMA = "iteration int, cluster_id int, n_points bigint, center array<double>"


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    n_points: int
    center: tuple[float, ...]


def collect_centres(centres: DataFrame, id_col: str = "cluster_id",
                    center_col: str = "center") -> list[Centre]:
    """Bring the ``k`` rows of a centre table to the driver, by id."""
    rows = centres.select(id_col, center_col).collect()
    return sorted((Centre(int(r[0]), 0, tuple(float(x) for x in r[1])) for r in rows),
                  key=lambda c: c.cluster_id)


def nearest(coords: Column, centres: Sequence[Centre]) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centre to ``coords``."""
    size = len(centres[0].center)
    return F.array_min(F.transform(_centre_table(centres), lambda c: F.struct(
        F.sqrt(squared_distance(coords, c["center"], size)).alias("distance"),
        c["cluster_id"].alias("cluster_id"))))


def assign(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """``point_id, coords, cluster_id, distance`` of each point's nearest centre."""
    best = F.col("best")
    near = points.select("point_id", "coords", nearest(F.col("coords"), centres).alias("best"))
    return near.select("point_id", "coords", best["cluster_id"].alias("cluster_id"),
                         best["distance"].alias("distance"))


def _step(points: DataFrame, centres: Sequence[Centre],
          previous: Sequence[Centre] | None = None) -> tuple[list[Centre], int | None]:
    """One Lloyd step; with ``previous``, also count points whose label changed."""
    dim = len(centres[0].center)
    label = nearest(F.col("coords"), centres)["cluster_id"]
    cols = [label.alias("_cid"), "coords"]
    aggs = [F.count(F.lit(1)).alias("_n"),
            *[F.avg(F.get(F.col("coords"), i)).alias(f"_m{i}") for i in range(dim)]]
    if previous is not None:
        cols.append((label != nearest(F.col("coords"), previous)["cluster_id"])
                    .cast("bigint").alias("_changed"))
        aggs.append(F.sum("_changed").alias("_changed"))
    rows = {r["_cid"]: r for r in points.select(*cols).groupBy("_cid").agg(*aggs).collect()}
    updated = []
    for c in centres:
        r = rows.get(c.cluster_id)
        if r is None:
            updated.append(Centre(c.cluster_id, 0, c.center))
        else:
            updated.append(Centre(c.cluster_id, int(r["_n"]),
                                  tuple(float(r[f"_m{i}"]) for i in range(dim))))
    changed = None if previous is None else sum(int(r["_changed"]) for r in rows.values())
    return updated, changed


def step(points: DataFrame, centres: Sequence[Centre]) -> list[Centre]:
    """Assign points to ``centres`` and return the new centres and member counts."""
    return _step(points, centres)[0]


def _persisted(points: DataFrame) -> DataFrame:
    return points.persist(StorageLevel.MEMORY_AND_DISK)


def fit(points: DataFrame, centres: Sequence[Centre], steps: int,
        history: Sequence[Sequence[Centre]] | None = None,
        on_iteration: Callable[[int, list[Centre]], None] | None = None
        ) -> list[list[Centre]]:
    """Run k-means to ``steps`` steps and return the centres of iterations 0..steps.

    ``history`` continues an earlier run that finished iterations
    0..len(history)-1; ``on_iteration`` is called with each new iteration
    before the next one starts (to save it).  The points are kept in memory
    across steps and released at the end.
    """
    done = [list(h) for h in history] if history else [
        [Centre(c.cluster_id, 0, c.center) for c in centres]]
    if not history and on_iteration is not None:
        on_iteration(0, done[0])
    if len(done) > steps:
        return done[: steps + 1]
    cached = _persisted(points)
    try:
        while len(done) <= steps:
            nxt = step(cached, done[-1])
            done.append(nxt)
            if on_iteration is not None:
                on_iteration(len(done) - 1, nxt)
    finally:
        cached.unpersist()
    return done


def fold_batch(points: DataFrame, saved: Sequence[Centre]) -> list[tuple[Centre, int]]:
    """Saved centres after a new batch of points, each with its number of new members.

    Every point joins the nearest saved centre. The new centre is the mean of
    all members so far, which the saved mean and count give without the
    earlier points.
    """
    folded = []
    for old, new in zip(saved, step(points, saved)):
        n = old.n_points + new.n_points
        mean = old.center if n == 0 else tuple(
            (a * old.n_points + b * new.n_points) / n for a, b in zip(old.center, new.center))
        folded.append((Centre(old.cluster_id, n, mean), new.n_points))
    return folded


def fit_until_stable(points: DataFrame, centres: Sequence[Centre],
                     max_steps: int = 100) -> tuple[int, list[Centre]]:
    """Steps until a step assigns every point as the step before, or ``max_steps``.

    Returns the number of steps run and the centres after the last one.
    """
    cached = _persisted(points)
    try:
        previous, current = None, [Centre(c.cluster_id, 0, c.center) for c in centres]
        for n in range(1, max_steps + 1):
            nxt, changed = _step(cached, current, previous)
            previous, current = current, nxt
            if changed == 0:
                return n, current
        return max_steps, current
    finally:
        cached.unpersist()


def history_frame(spark: SparkSession, history: Sequence[Sequence[Centre]]) -> DataFrame:
    """The centres of every iteration as ``iteration, cluster_id, n_points, center``."""
    rows = [(i, c.cluster_id, c.n_points, list(c.center))
            for i, centres in enumerate(history) for c in centres]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def history_from_frame(frame: DataFrame) -> list[list[Centre]]:
    """Rebuild the iterations 0..m of a history table; they must be contiguous."""
    rows = frame.select("iteration", "cluster_id", "n_points", "center").collect()
    by_iteration: dict[int, list[Centre]] = {}
    for r in rows:
        by_iteration.setdefault(int(r[0]), []).append(
            Centre(int(r[1]), int(r[2]), tuple(float(x) for x in r[3])))
    if sorted(by_iteration) != list(range(len(by_iteration))):
        raise ValueError("saved history is not a run of iterations 0..m")
    return [sorted(by_iteration[i], key=lambda c: c.cluster_id)
            for i in range(len(by_iteration))]


def squared_error(points: DataFrame, history: Sequence[Sequence[Centre]]) -> list[float]:
    """Sum of squared distances to the nearest centre, per iteration, in one pass."""
    sums = [F.sum(F.pow(nearest(F.col("coords"), centres)["distance"], 2)).alias(f"_s{i}")
            for i, centres in enumerate(history)]
    row = points.agg(*sums).first()
    return [float(row[f"_s{i}"] or 0.0) for i in range(len(history))]


def seed_centres(points: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` distinct valid points chosen uniformly by a seeded hash of their id.

    Depends only on the ids and the seed, not on partitioning.  Fails when
    there are fewer than ``k`` points.
    """
    chosen = (points.withColumn("_key", F.xxhash64(F.col("point_id"), F.lit(seed)))
              .orderBy("_key", "point_id").limit(k).collect())
    if len(chosen) < k:
        raise ValueError(f"only {len(chosen)} valid points for k = {k}")
    rows = [(i + 1, r["point_id"], 0, list(r["coords"])) for i, r in enumerate(chosen)]
    return points.sparkSession.createDataFrame(
        rows, "cluster_id int, point_id bigint, n_points bigint, center array<double>")


def _centre_table(centres: Sequence[Centre]) -> Column:
    # One literal, whatever the number of centres; repr keeps every digit.
    rows = json.dumps([{"cluster_id": c.cluster_id, "center": c.center} for c in centres])
    return F.from_json(F.lit(rows), "array<struct<cluster_id:int,center:array<double>>>")


def point_centre_table(points: DataFrame, centres: Sequence[Centre],
                       metric: str | Callable[[Column, Column], Column] = "euclidean"
                       ) -> DataFrame:
    """``point_id, cluster_id, distance`` for every point and every centre.

    ``metric`` is ``euclidean``, ``hamming`` (on sign patterns) or a function
    of two array Columns.  The centres travel inside the expression, so each
    point is paired with them by an ``inline`` in its own partition.
    """
    if metric == "euclidean":
        fn = euclidean
    elif metric == "hamming":
        def fn(a: Column, b: Column) -> Column:
            return hamming(sign_pattern(a), sign_pattern(b))
    else:
        fn = metric
    paired = points.select("point_id", "coords", F.inline(_centre_table(centres)))
    return paired.select("point_id", "cluster_id",
                         fn(F.col("coords"), F.col("center")).alias("distance"))
