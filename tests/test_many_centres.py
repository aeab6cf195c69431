"""Skipping centres must not change which one is nearest."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.clustering import Centre, assign, collect_centres, seed_centres
from quarry.operators.many_centres import assign_to_many, group_centres
from quarry.sources.points import valid_points


def test_labels_equal_those_of_all_distances(spark, sf001):
    points = valid_points(spark.read.parquet(os.path.join(sf001, "points.parquet")))
    centres = collect_centres(seed_centres(points, 400, 3))
    found = assign_to_many(points, centres).cache()
    plain = assign(points, centres)
    assert found.count() == plain.count()
    assert found.drop("measured").exceptAll(plain).isEmpty()
    assert found.agg(F.avg("measured")).first()[0] < 400 / 4


def test_ties_and_repeated_centres_go_to_the_lowest_id(spark):
    centres = [Centre(i, 0, (x, 0.0)) for i, x in ((7, 1.0), (3, -1.0), (5, -1.0), (9, 40.0))]
    points = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [-1.0, 0.0]), (3, [39.0, 2.0])], "point_id long, coords array<double>")
    found = {r["point_id"]: r["cluster_id"] for r in assign_to_many(points, centres).collect()}
    assert found == {1: 3, 2: 3, 3: 9}


def test_one_centre_and_groups_hold_every_centre_once(spark):
    points = spark.createDataFrame([(1, [3.0, 4.0])], "point_id long, coords array<double>")
    row = assign_to_many(points, [Centre(2, 0, (0.0, 0.0))]).first()
    assert (row["cluster_id"], row["distance"]) == (2, 5.0)
    centres = [Centre(i, 0, (float(i % 7), float(i % 11))) for i in range(100)]
    members = [c.cluster_id for _, group in group_centres(centres) for _, c in group]
    assert sorted(members) == list(range(100))
