"""K-means and distance tables: reference SQL, a hand-made line of points, laws."""

from __future__ import annotations

import os

import pytest

from quarry.functions import vectors as V
from quarry.operators import clustering as km
from quarry.plans import clustering as plan
from quarry.sources.sinks import read_centres, read_labelled_points
from tests.helpers import assert_matches_sql, duck

CASES = [
    (plan.point_rejects, plan.POINT_REJECTS_SQL),
    (plan.nearest_centre, plan.NEAREST_CENTRE_SQL),
    (plan.point_centre_distances, plan.POINT_CENTRE_DISTANCES_SQL),
    (plan.hamming_distances, plan.HAMMING_DISTANCES_SQL),
    (plan.kmeans_history, plan.KMEANS_HISTORY_SQL),
    (plan.kmeans_labels, plan.KMEANS_LABELS_SQL),
    (plan.kmeans_labels_previous, plan.KMEANS_LABELS_PREVIOUS_SQL),
    (plan.kmeans_step, plan.KMEANS_STEP_SQL),
    (plan.cluster_sse, plan.CLUSTER_SSE_SQL),
    (plan.centre_shift, plan.CENTRE_SHIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck(sf001), sql)


def _line_points(spark):
    rows = [(i + 1, [x, 0.0]) for i, x in enumerate([0.0, 2.0, 4.0, 10.0, 12.0])]
    return spark.createDataFrame(rows, "point_id bigint, coords array<double>")


def test_line_of_points_history(spark):
    start = [km.Centre(1, 0, (0.0, 0.0)), km.Centre(2, 0, (2.0, 0.0))]
    history = km.fit(_line_points(spark), start, 3)
    got = [[(c.n_points, round(c.center[0], 9)) for c in it] for it in history]
    assert got == [[(0, 0.0), (0, 2.0)], [(1, 0.0), (4, 7.0)],
                   [(2, 1.0), (3, round(26 / 3, 9))], [(3, 2.0), (2, 11.0)]]


def test_final_and_previous_labels_differ(spark):
    start = [km.Centre(1, 0, (0.0, 0.0)), km.Centre(2, 0, (2.0, 0.0))]
    points = _line_points(spark)
    history = km.fit(points, start, 2)
    final = [r.cluster_id for r in km.assign(points, history[-1]).orderBy("point_id").collect()]
    prev = [r.cluster_id for r in km.assign(points, history[-2]).orderBy("point_id").collect()]
    assert final == [1, 1, 1, 2, 2] and prev == [1, 1, 2, 2, 2]


def test_empty_cluster_keeps_centre(spark):
    start = [km.Centre(1, 0, (0.0, 0.0)), km.Centre(2, 0, (1000.0, 0.0))]
    new = km.step(_line_points(spark).where("point_id <= 2"), start)
    assert new[1] == km.Centre(2, 0, (1000.0, 0.0)) and new[0].n_points == 2


def test_tie_goes_to_lowest_id(spark):
    start = [km.Centre(2, 0, (1.0, 0.0)), km.Centre(1, 0, (-1.0, 0.0))]
    pts = spark.createDataFrame([(1, [0.0, 0.0])], "point_id bigint, coords array<double>")
    assert km.assign(pts, sorted(start, key=lambda c: c.cluster_id)).first().cluster_id == 1


def test_sse_never_rises(spark, sf001):
    sse = [r.sse for r in plan.cluster_sse(spark, sf001).orderBy("iteration").collect()]
    assert all(b <= a + 1e-6 for a, b in zip(sse, sse[1:]))


def test_converged_is_a_fixed_point(spark, sf001):
    conv = plan.kmeans_converged(spark, sf001)
    steps = conv.first().iteration
    centres = km.collect_centres(conv)
    again = km.step(plan._points(spark, sf001), centres)
    for a, b in zip(again, sorted(km.collect_centres(conv), key=lambda c: c.cluster_id)):
        assert max(abs(x - y) for x, y in zip(a.center, b.center)) < 1e-9
    assert 1 <= steps <= 100


def test_seed_centres_repeatable_and_distinct(spark, sf001):
    a = plan.kmeans_seed_centres(spark, sf001).collect()
    b = km.seed_centres(plan._points(spark, sf001).repartition(3), 5, plan.SEED).collect()
    assert [r.point_id for r in a] == [r.point_id for r in b]
    assert len({r.point_id for r in a}) == 5


def test_seed_centres_fail_when_too_few(spark):
    with pytest.raises(ValueError):
        km.seed_centres(_line_points(spark), 6, 1)


def test_vector_functions(spark):
    row = spark.range(1).select(
        V.add(V.zeros(0), V.zeros(2)).alias("ident"),
        V.add(V.zeros(2), V.zeros(3)).alias("unequal"),
        V.divide(V.scale(V.zeros(2), 2.0), 0.0).alias("div0"),
        V.hamming(V.sign_pattern(V.zeros(2)), V.sign_pattern(V.scale(V.zeros(2), 1.0)))
        .alias("ham")).first()
    assert row.ident == [0.0, 0.0] and row.unequal is None
    assert row.div0 == [None, None] and row.ham == 0.0
    with pytest.raises(Exception):
        spark.range(1).select(V.euclidean(V.zeros(2), V.zeros(3))).collect()


def test_job_saves_iterations_and_resumes(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "km")
    points_path = os.path.join(sf001, "points.parquet")
    centres_path = os.path.join(sf001, "seed_centres.parquet")
    plan.kmeans_job(spark, points_path, centres_path, 1, out)
    done = plan.kmeans_job(spark, points_path, centres_path, 3, out)
    saved = km.history_from_frame(read_centres(spark, os.path.join(out, "centres")))
    assert saved == done
    full = km.fit(plan._points(spark, sf001), plan._seeds(spark, sf001), 3)
    assert saved == full
    labelled = read_labelled_points(spark, os.path.join(out, "labelled"))
    assert labelled.count() == plan._points(spark, sf001).count()


def test_job_refuses_other_inputs(spark, sf0001, tmp_out):
    out = os.path.join(tmp_out, "km")
    points = os.path.join(sf0001, "points.parquet")
    centres = os.path.join(sf0001, "seed_centres.parquet")
    plan.kmeans_job(spark, points, centres, 1, out)
    moved = os.path.join(tmp_out, "moved")
    spark.read.parquet(points).limit(50).write.parquet(moved)
    with pytest.raises(ValueError, match="other points"):
        plan.kmeans_job(spark, moved, centres, 2, out)


def test_many_centres_match_a_plain_calculation(spark):
    points = [(i, [float(i % 37), float(i % 11)]) for i in range(300)]
    centres = [km.Centre(i, 0, (i * 0.1, 40 - i * 0.1)) for i in range(400)]
    found = {r["point_id"]: r["cluster_id"] for r in km.assign(
        spark.createDataFrame(points, "point_id long, coords array<double>"), centres).collect()}
    for i, (x, y) in points:
        assert found[i] == min(centres, key=lambda c: (
            ((x - c.center[0]) ** 2 + (y - c.center[1]) ** 2) ** 0.5, c.cluster_id)).cluster_id


def test_steps_until_stable(spark):
    # Worked by hand: the second step moves point 2 to the first centre, and the
    # third confirms all labels.
    points = spark.createDataFrame(
        [(1, [0.0]), (2, [1.0]), (3, [4.0]), (4, [9.0])], "point_id long, coords array<double>")
    steps, centres = km.fit_until_stable(points, [km.Centre(1, 0, (0.0,)), km.Centre(2, 0, (1.0,))])
    assert [c.center for c in centres] == [(0.5,), (6.5,)]
    assert steps == 3
