"""Reports on purchases, influence, keywords and cell history, and jobs that read text files."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions import vectors
from quarry.operators import clustering as km
from quarry.operators import graph as graph_ops
from quarry.operators import text as text_ops
from quarry.plans import activity, cells, classify, clustering, graph, text
from quarry.sources import points as pts
from quarry.sources.sinks import read_centres, write_csv_rows
from quarry.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("query,sql", [
    (activity.bought_together, activity.BOUGHT_TOGETHER_SQL),
    (activity.interest_conversion, activity.INTEREST_CONVERSION_SQL),
    (cells.cell_history, cells.CELL_HISTORY_SQL),
    (text.top_words_lines, text.TOP_WORDS_LINES_SQL),
    (clustering.kmeans_centre_files, clustering.KMEANS_HISTORY_SQL),
    (activity.profile_reader, activity.PROFILE_READER_SQL),
    (activity.seller_ranking_csv, activity.SELLER_RANKING_CSV_SQL),
    (activity.item_ranking_lines, activity.ITEM_RANKING_LINES_SQL),
    (activity.seller_buyer_growth, activity.SELLER_BUYER_GROWTH_SQL),
    (activity.item_recommendations, activity.ITEM_RECOMMENDATIONS_SQL),
    (graph.friend_circles, graph.FRIEND_CIRCLES_SQL),
    (text.word_index, text.WORD_INDEX_SQL),
    (cells.cell_range_scan, cells.CELL_RANGE_SCAN_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, sf0001, query, sql):
    assert_matches_sql(query(spark, sf0001), duck(sf0001), sql)


def test_influence_equals_plain_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "idle")]
    people = sorted({p for e in edges for p in e})
    out = Counter(a for a, _ in edges)
    score = dict.fromkeys(people, 1 / len(people))
    for _ in range(3):
        idle = sum(score[p] for p in people if not out[p])
        score = {p: 0.15 / 5 + 0.85 * (sum(score[a] / out[a] for a, b in edges if b == p) + idle / 5)
                 for p in people}
    got = graph_ops.influence(spark.createDataFrame(edges, "person string, friend string"), 3)
    rows = {r.person: r for r in got.collect()}
    assert rows["a"].n_listed_by == 2 and rows["d"].n_listed_by == 0
    assert {p: r.score for p, r in rows.items()} == pytest.approx(score)


def test_influence_of_nobody(spark):
    assert graph_ops.influence(spark.createDataFrame([], "person string, friend string")).isEmpty()


def test_influence_moves_scores_but_not_lists(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "person string, friend string")
    scores = graph_ops.friend_counts(edges).withColumn("score", F.lit(1.0))
    lists = graph_ops.lists_in_place(edges)
    got = graph_ops.passed_on(lists, scores.hint("merge"))
    assert {r.person: r.received for r in got.collect()} == {"a": 2.0, "b": 1.0}
    above_lists = got._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
    lists.unpersist()
    # The one exchange adds up what each person received.
    assert "SortMergeJoin" in above_lists and above_lists.count("Exchange hashpartitioning") == 1


def test_keywords(spark):
    docs = spark.createDataFrame([(1, "Red fox, red fox: hen"), (2, "fox cow an"), (3, None)],
                                 "doc_id bigint, text string")
    rows = text_ops.keywords(docs, k=2).orderBy("doc_id", "rank").collect()
    assert [(r.doc_id, r.rank, r.word, r.n, r.df) for r in rows] == [
        (1, 1, "red", 2, 1), (1, 2, "hen", 1, 1), (2, 1, "cow", 1, 1), (2, 2, "fox", 1, 2)]
    assert rows[0].score == pytest.approx(2 * math.log(4 / 2))


def test_upserts_leave_other_files_alone(spark):
    schema = "row_key string, family string, qualifier string, value string, version bigint"
    name = f"cells_{uuid.uuid4().hex[:8]}"
    cells.create_table(spark, name, {"Home": 1})
    first = spark.createDataFrame([("r1", "Home", "Town", "Old", 1), ("r2", "Pet", "Cat", "x", 1)], schema)
    second = spark.createDataFrame([("r1", "Home", "Town", "New", 2)], schema)
    cells.upsert(spark, name, first)
    before = set(spark.table(name).inputFiles())
    cells.upsert(spark, name, second)
    assert before < set(spark.table(name).inputFiles())
    cells.upsert(spark, name, first)
    assert [r.value for r in cells.table_cells(spark, name).collect()] == ["New"]
    assert spark.table(f"{name}_rejects").count() == 1
    cells.compact(spark, name, f"{name}_new")
    assert_same_rows(spark_rows(cells.table_cells(spark, f"{name}_new")), [("r1", "Home", "Town", "New", 2)])
    cells.drop_table(spark, name)
    cells.drop_table(spark, f"{name}_new")


def test_reports_are_the_same_from_text_files(spark, sf0001, tmp_out):
    lines = os.path.join(sf0001, "activity_lines.parquet")
    files = os.path.join(tmp_out, "lines")
    spark.read.parquet(lines).select("line").repartition(3).write.text(files)
    outs = [os.path.join(tmp_out, x) for x in ("table", "text")]
    counts = [activity.shopping_report_job(spark, path, out) for path, out in zip((lines, files), outs)]
    assert counts[0] == counts[1] and counts[0]["dropped"] > 0
    reports = [activity.read_shopping_report(spark, out) for out in outs]
    assert_same_rows(*map(spark_rows, reports))
    items = reports[0].where("report = 'items'").select("rank", "code", "n")
    assert_same_rows(spark_rows(items), spark_rows(activity.popular_items(spark, sf0001)))


def test_unlabelled_buyers_are_scored(spark, sf001, tmp_out):
    features, labels, out = (os.path.join(tmp_out, x) for x in ("features", "labels", "out"))
    classify.features_job(spark, os.path.join(sf001, "activity_lines.parquet"), features)
    known = read_table(spark, sf001, "pair_labels").select("user_id", "seller_id", "label")
    write_csv_rows(known, labels)
    weights = classify.score_unlabelled_job(spark, features, labels, out)
    scores = spark.read.parquet(f"{out}/scores")
    wanted = (classify.user_seller_features(spark, sf001)
              .where("action2 > 0 AND age_range IS NOT NULL")
              .join(known, ["user_id", "seller_id"], "left_anti"))
    margin = sum((F.col(c) * w for c, w in zip(classify.clf.FEATURES, weights)), F.lit(0.0))
    assert_same_rows(spark_rows(scores.select("user_id", "seller_id", "margin")),
                     spark_rows(wanted.select("user_id", "seller_id", margin)))


def test_points_from_text_files(spark, tmp_out):
    points, start, out = (os.path.join(tmp_out, x) for x in ("points", "start", "out"))
    lines = ["0,0", "0,0", " 2 ,-0", "1,2,3", "nan,1", "10,1e0", "x,1", "12,1"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(points)
    spark.createDataFrame([("1,7,0,0",), ("2,0,9,1",)], "value string").write.text(start)
    clustering.kmeans_text_job(spark, points, start, 1, out, dim=2)
    centres = read_centres(spark, f"{out}/centres").orderBy("iteration", "cluster_id").collect()
    assert [(c.cluster_id, c.n_points) for c in centres] == [(1, 7), (2, 0), (1, 3), (2, 2)]
    assert centres[3].center == [11.0, 1.0]
    labelled = sorted(r.value for r in spark.read.text(f"{out}/labelled").collect())
    assert labelled == sorted(["0,0\t1", "0,0\t1", " 2 ,-0\t1", "10,1e0\t2", "12,1\t2"])
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted((r.line_no, r.line) for r in rejects) == [(4, "1,2,3"), (5, "nan,1"), (7, "x,1")]


def test_restarts_mark_the_best_run(spark, sf0001):
    rows = clustering.kmeans_restarts(spark, sf0001).collect()
    errors = {r.run: r.sse for r in rows}
    assert {r.run for r in rows if r.best} == {min(errors, key=errors.get)}
    n_points = pts.valid_points(read_table(spark, sf0001, "points")).count()
    assert all(sum(r.n_points for r in rows if r.run == run) == n_points for run in errors)


def _line_points(spark, *values):
    return spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(values)],
                                 "point_id bigint, coords array<double>")


def test_folding_a_batch_gives_the_mean_of_all_members(spark):
    seeds = [km.Centre(1, 0, (0.0,)), km.Centre(2, 0, (10.0,)), km.Centre(3, 0, (99.0,))]
    first = [c for c, _ in km.fold_batch(_line_points(spark, 1, 2, 9), seeds)]
    folded = km.fold_batch(_line_points(spark, 3, 11, 13), first)
    assert [(c.n_points, new, c.center) for c, new in folded] == [
        (3, 1, (2.0,)), (3, 2, (11.0,)), (0, 0, (99.0,))]


def test_steps_until_nothing_changes(spark):
    # Step 1 moves the second centre to 22/3, step 2 takes 1 away from it, step 3 changes nothing.
    steps, centres = km.fit_until_stable(
        _line_points(spark, 0, 1, 10, 11), [km.Centre(1, 0, (0.0,)), km.Centre(2, 0, (1.0,))])
    assert steps == 3 and [c.center for c in centres] == [(0.5,), (10.5,)]


def test_vector_arithmetic(spark):
    a, b = F.array(F.lit(1.0), F.lit(-2.0)), F.array(F.lit(3.0), F.lit(5.0))
    row = spark.range(1).select(vectors.add(a, b), vectors.scale(a, 3.0), vectors.divide(b, 2.0)).first()
    assert list(row) == [[4.0, 3.0], [3.0, -6.0], [1.5, 2.5]]


def test_forecast_uses_no_later_day(spark, sf001):
    log, info = (read_table(spark, sf001, t) for t in ("user_log", "user_info"))
    flat = activity.act.attach_profiles(log, info)
    examples = classify.clf.purchase_examples(flat, "1001")
    early = classify.clf.purchase_examples(flat.where("time_stamp < '1001'"), "1001")
    assert_same_rows(spark_rows(examples.drop("label")), spark_rows(early.drop("label")))
    assert early.where("label = 1").isEmpty() and not examples.where("label = 1").isEmpty()

    learnt = classify.clf.purchase_examples(flat, "0901", "1001")
    weights = classify.clf.fit_logistic(learnt)
    margins = learnt.select("label", classify.clf.margin(weights).alias("m")).collect()
    loss = sum(math.log1p(math.exp(-r.m if r.label else r.m)) for r in margins) / len(margins)
    assert loss < math.log(2)
    forecast = classify.repeat_buyer_forecast(spark, sf001)
    expected = classify.clf.forecast(examples, weights)
    assert_same_rows(spark_rows(forecast), spark_rows(expected))


def test_shorter_kmeans_run_shows_only_its_iterations(spark, sf0001, tmp_out):
    for steps in (3, 1):
        clustering.kmeans_job(spark, f"{sf0001}/points.parquet", f"{sf0001}/seed_centres.parquet", steps, tmp_out)
        found = read_centres(spark, f"{tmp_out}/centres").select("iteration").distinct().collect()
        assert sorted(r.iteration for r in found) == list(range(steps + 1))


def test_buyer_reports_from_sql(spark, sf0001, tmp_out):
    log = read_table(spark, sf0001, "user_log")
    log.write.option("header", True).csv(f"{tmp_out}/log")
    activity.register_buyer_reports(spark, f"{tmp_out}/log", read_table(spark, sf0001, "profile_lines"),
                                    f"{tmp_out}/profiles")
    got = spark.sql("SELECT * FROM known_buyers('age') UNION ALL SELECT * FROM known_buyers('gender')")
    assert_same_rows(spark_rows(got), duck(sf0001).execute(activity.BUYER_REPORT_SQL).fetchall())
    assert spark.sql("SELECT * FROM known_buyers('other')").isEmpty()
