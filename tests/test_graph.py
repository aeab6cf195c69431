"""Friend-list queries: reference SQL on sf0.01, a hand-made graph, and blocking."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.pairs import lists_within_groups, pairs_within_groups
from quarry.plans import graph as plan
from quarry.sources.sinks import read_pair_lists
from tests.helpers import assert_matches_sql, assert_same_rows, duck, spark_rows

CASES = [
    (plan.friend_edges, plan.FRIEND_EDGES_SQL),
    (plan.friend_adjacency, plan.FRIEND_ADJACENCY_SQL),
    (plan.common_friends, plan.COMMON_FRIENDS_SQL),
    (plan.common_friends_symmetric, plan.COMMON_FRIENDS_SYMMETRIC_SQL),
    (plan.common_friends_unmerged, plan.COMMON_FRIENDS_UNMERGED_SQL),
    (plan.one_way_friendships, plan.ONE_WAY_FRIENDSHIPS_SQL),
    (plan.friend_counts, plan.FRIEND_COUNTS_SQL),
    (plan.top_common_friend_pairs, plan.TOP_COMMON_FRIEND_PAIRS_SQL),
    (plan.friend_recommendations, plan.FRIEND_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck(sf001), sql)


def _lines(spark):
    rows = ["a, b c d", "b, c a", "c, a", "c, b", "d, a", "e, a",
            "f,", "g, ", "no comma here", "", "h,\tx  x h"]
    return spark.createDataFrame([("s", i, line) for i, line in enumerate(rows)],
                                 "source string, line_no bigint, line string")


def test_small_graph_common_friends(spark):
    edges = graph.friend_edges(_lines(spark))
    got = {(r.person_a, r.person_b): r.common for r in graph.common_friends(edges).collect()}
    assert got == {("a", "b"): ["c"], ("a", "c"): ["b"], ("b", "c"): ["a"],
                   ("b", "d"): ["a"], ("c", "d"): ["a"]}


def test_small_graph_symmetric(spark):
    edges = graph.symmetric_edges(graph.friend_edges(_lines(spark)))
    got = {(r.person_a, r.person_b): r.common for r in graph.common_friends(edges).collect()}
    for pair in [("b", "e"), ("c", "e"), ("d", "e")]:
        assert got[pair] == ["a"]


def test_self_and_repeated_friends_dropped(spark):
    edges = {tuple(r) for r in graph.friend_edges(_lines(spark)).collect()}
    assert ("h", "x") in edges and ("h", "h") not in edges
    assert not any(p in ("f", "g") for p, _ in edges)


def test_unmerged_does_not_pair_across_lines(spark):
    got = {(r.person_a, r.person_b) for r in graph.common_friends_by_line(_lines(spark)).collect()}
    # c lists a and b on different lines, so (a, b) is not paired through c.
    merged = {(r.person_a, r.person_b): r.common
              for r in graph.common_friends(graph.friend_edges(_lines(spark))).collect()}
    assert ("a", "b") in merged and ("a", "b") not in got


def test_blocked_pairs_equal_plain_self_join(spark):
    members = spark.createDataFrame(
        [("big", f"m{i:03d}") for i in range(60)] + [("small", "x"), ("small", "y")],
        "g string, m string")
    blocked = pairs_within_groups(members, ["g"], "m", block=7)
    plain = (members.alias("l").join(members.alias("r"), "g")
             .where("l.m < r.m").selectExpr("g", "l.m AS a", "r.m AS b"))
    assert_same_rows(spark_rows(blocked), spark_rows(plain))
    assert blocked.count() == 60 * 59 // 2 + 1


def test_job_round_trip(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "pairs")
    merged = os.path.join(tmp_out, "merged")
    seen = plan.common_friends_job(spark, os.path.join(sf001, "friend_lines.parquet"), out,
                                   merged)
    assert seen["lines_read"] == spark.read.parquet(
        os.path.join(sf001, "friend_lines.parquet")).count()
    back = read_pair_lists(spark, out)
    assert_same_rows(spark_rows(back), spark_rows(plan.common_friends(spark, sf001)))
    firsts = [(r.value.split("\t")[0]) for r in spark.read.text(out).collect()]
    keys = [tuple(x[1:-1].split(",")) for x in firsts]
    assert keys == sorted(keys)
    saved = plan.read_merged_lists(spark, merged)
    assert_same_rows(spark_rows(saved), spark_rows(plan.friend_edges(spark, sf001)))
    lists = {r.person: r.friends for r in plan.friend_adjacency(spark, sf001).collect()}
    rebuilt: dict[str, list[str]] = {}
    for r in saved.collect():
        rebuilt.setdefault(r.person, []).append(r.friend)
    assert {p: sorted(f) for p, f in rebuilt.items()} == lists


def test_edges_job_reads_files_as_one_input(spark, sf001, tmp_out):
    lines = spark.read.parquet(os.path.join(sf001, "friend_lines.parquet"))
    parts = []
    for i, source in enumerate(r.source for r in lines.select("source").distinct().collect()):
        path = os.path.join(tmp_out, "lists", f"part{i}")
        lines.where(lines.source == source).select("line").write.text(path)
        parts.append(path)
    out = os.path.join(tmp_out, "edges")
    seen = plan.friend_edges_job(spark, parts, out)
    assert seen["lines_read"] == lines.count()
    assert_same_rows(spark_rows(spark.read.parquet(out)),
                     spark_rows(plan.friend_edges(spark, sf001)))


def test_small_blocks_give_the_same_pairs_on_real_lists(spark, sf001):
    edges = plan.friend_edges(spark, sf001)
    small = pairs_within_groups(edges, ["person"], "friend", block=16)
    default = pairs_within_groups(edges, ["person"], "friend")
    assert_same_rows(spark_rows(small), spark_rows(default))


def test_lists_hold_every_pair_once_in_few_rows(spark):
    members = spark.createDataFrame(
        [("big", f"m{i:03d}") for i in range(60)] + [("small", "x"), ("small", "y")],
        "g string, m string")
    whole = lists_within_groups(members, ["g"], "m")
    assert whole.count() == 2
    blocked = lists_within_groups(members, ["g"], "m", block=7)
    assert blocked.where(F.size("these") > 30).isEmpty()
    plain = members.join(members.withColumnRenamed("m", "n"), "g")
    for lists in (whole, blocked):
        pairs = (lists.select("g", F.explode("these").alias("m"), "those")
                 .select("g", "m", F.explode("those").alias("n")))
        assert_same_rows(spark_rows(pairs), spark_rows(plain))


@pytest.mark.parametrize("query,sql", [CASES[2], CASES[4], CASES[8]],
                         ids=["merged", "unmerged", "recommendations"])
def test_popular_people_are_dealt_pair_by_pair(spark, sf0001, monkeypatch, query, sql):
    monkeypatch.setattr(graph, "POPULAR", 12)
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 300)
    assert_matches_sql(query(spark, sf0001), duck(sf0001), sql)


def test_lines_are_numbered_across_packed_files(spark, sf0001, tmp_out, monkeypatch):
    monkeypatch.setattr(graph, "POPULAR", 12)
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 300)
    out = os.path.join(tmp_out, "pairs")
    plan.common_friends_job(spark, os.path.join(sf0001, "friend_lines.parquet"), out,
                            os.path.join(tmp_out, "merged"), compression="gzip")
    assert sum(name.endswith(".txt.gz") for name in os.listdir(out)) > 1
    got = plan.read_pair_lines(spark, out).orderBy("position").collect()
    pairs = plan.common_friends(spark, sf0001).orderBy("person_a", "person_b").collect()
    assert [tuple(r) for r in got] == [
        (i, f"[{p.person_a},{p.person_b}]\t[{','.join(p.common)}]") for i, p in enumerate(pairs, 1)]


def test_partners_travel_as_text_and_keep_odd_names(spark):
    # Made-up names with characters that mean something in JSON or in a list line.
    names = ["Ann, Lee", 'quo"te', "back\\slash", "new\nline", "[x]", "null", "007", "Zoë", "李雷", " "]
    edges = spark.createDataFrame([(o, n) for o in ("o1", 'o"2') for n in names],
                                  "person string, friend string")
    found = graph.common_friends(edges)
    assert "to_json" in found._jdf.queryExecution().analyzed().toString()
    got = {(r.person_a, r.person_b): r.common for r in found.collect()}
    assert got == {(a, b): ['o"2', "o1"] for a in names for b in names if a.encode() < b.encode()}


def test_short_lists_are_made_without_a_join(spark):
    members = spark.createDataFrame([("g", 2, "x"), ("g", 2, "y"), (None, 1, "z")],
                                    "g string, n int, m string")
    found = lists_within_groups(members, ["g"], "m", size_col="n")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Join") == 1
    assert [tuple(r) for r in found.collect()] == [("g", ["x", "y"], ["x", "y"])]


def test_friendships_are_mirrored_after_the_shuffle(spark):
    rows = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "a"), ("d", "d"), (None, "a"), (None, None)]
    found = graph.symmetric_edges(spark.createDataFrame(rows, "person string, friend string"))
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.columns == ["person", "friend"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == {*rows, *((b, a) for a, b in rows)}
