"""Word counting: reference SQL on sf0.01, a hand-made corpus, and sketches."""

from __future__ import annotations

import os

import pytest

from quarry.operators import text
from quarry.plans import text as plan
from tests.helpers import assert_matches_sql, duck

CASES = [
    (plan.top_words, plan.TOP_WORDS_SQL),
    (plan.top_words_folded, plan.TOP_WORDS_FOLDED_SQL),
    (plan.word_counts, plan.WORD_COUNTS_SQL),
    (plan.text_token_counters, plan.TEXT_TOKEN_COUNTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck(sf001), sql)


def _corpus(spark):
    lines = ["The river's edge, the RIVER!", "well-known river; an ox 2024", "",
             "edge  of the map", "tab\tsep—dash “quoted” café"]
    return (spark.createDataFrame([(line,) for line in lines], "line string"),
            spark.createDataFrame([("the",), ("the",), ("",), ("map ",)], "word string"))


def test_small_corpus_folded(spark):
    lines, stop = _corpus(spark)
    got = {r.word: r.n for r in text.word_counts(lines, stop, fold_case=True).collect()}
    assert got == {"edge": 2, "river": 2, "rivers": 1, "wellknown": 1, "2024": 1,
                   "map": 1, "tab": 1, "sepdash": 1, "quoted": 1, "café": 1}


def test_small_corpus_case_sensitive(spark):
    lines, stop = _corpus(spark)
    got = {r.word: r.n for r in text.word_counts(lines, stop).collect()}
    assert got["The"] == 1 and got["RIVER"] == 1 and got["river"] == 1
    assert "the" not in got


def test_top_words_ranks_ties_by_word(spark):
    lines, stop = _corpus(spark)
    ranked = [tuple(r) for r in text.top_words(lines, stop, fold_case=True, k=3).collect()]
    assert ranked == [(1, "edge", 2), (2, "river", 2), (3, "2024", 1)]


def test_counters_add_up(spark, sf001):
    row = plan.text_token_counters(spark, sf001).first()
    total = plan.word_counts(spark, sf001).agg({"n": "sum"}).first()[0]
    assert row.n_kept == total and row.n_tokens >= row.n_kept


def test_approx_distinct_words_within_3_percent(spark, sf001):
    exact = plan.word_counts(spark, sf001).count()
    est = plan.approx_distinct_words(spark, sf001).first().words_estimate
    assert abs(est - exact) <= 0.03 * exact


def test_approx_top_words_bounds(spark, sf001):
    counts = {r.word: r.n for r in plan.word_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_estimate for r in plan.approx_top_words(spark, sf001).collect()}
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.0025 * total:
            assert word not in got
    for word, est in got.items():
        assert counts[word] <= est <= counts[word] + 0.001 * total


def test_job_writes_ranked_lines(spark, tmp_out, sf001):
    out = os.path.join(tmp_out, "ranked")
    stop_file = os.path.join(tmp_out, "stop.txt")
    with open(stop_file, "w") as fh:
        fh.write("\n".join(r.word for r in spark.read.parquet(
            os.path.join(sf001, "stop_words.parquet")).collect()))
    counts = plan.top_words_job(spark, os.path.join(sf001, "text_lines.parquet"), out,
                                [stop_file])
    lines = [r.value for r in spark.read.text(out).collect()]
    expected = [f"{r.rank}\t{r.word},{r.n}" for r in plan.top_words(spark, sf001).collect()]
    assert lines == expected
    assert counts["lines_read"] == spark.read.parquet(
        os.path.join(sf001, "text_lines.parquet")).count()
