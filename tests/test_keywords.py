"""Keywords of documents: exact scores from few shuffled rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from quarry.operators import text as operators
from quarry.operators.text import keywords


def _docs():
    # Made-up words: some in every text, some in a few, some in one; one id stands twice.
    rows = [(i % 59, " ".join(["all"] * (i % 4 + 1) + [f"few{i % 7}"] * (i % 3)
                              + [f"some{i % 20}", f"one{i}", f"one{i}x"][:i % 4])) for i in range(60)]
    return [*rows, (70, None), (71, "a b")]


def test_equals_scores_of_all_words(spark):
    words = defaultdict(Counter)
    for doc, text in _docs():
        words[doc].update(w for w in (text or "").split() if len(w) >= 3)
    spread = Counter(w for found in words.values() for w in found)
    expected = []
    for doc, found in words.items():
        best = sorted((-n * math.log((len(_docs()) + 1) / (spread[w] + 1)), w) for w, n in found.items())
        expected += [(doc, i, w, found[w], spread[w], pytest.approx(-s))
                     for i, (s, w) in enumerate(best[:3], 1)]
    got = keywords(spark.createDataFrame(_docs(), "doc_id long, text string"), k=3)
    assert [tuple(r) for r in got.orderBy("doc_id", "rank").collect()] == sorted(expected, key=lambda r: r[:2])


def test_words_are_counted_without_a_shuffle_of_their_own(spark):
    found = keywords(spark.createDataFrame(_docs(), "doc_id long, text string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(doc_id" in plan
    assert not [line for line in plan.splitlines()
                if "Exchange hashpartitioning(doc_id" in line and "word#" in line]


def test_longer_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    docs = spark.createDataFrame(_docs(), "doc_id long, text string")
    whole = keywords(docs).orderBy("doc_id", "rank").collect()
    monkeypatch.setattr(operators, "TEXT_PER_TASK", 20)
    found = keywords(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(doc_id#\w+, (\d+)\), REPARTITION", plan)]
    assert tasks == [-(-sum(len(text or "") for _, text in _docs()) // 20)]
    assert found.orderBy("doc_id", "rank").collect() == whole


def test_no_documents(spark):
    assert keywords(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
