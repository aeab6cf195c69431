"""Ranked search against scores computed term by term in plain Python."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from quarry.llm import ranked_search
from quarry.sources.tables import read_table

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return _TERM.findall((text or "").translate(_LOWER))


def ranked(docs, items, k=20):
    docs = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, counts in docs:
            norm = 75 + 25 * sum(counts.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * norm))
                        for t in terms(text) if t in counts)
            if score:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_terms_follow_the_pattern():
    texts = ["A b-c_D", None, "", "é1 ünï,x\x00y", "...", "AB ab aB"]
    found = [h.tolist() for h in ranked_search.term_hashes(pa.array(texts))]
    assert [len(f) for f in found] == [len(terms(t)) for t in texts]
    assert len(set(found[-1])) == 1


def test_documents_equal_plain_scores(spark, sf0001):
    docs, items = (read_table(spark, sf0001, t).collect() for t in ("documents", "benchmark"))
    expected = ranked([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items])
    got = ranked_search.ranked_documents(spark, sf0001)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected


def test_bounds_lose_no_document(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(words[min(int(rng.expovariate(0.12)), 59)] for _ in range(rng.randint(0, 40))))
            for i in range(1500)]
    docs += [(5000, "w1 " * 70_000), (5001, None), (5002, docs[7][1]), (5003, docs[7][1])]
    items = [(f"q{j}", " ".join(rng.choices(words, k=rng.randint(1, 9)))) for j in range(40)]
    items += [("none", "unknown"), ("null", None), ("twice", "w3 w3 W9")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
              spark.createDataFrame(items + items[-1:], "item_id string, text string"))
    monkeypatch.setattr(ranked_search, "QUERIES", 15)
    for k in (1, 7):
        got = ranked_search.search_index(ranked_search.build_index(frames[0]), frames[1], k)
        assert sorted(map(tuple, got.collect())) == ranked(docs, items, k)


@pytest.mark.parametrize("docs, items", [([], [("a", "b")]), ([(1, "b")], []), ([(1, None)], [("a", "b")])])
def test_nothing_to_find(spark, docs, items):
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = ranked_search.search_index(index, spark.createDataFrame(items, "item_id string, text string"))
    assert found.collect() == []
