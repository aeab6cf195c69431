"""Line de-duplication, secret scan, fingerprints and URL rules on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.llm import fingerprints, line_dedup, secrets, url_filter
from tests.helpers import assert_matches_sql, duck

LONG = "This footer stands on every page."


def test_lines_match_sql(spark, sf0001):
    assert_matches_sql(line_dedup.deduplicated_lines(spark, sf0001), duck(sf0001),
                       line_dedup.DEDUPLICATED_LINES_SQL)


def test_repeated_lines_stay_in_the_largest_id(spark):
    rows = [(1, f"a\n {LONG.upper()}\nb", "x"), (2, f"{LONG}\n{LONG}", None), (3, f"c\n{LONG}", "y"),
            (4, None, "z"), (5, "", "z"), (None, LONG, "null id"), (6, "short\nshort", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped string")
    kept = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {
        1: "a\nb", 2: "", 3: f"c\n{LONG}", 4: "", 5: "", None: "", 6: "short\nshort"}
    assert kept[2]["n_dropped"] == 2 and kept[4]["n_lines"] == 1
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_secret_spans(spark):
    # Made-up credentials.
    texts = [None, "", "é password: 'abcdefgh1' x", "token=short", "AKIA" + "B" * 12,
             "x " + "0123456789abcdef" * 2, "key qX7vT2mK9pLw4ZsB8nRc1yHd end",
             "12345678-9abc-4def-8123-456789abcdef", "secret=token:abcdefgh", "z" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: {k: [tuple(s)[:2] for s in v] for k, v in r[1].asDict().items() if v}
             for r in secrets.scan_secrets(docs).select("doc_id", "secrets").collect()}
    assert found[0] == found[1] == found[3] == found[7] == found[8] == found[9] == {}
    assert found[2] == {"assign": [(2, 22)]}
    assert found[4]["access"] == [(0, 16)]
    assert found[5]["hex"] == [(2, 34)]
    assert found[6] == {"entropy": [(4, 28)]}


def test_window_entropy_is_the_best_window(spark):
    rng = random.Random(1)
    symbols = "abcdef0123"
    values = ["".join(rng.choices(symbols, k=n)) for n in (3, 20, 21, 45)] + ["a" * 30]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", secrets.window_entropy(F.col("v"), symbols).alias("bits")).collect()
    for value, bits in rows:
        windows = [Counter(value[i:i + 20]) for i in range(len(value) - 19)]
        best = max((-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows), default=0)
        assert bits == pytest.approx(best, abs=1e-9)


def test_fingerprints_estimate_likeness(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    docs = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a"), 256).alias("a"),
        fingerprints.fingerprint(F.col("b"), 256).alias("b"))
    row = docs.select(fingerprints.resemblance(F.col("a"), F.col("b"), 256),
                      fingerprints.containment(F.col("a"), F.col("b"), 256),
                      fingerprints.distinct_shingles(F.col("a"), 256)).first()
    assert row[0] == pytest.approx(1 / 3, abs=0.12)
    assert row[1] == pytest.approx(1 / 2, abs=0.16)
    assert row[2] == pytest.approx(2000, rel=0.25)


def test_fingerprints_merge_across_parts(spark):
    parts = [("k", "a b c d e f"), ("k", "b c d e f g"), ("k", "a b c d e f"), (None, "x"), ("e", None)]
    merged = {r["key"]: r["fingerprint"] for r in fingerprints.merged_fingerprints(
        spark.createDataFrame(parts, "key string, text string"), "key").collect()}
    whole = spark.createDataFrame([("a b c d e f g",)], "t string").select(
        fingerprints.fingerprint(F.col("t"))).first()[0]
    assert merged["k"] == whole and set(merged) == {"k", None}


def test_edited_text_takes_its_tail_from_the_next_document(spark, sf0001):
    docs = [(r[0], r[1] or "") for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
            .select("doc_id", "text").orderBy("doc_id").collect()]
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(spark, sf0001).collect()}
    assert len(found) == len(docs)
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/#f", "http://example.com/de/",
            "http://b.net/fr/", "http://net/es/", "http://b.net/de/", "notexample.com/en/", None, ""]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    none = spark.createDataFrame([], "url string, bad boolean")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"])
             for r in url_filter.judge_urls(pages, none).collect()}
    assert found[urls[0]] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[urls[1]][2:] == ("example.com/en/", "block")
    assert found[urls[2]][2:] == ("com/", "allow")
    assert found[urls[3]][2:] == ("net/fr/", "block")
    assert found[urls[4]][2:] == ("net/es/", "block")
    assert found[urls[5]] == ("b.net", "/de/", None, "allow")
    assert found[urls[6]] == found[None] == found[""] == ("", "", None, "allow")


def test_mined_rules_need_the_combination(spark):
    rows = []
    for i in range(60):
        rows += [(f"http://shop.org/pills/{i}", True), (f"http://shop.org/shoes/{i}", False),
                 (f"http://news.org/pills/{i}", False)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    verdicts = {re.sub("[0-9]+", "", r["url"]): r["verdict"]
                for r in url_filter.judge_urls(labelled.select("url"), labelled).collect()}
    assert verdicts == {"http://shop.org/pills/": "block", "http://shop.org/shoes/": "allow",
                        "http://news.org/pills/": "allow"}


def _fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """The three fixed forms by plain regular expressions, by start and then by kind."""
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_forms_equal_plain_expressions(spark):
    # Made-up credentials, put together at random.
    rng = random.Random(4)
    pieces = ["token", "api_key", "PassWd", "=", ": ", "'", " ", "é", "\n", "😀", "AKIA", "A1B2C3D4E5F6",
              "0123abcd" * 4, "f", "secret=", "longvalue99", "short"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secrets.scan_secrets(docs).collect():
        found = [(s["start"], rank, kind, s["end"])
                 for rank, kind in enumerate(("assign", "access", "hex")) for s in row["secrets"][kind]]
        assert [(k, a, b) for a, _, k, b in sorted(found)] == _fixed_forms(row["text"])


def test_twenty_thousand_secrets_in_one_text(spark):
    # Made-up hexadecimal strings.
    text = " ".join(f"{i:032x}" for i in range(20_000))
    docs = spark.createDataFrame([(text,)], "text string")
    spans = docs.select(F.explode(secrets.find_spans(F.col("text"), secrets.HEX)).alias("s")).select("s.*")
    assert spans.count() == 20_000
    assert spans.where("start % 33 != 0 OR end != start + 32").isEmpty()


def test_rules_learned_from_host_rules_equal_counting(spark):
    urls = [f"http://a{i}.{host}/{part}/{i}" for i in range(40)
            for host, part in (("net", "fr"), ("com", "fr"), ("com", "de"), ("org", "fr"), ("io", "de"))]
    urls += [f"http://shop{i}.net/es/cart/{i}" for i in range(40)] + ["http://b.org/cart/1", None, ""]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    labelled = url_filter.labelled_by_host(pages)
    baskets = [(set(r["tokens"]), r["bad"]) for r in labelled.select(
        url_filter.url_tokens(F.col("url")).alias("tokens"), "bad").collect()]
    frequent = [t for t in set().union(*(b for b, _ in baskets))
                if sum(t in b and bad for b, bad in baskets) >= 20]
    expected = set()
    for n in range(1, len(frequent) + 1):
        for rule in combinations(sorted(frequent), n):
            verdicts = [bad for basket, bad in baskets if basket.issuperset(rule)]
            if sum(verdicts) >= 20 and sum(verdicts) >= 0.9 * len(verdicts):
                expected.add(rule)
    mined = url_filter.mine_rules(labelled, min_confidence=0.9).collect()
    assert {tuple(sorted(r["antecedent"])) for r in mined} == expected
    judged = url_filter.judge_urls(pages, labelled, min_confidence=0.9)
    verdicts = {r["url"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    assert verdicts["http://b.org/cart/1"] == (None, "block")
    assert verdicts["http://a1.org/fr/1"] == verdicts["http://a1.io/de/1"] == (None, "allow")
