"""Tokens, packing, personal data, near duplicates, decontamination and toxicity."""

import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import components, decontamination, packing, pii, shingles, similarity_join
from quarry.llm import token_counts, toxicity

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "It's  12 naïve\n\nÉTÉ x\x1c y", "<|endoftext|> a <|ENDOFTEXT|>", "日本語 Текст 12٣ 😀!",
       "İstanbul ΟΔΟΣ", "é ä", "x" * 3000, "same text", "same text"]


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(WORDS)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    count = token_counts.token_counter(spark, WORDS)
    for text, n in docs.select("text", count("text")).collect():
        assert n == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text


def test_packed_pieces_rebuild_every_document(spark):
    tokenizer = Tokenizer.from_file(BYTES)
    texts = ODD + ["A sentence. " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    pieces = packing.pack_documents(docs, BYTES, window=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own[:-1])]).tolist()
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(50):
        positions = np.cumsum([rng.randint(1, 5) for _ in range(9)])
        price = np.array([rng.randint(0, 9) for _ in positions])

        def cost(cuts):
            ends = [0, *(int(positions[c]) for c in cuts)]
            if any(b - a > 10 for a, b in zip(ends, ends[1:])):
                return 10 ** 9
            return sum(10 - (b - a) for a, b in zip(ends, ends[1:])) + int(sum(price[c] for c in cuts))

        every = [(*inner, 8) for n in range(9) for inner in combinations(range(8), n)]
        assert cost(packing.choose_cuts(positions, price, 10)) == min(map(cost, every))


@pytest.mark.parametrize("text, kind, found", [
    # Made-up contact data.
    ("mail jane.doe (at) mail dot example dot com now", "email", "jane.doe (at) mail dot example dot com"),
    ("jаne@exаmple.com", "email", "jаne@exаmple.com"),
    ("call +1 five five five, one two three four now", "phone", "+1 five five five, one two three four"),
    ("host 10 dot 0 dot 0 dot 1 end", "ip", "10 dot 0 dot 0 dot 1"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
    ("x 4111-1111-1111-1111", "card", "4111-1111-1111-1111"),
    ("call +1 - 2 - 3 - 4 - 5 - 6 - 7 - 8 now", "phone", "+1 - 2 - 3 - 4 - 5 - 6 - 7 - 8"),
    ("0" * 5000 + ".0.0.1", "ip", "0" * 5000 + ".0.0.1"),
])
def test_disguised_data_is_found_in_place(text, kind, found):
    assert [text[a:b] for a, b in pii.find_personal_data(text)[kind]] == [found]


@pytest.mark.parametrize("text", ["", "look at example.com", "one two three four", "256.1.1.1",
                                  "4111 1111 1111 1112", "a" * 200_000, "un deux trois de la"])
def test_clean_texts_have_no_personal_data(text):
    assert not any(pii.find_personal_data(text).values())


def test_long_tables_of_numbers_take_linear_time():
    # Made-up tables; one character beyond Latin starts the search for disguises.
    for end in ("", " 5a", " five"):
        text = "я " + "12 " * 100_000 + end
        start = time.process_time()
        assert not pii.find_personal_data(text)["phone"]
        assert time.process_time() - start < 5


def test_plain_data_equals_the_patterns():
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@-1 +", k=14))
        assert pii.plain_spans(text)["email"] == [m.span() for m in re.finditer(email, text)]


def test_shingles_follow_the_words():
    texts = ["a b c d e f", "A  b\tC d e", "b c d e f", "a b", "ab", None, " "]
    first, second, third, *rest = [h.tolist() for h in shingles.shingle_hashes(pa.array(texts))]
    assert [len(h) for h in (first, second, third, *rest)] == [2, 1, 1, 1, 1, 0, 0]
    assert first == second + third and rest[0] != rest[1]


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(n)] for n in (8, 40, 90)]
    texts = [None, "", "two words", "Two  WORDS"]
    for words in base:
        for _ in range(25):
            edited = list(words)
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = str(rng.randint(0, 9))
            texts.append(" ".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [np.unique(h) for h in shingles.shingle_hashes(pa.array(texts))]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a]) and len(sets[b]):
            shared = len(set(sets[a].tolist()) & set(sets[b].tolist()))
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r["doc_id"]: r for r in similarity_join.group_similar(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_a_link_is_found_although_every_hub_is_unlike_both_texts(spark):
    # Made-up words, chosen so that each signature of the first two texts is also one of a
    # text that shares more signatures and is similar to neither.
    w = [f"155w{i}" for i in range(8)]
    texts = [w[:7], w]
    for i in range(12):
        p, q, r, s, t, u, v, m, y, z = (f"{c}{i}" for c in "pqrstuvmyz")
        texts += [[*w[:6], y, z], [*w[2:6], y, z, p, q], [y, *w[1:7], z],
                  [r, y, *w[1:5], s, t], [u, v, *w[3:7], z, m]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similarity_join.group_similar(docs).collect()}
    assert found == {i: i for i in range(len(texts))} | {1: 0}


def test_texts_with_repeated_or_null_ids_are_linked(spark):
    one, two, three = ([f"{c}{i}" for i in range(60)] for c in "abc")
    rows = [(1, one), (1, two), (2, [*one, "x"]), (3, [*two, "x"]), (None, three), (4, [*three, "x"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    found = similarity_join.group_similar(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [
        (0, 4), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_signatures_of_the_same_classes_are_merged(spark):
    described = spark.createDataFrame(
        [(1, [10, 11, 12, 13]), (1, [10, 11]), (2, [10, 11, 12, 14]), (3, [12, 15])],
        "set_key long, signatures array<long>")
    found = similarity_join._candidates(described).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["signature"], set()).add((row["set_key"], row["weight"]))
    assert len(found) == 5
    assert sorted(map(sorted, groups.values())) == [[(1, 3), (2, 3)], [(1, 3), (2, 3), (3, 1)]]


def test_outlines_differ_no_more_than_the_sets():
    rng = np.random.default_rng(6)
    for size in (0, 1, 9, 300, 5000):
        values = rng.integers(0, 2 ** 64, size + 40, np.uint64)
        a, b = similarity_join.outline(values[:size]), similarity_join.outline(values[20:])
        assert len(a) == similarity_join.OUTLINE
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= 20 + 40


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(5)
    words = [str(rng.random()) for _ in range(5000)]
    item = " ".join(words[700:715])
    docs = spark.createDataFrame(
        [(1, " ".join(words)), (2, " ".join(words[:708])), (3, None), (4, ""), (5, item)],
        "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 9), (5, 9)}
    kept = decontamination.drop_contaminated(docs, items)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
    assert decontamination.contained_items(docs, items.limit(0)).collect() == []


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = toxicity.Network.fresh(1)
    inputs = rng.normal(size=(toxicity.WINDOW, 3, 6 * toxicity.HIDDEN)).astype(np.float32)
    real = np.ones(inputs.shape[:2], bool)
    real[20:, 1] = False
    _, kept = network.score(inputs, real)
    gradients, d_inputs = network.gradients(np.ones(3, np.float32), kept)
    for name in ("u_on", "u_back", "attend", "query", "out", "b"):
        weight, at = network.weights[name], (0,) * network.weights[name].ndim
        change = []
        for step in (0.01, -0.02):
            weight[at] += step
            change.append(float(network.score(inputs, real)[0].sum()))
        weight[at] += 0.01
        assert gradients[name][at] == pytest.approx((change[0] - change[1]) / 0.02, abs=2e-2), name
    assert d_inputs.shape == inputs.shape


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = {r["doc_id"]: r["toxic"] for r in
              spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = [r for r in toxicity.toxicity_report(spark, sf001).collect()
            if r["held_out"] and labels.get(r["doc_id"]) is not None]
    bad = [r["score"] for r in rows if labels[r["doc_id"]] == 1]
    good = [r["score"] for r in rows if labels[r["doc_id"]] == 0]
    assert np.mean([b > g for b in bad for g in good]) > 0.85


def test_scores_without_text_or_labels(spark):
    docs = spark.createDataFrame([(None, 5), ("", 6), ("a b", 7)], "text string, score int")
    assert {r["score"] for r in toxicity.score_texts(docs, None).collect()} == {0.0}
    network = toxicity.Network.fresh()
    scores = {r["text"]: r["score"] for r in toxicity.score_texts(docs, network).collect()}
    assert scores[None] == scores[""] == 0 < scores["a b"]
    assert toxicity.train(["a"], [True]) is None
    assert toxicity.score_texts(docs.limit(0), network).agg(F.count("*")).first()[0] == 0


def test_short_items_are_found_whenever_three_quarters_are_there(spark):
    rng = random.Random(8)
    items = [" ".join(f"i{n}w{k}" for k in range(n)) for n in range(1, 15) for _ in range(3)]
    docs = []
    for _ in range(400):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            words[rng.choice((0, -1))] = "other"
        docs.append(" ".join(["before"] * rng.randrange(4) + words + ["after"] * rng.randrange(9)))

    def parts(text: str, width: int) -> set[tuple]:
        words = text.split()
        return {tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)}

    expected = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            own = parts(item, 5)
            if 4 * len(own & parts(doc, min(5, len(item.split())))) >= 3 * len(own):
                expected.add((d, i))
    found = decontamination.contained_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_a_short_phrase_does_not_condemn_a_document(spark):
    docs = spark.createDataFrame([(1, "yes it is what we all say"), (2, "yes")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert [r["doc_id"] for r in kept] == [1]
