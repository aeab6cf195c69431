"""Alignment of two tokenizers against token ends compared one by one."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.pretokens import byte_letters

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  a  b ", "<|endoftext|> a <s> </s>", "日本語 Текст 12٣ 😀!", "x" * 3000, "a▁b",
       "é ä\n\n  \tq", "0" * 5000, "a\x00b", "=-" * 3000, "　 x", "it's 5 o'clock 12345", "same text",
       "same text", "A longer sentence, with Capitals and hyphen-ated words. " * 60]


def ends(tokens):
    place, found = 0, []
    for token in tokens:
        place += len(token)
        found.append(place)
    return found


def aligned(texts):
    """Per text: groups as pairs of id lists, or None without tokens."""
    a_model = Tokenizer.from_file(BYTES)
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=PIECES)
    letters, names = byte_letters(), {i: t for t, i in a_model.get_vocab().items()}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        spaced = " " + (text or "")
        a, b = a_model.encode(spaced, add_special_tokens=False).ids, b_model.encode(text or "")
        a_tokens, b_tokens = [bytes(letters[c] for c in names[i]) for i in a], [b_bytes(i) for i in b]
        if not text or b"".join(a_tokens) != spaced.encode() or b"".join(b_tokens) != spaced.encode():
            yield []
            continue
        a_ends, b_ends = ends(a_tokens), ends(b_tokens)
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        yield [([i for i, e in zip(a, a_ends) if low < e <= high],
                [i for i, e in zip(b, b_ends) if low < e <= high]) for low, high in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("most", [alignment.TABLE, 20])
def test_texts_equal_plain_alignment(spark, most):
    groups = list(aligned(ODD))
    links = [[(a, b) for own, other in g for a in own for b in other] for g in groups]
    n_docs = Counter(pair for own in links for pair in set(own))
    highest = {a: max(n for (x, _), n in n_docs.items() if x == a) for a, _ in n_docs}
    expected = []
    for i, (g, own) in enumerate(zip(groups, links)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
                         sum(n_docs[p] == highest[p[0]] for p in own), sum(n_docs[p] for p in own),
                         hashlib.sha256(spelled.encode()).hexdigest() if g else ""))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, row string")
    texts, pairs = alignment.align_tokens(docs.repartition(2), BYTES, PIECES, most=most)
    assert sorted(map(tuple, texts.collect())) == expected
    assert {(r["a"], r["b"]): r["n_docs"] for r in pairs.collect()} == n_docs


def test_no_rows(spark):
    texts, pairs = alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES)
    assert texts.collect() == [] and pairs.collect() == []
