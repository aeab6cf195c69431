"""Encode texts piece by piece with remembered results.

Byte-pair tokenizers first cut a text into pieces (words, numbers, runs of
other characters) and then encode each piece on its own. Pieces repeat a lot,
so a worker that remembers them calls the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ʯ"
_LATIN_NUMBERS = "0-9²³¹¼-¾"
#: Unicode white space; Python's own class also has U+001C to U+001F.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")
#: Rare scripts, whose letters differ between versions of Unicode.
_RARE = re.compile("[\U00010000-\U0001efff\U00020000-\U0010ffff]")


class Remembered(dict):
    """A dictionary that computes missing values, and starts anew when full."""

    def __init__(self, compute: Callable, first: dict | None = None, most: int = 300_000,
                 longest: int = 64):
        super().__init__(first or {})
        self._compute, self._first, self._most, self._longest = compute, first or {}, most, longest

    def __missing__(self, piece: str):
        value = self._compute(piece)
        if len(piece) <= self._longest:
            if len(self) >= self._most:
                self.clear()
                self.update(self._first)
            self[piece] = value
        return value


@lru_cache(maxsize=4)
def tokenizer_from(definition: str) -> Tokenizer:
    """The tokenizer that a JSON definition describes, one per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class PieceSplitter:
    """Cut texts into pieces as a tokenizer does.

    ``pattern`` names letters, numbers and white space as ``{L}``, ``{N}`` and
    ``{S}`` inside its character classes. Texts without characters beyond
    U+024F take a faster form of it.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, lower: bool = False):
        pattern = pattern.replace("{S}", _WHITE)
        self._latin = re.compile(
            pattern.replace("{L}", _LATIN).replace("{N}", _LATIN_NUMBERS)).findall
        self._full = regex.compile(
            pattern.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}")).findall
        self._normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._lower = lower
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def split(self, text: str) -> list[str] | None:
        """The pieces of ``text``; None if only the tokenizer itself can cut it.

        That is so for a text that spells a special token or uses rare scripts.
        """
        if any(s in text for s in self._special):
            return None
        if text.isascii() or not _BEYOND_LATIN.search(text):
            return self._latin(text.lower() if self._lower else text)
        return None if _RARE.search(text) else self._full(self._normalise(text))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the letters from
    U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from one piece to its ids in a byte-level vocabulary.

    Where tokens are numbered in the order of their merges, as they usually
    are, the numbers alone say which pair to merge next. A ranked encoder then
    gives the same ids several times faster than the tokenizer.
    """
    tokenizer, model = tokenizer_from(definition), json.loads(definition)["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    letters = byte_letters()
    if made != sorted(made) or not set(letters) <= set(model["vocab"]):
        return lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(letters.__getitem__, token)): i
             for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary
