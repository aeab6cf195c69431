"""Hash the word shingles of many texts at once.

Words are separated by ASCII white space and compared with A-Z lower-cased. A
shingle is five words in a row; a text of one to four words has one shingle,
all of it. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20)).integers(0, 2 ** 64, 512, np.uint64) | np.uint64(1)
_BYTE = _RANDOM[:256].copy()
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_PLACE = _RANDOM[256:256 + WORDS]
_STEP = _RANDOM[300]
#: Bytes of text that are hashed in one go, unless a single text is longer.
_CHUNK = 1 << 20


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit numbers; another ``seed`` scatters them independently."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in ``data``, several texts end to end."""
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    inner = text_starts[text_starts < len(data)]
    first[inner] = ~space[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.full(int(place.max()) + 1, _STEP, np.uint64)
    powers[0] = 1
    values = _BYTE[data[starts[0]:]] * np.multiply.accumulate(powers)[place]
    return mix(np.add.reduceat(values, starts - starts[0])), starts


def _chunk_shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, starts = _word_hashes(data, bounds[:-1])
    edges = np.searchsorted(starts, bounds)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    joined = sum(padded[i:i + len(words)] * _PLACE[i] for i in range(width))
    joined = mix(joined) if len(words) else words
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if 0 < b - a < width:
            yield mix(np.sum(words[a:b] * _PLACE[:b - a], keepdims=True))
        else:
            yield joined[a:max(b - width + 1, a)]


def shingle_hashes(texts: pa.Array, width: int = WORDS) -> Iterator[np.ndarray]:
    """The shingle hashes of every text, in order and with repeats; none for a null.

    Shingles have ``width`` words, at most five.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + _CHUNK)) - 1, first + 1)
        last = min(last, len(texts))
        bounds = offsets[first:last + 1]
        yield from _chunk_shingles(data[bounds[0]:bounds[-1]], bounds - bounds[0], width)
        first = last
