"""Score texts for toxicity with a small recurrent network, trained in numpy.

A word enters as the sum of learned vectors for itself and for its character
trigrams, so inflected or joined forms of an abusive word look alike. A gated
recurrent network reads each window of words in both directions; attention
pools its states into one vector and a logistic output scores it. Windows
overlap and cover the whole text, and a text is as toxic as its worst window.

Labels are known for whole texts only. Training therefore follows the worst
window of each text: it should score high in a toxic text, low in a clean one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.rows import column, map_batches
from quarry.llm.shingles import mix
from quarry.sources.tables import read_table

WINDOW, STRIDE = 32, 24
BUCKETS, WIDTH, HIDDEN = 1 << 14, 16, 8
#: Labelled texts of each class that the network is trained on, at most.
TRAIN_ROWS = 1500
THRESHOLD = 0.7
_REMEMBERED = 100_000
_AT_ONCE = 1024


_TRIGRAM = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)
_NO_LETTER = re.compile(r"[^\w ]|_")


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of their character trigrams, and how many each word has.

    Punctuation is left out. A word's own bucket comes first; bucket 0 is
    never used.
    """
    text = _NO_LETTER.sub("", " " + " ".join(words) + " ")
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    letter = np.flatnonzero(data != 32)
    owner = np.cumsum(data == 32)[letter] - 1
    around = sum(data[letter + i - 1].astype(np.uint64) * _TRIGRAM[i] for i in range(3))
    sizes = np.bincount(owner, minlength=len(words)) + 1
    first = np.cumsum(sizes) - sizes
    whole = np.full(len(words), 1, np.uint64)
    if len(letter):
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(letter)) - np.repeat(begins, np.diff(begins, append=len(letter)))
        coded = mix(data[letter].astype(np.uint64) + place.astype(np.uint64) * np.uint64(256))
        whole[owner[begins]] = np.add.reduceat(coded, begins)
    buckets = np.empty(int(sizes.sum()), np.uint64)
    inner = np.ones(len(buckets), bool)
    inner[first] = False
    buckets[first], buckets[inner] = mix(whole, 1), mix(around, 2)
    return (buckets % np.uint64(BUCKETS - 1)).astype(np.int64) + 1, sizes


def text_windows(words: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text's word numbers, filled up with 0."""
    count = max(-(-(len(words) - WINDOW) // STRIDE), 0) + 1
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(words)] = words
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(inputs: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States (time, row, unit) of a gated recurrent layer over projected ``inputs``."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, trace = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
    for t, x in enumerate(inputs):
        a = h @ u
        gates = _sigmoid(x[:, :2 * HIDDEN] + a[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * a[:, 2 * HIDDEN:])
        trace.append((h, keep, reset, new, a[:, 2 * HIDDEN:]))
        h = new + keep * (h - new)
        states[t] = h
    return states, trace


def _run_back(grad: np.ndarray, trace: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of ``u``, given those of the states."""
    d_inputs, d_u = np.empty((*grad.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(u)
    later = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(grad) - 1, -1, -1):
        h, keep, reset, new, a = trace[t]
        dh = grad[t] + later
        d_new = dh * (1 - keep) * (1 - new * new)
        d_keep = dh * (h - new) * keep * (1 - keep)
        d_reset = d_new * a * reset * (1 - reset)
        d_a = np.concatenate((d_keep, d_reset, d_new * reset), 1)
        d_inputs[t] = np.concatenate((d_keep, d_reset, d_new), 1)
        d_u += h.T @ d_a
        later = dh * keep + d_a @ u.T
    return d_inputs, d_u


@dataclass
class Network:
    """The weights, by name."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)

        def table(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls({
            "embed": table(BUCKETS, WIDTH, scale=0.1),
            "w": table(WIDTH, 6 * HIDDEN, scale=0.3), "b": np.zeros(6 * HIDDEN, np.float32),
            "u_on": table(HIDDEN, 3 * HIDDEN, scale=0.3),
            "u_back": table(HIDDEN, 3 * HIDDEN, scale=0.3),
            "attend": table(2 * HIDDEN, HIDDEN, scale=0.3), "query": table(HIDDEN, scale=0.3),
            "out": table(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)})

    def score(self, projected: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log-odds of windows; ``projected`` is (time, row, gates), ``real`` marks words."""
        w = self.weights
        x = projected + w["b"]
        on, on_trace = _run(x[:, :, :3 * HIDDEN], w["u_on"])
        back, back_trace = _run(x[::-1, :, 3 * HIDDEN:], w["u_back"])
        states = np.concatenate((on, back[::-1]), 2)
        hidden = np.tanh(states @ w["attend"])
        raw = np.where(real, hidden @ w["query"], -1e9)
        weight = np.exp(raw - raw.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        return pooled @ w["out"] + w["bias"], (states, hidden, weight, pooled, on_trace, back_trace)

    def gradients(self, d_logit: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of all weights but the vectors, and of the projected words."""
        w = self.weights
        states, hidden, weight, pooled, on_trace, back_trace = kept
        d_pooled = d_logit[:, None] * w["out"]
        d_weight = (states * d_pooled).sum(2)
        d_raw = weight * (d_weight - (weight * d_weight).sum(0))
        d_hidden = d_raw[:, :, None] * w["query"] * (1 - hidden * hidden)
        d_states = weight[:, :, None] * d_pooled + d_hidden @ w["attend"].T
        d_on, u_on = _run_back(d_states[:, :, :HIDDEN], on_trace, w["u_on"])
        d_back, u_back = _run_back(d_states[::-1, :, HIDDEN:], back_trace, w["u_back"])
        d_x = np.concatenate((d_on, d_back[::-1]), 2)
        return {"b": d_x.sum((0, 1)), "u_on": u_on, "u_back": u_back,
                "attend": np.tensordot(states, d_hidden, ((0, 1), (0, 1))),
                "query": np.tensordot(d_raw, hidden, ((0, 1), (0, 1))),
                "out": d_logit @ pooled, "bias": d_logit.sum(keepdims=True)}, d_x


class _Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self._weights, self._rate, self._step = weights, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self._step += 1
        for k, g in gradients.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.01 * (g * g - self._square[k])
            mean = self._mean[k] / (1 - 0.9 ** self._step)
            square = self._square[k] / (1 - 0.99 ** self._step)
            self._weights[k] -= self._rate * mean / (np.sqrt(square) + 1e-8)


def train(texts: list[str], toxic: list[bool], epochs: int = 12, seed: int = 7) -> Network | None:
    """Fit a network to labelled texts; None unless both classes are there."""
    if len(set(toxic)) < 2:
        return None
    numbers: dict[str, int] = {}
    windows = [text_windows(np.array([numbers.setdefault(w, len(numbers) + 1)
                                      for w in t.lower().split()], np.int64)) for t in texts]
    flat, sizes = word_features(list(numbers))
    flat, sizes = np.concatenate(([0], flat)), np.concatenate(([1], sizes))
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    starts = np.searchsorted(owner, np.arange(len(windows)))
    every, labels = np.concatenate(windows), np.array(toxic, np.float32)

    network = Network.fresh(seed)
    w, rng = network.weights, np.random.default_rng(seed)
    adam = _Adam(w, rate=0.01)
    w["embed"][0] = 0
    for epoch in range(epochs):
        if epoch < 2:
            # Nothing is known yet: a few windows of every text stand for it.
            chosen = np.unique(np.concatenate([
                starts + rng.integers(0, 1 << 30, len(starts)) % [len(x) for x in windows]
                for _ in range(4)]))
        else:
            projected = np.add.reduceat(w["embed"][flat], first) @ w["w"]
            logits = np.concatenate([
                network.score(projected[every[i:i + _AT_ONCE].T], every[i:i + _AT_ONCE].T > 0)[0]
                for i in range(0, len(every), _AT_ONCE)])
            worst = np.lexsort((-logits, owner))[starts]
            other = starts + rng.integers(0, 1 << 30, len(starts)) % [len(x) for x in windows]
            chosen = np.unique(np.concatenate((worst, other[labels == 0])))
        rng.shuffle(chosen)
        for batch in np.array_split(chosen, max(len(chosen) // 128, 1)):
            words, place = np.unique(every[batch].T, return_inverse=True)
            place = place.reshape(WINDOW, -1)
            index = np.concatenate([flat[first[i]:first[i] + sizes[i]] for i in words])
            begin = np.cumsum(sizes[words]) - sizes[words]
            vectors = np.add.reduceat(w["embed"][index], begin)
            logit, kept = network.score((vectors @ w["w"])[place], every[batch].T > 0)
            error = (_sigmoid(logit) - labels[owner[batch]]) / len(batch)
            gradients, d_x = network.gradients(error.astype(np.float32), kept)
            d_words = np.zeros((len(words), 6 * HIDDEN), np.float32)
            np.add.at(d_words, place, d_x)
            gradients["w"] = vectors.T @ d_words
            gradients["embed"] = np.zeros_like(w["embed"])
            np.add.at(gradients["embed"], index, np.repeat(d_words @ w["w"].T, sizes[words], 0))
            gradients["embed"][0] = 0
            adam.update(gradients)
    return network


class Scorer:
    """Scores whole texts with a trained network, many windows at a time.

    What a word adds to the gates is kept for the next time; the memory for
    that is bounded.
    """

    def __init__(self, network: Network):
        self._network = network
        self._table = network.weights["embed"] @ network.weights["w"]
        self._numbers: dict[str, int] = {}
        self._rows = np.zeros((1, 6 * HIDDEN), np.float32)

    def _learn(self, words: set[str]) -> None:
        if len(self._numbers) > _REMEMBERED:
            self._numbers, self._rows = {}, self._rows[:1]
        new = [w for w in words if w not in self._numbers]
        if new:
            buckets, sizes = word_features(new)
            added = np.add.reduceat(self._table[buckets], np.cumsum(sizes) - sizes)
            self._numbers.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            self._rows = np.concatenate((self._rows, added))

    def scores(self, texts: list[str]) -> np.ndarray:
        """The highest window score of every text, 0 to 1; 0 for a blank one."""
        words = [t.lower().split() for t in texts]
        self._learn(set().union(*words))
        number = self._numbers.__getitem__
        windows = [text_windows(np.fromiter(map(number, w), np.int64, len(w))) for w in words]
        best = np.full(len(texts), -np.inf)
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in windows])
        every = np.concatenate(windows)
        for i in range(0, len(every), _AT_ONCE):
            part = every[i:i + _AT_ONCE].T
            logits = self._network.score(self._rows[part], part > 0)[0]
            np.maximum.at(best, owner[i:i + _AT_ONCE], np.where(part[0] > 0, logits, -np.inf))
        return _sigmoid(best)


def _grouped(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", rows: int = TRAIN_ROWS) -> Network | None:
    """Train on at most ``rows`` labelled texts of each class, the same ones every time.

    Null labels and texts are left out. None when a class has no text.
    """
    known = labels.select(column(id_col).alias("id"), column(label_col).alias("label"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows)
              for label in (0, 1)]
    sample = (docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
              .where(F.col("text").isNotNull()).join(chosen[0].unionAll(chosen[1]), "id")
              .select("text", "label").collect())
    sample.sort()
    return train([r["text"] for r in sample], [r["label"] == 1 for r in sample])


def score_texts(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score``, which replaces one of that name.

    Blank and null texts score 0, and so does every text without a network.
    """
    if network is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.select(*(column(c) for c in docs.columns if c != "score"))
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.scores(g) for g in _grouped(batch.column(place))]
            scores = pa.array(np.concatenate([np.empty(0), *found]), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, scores], names=[*batch.schema.names, "score"])

    out = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return map_batches(docs, score, out)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out for testing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = training_network(spark, data_dir)
    scored = score_texts(docs, network)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def training_network(spark: SparkSession, data_dir: str) -> Network | None:
    """A network fitted to the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit(read_table(spark, data_dir, "documents"), labels)
