"""Score the toxicity of texts with averaged subword embeddings and a linear softmax.

A passage of a few words is the mean of the embeddings of its character n-grams, so a
misspelt or inflected word still shares most of its vectors with the word it comes from.
Embeddings and softmax are trained together.  Labels are known for whole documents only, and
a few words make a document toxic, so training looks for the most suspicious passage of each
document and learns from that; a document scores as its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.words import slices, split_words

BUCKETS, DIMENSIONS = 1 << 17, 8
GRAMS = (3, 4, 5)
PASSAGE = 12

_LETTERS = np.arange(1, 257, dtype=np.uint32)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_LETTERS[[0x20, *range(0x09, 0x0E)]] = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds that each n-gram adds to its passage, and the line from a document's worst
    passage to its own log-odds."""

    weights: np.ndarray
    slope: float
    start: float


class Passages:
    """Character n-grams of texts, grouped into passages of ``PASSAGE`` words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        words = split_words(data, offsets, fold_case=True)
        sizes = np.diff(words.bounds)
        inside = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], sizes)
        first = np.flatnonzero(inside % PASSAGE == 0)
        self.starts = words.starts[first]
        #: Text ``i`` has the passages ``bounds[i]`` to ``bounds[i + 1]``.
        self.bounds = np.searchsorted(first, words.bounds)
        n = len(data)
        letters = np.zeros(n + max(GRAMS), np.uint32)
        letters[1:n + 1] = _LETTERS[data]
        # N-grams begin at the byte before a word at the earliest and end at the one after it.
        left = np.zeros(n + 1, np.int64)
        left[words.starts] = words.ends - words.starts
        ends = np.zeros(n, np.int64)
        if len(words.starts):
            ends[words.starts] = np.diff(words.ends, prepend=0)
            ends = np.cumsum(ends)
        room = ends - np.arange(n)
        self.grams = []
        for size in GRAMS:
            code = np.zeros(n, np.uint32)
            for k in range(size):
                code = code * np.uint32(0x01000193) + letters[k:k + n]
            code = (code ^ np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(15)
            # From the byte before this one, ``size`` bytes must end by the word's end plus one.
            code[(room + 2 < size) | (room <= 0)] = 0
            self.grams.append(code.astype(np.int32))

    def means(self, weights: np.ndarray) -> np.ndarray:
        """The mean weight of each passage's n-grams; n-gram 0 stands for none."""
        if not len(self.starts):
            return np.zeros(0, np.float32)
        total = sum(np.add.reduceat(weights[g], self.starts) for g in self.grams)
        count = sum(np.add.reduceat((g > 0).astype(np.float32), self.starts) for g in self.grams)
        return total / np.maximum(count, 1)

    def bag(self, passage: int) -> np.ndarray:
        first = self.starts[passage]
        end = self.starts[passage + 1] if passage + 1 < len(self.starts) else len(self.grams[0])
        grams = np.concatenate([g[first:end] for g in self.grams])
        return grams[grams > 0]


def _worst(passages: Passages, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each text, the highest passage mean and its passage; -1 where there is none."""
    means = passages.means(weights)
    texts = len(passages.bounds) - 1
    best, place = np.full(texts, np.nan, np.float32), np.full(texts, -1)
    for i in range(texts):
        a, b = passages.bounds[i], passages.bounds[i + 1]
        if b > a:
            place[i] = a + int(np.argmax(means[a:b]))
            best[i] = means[place[i]]
    return best, place


def fit_toxicity(texts: pa.Array, labels: list[int], seed: int = 11, turns: int = 4) -> ToxicityModel:
    """Fit the model to labelled texts (1: toxic, 0: not)."""
    y = np.array(labels, np.int64)
    parts = [(first, end, Passages(data, offsets)) for first, end, data, offsets in slices(texts)]
    # To begin with, an n-gram weighs as its share of toxic documents has it.
    held = np.ones((2, BUCKETS))
    for first, _, part in parts:
        cuts = np.append(part.starts, len(part.grams[0]))[part.bounds] if len(part.starts) else None
        for i in range(len(part.bounds) - 1):
            if cuts is not None and part.bounds[i + 1] > part.bounds[i]:
                seen = np.unique(np.concatenate([g[cuts[i]:cuts[i + 1]] for g in part.grams]))
                held[y[first + i], seen] += 1
    weights = np.log(held[1] / (y == 1).sum().clip(1)) - np.log(held[0] / (y == 0).sum().clip(1))
    weights = np.maximum(weights, 0).astype(np.float32)
    weights[0] = 0
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS + 1, 2), np.float32)
    others: list[tuple[np.ndarray, int]] = []
    for turn in range(turns):
        bags = list(others)
        for first, _, part in parts:
            for i, place in enumerate(_worst(part, weights)[1]):
                if place >= 0:
                    bags.append((part.bag(place), int(y[first + i])))
                    if not y[first + i]:
                        a, b = part.bounds[i], part.bounds[i + 1]
                        others.append((part.bag(int(rng.integers(a, b))), 0))
        embeddings, softmax = _train(bags, embeddings, softmax, rng)
        weights = embeddings @ (softmax[:-1, 1] - softmax[:-1, 0])
        weights[0] = 0
    worst = np.concatenate([_worst(part, weights)[0] for _, _, part in parts]) if parts else np.zeros(0)
    return ToxicityModel(weights, *_line(worst, y))


def _train(bags, embeddings, softmax, rng, epochs: int = 12, batch: int = 64):
    """Stochastic gradient descent with per-weight rates on embeddings and softmax together."""
    squares = [np.full(BUCKETS, 1e-6, np.float32), np.full_like(softmax, 1e-6)]
    order = np.arange(len(bags))
    for _ in range(epochs):
        rng.shuffle(order)
        for start in range(0, len(order), batch):
            some = [bags[i] for i in order[start:start + batch] if len(bags[i][0])]
            if not some:
                continue
            sizes = np.array([len(g) for g, _ in some])
            grams, y = np.concatenate([g for g, _ in some]), np.array([v for _, v in some])
            cuts = np.append(0, np.cumsum(sizes)[:-1])
            mean = np.hstack([np.add.reduceat(embeddings[grams], cuts) / sizes[:, None], np.ones((len(some), 1), np.float32)])
            logits = mean @ softmax
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(some)), y] -= 1
            slope = mean.T @ chance / len(some)
            each = np.repeat(chance @ softmax[:-1].T / sizes[:, None], sizes, axis=0)
            keys, place = np.unique(grams, return_inverse=True)
            change = np.stack([np.bincount(place, each[:, d], len(keys)) for d in range(DIMENSIONS)], axis=1)
            squares[0][keys] += (change**2).mean(axis=1)
            squares[1] += slope**2
            embeddings[keys] -= (0.2 * change / np.sqrt(squares[0][keys])[:, None]).astype(np.float32)
            softmax -= (0.2 * slope / np.sqrt(squares[1])).astype(np.float32)
    return embeddings, softmax


def _line(worst: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and start of a logistic curve from worst passages to labels, by Newton's method."""
    use = np.isfinite(worst)
    x, y = worst[use].astype(np.float64), y[use]
    if not len(x) or y.min() == y.max():
        return 1.0, 0.0
    centre, spread = x.mean(), max(x.std(), 1e-6)
    x = np.stack([(x - centre) / spread, np.ones(len(x))], axis=1)
    # Smoothed targets keep the curve finite when the classes are apart.
    goal = np.where(y == 1, 1 - 1 / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    w = np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (chance - goal))
        w -= step * min(1, 2 / max(np.abs(step).max(), 1e-9))
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, for every row of ``docs``.

    Every passage of the whole text counts.  Null, empty and blank texts have no passage and
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                worst, _ = _worst(Passages(data, offsets), m.weights)
                odds = np.clip(worst.astype(np.float64) * m.slope + m.start, -500, 500)
                chance = np.where(np.isnan(worst), 0.0, 1 / (1 + np.exp(-odds)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], pa.array(chance)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")
