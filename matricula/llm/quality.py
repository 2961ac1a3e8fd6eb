"""Score the quality of texts with random-indexing word vectors and a small neural network.

Every word has a sparse random index vector.  Its word vector is that index vector plus those
of the words around it in the training texts, so words used alike lie close together.  Words
outside the vocabulary share the vector of their form: which kinds of characters they have and
how they end.  A document is the mean of its word vectors; a network of two layers turns it
into a probability, whose temperature is fitted on texts that the training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.words import Words, mix, slices, split_words

DIMENSIONS, NONZERO = 64, 4
VOCABULARY, FORMS = 8192, 4096
AGAIN = VOCABULARY + FORMS
UNITS = AGAIN + 1

_KINDS = np.full(256, 32, np.uint8)
_KINDS[ord("a"):ord("z") + 1] = 1
_KINDS[ord("A"):ord("Z") + 1] = 2
_KINDS[ord("0"):ord("9") + 1] = 4
_KINDS[0x80:] = 8
_KINDS[[ord(c) for c in ".,;:'-"]] = 16
_SIGN = _KINDS >= 16


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs.

    The first layer is linear in the mean word vector, so ``vectors`` holds what each word
    adds to the hidden units; ``rest`` does the same for repeats, length and the constant.
    """

    vocabulary: np.ndarray
    vectors: np.ndarray
    rest: np.ndarray
    output: np.ndarray
    temperature: float


def _units(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """The vector number of each word: its own, or that of its form."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    kinds = np.bitwise_or.reduceat(_KINDS[words.data], words.starts).astype(np.uint64)
    last = words.data[words.ends - 1]
    before = words.data[np.maximum(words.ends - 2, words.starts)]
    ending = np.where(_SIGN[last], last.astype(np.uint64) + np.uint64(256) * (_SIGN[before] * before), 0).astype(np.uint64)
    forms = mix((kinds & np.uint64(63)) + (ending << np.uint64(8)) + np.uint64(1)) % np.uint64(FORMS)
    units = VOCABULARY + forms.astype(np.int64)
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == words.hashes, place, units) if len(vocabulary) else units


def _pooled(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean word vector, the shares of repeated words and its length."""
    words = split_words(data, offsets)
    sizes = np.diff(words.bounds)
    out = np.zeros((len(sizes), vectors.shape[1] + 2), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        at = words.bounds[full]
        each = vectors[_units(words, vocabulary)]
        again = np.append(False, words.hashes[1:] == words.hashes[:-1])
        again[at] = False
        out[full, :-2] = np.add.reduceat(each, at) / sizes[full, None]
        share = np.add.reduceat(again.astype(np.float32), at) / sizes[full]
        out[full, :-2] += share[:, None] * vectors[AGAIN]
        out[full, -2] = share
    out[:, -1] = np.log1p(sizes) / 10
    return out


def _context_vectors(texts: pa.Array, vocabulary: np.ndarray, seed: int) -> np.ndarray:
    """Word vectors from the index vectors of the two words on either side."""
    rng = np.random.default_rng(seed)
    places = rng.integers(0, DIMENSIONS, (UNITS, NONZERO))
    signs = rng.choice(np.array([-1.0, 1.0]), (UNITS, NONZERO))
    index = np.zeros((UNITS, DIMENSIONS))
    np.add.at(index, (np.arange(UNITS)[:, None], places), signs)
    total, seen = np.zeros(UNITS * DIMENSIONS), np.zeros(UNITS)
    for _, _, data, offsets in slices(texts):
        words = split_words(data, offsets)
        units = _units(words, vocabulary)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
        for step in (1, 2):
            near = text_of[step:] == text_of[:-step]
            for here, there in ((units[step:][near], units[:-step][near]), (units[:-step][near], units[step:][near])):
                cells = here[:, None] * DIMENSIONS + places[there]
                total += np.bincount(cells.ravel(), signs[there].ravel(), UNITS * DIMENSIONS)
                seen += np.bincount(here, minlength=UNITS)
    context = total.reshape(UNITS, DIMENSIONS) / np.maximum(seen, 1)[:, None]
    return (index + context).astype(np.float32)


def fit_quality(texts: pa.Array, labels: list[int], seed: int = 7, rounds: int = 400) -> QualityModel:
    """Fit the model to labelled texts (1: good, 0: bad)."""
    hashes = [split_words(data, offsets).hashes for _, _, data, offsets in slices(texts)]
    keys, n = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_counts=True)
    vocabulary = np.sort(keys[np.lexsort((keys, -n))[:VOCABULARY]])
    vectors = _context_vectors(texts, vocabulary, seed)
    rows = [_pooled(data, offsets, vocabulary, vectors) for _, _, data, offsets in slices(texts)]
    x = np.concatenate(rows) if rows else np.zeros((0, DIMENSIONS + 2), np.float32)
    y = np.array(labels, np.float32)
    spread = x.std(axis=0) if len(x) else np.ones(DIMENSIONS + 2, np.float32)
    scale = np.where(spread > 1e-3, spread, 1).astype(np.float32)
    x = np.hstack([x / scale, np.ones((len(x), 1), np.float32)])
    rng = np.random.default_rng(seed)
    aside = rng.random(len(x)) < 0.2
    hidden, output = _train(x[~aside], y[~aside], rng, rounds)
    temperature = _temperature(_logits(x[aside] @ hidden, output), y[aside])
    hidden[:-1] /= scale[:, None]
    return QualityModel(vocabulary, vectors @ hidden[:DIMENSIONS], hidden[DIMENSIONS:], output, temperature)


def _logits(inputs: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Log-odds from the inputs of the hidden units."""
    return np.hstack([np.tanh(inputs), np.ones((len(inputs), 1), np.float32)]) @ output


def quality_logits(data: np.ndarray, offsets: np.ndarray, model: QualityModel) -> np.ndarray:
    """Calibrated log-odds of good quality of texts that lie end to end."""
    x = _pooled(data, offsets, model.vocabulary, model.vectors)
    inputs = x[:, :-2] + x[:, -2:] @ model.rest[:2] + model.rest[2]
    return _logits(inputs, model.output).astype(np.float64) / model.temperature


def _train(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient descent (Adam) on the log loss, both classes weighing the same."""
    weights = [rng.normal(0, 0.1, (x.shape[1], 24)).astype(np.float32), np.zeros(25, np.float32)]
    if not len(x):
        return weights[0], weights[1]
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)) / len(y)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        middle = np.hstack([np.tanh(x @ weights[0]), np.ones((len(x), 1), np.float32)])
        error = (1 / (1 + np.exp(-np.clip(middle @ weights[1], -30, 30))) - y) * share
        back = error[:, None] * weights[1][:-1] * (1 - middle[:, :-1] ** 2)
        for i, slope in enumerate((x.T @ back + 1e-4 * weights[0], middle.T @ error + 1e-4 * weights[1])):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            pace = 0.02 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            weights[i] = (weights[i] - pace * means[i] / (np.sqrt(squares[i]) + 1e-8)).astype(np.float32)
    return weights[0], weights[1]


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels likeliest."""
    choices = np.geomspace(0.25, 8, 41)
    if not len(y):
        return 1.0
    sign = np.where(y == 1, 1, -1)
    return float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).sum()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row of ``docs``.

    The whole text counts.  Null, empty and blank texts get the score the network gives to a
    text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                chance = 1 / (1 + np.exp(-np.clip(quality_logits(data, offsets, m), -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], pa.array(chance)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, limit = shared.value, np.log(least / (1 - least))
        for batch in batches:
            # Small pieces, so that neither side holds a whole batch of texts twice.
            for first, end, data, offsets in slices(batch.column("text")):
                yield batch.slice(first, end - first).filter(pa.array(quality_logits(data, offsets, m) >= limit))

    return docs.mapInArrow(keep, docs.schema)
