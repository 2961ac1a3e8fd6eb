"""Score texts with a class-based bigram model whose classes are learnt by exchange clustering.

The probability of a word is that of its class after the class of the word before, times that
of the word within its class.  Exchange clustering forms the classes from the most frequent
words and the endings of all others.  Then every other word of the training texts moves to the
class that makes its own contexts likeliest; only unseen words keep the class of their ending.
Words, their counts and classes stay distributed; the driver holds frequent words and the
class statistics, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.words import Words, mix, slices, split_words
from matricula.plans.lineage import reliable_checkpoint

#: Words that form the classes one by one, groups of word endings, and classes.
OWN, ENDINGS, CLASSES = 768, 512, 48
UNITS = OWN + ENDINGS + 1
BORDER = UNITS - 1
#: Words whose counts and classes every task knows, 24 bytes each; others are looked up by a join.
FREQUENT = 1 << 18
#: Distinct keys that a task adds up before it passes them on; 16 bytes each.
HELD = 1 << 21


@dataclass(frozen=True)
class ClassModel:
    """Frequent words (sorted) with their counts and classes, the classes of endings, and log10 probabilities of classes."""

    keys: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    endings: np.ndarray
    steps: np.ndarray
    sizes: np.ndarray
    tokens: int
    words: int
    texts: int


def _keys(words: Words) -> np.ndarray:
    """A key for each word whose low bits are the group of its last three bytes."""
    ending = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        letter = np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0)
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
        ending = ending * np.uint64(257) + letter.astype(np.uint64)
    return words.hashes & ~np.uint64(ENDINGS - 1) | mix(ending) % np.uint64(ENDINGS)


def _places(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key lies in ``known`` (sorted), and whether it does."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return place, known[place] == keys


def _kinds(keys: np.ndarray, known: np.ndarray, kinds: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """What each word counts as: its own kind if it is among ``known``, else that of its ending."""
    place, found = _places(keys, known)
    other = endings[(keys & np.uint64(ENDINGS - 1)).astype(np.int64)]
    return np.where(found, kinds[place], other) if len(known) else other


def _sums(parts: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """Count equal keys over all parts of a task, within ``HELD`` distinct keys at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

    for part in parts:
        held.append(np.unique(part, return_counts=True))
        if sum(len(k) for k, _ in held) > HELD:
            held = [merged()]
            if len(held[0][0]) > HELD // 2:
                yield _counted(*held.pop(), name)
    if held:
        yield _counted(*merged(), name)


def _counted(keys: np.ndarray, counts: np.ndarray, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], [name, "n"])


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            yield _keys(split_words(data, offsets, fold_case=True))


def _with_borders(kinds: np.ndarray, bounds: np.ndarray, border: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (before, here) of consecutive kinds, with the border before and after each text."""
    here = np.insert(kinds, bounds[1:], border)
    return np.append(border, here[:-1]), here


def _pair_counts(texts: DataFrame, known: np.ndarray, kinds: np.ndarray, endings: np.ndarray, border: int) -> np.ndarray:
    """How often each kind follows each other one; the border is the last kind."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets, fold_case=True)
                before, here = _with_borders(_kinds(_keys(words), known, kinds, endings), words.bounds, border)
                yield (before * (border + 1) + here).astype(np.uint64)

    # At most (border + 1) ** 2 sums reach the driver.
    found = texts.mapInArrow(lambda it: _sums(pairs(it), "pair"), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((border + 1) ** 2)
    out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(border + 1, border + 1)


def _contexts(
    batches: Iterator[pa.RecordBatch], known: np.ndarray, kinds: np.ndarray, endings: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """How often each word has each class before it (contexts from 0) and after it (from ``CLASSES``)."""
    border = CLASSES - 1
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            words = split_words(data, offsets, fold_case=True)
            keys = _keys(words)
            before, here = _with_borders(_kinds(keys, known, kinds, endings), words.bounds, border)
            inner = here != border
            after = np.append(here[1:], border)
            distinct, place = np.unique(keys, return_inverse=True)
            place = place * (2 * CLASSES)
            found, n = np.unique(np.concatenate([place + before[inner], place + CLASSES + after[inner]]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct[found // (2 * CLASSES)].view(np.int64)), pa.array((found % (2 * CLASSES)).astype(np.int32)), pa.array(n)],
                ["word", "context", "n"])


def _likeliest(
    batches: Iterator[pa.RecordBatch], own: np.ndarray, kinds: np.ndarray, steps: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Each word with its count and the class that makes its contexts likeliest; ``own`` words keep theirs."""
    for batch in batches:
        lists = batch.column("contexts")
        each = lists.flatten()
        table = np.zeros((len(lists), 2 * CLASSES))
        table[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), each.field("context").to_numpy()] = each.field("n").to_numpy()
        before, after = table[:, :CLASSES], table[:, CLASSES:]
        n = before.sum(axis=1)
        chance = before @ steps[:, :-1] + after @ steps[:-1].T - n[:, None] * weights[:-1]
        place, found = _places(batch.column("word").to_numpy().view(np.uint64), own)
        kind = np.where(found, kinds[place], chance.argmax(axis=1)) if len(own) else chance.argmax(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n.astype(np.int64)), pa.array(kind.astype(np.int32))], ["word", "n", "kind"])


def _times_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Assign every unit to the class that makes the bigrams ``pairs`` likeliest, one at a time.

    The last unit, the border of texts, keeps the last class for itself.  Stops when a sweep
    moves nothing.
    """
    units = len(pairs)
    totals = pairs.sum(axis=1)
    of = np.empty(units, np.int64)
    of[np.argsort(-totals, kind="stable")] = np.arange(units) % (classes - 1)
    of[-1] = classes - 1
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    weight = member.T @ totals
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-totals[:-1], kind="stable"):
            if not totals[u]:
                continue
            old, self_pairs = of[u], pairs[u, u]
            ahead, behind = pairs[u] @ member, pairs[:, u] @ member
            ahead[old] -= self_pairs
            behind[old] -= self_pairs
            table[old] -= ahead
            table[:, old] -= behind
            table[old, old] -= self_pairs
            weight[old] -= totals[u]
            now = _times_log(table)
            rows, columns = _times_log(table + ahead) - now, _times_log(table + behind[:, None]) - now
            both = np.diag(table)
            gain = (
                rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
                + _times_log(both + ahead + behind + self_pairs) - np.diag(now)
                - 2 * (_times_log(weight + totals[u]) - _times_log(weight)))
            new = int(np.argmax(gain[:-1]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved += new != old
            of[u] = new
            member[u, old], member[u, new] = 0, 1
            table[new] += ahead
            table[:, new] += behind
            table[new, new] += self_pairs
            weight[new] += totals[u]
        if not moved:
            break
    return of


def _log_steps(table: np.ndarray) -> np.ndarray:
    """Smoothed log10 probabilities of a class after another."""
    overall = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + 5 * overall) / (table.sum(axis=1, keepdims=True) + 5))


def fit_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of ``texts (text)``, and all their words with counts and classes, ``(word, n, kind)``."""
    texts = texts.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(lambda it: _sums(_word_keys(it), "word"), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    own = np.sort(counts.orderBy(F.desc("n"), "word").limit(OWN).toArrow().column("word").to_numpy().view(np.uint64))
    pairs = _pair_counts(texts, own, np.arange(OWN), np.arange(OWN, BORDER), BORDER)
    class_of = exchange_classes(pairs, CLASSES)
    kinds, endings = class_of[:OWN], class_of[OWN:BORDER]
    member = np.eye(CLASSES)[class_of]
    table = member.T @ pairs @ member
    first_steps, weights = _log_steps(table), np.log10(table.sum(axis=0) + 1)
    contexts = (
        texts.mapInArrow(lambda it: _contexts(it, own, kinds, endings), "word long, context int, n long")
        .groupBy("word", "context").agg(F.sum("n").alias("n"))
        .groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("contexts"))
    )
    known = reliable_checkpoint(contexts.mapInArrow(
        lambda it: _likeliest(it, own, kinds, first_steps, weights), "word long, n long, kind int"))
    top = known.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    keys = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, number, of = keys[order], top.column("n").to_numpy()[order], top.column("kind").to_numpy()[order].astype(np.int64)
    table = _pair_counts(texts, keys, of, endings, CLASSES - 1)
    totals = known.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    # One more word in each class stands for the unseen ones.
    weight, distinct = np.full(CLASSES, 0.5), totals.column("words").to_numpy()
    weight[totals.column("kind").to_numpy()] += totals.column("n").to_numpy() + 0.5 * distinct
    ends = int(table[:, -1].sum())
    return ClassModel(
        keys, number, of, endings, _log_steps(table), np.log10(weight), int(table.sum()), int(distinct.sum()) + (ends > 0), ends), known


def _score(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """Everything but the share of rare words, which are named with the classes around them.

    ``around`` holds the class before a rare word and, times 64, the class after it, both plus one;
    0 stands for another rare word.
    """
    context = TaskContext.get()
    row = (context.partitionId() if context else 0) << 40
    border = CLASSES - 1
    for batch in batches:
        for first, end, data, offsets in slices(batch.column("text")):
            words = split_words(data, offsets, fold_case=True)
            keys = _keys(words)
            place, frequent = _places(keys, model.keys)
            kinds, logs = np.full(len(keys), -1), np.zeros(len(keys))
            kinds[frequent], logs[frequent] = model.kinds[place[frequent]], np.log10(model.counts[place[frequent]] + 0.5)
            before, here = _with_borders(kinds, words.bounds, border)
            chance = np.where((before >= 0) & (here >= 0), model.steps[before, here], 0) - np.where((here >= 0) & (here < border), model.sizes[here], 0)
            around = (before + 1 + 64 * (np.append(here[1:], border) + 1))[here < 0]
            starts = words.bounds[:-1] + np.arange(end - first)

            def sums(x: np.ndarray, bounds: np.ndarray = words.bounds) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(x))[bounds])

            rare = np.append(0, np.cumsum(~frequent))[words.bounds].astype(np.int32)
            n = end - first
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column("doc_id")[first:end], pa.array(np.diff(words.bounds) + 1),
                 pa.array(sums(frequent).astype(np.int64)), pa.array(sums(logs)), pa.array(np.add.reduceat(chance, starts)),
                 pa.ListArray.from_arrays(rare, keys[~frequent].view(np.int64)), pa.ListArray.from_arrays(rare, around.astype(np.int32))],
                ["row", "doc_id", "n_tokens", "frequent", "logs", "chance", "word", "around"])
            row += n


def _score_rare(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """What the rare words of each text add, given in their order with their counts and classes, if any."""
    for batch in batches:
        lists = batch.column("spots")
        each = lists.flatten()
        word, around = each.field("word").to_numpy().view(np.uint64), each.field("around").to_numpy()
        number = each.field("n").fill_null(0).to_numpy()
        ending = model.endings[(word & np.uint64(ENDINGS - 1)).astype(np.int64)]
        kind = np.where(number > 0, each.field("kind").fill_null(0).to_numpy(), ending)
        before, after = around % 64 - 1, around // 64 - 1
        before = np.where(before >= 0, before, np.append(0, kind[:-1]))
        chance = model.steps[before, kind] - model.sizes[kind] + np.where(after >= 0, model.steps[kind, after], 0)
        lengths = lists.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(np.add.reduceat(x, starts)) for x in ((number > 0).astype(np.int64), np.log10(number + 0.5), chance))],
            ["row", "rare_known", "rare_logs", "rare_chance"])


def score_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Log10 probabilities of all ``docs (doc_id, text)`` under the model learnt from ``texts``.

    Words are runs of characters other than ASCII white space, A-Z in lower case; one end
    follows the words of each text and counts as a token.  Returns, for every row, ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in ``texts``), ``train_tokens``, ``base_score``
    (each token by its own smoothed share) and ``score`` (the class model).  A null text is
    empty: it has its end only.
    """
    model, known = fit_classes(texts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = reliable_checkpoint(rows.mapInArrow(
        lambda it: _score(it, shared.value),
        "row long, doc_id long, n_tokens long, frequent long, logs double, chance double, word array<long>, around array<int>"))
    spots = scored.select("row", F.posexplode(F.arrays_zip("word", "around")).alias("at", "spot")).select("row", "at", "spot.*")
    rare = (
        spots.join(known, "word", "left").groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word", "around", "n", "kind"))).alias("spots"))
        .mapInArrow(lambda it: _score_rare(it, shared.value), "row long, rare_known long, rare_logs double, rare_chance double")
    )
    own_logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    each = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    ending = float(np.log10(model.texts + 0.5))
    return scored.drop("word", "around").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + int(model.texts > 0)).cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (own_logs + ending - F.col("n_tokens") * each).alias("base_score"),
        (own_logs + F.col("chance") + F.coalesce("rare_chance", F.lit(0.0))).alias("score"))
