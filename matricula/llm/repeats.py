"""Find and remove long passages that occur more than once in a corpus.

The words of all texts form a de Bruijn graph whose edges are runs of a few words.  To keep
the graph small, only anchors enter it: the runs with the smallest hash inside some window.
Equal windows have equal anchors, so no repeat is lost.  An anchor that occurs twice and is
always followed by the same words up to the next anchor has one way on, and such paths are
compacted: the whole stretch is as repeated as its anchors.  Only windows that reach over a
branch are looked up themselves, by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.keyfilter import key_bits, may_have
from matricula.llm.words import Words, mix, runs, slices, split_words, stretches
from matricula.plans.lineage import reliable_checkpoint

EDGE = 8
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_BORDER = np.uint64(0x5851F42D4C957F2D)


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive keys."""
    best, reach = keys, 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:len(best) - step], best[step:])
        reach += step
    return best


def _edge_keys(words: Words) -> np.ndarray:
    """The hash of the ``EDGE`` words from each word on; the largest number where a text ends."""
    keys = np.full(len(words.hashes), _NONE)
    found, at = runs(words.hashes, words.bounds, EDGE)
    keys[at] = found
    return keys


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the edges that are the least of some window of ``window`` words."""
    n, width = len(words.hashes), window - EDGE + 1
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = _edge_keys(words)
    least = _window_minima(keys, width)[:n - window + 1]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    least = np.where(np.arange(len(least)) + window <= last[:len(least)], least, 0)
    # A place is an anchor if the greatest of the minima of its windows is its own key.
    padded = np.zeros(n + width - 1, np.uint64)
    padded[width - 1:width - 1 + len(least)] = least
    greatest = ~_window_minima(~padded, width)
    at = np.flatnonzero((greatest == keys) & (keys != _NONE))
    return at, keys[at]


def _anchor_rows(
    batches: Iterator[pa.RecordBatch], window: int, wanted: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Anchors with the hashes of their sides, or the places of those that may be ``wanted``."""
    for batch in batches:
        for first, _, data, offsets in slices(batch.column("text")):
            words = split_words(data, offsets)
            at, keys = anchors(words, window)
            text = np.searchsorted(words.bounds, at, "right") - 1
            if wanted is None:
                yield _record(anchor=keys.view(np.int64), **_sides(words, at, text))
            else:
                keep = may_have(wanted, keys)
                at, keys, text = at[keep], keys[keep], text[keep]
                rows = batch.column("row_key").take(pa.array(first + text))
                yield _record(anchor=keys.view(np.int64), row_key=rows, place=(at - words.bounds[text]).astype(np.int32))


def _sides(words: Words, at: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """For each anchor, hashes of the words up to the next and from the previous anchor."""
    if not len(at):
        return {"ahead": np.zeros(0, np.int64), "behind": np.zeros(0, np.int64)}
    start, end = words.bounds[text], words.bounds[text + 1]
    final = np.append(text[1:] != text[:-1], True)
    initial = np.append(True, final[:-1])
    ahead = stretches(words.hashes, at, np.where(final, end, np.append(at[1:], 0) + EDGE))
    ahead = np.where(final, mix(ahead ^ _BORDER), ahead)
    behind = np.append(np.uint64(0), ahead[:-1])
    behind[initial] = mix(stretches(words.hashes, start[initial], at[initial] + EDGE) ^ _BORDER)
    return {"ahead": ahead.view(np.int64), "behind": behind.view(np.int64)}


def _record(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _paths(places: np.ndarray, ahead: np.ndarray, behind: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the compacted path through each repeated anchor of a text of ``n`` words."""
    starts, ends = places.copy(), places + EDGE
    for i in range(len(places)):
        if behind[i]:
            starts[i] = starts[i - 1] if i else 0
    for i in range(len(places) - 1, -1, -1):
        if ahead[i]:
            ends[i] = ends[i + 1] if i + 1 < len(places) else n
    return starts, ends


def _judge(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Per text, starts of windows known to repeat, and windows that must be looked up."""
    for batch in batches:
        keys, known, open_at, open_keys = batch.column("row_key"), [], [], []
        for first, end, data, offsets in slices(batch.column("text")):
            words = split_words(data, offsets)
            edges = _edge_keys(words)
            for i in range(end - first):
                spots = batch.column("spots")[first + i].values
                a, b = words.bounds[i], words.bounds[i + 1]
                places = np.array(spots.field("place"), np.int64)
                places, order = np.unique(places, return_index=True)
                ahead = spots.field("ahead").to_numpy(zero_copy_only=False)[order]
                behind = spots.field("behind").to_numpy(zero_copy_only=False)[order]
                starts, ends = _paths(places, ahead, behind, int(b - a))
                view = np.lib.stride_tricks.sliding_window_view(edges[a:b], window - EDGE + 1)[:b - a - window + 1]
                own = view.argmin(axis=1) + np.arange(len(view))
                spot = np.minimum(np.searchsorted(places, own), len(places) - 1)
                repeated = places[spot] == own
                at = np.arange(len(view))
                inside = repeated & (starts[spot] <= at) & (at + window <= ends[spot])
                ask = np.flatnonzero(repeated & ~inside)
                known.append(np.flatnonzero(inside).astype(np.int32))
                open_at.append(ask.astype(np.int32))
                open_keys.append(stretches(words.hashes[a:b], ask, ask + window).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array([_spans(k, window) for k in known], pa.list_(pa.int32())),
             pa.array(open_at, pa.list_(pa.int32())), pa.array(open_keys, pa.list_(pa.int64()))],
            ["row_key", "spans", "open_at", "open_keys"])


def _spans(starts: np.ndarray, window: int) -> np.ndarray:
    """Start, end, start, end ... of the words that windows at ascending ``starts`` cover."""
    if not len(starts):
        return np.zeros(0, np.int32)
    gap = np.flatnonzero(np.diff(starts) > window)
    return np.stack([np.append(starts[0], starts[gap + 1]), np.append(starts[gap], starts[-1]) + window], 1).ravel().astype(np.int32)


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans, starts in zip(*(batch.column(c) for c in ("text", "spans", "starts")), strict=True):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for a, b in np.array(spans.as_py() or [], np.int64).reshape(-1, 2):
                keep[a:b] = False
            for a in starts.as_py() or ():
                keep[a:a + window] = False
            total.append(len(words))
            removed.append(int(len(words) - keep.sum()))
            kept.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words occurring more than once.

    Words are runs of characters other than ASCII white space, compared as they are.  A run
    repeats when the same words also start at any other place of the corpus, the same text
    included; all of its occurrences are removed.  Returns, for every row of ``docs``,
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one
    space.  Null and empty texts have no words; texts shorter than ``window`` stay whole.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Equal rows share a key, and with it the places of their repeats.
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    repeated = reliable_checkpoint(
        rows.select("text")
        .mapInArrow(lambda it: _anchor_rows(it, window), "anchor long, ahead long, behind long")
        .groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), (F.min("ahead") == F.max("ahead")).alias("ahead"),
            (F.min("behind") == F.max("behind")).alias("behind"))
        .where("n > 1").select("anchor", "ahead", "behind")
    )
    bits = docs.sparkSession.sparkContext.broadcast(key_bits(repeated, "anchor"))
    spots = (
        rows.select("row_key", "text")
        .mapInArrow(lambda it: _anchor_rows(it, window, bits.value), "anchor long, row_key long, place int")
        .join(repeated, "anchor")
        .groupBy("row_key").agg(F.collect_set(F.struct("place", "ahead", "behind")).alias("spots"))
    )
    judged = reliable_checkpoint(
        rows.select("row_key", "text").join(spots, "row_key")
        .mapInArrow(lambda it: _judge(it, window), "row_key long, spans array<int>, open_at array<int>, open_keys array<long>"))
    asked = judged.select("row_key", F.explode(F.arrays_zip("open_at", "open_keys")).alias("w")).select(
        "row_key", F.col("w.open_at").alias("at"), F.col("w.open_keys").alias("key"))
    twice = asked.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    starts = asked.join(twice, "key").groupBy("row_key").agg(F.collect_set("at").alias("starts"))
    marks = judged.select("row_key", "spans").dropDuplicates(["row_key"]).join(starts, "row_key", "left")
    return rows.join(marks, "row_key", "left").select("doc_id", "text", "spans", "starts").mapInArrow(
        lambda it: _keep(it, window), "doc_id long, n_words long, n_removed long, kept_text string")
