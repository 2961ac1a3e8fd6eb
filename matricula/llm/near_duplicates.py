"""Find documents that nearly repeat each other, by MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.keyfilter import key_bits, may_have
from matricula.llm.similar import shared_buckets, similar_components
from matricula.llm.sketches import band_keys, sketch
from matricula.llm.words import Words, mix, runs, slices, split_words
from matricula.plans.lineage import reliable_checkpoint

BINS, BAND_ROWS = 64, 4


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle keys of each text, end to end, and their bounds.

    A text with fewer than ``width`` words has its whole sequence as its one shingle; a text
    without words has none.
    """
    keys, at = runs(words.hashes, words.bounds, width)
    cuts = np.searchsorted(at, words.bounds)
    sets = []
    for i in range(len(words.bounds) - 1):
        own = keys[cuts[i]:cuts[i + 1]]
        first, end = words.bounds[i], words.bounds[i + 1]
        if not len(own) and end > first:
            own = runs(words.hashes[first:end], np.array([0, end - first]), int(end - first))[0]
        sets.append(np.unique(own))
    bounds = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slices(batch.column("text")):
            keys, bounds = shingle_sets(split_words(data, offsets, fold_case=True), width)
            sizes = np.diff(bounds)
            # Two sums over well-mixed keys name the whole set, whatever its order.
            total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(keys ^ np.uint64(s)))]) for s in (1, 2)]
            names = [(t[bounds[1:]] - t[bounds[:-1]]).view(np.int64) for t in total]
            bands = band_keys(sketch(keys, bounds, BINS), BAND_ROWS).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:end], pa.array(sizes), *map(pa.array, names),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel())],
                ["doc_id", "n_shingles", "name_a", "name_b", "bands"])


def _packed_sets(batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sets of the documents whose ids may be among the ``wanted``."""
    for batch in batches:
        batch = batch.filter(pa.array(may_have(wanted, batch.column("doc_id").to_numpy())))
        for first, end, data, offsets in slices(batch.column("text")):
            keys, bounds = shingle_sets(split_words(data, offsets, fold_case=True), width)
            packed = [keys[bounds[i]:bounds[i + 1]].tobytes() for i in range(end - first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:end], pa.array(packed, pa.binary())], ["id", "item"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of ``width``-word shingles are alike.

    Words are compared without regard to the case of A-Z.  Two documents are linked when
    the Jaccard similarity of their sets is ``percent`` or more, confirmed on the whole sets;
    a component holds all documents that links connect.  Each shared text is compared once,
    however many copies it has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its component)
    and ``kept``, true for that smallest id.  Null, empty and blank texts are linked with
    nothing.  A null ``doc_id`` stands for itself: its component is null and it is kept.
    Ids should be unique; rows that repeat one are each returned, grouped by their own text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = reliable_checkpoint(docs.mapInArrow(
        lambda it: _signatures(it, width),
        "doc_id long, n_shingles long, name_a long, name_b long, bands array<long>"))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    texts = usable.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("id"))
    chosen = reliable_checkpoint(usable.join(texts, ["name_a", "name_b"]).where("doc_id = id").select("id", "bands"))

    def items_of(ids: DataFrame) -> DataFrame:
        bits = docs.sparkSession.sparkContext.broadcast(key_bits(ids, "id"))
        return docs.where("doc_id is not null").mapInArrow(
            lambda it: _packed_sets(it, width, bits.value), "id long, item binary")

    found = similar_components(shared_buckets(chosen), items_of, percent)
    groups = texts.join(found, "id", "left").select("name_a", "name_b", F.coalesce("component", "id").alias("group"))
    return (
        signed.select("doc_id", "n_shingles", "name_a", "name_b")
        .join(groups, ["name_a", "name_b"], "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("group"))
                .otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
