"""Keep one line of each group of similar lines in a corpus.

Lines are compared by MinHash signatures of their character shingles.  Bands of the signatures
propose pairs with high recall, the exact Jaccard similarity of the shingle sets confirms them,
and connected components gather them; the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matricula.llm.keyfilter import key_bits, may_have
from matricula.llm.similar import MARKS, shared_buckets, similar_components
from matricula.llm.sketches import band_keys, sketch
from matricula.llm.words import mix, slices
from matricula.plans.lineage import free_shuffles, passing_table, reliable_checkpoint

SHINGLE = 5
BINS, BAND_ROWS = 64, 4
NEWLINE = 10

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def shingles(line: np.ndarray) -> np.ndarray:
    """All runs of ``SHINGLE`` bytes of an array, each as one number: the low bytes of a 64-bit read."""
    if len(line) < SHINGLE:
        return np.zeros(0, np.uint64)
    padded = np.append(line, np.zeros(8 - SHINGLE, np.uint8))
    return np.ndarray(len(line) - SHINGLE + 1, "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * SHINGLE) - 1)


def line_set(line: bytes) -> np.ndarray:
    """The sorted distinct shingles of one line; a shorter line is one shingle."""
    return np.unique(shingles(np.frombuffer(line.ljust(SHINGLE, b"\0"), np.uint8)))


class Lines:
    """The lines with visible text of texts that lie end to end, A-Z in lower case.

    ``names`` adds up the shingles of each line, so equal lines have equal names.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = _FOLD[data]
        breaks = np.flatnonzero(data == NEWLINE)
        starts = np.unique(np.concatenate([breaks + 1, offsets[:-1]]))
        starts = starts[starts < len(data)]
        text = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[text + 1])
        before = np.searchsorted(breaks, offsets[text])
        number = np.searchsorted(breaks, starts) - before
        solid = np.append(0, np.cumsum(~_BLANK[data]))
        use = solid[ends] > solid[starts]
        self.starts, self.ends, self.text, self.number = starts[use], ends[use], text[use], number[use].astype(np.int32)
        padded = np.append(self.data, np.zeros(SHINGLE, np.uint8))
        grams = shingles(padded)[:len(data)]
        sizes = np.maximum(self.ends - self.starts - SHINGLE + 1, 1)
        self.bounds = np.append(0, np.cumsum(sizes))
        at = np.repeat(self.starts - self.bounds[:-1], sizes) + np.arange(self.bounds[-1])
        self.shingles = grams[at]
        short = np.flatnonzero(self.ends - self.starts < SHINGLE)
        for i in short:
            self.shingles[self.bounds[i]] = line_set(self.line(i))[0]
        total = np.append(np.uint64(0), np.cumsum(mix(self.shingles)))
        self.names = mix(total[self.bounds[1:]] - total[self.bounds[:-1]]).view(np.int64)

    def line(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def outlines(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each line, and their parity marks (see ``similar.within_reach``)."""
    # Line number and shingle side by side in one number sort fast together.
    sizes, marks = np.zeros(len(bounds) - 1, np.int32), np.zeros((len(bounds) - 1, MARKS), np.uint64)
    width, part = np.uint64(8 * SHINGLE), 1 << (64 - 8 * SHINGLE)
    for i in range(0, len(sizes), part):
        ends = bounds[i:i + part + 1]
        owner = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
        keys = np.sort(owner << width | elements[ends[0]:ends[-1]])
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        owner = keys >> width
        sizes[i:i + part] = np.bincount(owner.astype(np.int64), minlength=len(ends) - 1)
        spread = mix(keys & np.uint64((1 << 8 * SHINGLE) - 1))
        place = owner.astype(np.int64) * MARKS + (spread >> np.uint64(6) & np.uint64(MARKS - 1)).astype(np.int64)
        np.bitwise_xor.at(marks[i:i + part].reshape(-1), place, np.uint64(1) << (spread & np.uint64(63)))
    return sizes, marks


def _lists(rows: np.ndarray, values: np.ndarray) -> pa.Array:
    """A list column with one row of ``values`` where ``rows`` is true, and empty lists elsewhere."""
    offsets = np.append(0, np.cumsum(rows) * values.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.view(np.int64).ravel())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines by name; the first of equal lines nearby also has its set size, marks and bands."""
    for batch in batches:
        for first, _, data, offsets in slices(batch.column("text")):
            lines = Lines(data, offsets)
            new = np.zeros(len(lines.names), bool)
            new[np.unique(lines.names, return_index=True)[1]] = True
            lengths = np.diff(lines.bounds)
            elements, bounds = lines.shingles[np.repeat(new, lengths)], np.append(0, np.cumsum(lengths[new]))
            size = np.zeros(len(new), np.int32)
            size[new], marks = outlines(elements, bounds)
            rows = pa.array(first + lines.text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("row_key").take(rows), pa.array(lines.number), pa.array(lines.names),
                 pa.array(size), _lists(new, marks), _lists(new, band_keys(sketch(elements, bounds, BINS), BAND_ROWS))],
                ["doc_id", "row_key", "number", "id", "size", "marks", "bands"])


def _wanted_lines(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            lines = Lines(data, offsets)
            names, at = np.unique(lines.names, return_index=True)
            keep = may_have(wanted, names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[keep]), pa.array([lines.line(i) for i in at[keep]], pa.binary())], ["id", "item"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without the lines whose numbers the last column lists."""
    # Small pieces, so that no worker holds the texts of a whole batch twice.
    for batch in (whole.slice(first, end - first) for whole in batches for first, end, _, _ in slices(whole.column("text"))):
        texts, total, removed = [], [], []
        for text, drop in zip(batch.column("text"), batch.columns[-1], strict=True):
            lines = text.as_py().split("\n") if text.is_valid else []
            total.append(len(lines))
            gone = set(drop.as_py() or ())
            removed.append(len(gone))
            texts.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text.as_py())
        names = batch.schema.names[:-1]
        columns = [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(names, batch.columns[:-1], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_lines", "n_removed"])


def drop_similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove every line that is similar to an earlier one, anywhere in the corpus.

    Two lines are similar when the Jaccard similarity of their sets of 5-byte shingles is
    ``percent`` or more, A-Z in lower case; chains of similar lines form one component, of which
    the line with the smallest document id and line number stays.  Lines without visible text
    are never removed.

    Returns all columns of ``docs``, which needs ``doc_id`` and ``text``, with the remaining
    lines as ``text``, and adds ``n_lines`` and ``n_removed`` (columns of these names are
    replaced).  Null texts stay null and have no lines.  Documents without an id come first;
    rows that repeat both id and text are the same document and keep the same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    docs = docs.withColumn("text", F.col("text").cast("string"))
    row_key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key.alias("row_key"), "text")
    signed, remove_signed = passing_table(texts.mapInArrow(
        _signatures, "doc_id long, row_key long, number int, id long, size int, marks array<long>, bands array<long>"))
    members = shared_buckets(signed.where("size > 0").select("id", "bands"))
    # The bands take more room than all the rest, and nothing needs them any more.
    lines = reliable_checkpoint(signed.drop("bands"))
    remove_signed()

    def items_of(ids: DataFrame) -> DataFrame:
        bits = docs.sparkSession.sparkContext.broadcast(key_bits(ids, "id"))
        found = texts.select("text").mapInArrow(lambda it: _wanted_lines(it, bits.value), "id long, item binary")
        return found.join(ids, "id", "left_semi").dropDuplicates(["id"])

    sets = lines.where("size > 0").select("id", "size", "marks").dropDuplicates(["id"])
    similar = similar_components(members, items_of, percent, line_set, sets)
    places = lines.select("id", F.struct("doc_id", "row_key", "number").alias("place")).join(similar, "id", "left").select(
        F.coalesce("component", "id").alias("group"), "place")
    # Written tables let Spark drop the shuffles behind them before whole texts are joined.
    firsts = reliable_checkpoint(
        places.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("group", "first"))
    free_shuffles(docs.sparkSession)
    key = "row_" + "_".join(docs.columns)  # Longer than every column, so it can't clash.
    drops = reliable_checkpoint(
        places.join(firsts, "group").where("not (place <=> first)")
        .groupBy(F.col("place.row_key").alias("row")).agg(F.collect_set("place.number").alias("numbers"))
    ).select(F.col("row").alias(key), F.col("numbers").alias(f"{key}_lines"))
    free_shuffles(docs.sparkSession)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.withColumn(key, row_key).join(drops, key, "left").drop(key).mapInArrow(_without_lines, schema)
