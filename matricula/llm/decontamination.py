"""Find benchmark items inside documents, also with changed numbers and names.

Texts become templates: numbers, units after numbers and names are replaced by typed
placeholders, everything else is compared without case and punctuation.  Windows of a template
are joined on their hashes; those made mostly of numbers and units keep their words, so they
match unchanged copies only.  An occurrence must cover enough of the item, and its placeholders must
be filled consistently: wherever the item repeats a value, the occurrence must do so too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.keyfilter import key_bits, may_have
from matricula.llm.words import Words, mix, runs, slices, split_words, stretches
from matricula.plans.lineage import reliable_checkpoint

WINDOW = 8

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion")
UNIT_WORDS = (
    "mm cm m km g kg mg l ml s ms h min inch inches foot feet yard yards mile miles meter meters metre metres gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years dollar dollars cent cents euro euros percent degrees kmh mph")
NUMBER, UNIT, NAME = (np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)) for k in (3, 5, 7))

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 0x80)
_STOP = np.isin(_BYTES, [ord(c) for c in ".!?:\n"])


def _lexicon(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.sort(split_words(data, np.array([0, len(data)]), fold_case=True).hashes)


def _in(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


_NUMBERS, _UNITS = _lexicon(NUMBER_WORDS), _lexicon(UNIT_WORDS)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their keys with numbers and units replaced, which are those, and which are names.

    A name is a capitalised word that doesn't begin a sentence.
    """
    near = np.zeros(len(data) + 2, bool)
    near[1:-1] = _DIGIT[data]
    # A point or comma between digits belongs to the number.
    inner = ((data == 46) | (data == 44)) & near[:-2] & near[2:]
    plain = np.where(_LETTER[data] | _DIGIT[data] | inner, data, 32).astype(np.uint8)
    # In UTF-8, the accented capitals of Latin-1 lie 32 below their small letters.
    accented = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    capital = _UPPER[data] | np.append(accented[1:], False)
    words = split_words(np.where(accented, plain + 32, plain).astype(np.uint8), offsets, fold_case=True)
    keys, starts = words.hashes, words.starts
    if not len(keys):
        return words, keys, np.zeros(0, bool), np.zeros(0, bool)
    number = _DIGIT[data[starts]] | _in(keys, _NUMBERS)
    unit = np.append(False, number[:-1]) & _in(keys, _UNITS)
    stops = np.append(0, np.cumsum(_STOP[data]))
    opening = np.append(True, stops[starts[1:]] > stops[words.ends[:-1]])
    opening[words.bounds[:-1][words.bounds[:-1] < len(keys)]] = True
    capitals = np.add.reduceat(capital.astype(np.int32), starts)
    name = capital[starts] & (capitals == 1) & (words.ends - starts > 1) & ~opening & ~number & ~unit
    typed = np.where(number, NUMBER, np.where(unit, UNIT, keys))
    return words, typed, number | unit, name


def _windows(batches: Iterator[pa.RecordBatch], key: str, lengths: list[int], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Template windows ``(key, window, place, length, exact, slots)``; the slots hold the replaced words.

    Without ``lengths``, a text shorter than a window is one window.  An ``exact`` window would be
    mostly numbers and units, which say nothing by their types, so it has its words and no slots.
    """
    for batch in batches:
        for first, _, data, offsets in slices(batch.column("text")):
            words, typed, counted, name = templates(data, offsets)
            sizes = np.diff(words.bounds)
            names = np.append(0, np.cumsum(name))
            # Texts without capitals show no names, so windows with names are read both ways.
            views = ((np.where(name, NAME, typed), counted | name), (typed, counted), (words.hashes, np.zeros(len(name), bool)))
            replaced = np.append(0, np.cumsum(counted))
            seen = []
            for length in lengths or range(1, WINDOW + 1):
                for way, (view, slot) in enumerate(views):
                    filled = np.append(0, np.cumsum(slot))
                    if way < 2:
                        found, at = runs(view, words.bounds, length)
                    else:
                        at = at[(replaced[at + length] - replaced[at]) * 2 > length]
                        found = stretches(view, at, at + length) if len(at) else np.zeros(0, np.uint64)
                    text = np.searchsorted(words.bounds, at, "right") - 1
                    keep = np.ones(len(at), bool) if wanted is None else may_have(wanted, found)
                    if not lengths and length < WINDOW:
                        keep &= sizes[text] == length
                    if way == 1:
                        keep &= names[at + length] > names[at]
                    keep &= (filled[at + length] - filled[at]) * 2 <= length
                    seen.append(np.stack([found[keep].view(np.int64), at[keep], text[keep], np.full(keep.sum(), length), np.full(keep.sum(), way)]))
            found, at, text, length, way = np.concatenate(seen, axis=1)
            slots = [mix(words.hashes[a:a + n][views[w][1][a:a + n]]).view(np.int64) for a, n, w in zip(at, length, way, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(first + text)), pa.array(found), pa.array(at - words.bounds[text]),
                 pa.array(length), pa.array(way == 2), pa.array(slots, pa.list_(pa.int64()))],
                [key, "window", "place", "length", "exact", "slots"])


def _occurrences(pairs: DataFrame) -> DataFrame:
    """Matched windows ``(doc_id, item_id, part, place, exact, slots, values)``, dealt to the occurrences they may form.

    Windows of one copy have the same offset between their places in document and item, or
    neighbouring ones where words were put in or left out.  So each offset, each chain of
    neighbouring offsets and the whole document, for copies in scattered pieces, is one ``part``.
    Where a part matches a place of the item several times, the offset with most matches counts.
    """
    pair = Window.partitionBy("doc_id", "item_id")
    along = pair.orderBy("offset")
    parts = (
        pairs.withColumn("offset", F.col("at") - F.col("place"))
        .withColumn("gap", (F.col("offset") - F.lag("offset").over(along) > WINDOW).cast("long"))
        .withColumn("chain", F.coalesce(F.sum("gap").over(along), F.lit(0)))
        .withColumn("support", F.count(F.lit(1)).over(Window.partitionBy("doc_id", "item_id", "offset")))
        .withColumn("part", F.explode(F.expr(
            "array(struct(0 AS kind, offset AS number), struct(1 AS kind, chain AS number), struct(2 AS kind, 0L AS number))")))
    )
    rank = F.struct("support", -F.col("offset"))
    best = F.max(rank).over(Window.partitionBy("doc_id", "item_id", "part", "place"))
    return parts.withColumn("best", best).where(rank == F.col("best")).select("doc_id", "item_id", "part", "place", "exact", "slots", "values")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.  Returns
    ``doc_id``, ``item_id``, ``covered`` (the share of the item's windows in the fullest occurrence,
    at least ``share``) and ``n_windows`` (how many the item has), one row per pair.  Windows made
    mostly of numbers and units are found only unchanged; the share is that of all windows or of
    the others, whichever is larger.  Items shorter than
    a window match as a whole.  Rows with null ids, and null, empty or blank texts, match
    nothing; an item that occurs in several rows counts once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    schema = "window long, place long, length long, exact boolean, slots array<long>"
    known = reliable_checkpoint(
        items.mapInArrow(lambda it: _windows(it, "item_id", [], None), f"item_id long, {schema}").distinct())
    lengths = [r["length"] for r in known.select("length").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(key_bits(known, "window"))
    found = rows.mapInArrow(
        lambda it: _windows(it, "doc_id", lengths, bits.value) if lengths else iter(()), f"doc_id long, {schema}")
    pairs = found.select("doc_id", "window", F.col("place").alias("at"), F.col("slots").alias("values")).join(
        known.select("item_id", "window", "place", "exact", "slots"), "window")
    counts = known.groupBy("item_id").agg(
        F.count_distinct("place").alias("n_windows"), F.count_distinct(F.when(~F.col("exact"), F.col("place"))).alias("n_open"))
    covered = _occurrences(pairs).groupBy("doc_id", "item_id", "part").agg(
        F.size(F.collect_set("place")).alias("found"),
        F.size(F.collect_set(F.when(~F.col("exact"), F.col("place")))).alias("open"),
        F.flatten(F.collect_set(F.when(F.size("slots") > 0, F.arrays_zip("slots", "values")))).alias("filled"))
    # Each value of the item must stand for one value of the occurrence.
    one_to_one = F.size(F.array_distinct("filled")) <= F.size(F.array_distinct("filled.slots")) * 1.25
    # Changed numbers leave the exact windows unfound, so the others may also do alone.
    shares = F.greatest(F.col("found") / F.col("n_windows"), F.when(F.col("n_open") > 0, F.col("open") / F.col("n_open")))
    return (
        covered.where(one_to_one).join(counts, "item_id").groupBy("doc_id", "item_id")
        .agg(F.max(shares).alias("covered"), F.first("n_windows").alias("n_windows")).where(F.col("covered") >= share)
    )
