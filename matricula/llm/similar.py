"""Link similar items that share hash buckets, without comparing all pairs of a bucket.

The first pass compares every member of a bucket with the bucket's smallest and largest id,
which is linear in the bucket's size and joins most groups of near copies.  What is left are
buckets whose members still lie in several components.  There, the members outside the
largest component are compared with all members, in blocks of bounded size, so that no link
is missed and no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.components import connected_components
from matricula.llm.keyfilter import key_bits, may_have
from matricula.plans.lineage import free_shuffles, passing_table, reliable_checkpoint

BLOCK = 128
#: Parts of the bands that are shuffled one after the other, so that only one of them takes disk at a time.
BAND_PARTS = 4
#: 64-bit words, a power of two, of the parity marks that rule out pairs before their items are fetched.
MARKS = 8


def shared_buckets(signed: DataFrame) -> DataFrame:
    """Members ``(bucket, id, low, high)`` of the buckets that hold two ids at least.

    ``signed`` has an ``id`` and the keys of its buckets, ``bands``: equally many in every row
    that has any, and never the same key at two places.  The result is a written table.
    """
    parts = []
    for part in range(BAND_PARTS):
        start, end = (f"int(size(bands) * {n} div {BAND_PARTS})" for n in (part, part + 1))
        some = signed.select("id", F.expr(f"slice(bands, {start} + 1, {end} - {start})").alias("bands"))
        parts.append(reliable_checkpoint(_members(some)))
        free_shuffles(signed.sparkSession)
    return reduce(DataFrame.union, parts)


def _members(signed: DataFrame) -> DataFrame:
    ends = reliable_checkpoint(
        signed.select(F.explode("bands").alias("bucket"), "id")
        .groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"))
    bits = signed.sparkSession.sparkContext.broadcast(key_bits(ends, "bucket"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            buckets = bands.flatten().to_numpy()
            ids = np.repeat(batch.column("id").to_numpy(), np.diff(bands.offsets.to_numpy()))
            keep = may_have(bits.value, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(buckets[keep]), pa.array(ids[keep])], ["bucket", "id"])

    return signed.mapInArrow(likely, "bucket long, id long").distinct().join(ends, "bucket")


def end_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of each member with both ends of its bucket."""
    other = members.select("id", F.explode(F.array("low", "high")).alias("end")).where("id <> end")
    return other.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()


def open_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Rows ``(bucket, i, j, outer, id, component)`` for comparing what the ends left open.

    Buckets of up to three members are settled by their ends, and buckets with the same
    members count once.  Block ``(i, j)`` holds some members outside the bucket's largest
    component (``outer``) and some of all members.
    """
    named = (
        members.select("bucket", "id").join(components, "id", "left")
        .select("bucket", "id", F.coalesce("component", "id").alias("component"))
    )
    # Two full hashes over all members tell the buckets apart.
    parts = named.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    mixed = (
        parts.groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count(F.lit(1)).alias("parts"),
             F.max(F.struct("n", "component")).alias("main"))
        .where("parts > 1 and n > 3")
        .groupBy("n", "x", "y").agg(F.min(F.struct("bucket", "main")).alias("one"))
        .select("one.bucket", F.col("one.main.component").alias("main"),
                F.ceil(F.col("n") / BLOCK).cast("int").alias("wide"),
                F.ceil((F.col("n") - F.col("one.main.n")) / BLOCK).cast("int").alias("long"))
    )
    rows = named.join(mixed, "bucket")
    spot = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    outer = rows.where("component <> main").select(
        "bucket", spot("long").alias("i"), F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("j"),
        F.lit(True).alias("outer"), "id", "component")
    every = rows.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("long") - 1)).alias("i"), spot("wide").alias("j"),
        F.lit(False).alias("outer"), "id", "component")
    return outer.union(every)


def unpacked(item: bytes) -> np.ndarray:
    """A set packed as its sorted 64-bit keys."""
    return np.frombuffer(item, np.uint64)


def within_reach(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, by their sizes and parity marks.

    Each member of a set flips one bit of its ``marks``.  Members in both sets cancel out, so the
    marks differ in no more bits than there are members in one set only.  The test never
    refuses a similar pair.
    """
    differing = " + ".join(f"bit_count(a.marks[{i}] ^ b.marks[{i}])" for i in range(MARKS))
    return F.expr(
        f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)"
        f" AND {100 + percent} * ({differing}) <= {100 - percent} * (a.size + b.size)")


def pairs_within_reach(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets can be similar by their ``outlines (id, size, marks)``."""
    return (
        pairs.select(F.col("a").alias("low"), F.col("b").alias("high"))
        .join(outlines.alias("a"), F.col("low") == F.col("a.id")).join(outlines.alias("b"), F.col("high") == F.col("b.id"))
        .where(within_reach(percent)).select(F.col("low").alias("a"), F.col("high").alias("b"))
    )


def blocks_within_reach(blocks: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The rows of ``open_blocks`` with a possible partner in another component of their block."""
    rows, remove_rows = passing_table(blocks.join(outlines, "id"))
    free_shuffles(blocks.sparkSession)
    sides = rows.where("outer"), rows.where("not outer")
    meet = F.expr("a.bucket = b.bucket AND a.i = b.i AND a.j = b.j AND a.component <> b.component") & within_reach(percent)
    kept = [x.alias("a").join(y.alias("b"), meet, "left_semi") for x, y in (sides, sides[::-1])]
    found = reliable_checkpoint(kept[0].union(kept[1]).select(blocks.columns))
    remove_rows()
    return found


def similar_components(
    members: DataFrame, items_of: Callable[[DataFrame], DataFrame], percent: int, set_of: Callable[[bytes], np.ndarray] = unpacked,
    outlines: DataFrame | None = None,
) -> DataFrame:
    """``(id, component)`` of all ids linked by a Jaccard similarity of ``percent`` or more.

    ``members``, from ``shared_buckets``, proposes what to compare.  ``items_of(ids)``
    returns ``(id, item)`` for the ids of a DataFrame, each once; it may return some more.
    ``set_of(item)`` is the sorted array of the distinct members of an item's whole set.  With
    ``outlines (id, size, marks)`` of these sets, items are fetched only for pairs that can be
    similar, and again for the few that must be compared in blocks.
    """
    spark = members.sparkSession
    pairs = end_pairs(members)
    if outlines is not None:
        pairs = reliable_checkpoint(pairs_within_reach(pairs, outlines, percent))
    wanted = members.select("id") if outlines is None else pairs.select(F.explode(F.array("a", "b")).alias("id"))
    items, remove_items = passing_table(items_of(wanted.distinct()))
    both = (
        pairs.join(items.select(F.col("id").alias("a"), F.col("item").alias("left")), "a")
        .join(items.select(F.col("id").alias("b"), F.col("item").alias("right")), "b")
    )
    links = reliable_checkpoint(both.mapInArrow(lambda it: _confirm(it, percent, set_of), "a long, b long"))
    if outlines is not None:
        remove_items()
    found = connected_components(links)
    free_shuffles(spark)
    blocks = open_blocks(members, found)
    blocks = reliable_checkpoint(blocks) if outlines is None else blocks_within_reach(blocks, outlines, percent)
    if blocks.isEmpty():
        return found
    if outlines is not None:
        free_shuffles(spark)
        items = reliable_checkpoint(items_of(blocks.select("id").distinct()))
    more = (
        blocks.join(items, "id").groupBy("bucket", "i", "j")
        .applyInArrow(lambda t: _compare_block(t, percent, set_of), "a long, b long")
    )
    known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    found = connected_components(known.union(more))
    free_shuffles(spark)
    return found


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches ``percent``."""
    small, large = sorted((len(left), len(right)))
    if small * 100 < large * percent:
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (small + large - common)


def _confirm(
    batches: Iterator[pa.RecordBatch], percent: int, set_of: Callable[[bytes], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        keep = [
            alike(set_of(x.as_py()), set_of(y.as_py()), percent)
            for x, y in zip(left, right, strict=True)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare_block(block: pa.Table, percent: int, set_of: Callable[[bytes], np.ndarray]) -> pa.Table:
    """Links between components of one block; a component that is joined isn't compared again."""
    ids, names = block.column("id").to_numpy(), block.column("component").to_numpy()
    outer = block.column("outer").to_numpy(zero_copy_only=False)
    sets = [set_of(x.as_py()) for x in block.column("item")]
    root = {name: name for name in names.tolist()}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links: list[tuple[int, int]] = []
    rest = np.flatnonzero(~outer)
    for i in np.flatnonzero(outer):
        for j in rest:
            x, y = find(int(names[i])), find(int(names[j]))
            if x != y and alike(sets[i], sets[j], percent):
                root[x] = y
                links.append((int(ids[i]), int(ids[j])))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
