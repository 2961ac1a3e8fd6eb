"""Link embedding vectors that point almost the same way, by random-hyperplane hashing.

The sides of a few random hyperplanes give each vector a code in each of several tables.
Vectors within the angle of a cosine of 0.98 share 16 sides with a probability of 0.35, so 30
tables miss about three such pairs in a million.  Vectors that share a code are compared
exactly, in blocks of bounded size, and a pair counts only in the first table it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.components import connected_components
from matricula.plans.lineage import reliable_checkpoint

TABLES, SIDES = 30, 16
BLOCK = 1024


def plane_codes(vectors: np.ndarray) -> np.ndarray:
    """One code of ``SIDES`` bits per table for every vector."""
    planes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], TABLES * SIDES))
    sides = (vectors @ planes > 0).reshape(len(vectors), TABLES, SIDES)
    return sides @ (1 << np.arange(SIDES))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the codes of each vector; null for vectors that can't be compared."""
    for batch in batches:
        codes: list[np.ndarray | None] = [None] * len(batch)
        by_length: dict[int, list[int]] = {}
        column = batch.column("embedding")
        lengths = np.diff(column.offsets.to_numpy()) if len(column) else []
        for i, n in enumerate(lengths):
            if column[i].is_valid and n:
                by_length.setdefault(int(n), []).append(i)
        for rows in by_length.values():
            vectors = np.array([column[i].values.to_numpy(zero_copy_only=False) for i in rows], np.float64)
            usable = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            for i, code in zip(np.array(rows)[usable], plane_codes(vectors[usable]), strict=True):
                codes[i] = code.astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))], [*batch.schema.names, "codes"])


def _compare(block: pa.Table, cosine: float) -> pa.Table:
    """Per vector of a block with links: their number and the smallest id they lead to."""
    ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
    table = block.column("table")[0].as_py()
    side = block.column("side").to_numpy()
    vectors = np.array([v.values.to_numpy(zero_copy_only=False) for v in block.column("embedding")], np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    codes = np.array([c.values.to_numpy() for c in block.column("codes")])
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    near = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right]) >= cosine
    a, b = (s[i] for s, i in zip((left, right), np.nonzero(near), strict=True))
    # Side 2 stands on both sides of its own block: each pair counts once.
    once = np.where((side[a] == 2) & (side[b] == 2), a < b, a != b)
    once &= ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    a, b = a[once], b[once]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        if (lowest == before).all():
            break
    some = links > 0
    return pa.table({"a": ids[some], "b": lowest[some], "links": links[some].astype(np.int64)})


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the vectors of one label whose cosine is ``cosine`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns one row per row of it:
    ``vec_id``, ``n_links`` (the other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` that links lead to, itself included) and ``kept``, true for that smallest id.
    Vectors without a label or id, and those that are null, empty, all zero or hold null or
    non-finite numbers, are linked with nothing.  Only vectors of equal length are compared.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("name", F.when(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull(),
        F.sha2(F.concat_ws("|", "label", F.to_json(F.struct("embedding"))), 256)))
    distinct = rows.where("name is not null").groupBy("name").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    coded = reliable_checkpoint(
        distinct.mapInArrow(
            _coded, "name string, id long, copies long, label string, embedding array<double>, codes array<int>")
        .where("codes is not null"))
    spread = coded.select("name", F.size("embedding").alias("length"), "label", F.posexplode("codes").alias("table", "code"))
    spread = spread.select("name", "table", F.xxhash64("label", "length", "table", "code").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = spread.join(shared, "bucket").select(
        "name", "table", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = members.withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    placed = own.select(
        "name", "table", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select(
        "name", "table", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"))
    found = reliable_checkpoint(
        placed.join(coded.select("name", "id", "copies", "embedding", "codes"), "name").drop("name")
        .groupBy("bucket", "i", "j").applyInArrow(lambda t: _compare(t, cosine), "a long, b long, links long"))
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        coded.select("name", "id", "copies").join(links, F.col("id") == F.col("a"), "left")
        .join(groups.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
        .select("name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"))
    )
    return rows.join(named, "name", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
