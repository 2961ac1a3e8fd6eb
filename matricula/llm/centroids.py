"""Cluster vectors around centroids, with exact integer distances from subvector dictionaries.

The components of a vector become integers, and its dimensions are cut into short blocks.  A
shard of vectors stores every distinct subvector of a block once and the vectors as codes into
these dictionaries, without loss.  A round then measures each distinct subvector against each
centroid once; the distance of a vector is the sum over its codes.  Shards are worked on where
they lie: per round only counts and sums per centroid travel, never a vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.plans.lineage import reliable_checkpoint

#: Dimensions per block.
BLOCK = 2
#: Distances that a task holds at once: the vectors of a shard times the centroids.
DISTANCES = 2**19
#: Components beyond this size count as this size, so that squared distances fit into 64 bits.
LARGEST = 2**27


def whole_components(embedding: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down, as a 64-bit integer."""
    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale)))

    return F.transform(F.col(embedding).cast("array<double>"), whole)


def encode_shard(vectors: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Per block of dimensions, the code of every vector and the distinct subvectors."""
    codes, entries = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        block = np.ascontiguousarray(vectors[:, start:start + BLOCK])
        as_one_value = block.view(np.dtype((np.void, block.itemsize * block.shape[1]))).ravel()
        _, first, code = np.unique(as_one_value, return_index=True, return_inverse=True)
        codes.append(code.astype(np.int32).tobytes())
        entries.append(block[first].tobytes())
    return codes, entries


def decode_shard(shard: dict, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of dimensions, the code of every vector and the distinct subvectors."""
    for start, code, entry in zip(range(0, dimensions, BLOCK), shard["codes"], shard["entries"], strict=True):
        yield np.frombuffer(code, np.int32), np.frombuffer(entry, np.int64).reshape(-1, min(BLOCK, dimensions - start))


def nearest(shard: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector, the number of the nearest centroid (ties: the smallest) and the squared distance."""
    total = np.zeros((len(shard["ids"]), len(centroids)), np.int64)
    start = 0
    for code, entry in decode_shard(shard, centroids.shape[1]):
        part = centroids[:, start:start + entry.shape[1]]
        total += ((entry[:, None, :] - part) ** 2).sum(axis=2)[code]
        start += entry.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _shards(vectors: DataFrame, dimensions: int, size: int) -> DataFrame:
    """``vec_id`` and ``components`` packed into shards of at most ``size`` vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def shard() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            codes, entries = encode_shard(rows["components"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions))
            return pa.RecordBatch.from_pylist([{"ids": rows["vec_id"].to_pylist(), "codes": codes, "entries": entries}])

        for batch in batches:
            while len(batch):
                part = batch.slice(0, size - sum(map(len, held)))
                held.append(part)
                batch = batch.slice(len(part))
                if sum(map(len, held)) == size:
                    yield shard()
        if held:
            yield shard()

    return vectors.select("vec_id", "components").mapInArrow(pack, "ids array<long>, codes array<binary>, entries array<binary>")


def _summaries(shards: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per centroid with vectors: their number, summed distances and summed components.

    Distances are summed in two halves of 32 bits, so that no sum is too large for 64 bits.
    """
    dimensions = centroids.shape[1]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                cluster, distance = nearest(shard, centroids)
                order = np.argsort(cluster, kind="stable")
                found, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                sums = [np.add.reduceat(entry[code[order]], starts) for code, entry in decode_shard(shard, dimensions)]
                yield pa.RecordBatch.from_pydict({
                    "cluster": found.astype(np.int32), "n": counts.astype(np.int64),
                    "high": np.add.reduceat(distance[order] >> 32, starts),
                    "low": np.add.reduceat(distance[order] & 0xFFFFFFFF, starts), "sums": list(np.concatenate(sums, axis=1))})

    totals = shards.mapInArrow(summarise, "cluster int, n long, high long, low long, sums array<long>").groupBy("cluster").agg(
        F.sum("n"), F.sum("high"), F.sum("low"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)])
    return {cluster: (n, (high << 32) + low, sums) for cluster, n, high, low, *sums in totals.collect()}


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` needs ``vec_id`` and ``embedding``; vectors of another length than ``dimensions``
    and those that are null or hold null or non-finite components are left out.  Components are
    multiplied by ``scale`` and rounded down.  The first centroids are the vectors whose ids have
    the smallest SHA-256 of ``<seed>:<vec_id>``; with fewer vectors there are fewer centroids.
    Each round moves every centroid that has vectors to their mean, rounded down.  Equal distances
    go to the smaller number.  The result doesn't depend on how Spark splits the rows.

    Returns one row per vector, repeated rows included: ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all, at most the largest 64-bit number), ``centroid`` (its components).
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components("embedding", scale).alias("components"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(name.asc_nulls_last(), "components").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.array([row.components for row in first], np.int64)
    shards = reliable_checkpoint(_shards(kept, dimensions, max(1, DISTANCES // len(centroids))))
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (n, _, sums) in _summaries(shards, centroids).items():
            moved[cluster] = [total // n for total in sums]
        if (moved == centroids).all():
            break
        centroids = moved
    exact = {cluster: total for cluster, (_, total, _) in _summaries(shards, centroids).items()}
    inertia = {cluster: min(total, 2**63 - 1) for cluster, total in exact.items()}
    everything = min(sum(exact.values()), 2**63 - 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                cluster, distance = nearest(shard, centroids)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array(shard["ids"], pa.int64()), "cluster": cluster.astype(np.int32), "distance": distance,
                    "cluster_inertia": pa.array([inertia[c] for c in cluster.tolist()], pa.int64()),
                    "inertia": pa.array([everything] * len(cluster), pa.int64()), "centroid": list(centroids[cluster])})

    return shards.mapInArrow(assign, schema)
