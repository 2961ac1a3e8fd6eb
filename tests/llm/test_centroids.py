"""Clusters from subvector dictionaries against plain distances."""

import hashlib
import math

import numpy as np
import pytest

from matricula.llm import centroids


def plain(rows, clusters, rounds, scale):
    ids, x = [r[0] for r in rows], [[math.floor(scale * c) for c in r[1]] for r in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i]))
    centre = [x[i] for i in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centre)) for v in x]

    for _ in range(rounds):
        near = assign()
        for k in range(len(centre)):
            own = [v for v, (_, c) in zip(x, near, strict=True) if c == k]
            if own:
                centre[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    near = assign()
    return sorted(
        (i, k, d, sum(e for e, c in near if c == k), sum(e for e, _ in near), tuple(centre[k])) for i, (d, k) in zip(ids, near, strict=True))


@pytest.mark.parametrize(("dimensions", "clusters"), [(5, 4), (4, 1), (6, 90)])
def test_clusters_equal_plain_distances(spark, monkeypatch, dimensions, clusters):
    monkeypatch.setattr(centroids, "DISTANCES", 80)
    r = np.random.default_rng(dimensions)
    rows = [(i, r.normal(size=dimensions).round(2).tolist()) for i in range(70)]
    rows += [(100 + i, rows[0][1]) for i in range(40)] + [(5, rows[5][1]), (6, rows[7][1])]
    odd = [(200, None), (201, []), (202, [1.0] * (dimensions + 1)), (203, [None] * dimensions), (204, [float("nan")] * dimensions),
           (205, [float("-inf")] + [0.0] * (dimensions - 1))]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(table.repartition(3), clusters, rounds=4, dimensions=dimensions, scale=16)
    assert sorted((*row[:5], tuple(row.centroid)) for row in found.collect()) == plain(rows, clusters, 4, 16)


def test_empty_and_enormous_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])] * 3, "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, clusters=1, dimensions=2)
    assert found.count() == 6 and found.where("distance < 0 or inertia <= 0").count() == 0
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).count() == 0
