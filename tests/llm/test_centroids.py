"""Clusters against a plain computation in Python's integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlake.llm.centroids import cluster, embedding_clusters, nearest_centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def expected(rows, clusters, rounds, width):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 524_288 for x in v)]

    def rank(row):
        return (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])

    def near(v, centers):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    centers = [v for _, v in sorted(kept, key=rank)[:clusters]]
    for _ in range(rounds):
        found = [near(v, centers)[1] for _, v in kept]
        for k in range(len(centers)):
            own = [v for (_, v), f in zip(kept, found) if f == k]
            if own:
                centers[k] = [sum(column) // len(own) for column in zip(*own)]
    final = [(i, *near(v, centers)) for i, v in kept]
    sums = {k: sum(d for _, d, f in final if f == k) for k in range(len(centers))}
    return sorted((str(i), k, d, sums[k], sum(sums.values()), tuple(centers[k])) for i, d, k in final)


def table(spark, rows):
    return spark.createDataFrame([(i, v, "another column") for i, v in rows], SCHEMA)


def got(df, **options):
    rank = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster(df, "vec_id", "embedding", rank, **options).collect()
    return sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found)


@pytest.mark.parametrize("size", [1, 3, 300])
def test_clusters_match_plain_integers(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((size, 16)).round(2).tolist()
    rows = list(enumerate(vectors)) + [(7, vectors[0])] * 5 + [(None, vectors[-1])]
    # made-up odd rows: missing, short, empty and non-finite vectors, and very large components
    odd = [(900, None), (901, []), (902, [1.0] * 8), (903, [None] * 16), (904, [math.nan] * 16), (905, [math.inf] * 16),
           (906, [1e30] * 16), (907, [500_000.0, -500_000.0] * 8), (908, [-0.0] * 16)]
    options = {"clusters": 7, "rounds": 3, "width": 16}
    assert got(table(spark, rows + odd), **options) == expected(rows + odd, **options)


def test_no_vectors(spark):
    assert got(table(spark, [])) == []
    assert got(table(spark, [(1, None)])) == []


def test_ties_go_to_the_first_centroid():
    points = np.array([[0, 0, 0, 0], [2, 0, 0, 0], [4, 0, 0, 0]])
    centroids = np.array([[3, 0, 0, 0], [1, 0, 0, 0], [1, 0, 0, 0], [3, 0, 0, 0]])
    found, distance = nearest_centroids(points, centroids)
    assert found.tolist() == [1, 0, 0] and distance.tolist() == [1, 1, 1]


def test_table_of_embeddings(spark, tmp_path):
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(5).standard_normal((60, 64)).round(1).tolist())]
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256)
                   for r in embedding_clusters(spark, str(tmp_path)).collect())
    want = [(*row[:5], hashlib.sha256(",".join(map(str, row[5])).encode()).hexdigest())
            for row in expected(rows, 40, 5, 64)]
    assert found == want
