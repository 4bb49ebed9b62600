"""Grouping vectors around centroids, in exact integer arithmetic.

Every round assigns each vector to its nearest centroid and moves the centroids to
the means of their vectors.  Distances are compared on Walsh-Hadamard coefficients:
the transform keeps squared distances up to a fixed factor, and its coefficients go
from coarse to fine.  The squared differences of the first few coefficients are a
lower bound, so centroids that are already farther than another's full distance are
out, and only the rest are compared on all coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.tables import table
from fraudlake.sources.tables import stored

SCALE = 256
# Components are below this after scaling, so a squared distance fits 64 bits.
LIMIT = 1 << 27
# Sums over transformed components below this fit 64 bits; larger ones use Python's integers.
SMALL = 1 << 21
CHUNK = 2048


@cache
def coarse_to_fine(width: int) -> np.ndarray:
    """The order of the transform's coefficients by how often their pattern changes sign."""
    return np.argsort((np.diff(butterflies(np.eye(width, dtype=np.int64))) != 0).sum(axis=1), kind="stable")


def butterflies(rows: np.ndarray) -> np.ndarray:
    """The unordered Walsh-Hadamard transform of every row; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([left + right, left - right], axis=2).reshape(count, width)
        half *= 2
    return rows


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point (of equals the first) and the squared distance."""
    width = points.shape[1]
    if max(np.abs(points).max(), np.abs(centroids).max()) >= SMALL:
        points, centroids = points.astype(object), centroids.astype(object)
    order = coarse_to_fine(width)
    mine, theirs = butterflies(points)[:, order], butterflies(centroids)[:, order]
    # one entry per point and centroid that may still be its nearest, sorted by point
    point = np.repeat(np.arange(len(points)), len(centroids))
    centroid = np.tile(np.arange(len(centroids)), len(points))
    total = np.zeros(len(point), mine.dtype)
    done, end = 0, min(4, width)
    while True:
        total = total + ((mine[point, done:end] - theirs[centroid, done:end]) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(total, first)
        leading = np.flatnonzero(total == np.repeat(least, np.diff(np.append(first, len(point)))))
        leading = leading[np.diff(point[leading], prepend=-1) > 0]
        if end == width:
            return centroid[leading], (total[leading] // width).astype(np.int64)
        whole = least + ((mine[:, end:] - theirs[centroid[leading], end:]) ** 2).sum(axis=1)
        left = total <= whole[point]
        point, centroid, total = point[left], centroid[left], total[left]
        done, end = end, 2 * end


def _points(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    values = batch.column("point").flatten().to_numpy().reshape(-1, width)
    for start in range(0, len(values), CHUNK):
        yield start, values[start:start + CHUNK]


def _cluster_sums(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per centroid with vectors: their number and componentwise sums."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            for _, part in _points(batch, width):
                cluster, _ = nearest_centroids(part, centroids)
                rows += np.bincount(cluster, minlength=count)
                np.add.at(sums, cluster, part)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.arange(count, dtype=np.int32)), "rows": pa.array(rows),
            "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = points.select("point").mapInArrow(add, "cluster int, rows long, sums array<long>").where("rows > 0")
    return parts.groupBy("cluster").agg(F.sum("rows"), *[F.sum(F.col("sums")[i]) for i in range(width)])


def cluster(vectors: DataFrame, id_col: str, vector_col: str, rank: Column, clusters: int = 40,
            rounds: int = 5, width: int = 64) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) per vector of ``width`` components.

    Components are scaled by 256 and rounded down.  The vectors with the smallest
    ``rank`` (nulls last, ties by their components) are the first centroids; in each
    round a centroid without vectors stays where it is.  ``distance`` is the squared
    one to the final centroid, ``cluster_inertia`` and ``inertia`` are its sums over
    the cluster and over all (null beyond 64 bits).  Vectors that are null, of another
    width, or hold a null, a non-finite or a component of 524,288 or more are left out.
    Repeated rows count as often as they occur.  Without vectors the result is empty.
    """
    usable = (F.size(vector_col) == width) & F.forall(vector_col, lambda x: F.abs(x.cast("double")) < LIMIT / SCALE)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    points = stored(vectors.where(usable).select(F.col(id_col).alias("id"), scaled.alias("point"), rank.alias("rank")))
    first = points.orderBy(F.col("rank").asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(len(first), width)

    for _ in range(rounds if len(first) else 0):
        moved = centroids.copy()
        for number, rows, *sums in _cluster_sums(points, centroids).collect():  # at most one row a centroid
            moved[number] = [total // rows for total in sums]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in _points(batch, width):
                found, distance = nearest_centroids(part, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(part)), pa.array(found.astype(np.int32)), pa.array(distance)],
                    names=["id", "cluster", "distance"])

    id_type = points.schema["id"].dataType.simpleString()
    assigned = stored(points.select("id", "point").mapInArrow(assign, f"id {id_type}, cluster int, distance long"))
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    longs = {number: int(total) if total < 1 << 63 else None for number, total in sums.items()}
    inertia = int(sum(sums.values())) if sum(sums.values()) < 1 << 63 else None
    about = vectors.sparkSession.createDataFrame(  # one row a centroid
        [(number, longs.get(number), inertia, values) for number, values in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` in 40 clusters, each named by a digest of its centroid."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    rank = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return cluster(vectors, "vec_id", "embedding", rank).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
