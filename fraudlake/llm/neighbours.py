"""Approximate nearest neighbours by cosine, from multiprobe locality-sensitive hashing.

Vectors are scaled to length 1, where a larger cosine is a smaller distance, and
projected on random directions; each projection is cut into intervals (a
p-stable hash).  A table's bucket is the combination of a few intervals.  A query
visits its own bucket in every table and then neighbouring ones, in the order in
which they are likely to hold a near vector: those first whose boundaries lie
closest to the query's projections.  What the buckets hold is compared exactly.
A query whose buckets hold too few vectors is compared with all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.llm.batches import whole_groups
from fraudlake.llm.tables import table
from fraudlake.llm.words import mix
from fraudlake.sources.tables import stored


@dataclass(frozen=True)
class Hashing:
    """``tables`` hash tables of ``functions`` projections, cut into intervals of ``width``.

    Recall rises with ``tables`` and ``probes`` (buckets visited per table), the
    work per query falls with more ``functions`` and a smaller ``width``.
    """

    tables: int = 8
    functions: int = 8
    width: float = 2.0
    probes: int = 80
    seed: int = 7

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Position of each unit vector on each projection, in intervals: (vector, table, function)."""
        random = np.random.default_rng([self.seed, vectors.shape[1]])
        directions = random.standard_normal((vectors.shape[1], self.tables * self.functions))
        shifts = random.random(self.tables * self.functions)
        places = vectors @ directions / self.width + shifts
        return places.reshape(len(vectors), self.tables, self.functions)

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """A 64-bit key for each combination of interval numbers (last axis) of a table."""
        keys = np.zeros(cells.shape[:-1], np.uint64)
        for i in range(cells.shape[-1]):
            keys = mix(keys * np.uint64(31) + cells[..., i].astype(np.int64).view(np.uint64) + np.uint64(i + 1))
        return keys.view(np.int64)

    def probe(self, places: np.ndarray) -> np.ndarray:
        """Cells to visit in one table for a query at ``places``, best first."""
        home = np.floor(places)
        inside = places - home
        # squared distance to the lower and upper boundary of every interval
        cost = np.concatenate([inside, 1 - inside]) ** 2
        order = np.argsort(cost, kind="stable")
        step = np.where(order < len(places), -1, 1)
        axis = order % len(places)
        cost = cost[order]
        cells = [home]
        queue = [(cost[0], (0,))]
        while queue and len(cells) < self.probes:
            value, chosen = heapq.heappop(queue)
            last = chosen[-1]
            if last + 1 < len(cost):
                # the next sets in order: move the last boundary on, or add the next one
                heapq.heappush(queue, (value - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
                heapq.heappush(queue, (value + cost[last + 1], (*chosen, last + 1)))
            axes = axis[list(chosen)]
            if len(set(axes.tolist())) == len(axes):
                moved = home.copy()
                moved[axes] += step[list(chosen)]
                cells.append(moved)
        return np.array(cells)


Top = tuple[np.ndarray, np.ndarray, np.ndarray]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def best(found: Top, count: int) -> Top:
    """Each query's ``count`` nearest (query, vector, score), without repetitions."""
    query, vector, score = found
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
    query, vector, score = query[new], vector[new], score[new]
    near = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[near], vector[near], score[near]


def compare(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            count: int, block: int = 1 << 12) -> Iterator[Top]:
    """At least the ``count`` nearest of ``vectors`` for each query, with their cosines."""
    asked_norms, norms = _norms(asked), _norms(vectors)
    for i in range(0, len(ids), block):
        own, part, part_norms = ids[i:i + block], vectors[i:i + block], norms[i:i + block]
        rough = (asked / asked_norms[:, None]) @ (part / part_norms[:, None]).T
        place = len(own) - min(count, len(own))
        limit = np.partition(rough, place, axis=1)[:, place]
        row, column = np.nonzero(rough >= limit[:, None] - 1e-9)
        # once more pair by pair, so that equal vectors get exactly equal scores
        score = (asked[row] * part[column]).sum(axis=1) / (asked_norms[row] * part_norms[column])
        yield queries[row], own[column], np.clip(score, -1.0, 1.0)


def _hashed(hashing: Hashing):
    """Rows (bucket, asks, id, vector): one per table for a member, one per probe for a query."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("vector").value_lengths())
            for length in np.unique(lengths):
                same = batch.take(pa.array(np.flatnonzero(lengths == length)))
                for start in range(0, same.num_rows, 1024):
                    yield keyed(same.slice(start, 1024))

    def keyed(part: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _matrix(part.column("vector"))
        places = hashing.places(vectors / _norms(vectors)[:, None])
        home = hashing.buckets(np.floor(places))
        number = np.arange(hashing.tables) + (vectors.shape[1] << 8)  # lengths never share a bucket
        asks = np.asarray(part.column("asks"))
        row, bucket = [], []
        for i, asking in enumerate(asks):
            for t in range(hashing.tables):
                own = hashing.buckets(hashing.probe(places[i, t])) if asking else home[i, t:t + 1]
                row.append(np.full(len(own), i))
                bucket.append(own ^ number[t])
        taken = part.take(pa.array(np.concatenate(row)))
        return pa.record_batch({"bucket": np.concatenate(bucket), "asks": taken.column("asks"),
                                "id": taken.column("id"), "vector": taken.column("vector")})

    return rows


def _compared(keys: list[str], count: int):
    """The nearest members of each bucket for the queries that visit it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, edges in whole_groups(batches, keys):
            asks, ids = part.column("asks").to_numpy(), part.column("id").to_numpy()
            found = []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                asking = int(asks[start:end].sum())  # they come first
                if 0 < asking < end - start:
                    matrix = _matrix(part.column("vector").slice(start, end - start))
                    found.extend(compare(ids[start:start + asking], matrix[:asking],
                                         ids[start + asking:end], matrix[asking:], count))
            if found:
                query, vector, score = best(tuple(map(np.concatenate, zip(*found))), count)
                yield pa.record_batch({"asker": query, "found": vector, "score": score})

    return rows


def _all_pairs(members: DataFrame, asked: DataFrame, count: int, block_rows: int) -> DataFrame:
    """The nearest members of equal length for each query, from blocks of queries and of members."""
    length = F.size("vector").alias("length")
    blocks = lambda rows, name: rows.groupBy(length).agg(F.ceil(F.count("*") / block_rows).alias(name))
    # a row per length of a vector, so few enough to broadcast
    sizes = F.broadcast(blocks(members, "across").join(blocks(asked, "down"), "length"))
    own = lambda number: F.pmod(F.xxhash64("id"), F.col(number))
    each = lambda number: F.sequence(F.lit(0).cast("long"), F.col(number) - 1)
    part = (F.when(F.col("asks"), F.transform(each("across"), lambda i: own("down") * F.col("across") + i))
            .otherwise(F.transform(each("down"), lambda i: i * F.col("across") + own("across"))))
    keys = ["length", "part"]
    return (members.unionAll(asked).withColumn("length", length).join(sizes, "length")
            .select("length", "asks", "id", "vector", F.explode(part).alias("part"))
            .repartition(*keys).sortWithinPartitions(*keys, F.desc("asks"))
            .mapInArrow(_compared(keys, count), "asker long, found long, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            count: int = 5, hashing: Hashing = Hashing(), part_rows: int = 200_000,
            block_rows: int = 1 << 11) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the nearest ``vectors`` that were found for each query.

    Every query gets ``count`` answers, or all candidates if there are fewer: one that
    finds too few in its buckets is compared with all vectors, in blocks of ``block_rows``.

    ``queries`` has the columns of ``vectors``; a vector with the query's own id is
    no answer.  ``score`` is the cosine of the original vectors; ties go to the
    smaller id.  Null and zero vectors, vectors with a null or non-finite component
    and rows without an id take no part.  Only vectors of equal length are compared.

    Of equal vectors only the ``count + 1`` smallest ids can be answers, so further
    copies are not hashed, and equal queries are searched once.  Repeated rows change
    nothing, and an id that asks with several vectors gets the answers nearest to any.  A bucket with more
    than ``part_rows`` vectors is dealt to several tasks.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropna()
                .where(finite & F.exists("vector", lambda x: x != 0)))

    copies = Window.partitionBy("vector").orderBy("id")
    members = (usable(vectors).withColumn("copy", F.dense_rank().over(copies)).withColumn("before", F.lag("id").over(copies))
               .where((F.col("copy") <= count + 1) & (F.col("before").isNull() | (F.col("before") < F.col("id"))))
               .select("id", "vector", F.lit(False).alias("asks")))
    named = usable(queries)
    askers = named.groupBy("vector").agg(F.min("id").alias("asker"))
    asked = askers.select(F.col("asker").alias("id"), "vector", F.lit(True).alias("asks"))

    schema = f"bucket long, asks boolean, id long, vector {vectors.schema[vector_col].dataType.simpleString()}"
    parts = (members.mapInArrow(_hashed(hashing), schema).groupBy("bucket").agg(F.count("*").alias("rows"))
             .where(F.col("rows") > part_rows)
             .select("bucket", F.ceil(F.col("rows") / part_rows).cast("int").alias("parts")))
    number = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("asks"), F.sequence(F.lit(0), number - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), number).cast("int")))
    keys = ["bucket", "part"]
    found = stored(members.unionAll(asked).mapInArrow(_hashed(hashing), schema).join(parts, "bucket", "left")
                   .select("bucket", "asks", "id", "vector", F.explode(part).alias("part"))
                   .repartition(*keys).sortWithinPartitions(*keys, F.desc("asks"))
                   .mapInArrow(_compared(keys, count + 1), "asker long, found long, score double")
                   .groupBy("asker", "found").agg(F.max("score").alias("score")))
    # one answer more than asked for, as a query may find itself
    served = found.groupBy("asker").agg(F.count("*").alias("answers")).where(F.col("answers") > count)
    short = stored(asked.join(served, F.col("id") == F.col("asker"), "left_anti"))
    if not short.isEmpty():
        found = (found.unionAll(_all_pairs(members, short, count + 1, block_rows))
                 .groupBy("asker", "found").agg(F.max("score").alias("score")))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (named.join(askers, "vector").select(F.col("id").alias("query_id"), "asker").join(found, "asker")
            .where("found <> query_id").groupBy("query_id", "found").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= count).select("query_id", "rank", F.col("found").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
