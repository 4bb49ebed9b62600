"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of the shingles' 64-bit hashes, set where
more than half of them have it set.  Fingerprints link if they differ in few
bits.  Two that differ in at most ``radius`` bits agree on at least two of
``radius + 2`` groups of bits, so every pair of groups serves as a key and only
fingerprints that share a key are compared.  The comparison is bit-sliced: a
block stores its fingerprints as 64 bit planes, and one pass over the planes
counts the differences to all members at once in carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.batches import whole_groups
from fraudlake.llm.components import connected_components
from fraudlake.llm.tables import table
from fraudlake.llm.words import slices
from fraudlake.sources.tables import stored

BITS = 64
SEED = 42


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's shingles of ``shingle`` words; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z, and the six ASCII white-space bytes
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(digests), 1 << 16):
        ones += np.unpackbits(digests[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each text as a (signed) long; null and empty texts have 0."""
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle)
                  for part in slices(pa.record_batch({"text": texts}), "text") for value in part.column("text")]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def key_masks(radius: int) -> list[int]:
    """Bit masks, one of which is equal in any two fingerprints within ``radius`` bits."""
    edges = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    groups = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(groups, 2)]


class BitPlanes:
    """A block of fingerprints, stored as one long integer per bit position."""

    def __init__(self, values: np.ndarray, radius: int):
        self.values = values.tolist()
        self.all = (1 << len(values)) - 1
        bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in packed]
        self.radius = radius
        self.counters = (radius + 1).bit_length()

    def within(self, value: int) -> int:
        """The members that differ from ``value`` in at most ``radius`` bits, as a bit set."""
        counters = [0] * self.counters
        far = 0
        for plane, bit in zip(self.planes, range(BITS - 1, -1, -1)):
            carry = plane ^ self.all if value >> bit & 1 else plane
            for i, counter in enumerate(counters):
                if not carry:
                    break
                counters[i], carry = counter ^ carry, counter & carry
            far |= carry
            reached = self.all  # members whose counter stands at radius + 1
            for i, counter in enumerate(counters):
                reached &= counter if self.radius + 1 >> i & 1 else ~counter
            far |= reached
            if far == self.all:
                break
        return self.all & ~far

    def components(self) -> list[list[int]]:
        """Indices of linked members, for each component of two or more."""
        left, found = self.all, []
        while left:
            first = left & -left
            left ^= first
            component, at = [first.bit_length() - 1], 0
            while at < len(component):
                near = self.within(self.values[component[at]]) & left
                left ^= near
                at += 1
                while near:
                    low = near & -near
                    component.append(low.bit_length() - 1)
                    near ^= low
            if len(component) > 1:
                found.append(component)
        return found


def _block_links(radius: int, keys: list[str]):
    """Links from every component inside a block to its smallest node, block by block."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, keys):
            nodes, values = rows.column("node").to_numpy(), rows.column("value").to_numpy().view(np.uint64)
            larger, smallest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            several = np.flatnonzero(np.diff(edges) > 1)
            for start, end in zip(edges[several].tolist(), edges[several + 1].tolist()):
                for component in BitPlanes(values[start:end], radius).components():
                    members = np.sort(nodes[start:end][component])
                    larger.append(members[1:])
                    smallest.append(np.full(len(members) - 1, members[0]))
            yield pa.record_batch({"a": np.concatenate(larger), "b": np.concatenate(smallest)})

    return links


def link_fingerprints(prints: DataFrame, radius: int, block_rows: int = 1 << 14) -> DataFrame:
    """(node, component) for every node that has a link.

    ``prints`` holds distinct fingerprints in the long column ``value``, which name the nodes.
    A key with more than ``block_rows`` fingerprints is cut into parts, and every
    pair of parts becomes a block of its own, so that no task compares more.
    """
    masks = F.explode(F.array([F.lit(m - (1 << 64) if m >> 63 else m) for m in key_masks(radius)]))
    keyed = (prints.select(F.col("value").alias("node"), "value", masks.alias("mask"))
             .withColumn("key", F.col("value").bitwiseAND(F.col("mask"))))
    parts = (keyed.groupBy("mask", "key").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
             .withColumn("parts", F.ceil(F.col("rows") / block_rows).cast("int")))
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    with_others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                              lambda p: F.least(p, own) * F.col("parts") + F.greatest(p, own))
    blocks = (keyed.join(parts, ["mask", "key"])
              .select("mask", "key", "node", "value", F.explode(with_others).alias("part")))
    order = ["mask", "key", "part"]
    links = (blocks.repartition(*order).sortWithinPartitions(*order)
             .mapInArrow(_block_links(radius, order), "a long, b long"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """(``id_col``, value, component) for every document, and its columns ``carry``.

    ``value`` is the fingerprint and ``component`` the smallest id that can be
    reached over links of at most ``radius`` differing bits, the document's own
    included.  Ids are longs.  Rows without an id link others like any text; without
    any id in reach the component is null.  An id with several texts has a row, and
    maybe a component, for each.
    Null and empty texts have no words and share the fingerprint 0.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprint(F.col(text_col), shingle).alias("value"), *carry))
    distinct = stored(prints.groupBy("value").agg(F.min("id").alias("first")))
    linked = stored(link_fingerprints(distinct, radius).join(distinct, F.col("node") == F.col("value"))
                    .select("value", F.col("component").alias("group"), "first"))
    smallest = linked.groupBy("group").agg(F.min("first").alias("smallest"))
    reached = linked.join(smallest, "group").select("value", "smallest")
    classes = (distinct.join(reached, "value", "left")
               .select("value", F.coalesce("smallest", "first").alias("component")))
    return (prints.join(classes, "value")
            .select(F.col("id").alias(id_col), "value", "component", *carry))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
