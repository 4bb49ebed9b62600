"""Corpus-wide counts of hashed items (word windows, n-grams), given back to every text.

Texts are dealt into groups of about the same size.  A group reduces its items
to distinct hashes with their counts and sends them, packed, to buckets by the
hash's leading bits.  A bucket adds up the counts of all groups and answers each
group with the totals in the order of the hashes that it got.  Since a bucket
covers a range of hashes, a group's answers in bucket order are the totals of
its sorted distinct hashes, and no text or position has to travel with them.

A hash that occurs everywhere arrives at its bucket once per group, so frequent
items are no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.tables import row_key
from fraudlake.llm.words import slices

GROUP_BYTES = 8 << 20

Hashes = Callable[[pa.Table], np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first: small values then compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted distinct integers as an Elias-Fano code, close to the fewest bits possible.

    Of each distance from the first key the low bits are stored as they are.  The high
    bits only grow, so they are stored as one run of marks and gaps.
    """
    offsets = keys - keys[0]
    low = max(0, (int(offsets[-1]) // len(keys)).bit_length() - 1)
    whole, rest = divmod(low, 8)
    octets = offsets.astype("<u8").view(np.uint8).reshape(-1, 8)
    high = (offsets >> np.uint64(low)).astype(np.int64)
    marks = np.zeros(len(keys) + high[-1], bool)
    marks[high + np.arange(len(keys))] = True
    parts = [np.array([len(keys), low, keys[0]], "<u8").tobytes(), np.ascontiguousarray(octets[:, :whole].T).tobytes()]
    if rest:
        parts.append(np.packbits(np.unpackbits(octets[:, whole:whole + 1], axis=1, count=rest, bitorder="little")).tobytes())
    return b"".join([*parts, np.packbits(marks).tobytes()])


def unpack_sorted(data: bytes) -> np.ndarray:
    size, low, first = (int(x) for x in np.frombuffer(data, "<u8", 3))
    whole, rest = divmod(low, 8)
    at = 24 + size * whole
    octets = np.zeros((size, 8), np.uint8)
    octets[:, :whole] = np.frombuffer(data[24:at], np.uint8).reshape(whole, size).T
    if rest:
        end = at + -(-size * rest // 8)
        bits = np.unpackbits(np.frombuffer(data[at:end], np.uint8), count=size * rest).reshape(size, rest)
        octets[:, whole:whole + 1] = np.packbits(bits, axis=1, bitorder="little")
        at = end
    high = np.flatnonzero(np.unpackbits(np.frombuffer(data[at:], np.uint8))) - np.arange(size)
    return octets.view("<u8").ravel() + (high.astype(np.uint64) << np.uint64(low)) + np.uint64(first)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts from 1 on, most of which are 1: a bit for each, and the larger ones."""
    more = counts > 1
    return len(counts).to_bytes(8, "little") + np.packbits(more).tobytes() + pack(counts[more])


def unpack_counts(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    end = 8 + -(-size // 8)
    more = np.unpackbits(np.frombuffer(data[8:end], np.uint8), count=size).astype(bool)
    counts = np.ones(size, np.int64)
    counts[more] = unpack(data[end:])
    return counts


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    ordered = np.sort(hashes)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    return ordered[first], np.diff(np.append(first, len(ordered)))


def grouped_texts(docs: DataFrame, text_col: str, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Rows as (group, text, rest), and the number of groups.

    ``rest`` is a struct of the other columns.  Equal rows get the same group.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = size // group_bytes + 1
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    rows = docs.select(F.col(text_col).alias("text"), rest.alias("rest"))
    return rows.select(F.pmod(row_key("text", "rest"), F.lit(groups)).cast("int").alias("group"), "text", "rest"), groups


def with_totals(rows: DataFrame, groups: int, hashes: Hashes,
                finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """``finish(group's rows, distinct hashes, their totals)`` for every group of texts.

    ``hashes`` returns all hashes of a group's rows, in any order; the totals
    count them over all groups.
    """
    bits = max(1, (groups - 1).bit_length())

    def send(group: pa.Table) -> pa.Table:
        keys, counts = distinct(hashes(group))
        edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        full = np.flatnonzero(np.diff(edges))
        return pa.table({
            "bucket": pa.array(full.astype(np.int32)),
            "group": pa.array(np.full(len(full), group.column("group")[0].as_py(), np.int32)),
            "keys": pa.array([pack_sorted(keys[edges[b]:edges[b + 1]]) for b in full], pa.binary()),
            "counts": pa.array([pack_counts(counts[edges[b]:edges[b + 1]]) for b in full], pa.binary()),
        })

    def add_up(bucket: pa.Table) -> pa.Table:
        parts = [unpack_sorted(k) for k in bucket.column("keys").to_pylist()]
        keys = np.concatenate(parts)
        counts = np.concatenate([unpack_counts(c) for c in bucket.column("counts").to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.append(first, len(keys))))
        answers = np.split(totals, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"group": bucket.column("group"), "bucket": bucket.column("bucket"),
                         "totals": pa.array([pack_counts(a) for a in answers], pa.binary())})

    def answer(group: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("bucket").to_numpy())
        packed = answers.column("totals").to_pylist()
        totals = np.concatenate([np.zeros(0, np.int64), *(unpack_counts(packed[i]) for i in order)])
        return finish(group, distinct(hashes(group))[0], totals)

    sent = rows.groupBy("group").applyInArrow(send, "bucket int, group int, keys binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(add_up, "group int, bucket int, totals binary")
    return rows.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(answer, schema)


def text_slices(group: pa.Table, max_bytes: int = 1 << 20) -> Iterator[pa.Table]:
    """The group's rows in parts that fit numpy's temporary arrays."""
    return slices(group, "text", max_bytes)
