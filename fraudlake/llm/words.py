"""Words of many texts at once, as byte spans and 64-bit hashes.

A column of texts is read as one UTF-8 buffer.  Separators are always ASCII
bytes, which never occur inside a multi-byte character, so words can be cut at
byte level; numpy then handles a whole batch of texts in a few passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are runs of bytes other than space, tab and the other ASCII line and
# page breaks (0x09-0x0D).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters and digits and of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Maps A-Z to a-z and every other byte to itself.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20

# Odd multipliers of the polynomial hashes; odd numbers have an inverse
# modulo 2**64, which turns prefix sums into hashes of any span.
_BYTE_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**64, 256, dtype=np.uint64)
_SEGMENT = 1 << 20

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i < n`` (kept for later calls)."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 2 * len(known[0]) if known else 1024)
        both = []
        for factor in (base, pow(base, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        known = (both[0], both[1])
        if size <= 4 * _SEGMENT:
            _powers[base] = known
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``data`` is the UTF-8 buffer; word ``i`` is ``data[starts[i]:ends[i]]``.
    Text ``d`` holds the words ``first[d]`` to ``first[d + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for equal words."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            origin = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, origin + _SEGMENT, "right")))
            part = self.data[origin:self.ends[j - 1]]
            up, down = powers(_BYTE_BASE, len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
            start, end = self.starts[i:j] - origin, self.ends[i:j] - origin
            out[i:j] = (sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)
            i = j
        return mix(out)

    def owner(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, i: int, j: int) -> bytes:
        """Words ``i`` to ``j`` (exclusive) joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[i:j], self.ends[i:j]))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``n + 1`` offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, kept: np.ndarray = NOT_SPACE,
                lower: bool = False) -> Words:
    """Cut every text into runs of ``kept`` bytes; ``lower`` maps A-Z to a-z first."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER_ASCII[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kept[data]
    # edge[i]: a word begins or ends between bytes i-1 and i
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # two texts that touch
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch | pa.Table, column: str, max_bytes: int = 1 << 20):
    """Consecutive parts of a batch whose texts hold about ``max_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(np.asarray(lengths, np.int64))
    row = 0
    while row < batch.num_rows:
        done = total[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(total, done + max_bytes, "right")))
        yield batch.slice(row, end - row)
        row = end


# Odd multiplier of the hashes over word sequences.
_WORD_BASE = 0xD1342543DE82EF95


class Sequences:
    """Rabin-Karp hashes of word sequences, any start and length, from one prefix sum."""

    def __init__(self, hashes: np.ndarray):
        self.up, self.down = powers(_WORD_BASE, len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.up[:len(hashes)], out=self.sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the sequences of ``lengths`` words from ``starts`` on."""
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of the sequences of ``length`` words from every possible start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.down[:count])


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows of ``length`` words that stay inside one text."""
    if first[-1] < length:
        return np.zeros(0, np.int64)
    whole = np.ones(first[-1] - length + 1, bool)
    for end in np.unique(first[1:-1]):  # a window that reaches over a text's end
        whole[max(0, end - length + 1):end] = False
    return np.flatnonzero(whole)


class HashSet:
    """Sorted 64-bit keys behind a table that rules out most other values at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.mask = np.uint64((1 << max(16, (16 * len(self.keys)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.keys & self.mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the values that are keys, and the indices of those keys."""
        where = np.flatnonzero(self.maybe[values & self.mask])
        at = np.searchsorted(self.keys, values[where])
        hit = at < len(self.keys)
        hit[hit] = self.keys[at[hit]] == values[where[hit]]
        return where[hit], at[hit]
