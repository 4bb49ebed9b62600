"""Sorted hashes survive the compact form in which they are sent."""

from __future__ import annotations

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fraudlake.llm.corpus_counts import pack_sorted, unpack_sorted


@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=300))
@example({0, 2**64 - 1})
@example(set(range(1000)))
@settings(max_examples=200, deadline=None)
def test_packed_keys_come_back(keys):
    ordered = np.array(sorted(keys), np.uint64)
    assert np.array_equal(unpack_sorted(pack_sorted(ordered)), ordered)


def test_packed_keys_are_close_to_the_fewest_bits():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**57, 20_000, dtype=np.uint64))
    fewest = np.log2(np.e * 2**57 / len(keys)) / 8  # bytes for each of that many random keys
    assert len(pack_sorted(keys)) / len(keys) < 1.03 * fewest
