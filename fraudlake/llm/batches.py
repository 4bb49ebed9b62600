"""Working through sorted rows group by group, without holding a partition in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_edges(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of equal ``keys`` (integer columns) begins, and the number of rows."""
    new = np.zeros(max(0, rows.num_rows - 1), bool)
    for key in keys:
        values = rows.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [rows.num_rows]])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, with the edges of their groups."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        edges = group_edges(rows, keys)
        if len(edges) > 2:
            yield rows.slice(0, edges[-2]), edges[:-1]
        rest = rows.slice(edges[-2])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])
