"""Joining facts to dimension tables.

A dimension is broadcast only after its size has been checked: the row count
of the (already projected and deduplicated) dimension is measured with one
small job, and above ``max_rows`` the join falls back to a shuffle join, where
adaptive execution still splits skewed keys.  A fact table is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast dimension is shipped to every executor; 2 million narrow rows
# stay well under the default 8 GB broadcast limit.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      materialize: bool = False) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim`` unchanged.

    ``materialize`` first checkpoints a derived dimension (an aggregate of a
    fact table), so counting it and joining it do not compute it twice.
    """
    if materialize:
        from fraudlake.session import checkpoint_dir

        checkpoint_dir(dim.sparkSession)
        dim = dim.checkpoint(eager=True)
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension if it is small."""
    return fact.join(checked_broadcast(dim, max_rows), on, how)
