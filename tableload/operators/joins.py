"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side (for example one row per landing entry) below which
# it is broadcast to every task.  Above it the join shuffles, and adaptive
# execution splits a partition made hot by one large delivery.
BROADCAST_MAX_ROWS = 500_000


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``lookup``, broadcasting ``lookup`` only when counted small."""
    if lookup.count() <= max_rows:
        return big.join(F.broadcast(lookup), on, how)
    return big.join(lookup, on, how)
