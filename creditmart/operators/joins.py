"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a narrow lookup side may hold to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``small`` holds at most ``max_rows`` rows (one counting job over ``small``)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    known_small: bool | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its row count is within
    ``max_rows``; beyond that the join shuffles both sides and adaptive execution handles skew.

    ``known_small`` skips the count when the caller has already checked the size.
    """
    small_enough = fits_broadcast(small, max_rows) if known_small is None else known_small
    right = F.broadcast(small) if small_enough else small
    return big.join(right, on, how)
