"""Join helpers that broadcast a side only when its size is proven small.

A broadcast copies one side to every executor, so it is only safe for a side
whose size has been checked.  :func:`join_checked` counts at most
``max_rows + 1`` rows of the small side; within the bound it broadcasts, and
beyond it falls back to a shuffle join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow side (a few keys and a timestamp) that are safe to
# broadcast: well under a hundred megabytes once hashed.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bytes of a written (parquet) side that are safe to broadcast.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    small_fits: bool | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only within ``max_rows``."""
    if small_fits is None:
        small_fits = fits(small, max_rows)
    side = F.broadcast(small) if small_fits else small
    return big.join(side, on=list(on) if not isinstance(on, str) else on, how=how)
