"""Emit order: the position of each forwarded row in its key's output.

The streaming job emits a key's forwarded rows batch by batch, each batch in
ascending event time.  :func:`emit_order` numbers them that way as
``emit_rank`` (from 1).  Keys are not ordered against each other.  The rank is
a count over blocks of bounded size (see :mod:`eventsieve.operators.scan`), so
a hot key never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.timecols import to_micros
from eventsieve.operators.scan import DEFAULT_ROWS_PER_BLOCK, position


def emit_order(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    batch: str = "batch_id",
    out: str = "emit_rank",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``out``: 1-based position among the key's rows by ``(batch, ts)``.

    ``df`` holds forwarded rows, whose times are distinct per key and batch.
    It is read several times, so it should be a written table or cheap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    micros = to_micros(F.col(ts), df.schema[ts].dataType)
    first, low, high = df.agg(F.min(batch), F.min(micros), F.max(micros)).first()
    # The batch, and as its fraction the place between the earliest and the latest time.
    number = (F.col(batch) - F.lit(first or 0)) + (micros - F.lit(low or 0)) / F.lit(float((high or 0) - (low or 0) + 1))
    return position(df, keys, [F.col(batch), F.col(ts)], number, out, rows_per_block)
