"""The three dedup rules on tables.

For one key, with ``M`` starting at the floor (the epoch):

* :func:`dedup_exact` keeps one row per ``(key, ts)`` over all time, the
  first arrival winning; late rows with an unseen time pass.
* :func:`dedup_monotonic` is the streaming job's rule, per micro-batch: keep
  rows with ``ts > M`` (``M`` as it stood before the batch), one per time,
  then raise ``M`` to the batch's largest time.
* :func:`dedup_strict` is the per-record rule: keep a row only when it is
  newer than every earlier arrival of its key.

``strict ⊆ monotonic ⊆ exact``.  Rows repeated in full count once.

Plans are built from aggregates and joins, never from a window over all of a
key's rows, so one hot key cannot overload a task:

* winners per ``(key, [batch,] ts)`` come from ``min(struct(order, ...))``,
  which pre-aggregates before the shuffle;
* the monotonic rule's marks are a per-``(key, batch)`` table (bounded by
  batches, not rows), run through a window and joined back, broadcast only
  when counted small;
* the strict rule's running maximum is a blocked prefix scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.timecols import floor_value
from eventsieve.operators.scan import DEFAULT_ROWS_PER_BLOCK, prefix_max
from eventsieve.operators.sizing import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    fits,
    join_checked,
)
from eventsieve.session import stage


def _names(cols: Sequence[str] | str | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``group``: the row with the smallest ``order``.

    Uses ``min(struct(order, rest))``: partial aggregation collapses repeated
    groups before the shuffle, so a group holding many rows costs no more
    than a small one.  Columns keep their original order.
    """
    rest = [c for c in df.columns if c not in group and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    agg = df.groupBy(*group).agg(packed)
    return agg.select(
        *[F.col(c) if c in group else F.col("_first").getField(c).alias(c) for c in df.columns]
    )


def dedup_exact(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    order: Sequence[str] | str = "seq",
) -> DataFrame:
    """One row per distinct ``(key, ts)``, nulls equal, smallest ``order`` winning.

    No floor, mark or batch plays a part.  On a stream, each pair is emitted
    once, in the first micro-batch that carries it.
    """
    if df.isStreaming:
        from eventsieve.streaming.dedup import stream_dedup_exact

        return stream_dedup_exact(df, key, ts)
    return first_per_group(df, [*_names(key), ts], _names(order))


def _valid(df: DataFrame, keys: Sequence[str], ts: str, floor: Column) -> DataFrame:
    return df.where(_all_not_null([*keys, ts]) & (F.col(ts) > floor))


def batch_marks(
    df: DataFrame,
    key: Sequence[str] | str,
    ts: str,
    batch: str,
    floor_us: int = 0,
    initial_marks: DataFrame | None = None,
    initial_mark_col: str = "mark",
) -> DataFrame:
    """Per ``(key, batch)``: ``_mark``, the key's mark before that batch.

    The mark before batch ``b`` is the largest ``ts`` among the key's rows in
    batches before ``b``, raised to the key's initial mark when one is given;
    null means the floor.  The table has one row per ``(key, batch)`` present,
    so its size is bounded by batches per key, not by rows.
    """
    keys = _names(key)
    floor = floor_value(df.schema[ts].dataType, floor_us)
    valid = _valid(df, keys, ts, floor)
    per_batch = valid.groupBy(*keys, batch).agg(F.max(ts).alias("_bmax"))
    w = Window.partitionBy(*keys).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(*keys, batch, F.max("_bmax").over(w).alias("_mark"))
    if initial_marks is not None:
        init = initial_marks.select(*keys, F.col(initial_mark_col).alias("_init"))
        marks = join_checked(marks, init, keys, "left").select(
            *keys, batch, F.greatest("_mark", "_init").alias("_mark")
        )
    return marks


def dedup_monotonic(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    order: Sequence[str] | str = "seq",
    batch: str | None = "batch_id",
    floor_us: int = 0,
    initial_marks: DataFrame | None = None,
    initial_mark_col: str = "mark",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The micro-batch rule: per key and batch, rows newer than the mark, one per time.

    ``batch=None`` treats the whole table as one batch.  ``initial_marks``
    (columns ``key`` and ``initial_mark_col``) continues from marks left by an
    earlier run.  Rows with a null key or time never pass.  On a stream the
    micro-batches are the batches and one mark per key is kept as state.
    """
    if df.isStreaming:
        from eventsieve.streaming.dedup import stream_dedup_monotonic

        return stream_dedup_monotonic(df, key, ts, order, floor_us)
    keys = _names(key)
    orders = _names(order)
    cols = df.columns
    floor = floor_value(df.schema[ts].dataType, floor_us)
    if batch is None and initial_marks is None:
        # One batch from the floor: the first arrival of each time above it.
        return first_per_group(_valid(df, keys, ts, floor), [*keys, ts], orders).select(*cols)
    if batch is None:
        batch = "_one_batch"
        df = df.withColumn(batch, F.lit(0))
    valid = _valid(df, keys, ts, floor)
    marks, size = stage(batch_marks(df, keys, ts, batch, floor_us, initial_marks, initial_mark_col),
                        "marks")
    passes = F.col(ts) > F.coalesce(F.col("_mark"), floor)
    if size <= DEFAULT_BROADCAST_BYTES and fits(marks, max_broadcast_rows):
        # Marks are small: filter rows map-side, then shuffle only survivors.
        cand = valid.join(F.broadcast(marks), [*keys, batch]).where(passes).drop("_mark")
        kept = first_per_group(cand, [*keys, batch, ts], orders)
    else:
        # Marks are large: collapse repeats first, then a shuffle join
        # (adaptive execution splits skewed partitions of the inner join).
        firsts = first_per_group(valid, [*keys, batch, ts], orders)
        kept = firsts.join(marks, [*keys, batch]).where(passes).drop("_mark")
    return kept.select(*cols)


def dedup_strict(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    order: str = "seq",
    floor_us: int = 0,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """The per-record rule: keep a row newer than the floor and than every
    earlier arrival (smaller ``order``) of its key.

    Null keys or times never pass and do not hold others back.  Batches play
    no part.  ``order`` is an integer arrival column.  On a stream, one mark
    per key is kept as state.
    """
    if df.isStreaming:
        from eventsieve.streaming.dedup import stream_dedup_strict

        return stream_dedup_strict(df, key, ts, order, floor_us)
    keys = _names(key)
    floor = floor_value(df.schema[ts].dataType, floor_us)
    # Copies count once; collapsing them first (map-side) also keeps a large
    # group of copies out of any single window partition.
    valid = df.where(_all_not_null([*keys, ts])).distinct()
    scanned = prefix_max(valid, keys, order, ts, "_prev", inclusive=False,
                         rows_per_block=rows_per_block)
    kept = scanned.where(F.col(ts) > F.greatest(F.col("_prev"), floor)).drop("_prev")
    return kept.select(*df.columns)


def classify_monotonic(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    order: Sequence[str] | str = "seq",
    batch: str = "batch_id",
    floor_us: int = 0,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every distinct row with ``reason``: null when the micro-batch rule
    forwards it, else ``'invalid'`` (null key or time), ``'stale'`` (at or
    before the key's mark before its batch, floor included) or
    ``'duplicate'`` (a row of the same key, batch and time with a smaller
    ``order`` is forwarded).
    """
    keys = _names(key)
    orders = _names(order)
    rows = df.distinct()
    floor = floor_value(df.schema[ts].dataType, floor_us)
    marks, size = stage(batch_marks(rows, keys, ts, batch, floor_us), "marks")
    small = size <= DEFAULT_BROADCAST_BYTES and fits(marks, max_broadcast_rows)
    with_marks = join_checked(rows, marks, [*keys, batch], "left", small_fits=small)
    stale = F.col(ts) <= F.coalesce(F.col("_mark"), floor)
    invalid = ~_all_not_null([*keys, ts])
    fresh = with_marks.where(~invalid & ~stale).drop("_mark")
    winners = first_per_group(fresh, [*keys, batch, ts], orders).select(
        *orders, F.lit(True).alias("_won")
    )
    out = with_marks.join(winners, orders, "left")
    reason = (
        F.when(invalid, F.lit("invalid"))
        .when(stale, F.lit("stale"))
        .when(F.col("_won").isNull(), F.lit("duplicate"))
    )
    return out.select(*rows.columns, reason.alias("reason"))
