"""Comparing all rows of a key with each other, in tiles of bounded size.

Operators that look for similar items give every item a few keys, such that
similar items share one.  :func:`tiled` sends the rows of a key to one task, or
cuts a very frequent key into blocks and sends every pair of blocks to a task
of its own.  :func:`whole_tiles` and :func:`stacks` then hand the rows to numpy
as stacks of equally large tiles, so that small tiles cost no Python each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.operators.sizing import join_checked
from eventsieve.session import stage

# Rows handed to numpy at a time, unless one tile has more.
ROWS = 200_000


def tiled(keyed: DataFrame, item: str, weight: Column, limit: int, order: list[Column] = ()) -> DataFrame:
    """Deal rows so that any two rows of one ``key`` meet in exactly one tile.

    ``keyed`` has a long column ``key``; ``item`` names the column that tells
    rows of a key apart.  Keys whose ``weight`` sums to more than ``limit`` are
    cut into blocks of about that weight.  Adds ``tile`` (long) and ``side``:
    0 in a tile whose rows are all to be compared, 1 and 2 for the two blocks
    of a tile in which only rows of different sides are.  Rows come sorted by
    ``tile`` and ``order`` within partitions.
    """
    large, _ = stage(keyed.groupBy("key").agg(F.sum(weight).alias("weight")).where(F.col("weight") > limit).select(
        "key", F.ceil(F.col("weight") / limit).cast("int").alias("blocks")), "large-keys")
    rows = join_checked(keyed, large, "key", "left")
    rows = rows.withColumn("own", F.coalesce(F.pmod(F.xxhash64(item), "blocks"), F.lit(0)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    tile = F.when(F.col("blocks").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    rows = rows.withColumn("tile", tile).withColumn("side", side).drop("key", "blocks", "own", "other")
    return rows.repartition("tile").sortWithinPartitions("tile", *order)


def whole_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Cut sorted rows anew, never within a tile: (rows, first row of each tile, rows of each tile)."""
    held, count = [], 0

    def ready():
        rows = pa.Table.from_batches(held).combine_chunks()
        tile = rows.column("tile").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        return rows, first, np.diff(np.append(first, len(tile)))

    for batch in batches:
        tile = batch.column("tile").to_numpy()
        changes = np.flatnonzero(tile[1:] != tile[:-1])
        if count >= ROWS and len(changes):
            last = int(changes[-1]) + 1
            held.append(batch.slice(0, last))
            yield ready()
            held, count, batch = [], 0, batch.slice(last)
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield ready()


def stacks(
    first: np.ndarray, size: np.ndarray, cells: int, width: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of tiles to compare, as ``(left, right)`` arrays of one line per tile.

    Comparing two rows takes ``width`` cells (1 by default).  Tiles in a stack
    have equally many rows and the same width.  A stack takes at most about
    ``cells``: small tiles share one, a large tile comes in several parts of
    its left rows.  Tiles of one row are left out.
    """
    width = np.ones_like(size) if width is None else width
    shapes, which = np.unique(np.stack([size, width]), axis=1, return_inverse=True)
    order = np.argsort(which, kind="stable")
    edges = np.searchsorted(which[order], np.arange(shapes.shape[1] + 1))
    for (n, w), a, b in zip(shapes.T.tolist(), edges[:-1], edges[1:]):
        if n < 2:
            continue
        tiles, many, part = first[order[a:b]], max(1, cells // (n * n * w)), max(1, min(n, cells // (n * w)))
        for i in range(0, len(tiles), many):
            right = tiles[i : i + many, None] + np.arange(n)
            for j in range(0, n, part):
                yield right[:, j : j + part], right
