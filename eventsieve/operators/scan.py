"""Skew-safe running aggregates over an ordered column.

A window ``partitionBy(key).orderBy(order)`` puts every row of a key into one
task, which fails when one key holds a large share of the data.  Here rows are
cut into blocks of the order instead:

1. Block edges are quantiles of the order, so blocks hold about equally many
   rows however unevenly the order is spread.
2. A ``groupBy`` (aggregated before its shuffle) gives one summary per key
   and block.
3. What all earlier blocks of a key hold comes from a scan in levels: blocks
   are grouped by ``FAN_OUT``, groups by ``FAN_OUT`` again, until a key has at
   most that many left.
4. A window per key and block finishes the rows.

So no window ever holds more than a block's rows, or ``FAN_OUT`` summaries, of
one key.  With ``by=()`` the same code gives a running aggregate over the whole
table (one clock for all keys).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block across all keys.
DEFAULT_ROWS_PER_BLOCK = 4_000_000
# Block summaries of one key that a window may take at once.
FAN_OUT = 1000
# Rows looked at to place each block edge.
_ROWS_PER_EDGE = 1000

_BLOCK, _GROUP, _PART, _CARRY = "_scan_block", "_scan_group", "_scan_part", "_scan_carry"

# Aggregate of a scan, and how two of its results are put together.
_MAX = (F.max, F.greatest)
_SUM = (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def block_of(df: DataFrame, order: Column | str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> tuple[Column, int]:
    """Block number of a numeric order, from 0 on, and the number of blocks.

    A block holds about ``rows_per_block`` rows; only rows of equal order are
    never parted.  Edges are quantiles, taken from a sample where the table is
    large: they decide how evenly rows are dealt, never the result.
    """
    order = F.col(order) if isinstance(order, str) else order
    values = df.select(order.cast("double").alias("v")).where("v is not null")
    n = values.count()
    blocks = max(1, math.ceil(n / max(1, rows_per_block)))
    if blocks == 1:
        return F.lit(0).cast("long"), 1
    share = min(1.0, _ROWS_PER_EDGE * blocks / n)
    sample = values if share == 1.0 else values.sample(share, seed=1)
    places = ",".join(repr(i / blocks) for i in range(1, blocks))
    # Lists of numbers go into the plan as one text each.
    found = sample.agg(F.percentile_approx("v", F.split(F.lit(places), ",").cast("array<double>"),
                                           F.lit(max(10_000, 10 * blocks)))).first()[0]
    edges = sorted(set(found or []))
    listed = F.split(F.lit(",".join(map(repr, edges))), ",").cast("array<double>")
    # Binary search: how many edges are at or below the value.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(edges).bit_length()))])
    at = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.get(listed, low + step - 1) <= order.cast("double"), low + step).otherwise(low))
    return at.cast("long"), len(edges) + 1


def _before(parts: DataFrame, by: Sequence[str], blocks: int, kind) -> DataFrame:
    """Per key and block, the aggregate of all earlier blocks of the key."""
    total, both = kind
    if blocks <= FAN_OUT:
        w = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        return parts.select(*by, _BLOCK, total(_PART).over(w).alias(_CARRY))
    parts = parts.withColumn(_GROUP, F.floor(F.col(_BLOCK) / FAN_OUT).cast("long"))
    groups = parts.groupBy(*by, F.col(_GROUP).alias(_BLOCK)).agg(total(_PART).alias(_PART))
    above = _before(groups, by, math.ceil(blocks / FAN_OUT), kind).select(
        *by, F.col(_BLOCK).alias(_GROUP), F.col(_CARRY).alias("_scan_above"))
    w = Window.partitionBy(*by, _GROUP).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    within = parts.withColumn(_CARRY, total(_PART).over(w)).join(above, [*by, _GROUP])
    return within.select(*by, _BLOCK, both(F.col("_scan_above"), F.col(_CARRY)).alias(_CARRY))


def _scan(
    d: DataFrame, by: Sequence[str], blocks: int, summary: Column, inside: Column, out: str, kind: tuple
) -> DataFrame:
    """Add ``out``: each row's value within its block together with that of the key's earlier blocks."""
    rows = d.withColumn(out, inside)
    if blocks == 1:
        return rows.drop(_BLOCK)
    parts = d.groupBy(*by, _BLOCK).agg(summary.alias(_PART))
    joined = rows.join(_before(parts, by, blocks, kind), [*by, _BLOCK], "left")
    return joined.withColumn(out, kind[1](F.col(out), F.col(_CARRY))).drop(_CARRY, _BLOCK)


def prefix_max(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the same ``by`` whose
    ``order`` is smaller (``inclusive=False``) or not larger (``inclusive=True``).

    ``order`` must be an integer column; rows with equal ``order`` see each
    other only when ``inclusive``.  ``by`` columns must be non-null.  Nulls in
    ``value`` are ignored; ``out`` is null when no row qualifies.
    """
    block, blocks = block_of(df, order, rows_per_block)
    w = Window.partitionBy(*by, _BLOCK).orderBy(F.col(order)).rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    d = df.withColumn(_BLOCK, block)
    return _scan(d, by, blocks, F.max(value), F.max(value).over(w), out, _MAX)


def position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    number: Column | str,
    out: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``out``: the 1-based ``row_number`` of each row within ``by``, by ``order``.

    ``number`` is a numeric value that never falls along ``order``; blocks are
    cut from it.  It need not tell all rows apart.
    """
    block, blocks = block_of(df, number, rows_per_block)
    w = Window.partitionBy(*by, _BLOCK).orderBy(*order)
    d = df.withColumn(_BLOCK, block)
    return _scan(d, by, blocks, F.count(F.lit(1)), F.row_number().over(w).cast("long"), out, _SUM)
