"""Generators of disordered readings, as the sample producers make them.

The producers send readings whose event times follow a fixed mix: half are
1-10 s behind the last *fresh* time, a quarter repeat it, and a quarter are
fresh and advance it.  :func:`inject_disorder` rewrites the times of an
ordered table that way, with one clock per key (``clock_by=("sensor_id",)``)
or one clock for all rows (``clock_by=()``), as the producers do.  The clock
is a running maximum, computed with the blocked scan so that neither a hot
key nor the shared clock becomes a single-task window.

:func:`feed_from_events` derives a readings feed from an ordered event
table; :func:`generate_readings` makes sample readings from ``spark.range``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.timecols import from_micros, to_micros
from eventsieve.operators.scan import DEFAULT_ROWS_PER_BLOCK, prefix_max
from eventsieve.operators.sizing import DEFAULT_BROADCAST_ROWS, join_checked


def inject_disorder(
    df: DataFrame,
    ts: str,
    order: str,
    draw: Column,
    lag_seconds: Column,
    clock_by: Sequence[str] = ("sensor_id",),
    out: str = "event_ts",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``out``: the row's disordered event time.

    ``draw`` is an integer per row: ``draw % 4 == 3`` marks a fresh row,
    ``0`` or ``1`` a late one, ``2`` a repeat.  The clock of a row is the
    latest ``ts`` among fresh rows of its ``clock_by`` group with ``order``
    at most its own, or the group's earliest ``ts`` when there is none.  Late
    rows get ``clock - lag_seconds``; the others get ``clock``.  Null keys in
    ``clock_by`` form one group of their own.
    """
    by = list(clock_by)
    d = df.withColumn("_draw", draw).withColumn("_lag", lag_seconds)
    grp = []
    for c in by:
        d = d.withColumn(f"_g_null_{c}", F.col(c).isNull()).withColumn(
            f"_g_val_{c}", F.coalesce(F.col(c), F.lit(0).cast(d.schema[c].dataType))
        )
        grp += [f"_g_null_{c}", f"_g_val_{c}"]
    d = d.withColumn("_fresh_ts", F.when(F.col("_draw") % 4 == 3, F.col(ts)))
    d = prefix_max(d, grp, order, "_fresh_ts", "_clock", inclusive=True,
                   rows_per_block=rows_per_block)
    if grp:
        first = d.groupBy(*grp).agg(F.min(ts).alias("_first_ts"))
        d = join_checked(d, first, grp, "left", max_broadcast_rows)
        start = F.col("_first_ts")
    else:
        # One scalar for the whole table, kept in microseconds so that no
        # session time zone touches it on the way through the driver.
        dtype = df.schema[ts].dataType
        first_us = df.agg(to_micros(F.min(ts), dtype)).first()[0]
        start = from_micros(F.lit(first_us).cast("long"), dtype)
    clock = F.coalesce(F.col("_clock"), start)
    late = (F.col("_draw") % 4) < 2
    event_ts = F.when(late, F.timestamp_add("SECOND", -F.col("_lag"), clock)).otherwise(clock)
    d = d.withColumn(out, event_ts)
    helpers = ["_draw", "_lag", "_fresh_ts", "_clock", "_first_ts", *grp]
    return d.drop(*[c for c in helpers if c in d.columns])


def feed_from_events(
    events: DataFrame,
    shared_clock: bool = False,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """A disordered readings feed from an ordered event table.

    ``seq`` is ``event_id``; the sensor is ``user_id + 1``; ``k``, the
    integer inside ``props``, is the draw; the batch is
    ``floor((day of month - 1) / 8)``; temperature is ``value`` and humidity
    ``(3000 + 19k) / 100``.  Late rows fall ``1 + seq % 10`` seconds behind
    the clock.  Times are taken without time-zone conversion.
    """
    k = F.expr("try_cast(regexp_extract(props, '([0-9]+)', 1) AS INT)")
    base = events.select(
        F.col("event_id").alias("seq"),
        F.floor((F.dayofmonth("ts") - 1) / 8).cast("int").alias("batch_id"),
        (F.col("user_id") + 1).cast("int").alias("sensor_id"),
        F.col("value").cast("double").alias("temperature"),
        ((F.lit(3000) + F.lit(19) * k).cast("double") / 100).alias("humidity"),
        F.col("ts"),
        k.alias("_k"),
    )
    feed = inject_disorder(
        base,
        ts="ts",
        order="seq",
        draw=F.col("_k"),
        lag_seconds=(F.lit(1) + F.col("seq") % 10),
        clock_by=() if shared_clock else ("sensor_id",),
        rows_per_block=rows_per_block,
    )
    return feed.select("seq", "batch_id", "sensor_id", "temperature", "humidity", "event_ts")


def generate_readings(
    spark: SparkSession,
    rows: int,
    sensors: int = 10,
    seed: int = 0,
    start: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc),
    shared_clock: bool = True,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Sample readings, one per second from ``start``, as the producers send them.

    The sensor is uniform on ``1..sensors``, temperature on 20-30 and humidity
    on 30-50, both rounded to two decimals; event times follow the producers'
    50/25/25 mix of late (1-10 s), repeated and fresh times, on one clock for
    all sensors by default.  Draws are hashes of ``(id, seed)``, so the same
    seed gives the same table on any cluster.  ``batch_id`` is the two-minute
    window of the send time.
    """

    def unit(salt: int) -> Column:
        h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))
        return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000

    def pick(salt: int, n: int) -> Column:
        return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), F.lit(n))

    start_us = int(start.timestamp() * 1_000_000)
    base = spark.range(rows).select(
        F.col("id").alias("seq"),
        F.floor(F.col("id") / 120).cast("int").alias("batch_id"),
        (F.lit(1) + pick(1, sensors)).cast("int").alias("sensor_id"),
        F.round(F.lit(20.0) + F.lit(10.0) * unit(2), 2).alias("temperature"),
        F.round(F.lit(30.0) + F.lit(20.0) * unit(3), 2).alias("humidity"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * 1_000_000).alias("sent_ts"),
        pick(4, 4).alias("_draw"),
        (F.lit(1) + pick(5, 10)).alias("_lag"),
    )
    out = inject_disorder(
        base,
        ts="sent_ts",
        order="seq",
        draw=F.col("_draw"),
        lag_seconds=F.col("_lag"),
        clock_by=() if shared_clock else ("sensor_id",),
        rows_per_block=rows_per_block,
    )
    return out.select("seq", "batch_id", "sensor_id", "temperature", "humidity", "event_ts")
