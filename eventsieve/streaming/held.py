"""A mark rule with room for late readings.

Readings wait until they are ``hold_seconds`` old at the end of a two-minute
batch.  Then they are forwarded together, and the sensor's mark becomes the
latest of them.  A late reading is dropped only if a newer one has already been
forwarded, and a future-dated one waits for its time instead of silencing its
sensor.

Every batch has a fixed end, so the batch that releases a reading follows from
its own time and its arrival.  A trigger with many batches is therefore one set
of joins and aggregates, like the rounds it builds on: the mark before a batch is
the latest reading with an earlier release.  A waiting reading of a sensor that
falls silent is released by the messages of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.operators.dedup import first_per_group
from eventsieve.operators.sizing import join_checked
from eventsieve.session import discard, stage
from eventsieve.streaming.batches import TAKEN_OVER, MarkedRounds

_RELEASE = "_release"


class HeldRounds(MarkedRounds):
    """Rounds that also keep ``waiting/round=N``, the readings not yet released.

    ``batch`` numbers two-minute windows from the epoch.
    """

    BATCH_MICROS = 120_000_000
    state = ("marks", "waiting")

    def __init__(self, *args, hold_seconds: int, **settings):
        super().__init__(*args, **settings)
        self.hold_micros = hold_seconds * 1_000_000

    def _waiting(self, previous: int | None) -> DataFrame:
        if previous is None or previous == TAKEN_OVER:
            return self.spark.createDataFrame([], self._schema)
        return self.spark.read.schema(self._schema).parquet(f"{self.root}/waiting/round={previous}")

    def _marks_before_batches(self, rows: DataFrame) -> DataFrame:
        """Per sensor and batch of arrival, the latest reading released in an earlier batch."""
        released = rows.groupBy(self.key, F.col(_RELEASE).alias(self.batch)).agg(F.max(self.ts).alias("_top"))
        arrivals = rows.select(self.key, self.batch).distinct().withColumn("_top", F.lit(None).cast(rows.schema[self.ts].dataType))
        per_batch = released.unionByName(arrivals).groupBy(self.key, self.batch).agg(F.max("_top").alias("_top"))
        earlier = Window.partitionBy(self.key).orderBy(self.batch).rowsBetween(Window.unboundedPreceding, -1)
        return per_batch.select(self.key, self.batch, F.max("_top").over(earlier).alias("_before"))

    def run_round(self, rows: DataFrame, round_id: int, previous: int | None, arrived: DataFrame | None = None) -> DataFrame:
        """Release what is old enough by the end of the round's last batch."""
        if self._schema is None:
            self._schema = rows.schema
        stored = self.marks_after(previous)
        last = (rows if arrived is None else arrived).agg(F.max(self.batch)).first()[0]
        # Batch n ends at (n + 1) * BATCH_MICROS; the first end at or after a reading's time plus the hold releases it.
        due = F.expr(f"(unix_micros(`{self.ts}`) + {self.hold_micros - 1}) div {self.BATCH_MICROS}")
        valid = rows.where(F.col(self.key).isNotNull() & (F.unix_micros(self.ts) > 0))
        firsts = first_per_group(self._waiting(previous).unionByName(valid), [self.key, self.ts], [self.batch, *self.order])
        held, _ = stage(firsts.withColumn(_RELEASE, F.greatest(F.col(self.batch).cast("long"), due)), "held")
        before, _ = stage(self._marks_before_batches(held), "marks-before")
        fresh = join_checked(join_checked(held, before, [self.key, self.batch]), stored, [self.key], "left").where(
            F.coalesce(F.col(self.ts) > F.greatest("_before", "mark"), F.lit(True)))
        open_after = F.lit(-1 if last is None else last)
        path, columns = f"{self.root}/rows/round={round_id}", self._schema.names
        fresh.where(F.col(_RELEASE) > open_after).select(*columns).write.mode("overwrite").parquet(f"{self.root}/waiting/round={round_id}")
        fresh.where(F.col(_RELEASE) <= open_after).select(*columns).write.mode("overwrite").parquet(path)
        discard(held, before)
        return self._finish(path, round_id, previous, stored)
