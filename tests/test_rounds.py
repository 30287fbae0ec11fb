"""The marks table, one trigger on tables, and the resumable replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.plans.rounds import Replay

T = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def marks_of(table):
    return {r.sensor_id: r.mark for r in table.read().collect()}


def test_replay_stops_and_resumes(spark, sf001, scratch):
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where(F.col("batch_id") < 12)
    replay = Replay(spark, scratch).start(readings)
    assert replay.run(max_rounds=5) == 5
    resumed = Replay(spark, scratch)
    last = resumed.last_finished()
    assert last is not None and all(b > last for b in resumed.batches())
    resumed.run()
    got = sorted(tuple(r) for r in resumed.result().collect())
    want = sorted(tuple(r) for r in ops.dedup_monotonic(readings).collect())
    assert got == want
