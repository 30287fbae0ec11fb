"""The disorder generators and sample readings."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventsieve import operators as ops


def test_feed_small_blocks_same_result(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/events.parquet")
    a = sorted(ops.feed_from_events(events).collect())
    b = sorted(ops.feed_from_events(events, rows_per_block=37).collect())
    assert a == b
    c = sorted(ops.feed_from_events(events, shared_clock=True).collect())
    d = sorted(ops.feed_from_events(events, shared_clock=True, rows_per_block=11).collect())
    assert c == d


def test_generate_readings(spark):
    df = ops.generate_readings(spark, rows=4000, sensors=10, seed=5, rows_per_block=300)
    stats = df.agg(F.min("sensor_id"), F.max("sensor_id"), F.min("temperature"), F.max("temperature"),
                   F.min("humidity"), F.max("humidity"), F.count("*")).first()
    assert tuple(stats) [:2] == (1, 10)
    assert 20 <= stats[2] and stats[3] <= 30 and 30 <= stats[4] and stats[5] <= 50
    assert stats[6] == 4000
    again = ops.generate_readings(spark, rows=4000, sensors=10, seed=5)
    assert sorted(df.collect()) == sorted(again.collect())
    # About half the times are late, a quarter repeat the clock, a quarter are fresh.
    exact = ops.dedup_exact(df.withColumn("sensor_id", F.lit(1))).count()
    assert 0.5 < exact / 4000 < 0.9
