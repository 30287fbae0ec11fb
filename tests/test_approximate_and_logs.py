"""Jobs without a SQL statement of their result, checked against brute force
or an exact round trip on the stored tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventsieve.plans import messages, readings, streams


def _complete_delays(spark, data_dir):
    dec = messages._complete(spark, data_dir, {"arrived": F.col("timestamp")})
    rows = dec.select("sensor_id", (F.unix_micros("arrived") - F.unix_micros("timestamp")).alias("us")).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.sensor_id].append(r.us / 1e6)
    return per


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    exact = _complete_delays(spark, sf001)
    got = {r.sensor_id: r for r in messages.lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for sensor, delays in exact.items():
        delays.sort()
        n = len(delays)
        assert got[sensor].readings == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            value = getattr(got[sensor], name)
            assert delays[lo - 1] - 1e-6 <= value <= delays[hi - 1] + 1e-6, (sensor, name)


def test_distinct_events_estimate_accuracy(spark, sf001):
    dec = messages._complete(spark, sf001)
    exact = {r.sensor_id: (r.n, r.d) for r in dec.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("timestamp").alias("d")).collect()}
    got = {r.sensor_id: r for r in messages.distinct_events_estimate(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = []
    for sensor, (n, d) in exact.items():
        assert got[sensor].readings == n
        errors.append(abs(got[sensor].approx_distinct - d) / d)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_events_estimate_sorts_when_there_are_many_sensors(spark, sf0001):
    """Only an object aggregate turns to sorting instead of holding a sketch per sensor."""
    plan = messages.distinct_events_estimate(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan


def test_publish_readings_properties(spark, sf001):
    out = readings.publish_readings(spark, sf001)
    rows = out.collect()
    stored = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    assert len(rows) == stored.count()
    by_partition = defaultdict(list)
    key_parts = defaultdict(set)
    for r in rows:
        assert 0 <= r.partition < 10
        by_partition[r.partition].append(r.offset)
        if r.key is not None:
            key_parts[r.key].add(r.partition)
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert all(len(p) == 1 for p in key_parts.values())


def test_partition_order_follows_arrival(spark):
    import datetime as dt
    import json

    from eventsieve.sources.publish import to_messages

    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Temperature carries the arrival order, so the order inside a partition shows.
    rows = [(seq, 0, seq % 7 if seq % 11 else None, float(seq), 40.0, t) for seq in range(500, 0, -1)]
    df = spark.createDataFrame(rows, "seq long, batch_id int, sensor_id int, temperature double, "
                                     "humidity double, event_ts timestamp")
    out = to_messages(df, partitions=10, rows_per_block=37).collect()
    per_key = defaultdict(list)
    for r in sorted(out, key=lambda r: (r.partition, r.offset)):
        if r.key is not None:  # keyless messages are spread over partitions
            per_key[r.key].append(json.loads(r.value)["temperature"])
    assert all(v == sorted(v) for v in per_key.values())
    assert len(out) == 500


def test_published_values_match_encoding(spark, sf001):
    published = Counter((r.key, r.value) for r in readings.publish_readings(spark, sf001).collect()
                        if r.key is not None and '"timestamp"' in r.value and '"temperature"' in r.value
                        and '"humidity"' in r.value)
    encoded = Counter((r.key, r.value) for r in readings.encode_messages(spark, sf001).collect())
    assert published == encoded


def test_conform_strict_fails_naming_a_field(spark, sf001):
    with pytest.raises(Exception) as err:
        messages.conform_strict(spark, sf001).collect()
    text = str(err.value)
    assert any(f"'{f}'" in text for f in ("sensor_id", "temperature", "humidity", "timestamp"))


def test_write_topic_second_run_adds_nothing(spark, sf001):
    out = Counter(tuple(r) for r in streams.write_topic(spark, sf001).collect())
    log = spark.read.parquet(f"{sf001}/sensor_messages.parquet").select(
        F.col("key").cast("string"), F.col("value").cast("string"))
    assert out == Counter(tuple(r) for r in log.collect())


def test_quarantine_holds_exactly_the_incomplete(spark, sf001):
    q = streams.stream_quarantine_invalid(spark, sf001)
    flagged = messages.flag_invalid_readings(spark, sf001).where(F.size("missing") > 0)
    assert sorted((r.partition, r.offset, tuple(r.missing)) for r in q.collect()) == \
        sorted((r.partition, r.offset, tuple(r.missing)) for r in flagged.collect())
