"""The dedup rules on a small hand-built table covering their edge cases.

Times are seconds after 2025-01-01 00:00:00 UTC; every row has its own
temperature so that a wrong choice among duplicates shows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventsieve import operators as ops

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


# seq, batch, sensor, time, and whether exact / micro-batch / per-record keep it.
EDGE = [
    (1, 0, 1, at(10), True, True, True),        # first reading
    (2, 0, 1, at(10), False, False, False),     # duplicate within a batch
    (3, 0, 1, at(5), True, True, False),        # out of order within a batch
    (4, 0, 2, at(10), True, True, True),        # same time, another sensor
    (5, 0, 3, EPOCH, True, False, False),       # equal to the initial mark
    (6, 1, 1, at(10), False, False, False),     # duplicate across batches
    (7, 1, 1, at(7), True, False, False),       # late, with an unseen time
    (8, 1, 1, at(20), True, True, True),        # advances the mark
    (9, 1, 1, at(15), True, True, False),       # above the old mark, behind row 8
    (10, 1, 2, at(10.000001), True, True, True),  # one microsecond newer
    (11, 2, 2, at(3), True, False, False),      # the key's whole batch is stale
    (12, 2, 1, at(20), False, False, False),    # equal to the mark
    (13, 3, 1, at(21), True, True, True),       # resumes after an empty output
    (14, 3, 2, at(4), True, False, False),      # row 11 must not have lowered the mark
]

SCHEMA = "seq long, batch_id int, sensor_id int, temperature double, humidity double, event_ts timestamp"


@pytest.fixture()
def edge(spark):
    rows = [(s, b, k, 20.0 + s, 40.0, t) for s, b, k, t, *_ in EDGE]
    # Repeat one row in full: copies count once.
    rows.append(rows[7])
    return spark.createDataFrame(rows, SCHEMA)


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_exact(edge):
    assert seqs(ops.dedup_exact(edge)) == [s for s, *_, e, m, p in EDGE if e]


def test_monotonic(edge):
    assert seqs(ops.dedup_monotonic(edge)) == [s for s, *_, e, m, p in EDGE if m]


def test_strict(edge):
    assert seqs(ops.dedup_strict(edge)) == [s for s, *_, e, m, p in EDGE if p]


def test_rules_nest(edge):
    exact = {(r.sensor_id, r.event_ts) for r in ops.dedup_exact(edge).collect()}
    mono = ops.dedup_monotonic(edge).collect()
    strict = {r.seq for r in ops.dedup_strict(edge).collect()}
    assert {(r.sensor_id, r.event_ts) for r in mono} <= exact
    assert strict <= {r.seq for r in mono}


def test_emit_order(edge):
    kept = ops.dedup_monotonic(edge)
    ranked = ops.emit_order(kept).where(F.col("sensor_id") == 1).orderBy("emit_rank")
    assert [r.seq for r in ranked.collect()] == [3, 1, 9, 8, 13]
    assert [r.emit_rank for r in ranked.collect()] == [1, 2, 3, 4, 5]


def test_single_batch_is_exact_above_floor(edge):
    one = seqs(ops.dedup_monotonic(edge, batch=None))
    exact_above = [s for s, b, k, t, e, *_ in EDGE if e and t > EPOCH]
    assert one == exact_above


def test_prior_marks_law(spark, edge):
    stored = spark.createDataFrame([(1, at(12)), (9, at(0))], "sensor_id long, mark timestamp")
    got = seqs(ops.dedup_monotonic(edge, initial_marks=stored))
    base = ops.dedup_monotonic(edge).collect()
    limit = {1: at(12)}
    want = sorted(r.seq for r in base if r.sensor_id not in limit
                  or r.event_ts.timestamp() > limit[r.sensor_id].timestamp())
    assert got == want


def test_null_keys_and_times_never_pass(spark):
    rows = [(1, 0, None, 1.0, 1.0, at(1)), (2, 0, 1, 1.0, 1.0, None), (3, 0, 1, 1.0, 1.0, at(2))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert seqs(ops.dedup_monotonic(df)) == [3]
    assert seqs(ops.dedup_strict(df)) == [3]
    assert seqs(ops.dedup_exact(df)) == [1, 2, 3]


def test_classify_partitions_rows(edge):
    classified = ops.classify_monotonic(edge).collect()
    kept = {r.seq for r in classified if r.reason is None}
    assert kept == {s for s, *_, e, m, p in EDGE if m}
    reasons = {r.seq: r.reason for r in classified}
    assert reasons[2] == "duplicate" and reasons[5] == "stale" and reasons[11] == "stale"
    assert len(classified) == len(EDGE)


def test_large_marks_take_the_shuffle_path(edge):
    small = seqs(ops.dedup_monotonic(edge))
    large = seqs(ops.dedup_monotonic(edge, max_broadcast_rows=0))
    assert small == large


def test_whole_job_on_a_table_equals_its_parts(spark, sf001):
    from pyspark.sql import functions as F

    from eventsieve.plans import messages

    log = spark.read.parquet(f"{sf001}/sensor_messages.parquet").withColumn(
        "batch", messages.arrival_batch())
    got = ops.dedup_messages(log, batch="batch").select("partition", "offset", "key", "value")
    want = messages.dedup_messages(spark, sf001).select("partition", "offset", "key", "value")
    assert sorted(got.collect()) == sorted(want.collect())
    strict = ops.dedup_messages(log, strict=True, arrival="offset")
    assert strict.count() <= got.count()
    assert strict.where(F.col("key").isNull()).count() == 0
