"""Progress, takeover, rewind, held readings, hourly summary and sink audit."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventsieve.functions.schema import LOG_SCHEMA
from eventsieve.operators.audit import audit_sink
from eventsieve.plans import operations as jobs
from eventsieve.plans import repairs
from eventsieve.streaming import live
from eventsieve.streaming.held import HeldRounds
from tests.helpers import assert_same, duck, spark_rows, sql_rows

CASES = [
    (jobs.sensor_dedup_progress, jobs.SENSOR_DEDUP_PROGRESS_SQL, {"batches_per_trigger": 360}),
    (jobs.sensor_dedup_takeover, jobs.SENSOR_DEDUP_TAKEOVER_SQL, {}),
    (jobs.sensor_dedup_rewind, jobs.SENSOR_DEDUP_REWIND_SQL, {"batches_per_trigger": 360}),
    (jobs.hourly_sensor_summary, jobs.HOURLY_SENSOR_SUMMARY_SQL, {"batches_per_trigger": 360}),
]


@pytest.mark.parametrize("job,sql,settings", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(utc, data_root, job, sql, settings):
    folder = f"{data_root}/odd"
    assert_same(spark_rows(job(utc, folder, **settings)), sql_rows(duck(folder), sql))


def held_one_by_one(rows, hold=600):
    """``(sensor, microseconds)`` in order of release: every batch's arrivals, then its end, one after the other."""
    marks, waiting, sent = {}, set(), []
    by_batch = {}
    for batch, sensor, micros in rows:
        by_batch.setdefault(batch, []).append((sensor, micros))
    for batch in range(min(by_batch), max(by_batch) + 1):
        waiting |= {r for r in by_batch.get(batch, []) if r[1] > marks.get(r[0], 0)}
        ready = {r for r in waiting if r[1] + hold * 1_000_000 <= (batch + 1) * HeldRounds.BATCH_MICROS}
        waiting -= ready
        sent += sorted(ready)
        for sensor, micros in ready:
            marks[sensor] = max(marks.get(sensor, 0), micros)
    return sorted(sent)


def test_held_readings_on_the_stored_log(utc, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in repairs._arrivals(utc, folder).select("batch", "sensor_id", F.unix_micros("timestamp")).collect()]
    # The log's last window counts also when nothing complete arrived in it.
    last = jobs.messages(utc, folder).agg(F.max(F.floor(F.unix_micros("timestamp") / HeldRounds.BATCH_MICROS))).first()[0]
    expected = held_one_by_one([*rows, (last, None, -1)])
    got = jobs.sensor_dedup_late_tolerant(utc, folder, batches_per_trigger=360)
    sent = got.select(F.col("key").cast("int"), F.unix_millis(F.get_json_object("value", "$.timestamp").cast("timestamp")))
    assert sorted(map(tuple, sent.collect())) == sorted((s, m // 1000) for s, m in expected)


@pytest.mark.parametrize("cuts", [(), (7,), (3, 4, 11)])
def test_held_readings_do_not_depend_on_rounds(utc, scratch, cuts):
    chance = random.Random(5)
    start = 1_000
    # Made-up readings: up to 20 minutes late, some ahead, some repeated, one sensor silent after its first.
    rows = [(start + b, s, (start + b) * 120_000_000 + chance.randrange(-20, 8) * 60_000_000)
            for b in range(15) for s in (1, 1, 2) for _ in range(2)] + [(start, 3, start * 120_000_000)]
    table = utc.createDataFrame([(0, i, b, s, m) for i, (b, s, m) in enumerate(rows)],
                                "partition int, offset long, batch long, sensor_id int, m long")
    table = table.select("partition", "offset", "batch", "sensor_id", F.timestamp_micros("m").alias("timestamp"))
    rounds = HeldRounds(utc, scratch, "sensor_id", "timestamp", ["partition", "offset"], batch="batch", hold_seconds=600)
    edges = [start, *[start + c for c in cuts], start + 15]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        part = table.where((F.col("batch") >= low) & (F.col("batch") < high))
        for _ in range(2):  # a repeated round changes nothing
            rounds.run_round(part, i, rounds.last_finished(before=i))
    sent = rounds.forwarded().select("sensor_id", F.unix_micros("timestamp")).collect()
    assert sorted(map(tuple, sent)) == held_one_by_one(rows)


def message(sensor, stamp, offset):
    # Made-up messages that arrive at noon; one without a sensor is incomplete.
    text = f'{{"sensor_id":{sensor},"temperature":1.0,"humidity":1.0,"timestamp":"{stamp}"}}'
    return str(sensor).encode(), text.encode(), "log", 0, offset, dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc), 0


def test_marks_reports_and_future_readings_across_restarts(utc, scratch):
    def run(rows, name, **settings):
        utc.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/log")
        query = live.start_live_job(utc, f"{scratch}/{name}/log", *[f"{scratch}/{name}/{p}" for p in ("sent", "held", "job")],
                                    trigger=None, progress=f"{scratch}/{name}/progress", **settings)
        query.awaitTermination()
        assert query.exception() is None
        sent = utc.read.parquet(f"{scratch}/{name}/sent").select(F.get_json_object("value", "$.timestamp").substr(12, 5))
        return sorted(r[0] for r in sent.collect())

    old = utc.createDataFrame([(1, dt.datetime(2026, 3, 2, 11, 0)), (2**40, dt.datetime(2026, 3, 2))], "sensor_id long, mark timestamp")
    first = [message(1, "2026-03-02T10:59:00", 1), message(1, "2026-03-02T11:01:00", 2), message(1, "2026-03-02T11:01:00", 3),
             message("null", "2026-03-02T11:02:00", 4)]
    assert run(first, "a", marks=old) == ["11:01"]
    # The stored marks count only at the start: the second call goes on from 11:01.
    assert run([message(1, "2026-03-02T11:01:00", 5), message(1, "2026-05-02T11:05:00", 6)], "a", marks=old) == ["11:01", "11:05"]
    report = utc.read.parquet(f"{scratch}/a/progress").select("batch", "received", "incomplete", "stale", "repeated", "forwarded")
    assert sorted(map(tuple, report.collect())) == [(0, 4, 1, 1, 1, 1), (1, 2, 0, 1, 0, 1)]
    marks = [live.marks_before(utc, f"{scratch}/a/job", n).where("sensor_id = 1").first()["mark"] for n in (0, 1, 2)]
    assert [m.strftime("%m %H:%M") for m in marks] == ["03 11:00", "03 11:01", "05 11:05"]
    back = live.marks_before(utc, f"{scratch}/a/job", 1)
    rows = [message(1, "2026-05-02T11:05:00", 6), message(1, "2026-03-02T11:03:00", 7)]
    assert run(rows, "b", marks=back, max_ahead="24 HOURS") == ["11:03"]
    assert [r["missing"] for r in utc.read.parquet(f"{scratch}/b/held").collect()] == [[]]


def test_audit(spark):
    # Made-up messages.
    owed = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), (None, None)], "key string, value string")
    sink = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "c"), (None, None)], "key string, value string")
    assert sorted(map(tuple, audit_sink(sink, owed).collect())) == [
        ("1", "a", 1, 2, "repeated"), ("1", "b", 2, 1, "missing"), ("2", "c", 0, 1, "unowed")]
    assert audit_sink(owed, owed).count() == 0
