"""Repairs and restarts of the whole job against plain Python over the stored log's decoded readings."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventsieve.plans import messages, repairs, streams

DAY = dt.timedelta(hours=24)


@pytest.fixture(scope="module")
def valid(spark, data_root):
    rows = repairs._arrivals(spark, f"{data_root}/odd").collect()
    return sorted(rows, key=lambda r: (r["batch"], r["partition"], r["offset"]))


def _run(rows):
    """Positions forwarded by the micro-batch rule and every sensor's mark after each of its batches."""
    batches, marks, sent, after = defaultdict(list), {}, [], {}
    for r in rows:
        batches[r["batch"]].append(r)
    epoch = dt.datetime(1970, 1, 1, tzinfo=rows[0]["timestamp"].tzinfo)
    for batch in sorted(batches):
        before, seen = dict(marks), set()
        for r in batches[batch]:
            key, ts = r["sensor_id"], r["timestamp"]
            if ts > before.get(key, epoch) and (key, ts) not in seen:
                seen.add((key, ts))
                sent.append(r)
                marks[key] = max(marks.get(key, epoch), ts)
        after |= {(r["sensor_id"], batch): marks.get(r["sensor_id"], epoch) for r in batches[batch]}
    return sent, after


def test_marks_lag(utc, data_root, valid):
    sent, after = _run(valid)
    got = {(r["sensor_id"], r["batch"]): r for r in repairs.marks_lag_report(utc, f"{data_root}/odd").collect()}
    assert {k: r["mark"] for k, r in got.items()} == after
    assert sum(r["forwarded"] for r in got.values()) == len(sent)
    assert sum(r["received"] for r in got.values()) == len(valid)
    assert all(r["ahead_us"] == (r["mark"] - r["last_arrival"]) // dt.timedelta(microseconds=1) for r in got.values())


def test_recovered_readings(utc):
    start = dt.datetime(2026, 3, 2)
    # Made-up readings: (sensor, batch, minutes from the start of the reading and of its arrival).
    # Sensor 1 once dates a reading a month ahead, sensor 2 never does, sensor 3 does nothing else.
    made = [(1, 0, 1, 1), (1, 0, 43_200, 2), (1, 1, 3, 3), (1, 1, 3, 4), (1, 2, 2, 5), (1, 2, 6, 6),
            (2, 0, 1, 1), (2, 1, 1, 3), (2, 2, 900, 5), (3, 1, 43_200, 3)]
    rows = [(0, i, batch, start + dt.timedelta(minutes=came), sensor, start + dt.timedelta(minutes=read))
            for i, (sensor, batch, read, came) in enumerate(made)]
    valid = utc.createDataFrame(
        rows, "partition int, offset long, batch long, arrived timestamp, sensor_id int, timestamp timestamp")
    owed, marks = repairs.recover_silenced(valid)
    assert sorted(r["offset"] for r in owed.collect()) == [2, 5]
    assert {r["sensor_id"]: r["mark"] for r in marks.collect()} == {
        1: start + dt.timedelta(minutes=6), 2: start + dt.timedelta(minutes=900)}


def _counts(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_live_outputs_and_restarts(utc, data_root):
    folder = f"{data_root}/odd"
    forwarded = messages.dedup_messages(utc, folder)
    incomplete = messages.flag_invalid_readings(utc, folder).where(F.size("missing") > 0)
    both = streams.sensor_dedup_live(utc, folder, batches_per_trigger=360)
    assert _counts(both.where("output = 'forwarded'"), "key", "value") == _counts(forwarded, "key", "value")
    assert both.where("output = 'quarantine'").count() == incomplete.count()
    held = streams.stream_dedup_messages_quarantine(utc, folder, batches_per_trigger=360)
    position = ("topic", "partition", "offset", "missing")
    assert _counts(held, *position) == _counts(incomplete, *position)
    log = messages.messages(utc, folder).select("topic", "partition", "offset", F.col("value").alias("sent"))
    same = held.join(log, ["topic", "partition", "offset"]).where(F.col("value").eqNullSafe(F.col("sent")))
    assert same.dropDuplicates(["topic", "partition", "offset"]).count() == held.count()


def test_lost_checkpoint_loses_only_the_marks_millisecond(utc, data_root):
    """Marks come back from messages in milliseconds: just a later reading within its sensor's last one is not sent."""
    folder = f"{data_root}/odd"
    stamp = F.get_json_object("value", "$.timestamp").alias("stamp")
    sent = messages.dedup_messages(utc, folder).select("key", "value", "batch", stamp).collect()
    noon = int(streams.NOON.timestamp()) // 120
    latest = {}
    for r in sent:
        if r["batch"] < noon:
            latest[r["key"]] = max(latest.get(r["key"], ""), r["stamp"])
    owed = [(r["key"], r["value"]) for r in sent if r["batch"] < noon or r["stamp"] != latest.get(r["key"])]
    regained = streams.sensor_dedup_lost_checkpoint(utc, folder, batches_per_trigger=360)
    assert _counts(regained, "key", "value") == sorted(owed, key=repr)
