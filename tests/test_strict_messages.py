"""What decoding accepts, and checks that a query's column choice cannot remove."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.functions import conform, decode

# Message texts made up for the test, with what the field must be.
REJECTED = [
    '{"sensor_id":1} x', '{"sensor_id":1} {"sensor_id":2}', "{'sensor_id':1}", '[{"sensor_id":1}]', '{"sensor_id":1', "", None,
    '{"sensor_id":1,"temperature":NaN}', '{"sensor_id":1,"note":"a \\" b","humidity":-Infinity}',
]
TIMES = {
    '"2026-03-02T00:00:01"': dt.datetime(2026, 3, 2, 0, 0, 1),
    '"2026-03-02 00:00:00.123456789+02:00"': dt.datetime(2026, 3, 1, 22, 0, 0, 123456),
    "1772409610.5": dt.datetime(2026, 3, 2, 0, 0, 10, 500000), '"1772409610"': None,
    '"12:30:00"': None, '"2026-03-02"': None, '"2026-3-2 0:0:10"': None, '"2026-02-30T00:00:00"': None,
    '"2026-03-02T00:00:00[Europe/Berlin]"': None,
}


def test_values_that_are_not_one_object_give_nulls(utc):
    df = utc.createDataFrame([(v,) for v in REJECTED], "value string")
    assert all(r.sensor_id is None for r in decode(df).collect())


def test_times_and_infinities(utc):
    texts = [f'{{"sensor_id":1,"timestamp":{t}}}' for t in TIMES]
    rows = decode(utc.createDataFrame(list(enumerate(texts)), "i int, value string"), keep=["i"])
    got = {r.i: r.t for r in rows.select("i", F.unix_micros("timestamp").alias("t")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert [got[i] for i in range(len(TIMES))] == [
        t and (t - epoch) // dt.timedelta(microseconds=1) for t in TIMES.values()]
    odd = utc.createDataFrame([('{"temperature":"Infinity","humidity":"NaN"}',)], "value string")
    row = decode(odd).first()
    assert row.temperature is None and row.humidity != row.humidity
    told = utc.createDataFrame([('{"sensor_id":4,"note":"it said \\"NaN\\", twice"}',)], "value string")
    assert decode(told).first().sensor_id == 4


def test_space_around_and_fields_within_other_fields(utc):
    texts = ['{"sensor_id":1,"timestamp":10}' + end for end in ("\n", "\r\n", " \t")] + [
        '\t{"sensor_id":1,"timestamp":10}', '{"meta":{"timestamp":"x"},"sensor_id":1,"timestamp":10}',
        '{"note":"\\"timestamp\\":\\"x\\"","sensor_id":1,"timestamp":1e1}']
    rows = decode(utc.createDataFrame([(t,) for t in texts], "value string"))
    assert [(r.sensor_id, r.us) for r in rows.select("sensor_id", F.unix_micros("timestamp").alias("us")).collect()] == [
        (1, 10_000_000)] * len(texts)
    quoted = ['{"meta":{"timestamp":10},"sensor_id":1,"timestamp":"10"}', '{"meta":{"timestamp":10},"sensor_id":1}',
              '\u00a0{"sensor_id":1}']
    rows = decode(utc.createDataFrame([(t,) for t in quoted], "value string")).collect()
    assert [(r.sensor_id, r.timestamp) for r in rows] == [(1, None), (1, None), (None, None)]


def test_failing_on_incomplete_readings_survives_pruning(spark):
    df = decode(spark.createDataFrame([('{"sensor_id":1,"temperature":2.0}',)], "value string"))
    for use in (lambda d: d.count(), lambda d: d.select("sensor_id").collect()):
        with pytest.raises(Exception, match="humidity"):
            use(conform(df))


def test_per_record_job_follows_arrival_over_partitions(spark):
    def message(second):
        return f'{{"sensor_id":1,"temperature":1.0,"humidity":1.0,"timestamp":"2026-03-02T00:00:{second:02d}"}}'

    log = spark.createDataFrame([(0, 9, 1, message(5)), (1, 1, 2, message(3)), (1, 2, 3, message(7)), (0, 10, 4, message(6))],
                                "partition int, offset long, seen long, value string")
    out = ops.dedup_messages(log, strict=True, arrival="seen")
    assert sorted((r.partition, r.offset) for r in out.collect()) == [(0, 9), (1, 2)]
    with pytest.raises(ValueError, match="arrival"):
        ops.dedup_messages(log, strict=True)
