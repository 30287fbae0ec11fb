"""Decoding, validation and encoding of single messages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventsieve.functions import conform, decode, encode

BASE = '{"sensor_id":1,"temperature":21.5,"humidity":45.67,"timestamp":"2025-01-01T00:00:10.123456"}'
T0 = 1735689610  # 2025-01-01 00:00:10 UTC in epoch seconds


def variant(old, new):
    return BASE.replace(old, new)


# value, expected (sensor_id, temperature, humidity is not None, epoch micros)
CASES = [
    (BASE, (1, 21.5, True, T0 * 10**6 + 123456)),
    (variant('"2025-01-01T00:00:10.123456"', '"2025-01-01T00:00:10"'), (1, 21.5, True, T0 * 10**6)),
    (variant('"2025-01-01T00:00:10.123456"', '"2025-01-01 00:00:10"'), (1, 21.5, True, T0 * 10**6)),
    (variant('"2025-01-01T00:00:10.123456"', '"2025-01-01T00:00:10.123Z"'), (1, 21.5, True, T0 * 10**6 + 123000)),
    (variant('"2025-01-01T00:00:10.123456"', '"2025-01-01T02:00:10+02:00"'), (1, 21.5, True, T0 * 10**6)),
    (variant('"2025-01-01T00:00:10.123456"', str(T0)), (1, 21.5, True, T0 * 10**6)),
    (variant('"2025-01-01T00:00:10.123456"', '"2025-01-01T00:00:10.123456789"'), (1, 21.5, True, T0 * 10**6 + 123456)),
    (variant('"2025-01-01T00:00:10.123456"', '"nope"'), (1, 21.5, True, None)),
    (variant('"2025-01-01T00:00:10.123456"', '"2025-02-30T00:00:10"'), (1, 21.5, True, None)),
    (variant("21.5", "21"), (1, 21.0, True, T0 * 10**6 + 123456)),
    (variant("21.5", '"21.5"'), (1, None, True, T0 * 10**6 + 123456)),
    (variant("21.5", "null"), (1, None, True, T0 * 10**6 + 123456)),
    (variant('"sensor_id":1', '"sensor_id":"1"'), (None, 21.5, True, T0 * 10**6 + 123456)),
    (variant('"sensor_id":1', '"sensor_id":3000000000'), (None, 21.5, True, T0 * 10**6 + 123456)),
    (variant('}', ',"fw":"1.2"}'), (1, 21.5, True, T0 * 10**6 + 123456)),
    ('{"sensor_id":1}', (1, None, False, None)),
    ('{"SENSOR_ID":1}', (None, None, False, None)),
    (BASE[:40], (None, None, False, None)),
    ("ping from a gateway", (None, None, False, None)),
    ("[" + BASE + "]", (None, None, False, None)),
    ("", (None, None, False, None)),
    (None, (None, None, False, None)),
]


@pytest.fixture()
def decoded(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "offset long, value string")
    out = decode(df, keep=["offset"]).select(
        "offset", "sensor_id", "temperature", "humidity", F.unix_micros("timestamp").alias("us")
    )
    return {r.offset: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_case(decoded, i):
    row = decoded[i]
    sid, temp, has_hum, us = CASES[i][1]
    assert row.sensor_id == sid
    assert row.temperature == temp
    assert (row.humidity is not None) == has_hum
    assert row.us == us


def test_nan_temperature_is_a_value(spark):
    df = spark.createDataFrame([(variant("21.5", '"NaN"'),)], "value string")
    row = conform(decode(df), on_invalid="flag").first()
    assert row.temperature != row.temperature
    assert row.missing == []


def test_flag_names_missing_fields_in_order(spark):
    df = spark.createDataFrame([('{"humidity":1.5}',), (BASE,)], "value string")
    rows = conform(decode(df), on_invalid="flag").collect()
    assert rows[0].missing == ["sensor_id", "temperature", "timestamp"]
    assert rows[1].missing == []
    assert rows[1].humidity == pytest.approx(45.66999816894531, abs=0)


def test_fail_mode_names_the_field(spark):
    df = spark.createDataFrame([(7, BASE), (8, '{"sensor_id":2}')], "offset long, value string")
    out = conform(decode(df, keep=["offset"]), on_invalid="fail", context=["offset"])
    with pytest.raises(Exception) as err:
        out.collect()
    assert "temperature" in str(err.value) and "offset=8" in str(err.value)


def test_fail_mode_passes_complete_readings(spark):
    df = spark.createDataFrame([(BASE,)], "value string")
    rows = conform(decode(df), on_invalid="fail").collect()
    assert rows[0].humidity == 45.66999816894531
    assert [f.dataType.typeName() for f in conform(decode(df)).schema.fields][2] == "double"


def test_encode_shape(spark):
    df = spark.createDataFrame([(BASE,), (variant("21.5", '"NaN"'),)], "value string")
    enc = encode(conform(decode(df), on_invalid="drop")).collect()
    first = json.loads(enc[0].value)
    assert enc[0].key == "1"
    assert list(first) == ["sensor_id", "temperature", "humidity", "timestamp"]
    assert first["humidity"] == 45.66999816894531
    assert first["timestamp"] == "2025-01-01T00:00:10.123Z"
    assert '"temperature":"NaN"' in enc[1].value


def test_encode_round_trip_through_decode(spark, utc):
    df = spark.createDataFrame([(BASE,)], "value string")
    once = encode(conform(decode(df), on_invalid="drop"))
    twice = encode(conform(decode(once), on_invalid="drop"))
    assert once.collect() == twice.collect()
