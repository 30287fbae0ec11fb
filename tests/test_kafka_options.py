"""Kafka connection options: every protocol and mechanism, and refusals."""

from __future__ import annotations

import pytest

from eventsieve.sources.kafka import MECHANISMS, jaas_config, kafka_options, starting_offsets_json
from eventsieve.sources.log import starting_filter


def test_plaintext():
    assert kafka_options("b:9092") == {"kafka.bootstrap.servers": "b:9092"}


@pytest.mark.parametrize("protocol", ["SASL_SSL", "SASL_PLAINTEXT"])
@pytest.mark.parametrize("mechanism", MECHANISMS)
def test_sasl_pairs(protocol, mechanism):
    # Made-up credentials for the test.
    opts = kafka_options("b:9092", protocol, mechanism, "user", "pa\"ss")
    assert opts["kafka.security.protocol"] == protocol
    assert opts["kafka.sasl.mechanism"] == mechanism
    module = "PlainLoginModule" if mechanism == "PLAIN" else "ScramLoginModule"
    assert module in opts["kafka.sasl.jaas.config"]
    assert 'password="pa\\"ss"' in opts["kafka.sasl.jaas.config"]
    assert ("kafka.ssl.endpoint.identification.algorithm" in opts) == (protocol == "SASL_SSL")


@pytest.mark.parametrize(
    "args",
    [
        ("b:9092", "SASL_SSL", "PLAIN", "user", None),
        ("b:9092", "SASL_SSL", None, "user", "pw"),
        ("b:9092", "SASL_SSL", "GSSAPI", "user", "pw"),
        ("b:9092", "TLS", None, None, None),
        ("b:9092", None, "PLAIN", "user", "pw"),
        ("", None, None, None, None),
    ],
)
def test_refuses_unknown_or_incomplete(args):
    with pytest.raises(ValueError):
        kafka_options(*args)


def test_secret_not_in_error_message():
    with pytest.raises(ValueError) as err:
        kafka_options("b:9092", "SASL_SSL", "GSSAPI", "user", "s3cret-made-up")
    assert "s3cret" not in str(err.value)


def test_jaas_escapes_backslash():
    assert 'password="a\\\\b"' in jaas_config("PLAIN", "u", "a\\b")


def test_starting_offsets(spark):
    assert starting_offsets_json("t", {0: 10, 1: -2}) == '{"t": {"0": 10, "1": -2}}'
    df = spark.createDataFrame([("t", 0, 5), ("t", 0, 10), ("t", 1, 0)], "topic string, partition int, offset long")
    assert df.where(starting_filter({0: 10})).count() == 2
    assert df.where(starting_filter({"t": {0: 10, 1: -2}})).count() == 2
    assert df.where(starting_filter("earliest")).count() == 3
