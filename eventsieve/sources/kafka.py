"""Kafka source and sink options, with checked security settings.

Deployments read and write the log through Spark's Kafka connector
(``spark-sql-kafka-0-10``).  :func:`kafka_options` builds the options once
for both directions and refuses settings that would silently fall back to an
unauthenticated connection: an unknown protocol or mechanism, or SASL
without complete credentials.  Credentials are escaped into the JAAS line
and never logged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PROTOCOLS = ("PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL")
MECHANISMS = ("PLAIN", "SCRAM-SHA-256", "SCRAM-SHA-512")
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def jaas_config(mechanism: str, username: str, password: str) -> str:
    """The ``sasl.jaas.config`` line for a mechanism, with escaped credentials."""
    module = _LOGIN_MODULES[mechanism]
    return f"{module} required username={_quote(username)} password={_quote(password)};"


def kafka_options(
    bootstrap_servers: str,
    security_protocol: str | None = None,
    sasl_mechanism: str | None = None,
    username: str | None = None,
    password: str | None = None,
    endpoint_identification: str = "https",
) -> dict[str, str]:
    """Connection options shared by the Kafka source and sink.

    Without a protocol the connection is plain.  A SASL protocol needs a
    known mechanism and both credentials; anything else raises ``ValueError``.
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    protocol = (security_protocol or "PLAINTEXT").upper()
    if protocol not in PROTOCOLS:
        raise ValueError(f"unknown security protocol {security_protocol!r}")
    if protocol != "PLAINTEXT":
        opts["kafka.security.protocol"] = protocol
    if protocol.startswith("SASL_"):
        mech = (sasl_mechanism or "").upper()
        if mech not in MECHANISMS:
            raise ValueError(f"unknown or missing SASL mechanism {sasl_mechanism!r}")
        if not username or not password:
            raise ValueError("SASL needs both a username and a password")
        opts["kafka.sasl.mechanism"] = mech
        opts["kafka.sasl.jaas.config"] = jaas_config(mech, username, password)
    elif sasl_mechanism or username or password:
        raise ValueError(f"SASL settings given but protocol {protocol} does not use SASL")
    if protocol in ("SSL", "SASL_SSL"):
        opts["kafka.ssl.endpoint.identification.algorithm"] = endpoint_identification
    return opts


def starting_offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """``startingOffsets`` JSON for explicit per-partition offsets (-2 earliest)."""
    import json

    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def read_topic(
    spark: SparkSession,
    connection: Mapping[str, str],
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    stream: bool = True,
) -> DataFrame:
    """Subscribe to ``topic``; the DataFrame has Kafka's consumer columns.

    ``max_offsets_per_trigger`` caps a micro-batch; it changes what the
    micro-batch dedup rule forwards, so leave it unset to match a live run.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").options(**connection)
    reader = reader.option("subscribe", topic).option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def write_topic(
    df: DataFrame,
    connection: Mapping[str, str],
    topic: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append a stream of ``key``/``value`` rows to ``topic`` under ``checkpoint``.

    Kafka's sink is at-least-once: a batch retried after a failure can repeat
    messages.  Use the folder sink where exactly-once output matters.
    """
    return (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .options(**connection)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "2 minutes"}))
        .start()
    )
