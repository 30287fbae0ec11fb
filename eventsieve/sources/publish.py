"""Publish a readings table as keyed messages on a partitioned log.

Every row becomes one message: ``key`` is the sensor id as text (null for a
null sensor), ``value`` the reading as JSON (null fields left out).  All
messages of one key go to one partition (a hash of the key), so a consumer
reading a partition in offset order sees each sensor's readings in arrival
order.  Offsets count from 0 within each partition, in arrival order; they
are computed with a blocked count, so a partition that holds a hot sensor
is still numbered by many tasks.

:func:`write_log` writes the messages to a Kafka-shaped folder;
:func:`publish_kafka` writes them to a Kafka topic, one task per partition
in offset order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.messages import encode
from eventsieve.operators.scan import DEFAULT_ROWS_PER_BLOCK, position


def to_messages(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    fields: Mapping[str, str] | None = None,
    partitions: int = 10,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """``key, value, partition, offset`` for every row, keyed by ``key``.

    Rows without a key are spread over partitions by ``order``.
    """
    fields = dict(fields or {"sensor_id": "sensor_id", "temperature": "temperature",
                             "humidity": "humidity", "timestamp": "event_ts"})
    enc = encode(df, key=key, fields=fields, keep=[order])
    part = F.when(F.col("key").isNull(), F.pmod(F.xxhash64(F.col(order)), F.lit(partitions))) \
        .otherwise(F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))).cast("int")
    enc = enc.withColumn("partition", part)
    numbered = position(enc, ["partition"], [F.col(order)], order, "_position", rows_per_block)
    return numbered.select(
        "key", "value", "partition", (F.col("_position") - 1).cast("long").alias("offset")
    )


def write_log(messages: DataFrame, path: str, topic: str) -> None:
    """Write messages to a Kafka-shaped folder (Kafka's consumer columns).

    Rows are range-partitioned on ``(partition, offset)``: each file holds a
    run of consecutive offsets, and a partition holding a hot sensor is
    written by as many tasks as its size needs.
    """
    messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).repartitionByRange("partition", "offset").sortWithinPartitions(
        "partition", "offset").write.parquet(path)


def publish_kafka(messages: DataFrame, connection: Mapping[str, str], topic: str) -> None:
    """Write messages to a Kafka topic, each partition by one task in offset order.

    A Kafka partition is a serial log, so its order can only be kept by a
    single producer: the topic's partition count bounds the parallelism.
    """
    (
        messages.repartition("partition")
        .sortWithinPartitions("partition", "offset")
        .select("key", "value", "partition")
        .write.format("kafka")
        .options(**connection)
        .option("topic", topic)
        .save()
    )
