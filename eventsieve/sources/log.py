"""The message log as Kafka-shaped folders.

A log folder holds parquet files with Kafka's consumer columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so code written against a Kafka source runs unchanged
on stored logs, and tests need no broker.

* :func:`read_log` reads a stored log as a table from starting positions.
* :func:`stream_log` reads a folder of log files as a stream.
* :func:`write_log_stream` appends ``(key, value)`` rows of a stream to a
  folder sink under a checkpoint; the file sink commits each micro-batch
  exactly once, so re-running with the same checkpoint adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.schema import LOG_SCHEMA
from eventsieve.session import partitions_for_stream

EARLIEST = -2
LATEST = -1


def starting_filter(
    starting_offsets: str | Mapping[int, int] | Mapping[str, Mapping[int, int]] = "earliest",
) -> Column:
    """Predicate keeping messages at or after their partition's starting offset.

    ``starting_offsets`` is ``"earliest"``, a mapping ``partition -> offset``
    for every topic, or ``topic -> {partition -> offset}``.  Offset ``-2``
    means earliest; partitions not named start at their earliest message.
    The predicate is on ``topic``, ``partition`` and ``offset`` only, so it
    reaches the parquet scan as pushed filters.
    """
    if starting_offsets == "earliest" or not starting_offsets:
        return F.lit(True)
    if isinstance(starting_offsets, str):
        raise ValueError("a stored log supports 'earliest' or explicit offsets")
    by_topic = all(isinstance(v, Mapping) for v in starting_offsets.values())
    topics = starting_offsets if by_topic else {None: starting_offsets}
    cond = None
    for topic, parts in topics.items():
        for part, off in parts.items():
            if int(off) == EARLIEST:
                continue
            if int(off) == LATEST:
                raise ValueError("'latest' has no meaning for a stored log")
            hit = F.col("partition") == F.lit(int(part))
            if topic is not None:
                hit = hit & (F.col("topic") == F.lit(topic))
            clause = ~hit | (F.col("offset") >= F.lit(int(off)))
            cond = clause if cond is None else cond & clause
    return F.lit(True) if cond is None else cond


def read_log(
    spark: SparkSession,
    path: str,
    starting_offsets: str | Mapping = "earliest",
) -> DataFrame:
    """A stored log, as a table with the log's own columns, from starting offsets."""
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return df.where(starting_filter(starting_offsets))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy work such as JSON parsing.

    A log stored in a few large row groups scans as a few splits, which would
    leave most cores idle while messages are parsed.  Only then are rows
    redistributed round-robin (no key, so no skew); a scan with at least as
    many splits as the session has cores is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stream_log(
    spark: SparkSession,
    path: str,
    schema: T.StructType = LOG_SCHEMA,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored log (a folder of files, or one file) as a stream.

    New files landing in a folder are new messages.  A single file is read
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        return reader.parquet(jpath.getParent().toString())
    return reader.parquet(path)


def write_log_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a folder sink under ``checkpoint`` and start it.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, for example
    ``{"processingTime": "2 minutes"}`` (the default) or
    ``{"availableNow": True}`` for a bounded run.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 minutes"}))
    )
    if name:
        writer = writer.queryName(name)
    with partitions_for_stream(df.sparkSession):
        return writer.start()
