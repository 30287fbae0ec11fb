"""Stream jobs replaying the stored tables as streams.

A stored table is landed as one file per batch (landing batches for
``sensor_readings``, two-minute arrival windows for ``sensor_messages``), and
the stream form of a rule runs over it with an ``availableNow`` trigger into
a folder sink under a checkpoint.  One trigger takes many batches
(``batches_per_trigger``) and the rules go through them in order, so the
result is that of one trigger per batch.  Each job returns its sink read back, so
its result can be compared with the table form of the same rule.  All
folders are new ones under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve import streaming as sx
from eventsieve.functions.messages import decode
from eventsieve.plans.messages import BATCH_MICROS, MESSAGES, arrival_batch
from eventsieve.plans.readings import MARKS, READINGS
from eventsieve.session import stage, work_dir
from eventsieve.sources.landing import land_batches, stream_landed
from eventsieve.sources.log import read_log, stream_log
from eventsieve.sources.tables import read_table, table_path
from eventsieve.streaming.job import (
    BOUNDED_TRIGGER,
    quarantine_stream,
    run_bounded,
    start_to_folder,
)
from eventsieve.streaming.live import start_live_job

WINDOW = "_window"
# Landed batches that one trigger carries: a day of two-minute batches in ten triggers.
BATCHES_PER_TRIGGER = 72


class _Run:
    """Folders of one stream run: landing, sink and checkpoint."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = work_dir(spark, name)
        self.landing = f"{self.root}/landing"
        self.sink = f"{self.root}/sink"
        self.checkpoint = f"{self.root}/checkpoint"


def _readings_stream(spark: SparkSession, data_dir: str, run: _Run, per_trigger: int, upto=None) -> DataFrame:
    readings = read_table(spark, data_dir, READINGS)
    part = readings if upto is None else readings.where(upto)
    land_batches(part, run.landing, "batch_id")
    return stream_landed(spark, run.landing, readings.schema, "batch_id", per_trigger)


def _run_readings(spark: SparkSession, data_dir: str, name: str, rule, per_trigger: int) -> tuple[DataFrame, _Run]:
    run = _Run(spark, name)
    stream = _readings_stream(spark, data_dir, run, per_trigger)
    run_bounded(rule(stream), run.sink, run.checkpoint)
    return spark.read.parquet(run.sink), run


def stream_dedup_monotonic(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The micro-batch rule as a stateful stream, one micro-batch per landing batch."""
    out, _ = _run_readings(spark, data_dir, "stream-monotonic",
                           partial(sx.stream_dedup_monotonic, batch="batch_id"), batches_per_trigger)
    return out


def stream_dedup_strict(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The per-record rule as a stateful stream."""
    out, _ = _run_readings(spark, data_dir, "stream-strict",
                           partial(sx.stream_dedup_strict, batch="batch_id"), batches_per_trigger)
    return out


def stream_dedup_exact(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """Exact dedup on (sensor, event time) as a stream; each pair once."""
    out, _ = _run_readings(spark, data_dir, "stream-exact",
                           partial(sx.stream_dedup_exact, batch="batch_id"), batches_per_trigger)
    return out


def stream_drop_stale(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """A readings stream filtered against the stored marks (a static table)."""
    stored = read_table(spark, data_dir, MARKS)
    out, _ = _run_readings(spark, data_dir, "stream-stale", lambda s: ops.drop_stale(s, stored),
                           batches_per_trigger)
    return out


def stream_marks(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The marks in the state of a finished micro-batch dedup stream."""
    _, run = _run_readings(spark, data_dir, "stream-marks",
                           partial(sx.stream_dedup_monotonic, batch="batch_id"), batches_per_trigger)
    readings_type = read_table(spark, data_dir, READINGS).schema["event_ts"].dataType
    return sx.state_marks(spark, run.checkpoint, "sensor_id", readings_type)


def stream_resume(
    spark: SparkSession, data_dir: str, stop_after: int = 359, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The micro-batch dedup stream stopped after batch ``stop_after`` and
    restarted from its checkpoint with the rest; both runs' output together."""
    run = _Run(spark, "stream-resume")
    readings = read_table(spark, data_dir, READINGS)
    first = _readings_stream(spark, data_dir, run, batches_per_trigger, F.col("batch_id") <= stop_after)
    run_bounded(sx.stream_dedup_monotonic(first, batch="batch_id"), run.sink, run.checkpoint)
    land_batches(readings.where(F.col("batch_id") > stop_after), run.landing, "batch_id")
    rest = stream_landed(spark, run.landing, readings.schema, "batch_id", batches_per_trigger)
    run_bounded(sx.stream_dedup_monotonic(rest, batch="batch_id"), run.sink, run.checkpoint)
    return spark.read.parquet(run.sink)


def _messages_landed(spark: SparkSession, data_dir: str, run: _Run, per_trigger: int, upto=None) -> DataFrame:
    log = read_log(spark, table_path(data_dir, MESSAGES)).withColumn(WINDOW, arrival_batch())
    part = log if upto is None else log.where(upto)
    land_batches(part, run.landing, WINDOW)
    return stream_landed(spark, run.landing, log.schema, WINDOW, per_trigger)


def forward_to_sink(spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER) -> _Run:
    """Run the whole job over the log into a folder sink and a quarantine; returns their places."""
    run = _Run(spark, "sensor-dedup")
    forwarded, quarantine = sx.sensor_dedup_streams(
        _messages_landed(spark, data_dir, run, batches_per_trigger), batch=WINDOW)
    # Both outputs run side by side, as in a deployment.
    side = start_to_folder(quarantine, f"{run.root}/quarantine",
                           f"{run.root}/quarantine-checkpoint", BOUNDED_TRIGGER)
    try:
        run_bounded(forwarded, run.sink, run.checkpoint)
    finally:
        side.awaitTermination()
    if side.exception() is not None:
        raise side.exception()
    return run


def sensor_dedup_stream(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The whole job as a stream over the log, batch by batch of two-minute
    arrival windows: forwarded messages to a sink, incomplete ones to a
    quarantine.  Returns the forwarded messages."""
    return spark.read.parquet(forward_to_sink(spark, data_dir, batches_per_trigger).sink)


def sensor_dedup_resume(
    spark: SparkSession, data_dir: str, stop_before: dt.datetime = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc),
    batches_per_trigger: int = BATCHES_PER_TRIGGER,
) -> DataFrame:
    """The whole job run over messages sent before ``stop_before``, stopped, and
    restarted from its checkpoint with the rest; both runs' forwarded messages
    together."""
    run = _Run(spark, "sensor-dedup-resume")
    log = read_log(spark, table_path(data_dir, MESSAGES)).withColumn(WINDOW, arrival_batch())
    early = F.col("timestamp") < F.lit(stop_before)
    first = _messages_landed(spark, data_dir, run, batches_per_trigger, early)
    run_bounded(sx.sensor_dedup_streams(first, batch=WINDOW)[0], run.sink, run.checkpoint)
    land_batches(log.where(~early), run.landing, WINDOW)
    rest = stream_landed(spark, run.landing, log.schema, WINDOW, batches_per_trigger)
    run_bounded(sx.sensor_dedup_streams(rest, batch=WINDOW)[0], run.sink, run.checkpoint)
    return spark.read.parquet(run.sink)


NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _run_live(messages: DataFrame, root: str) -> None:
    """One call of the live job over what has landed, until both outputs have it."""
    query = start_live_job(messages.sparkSession, messages, f"{root}/forwarded", f"{root}/quarantine", f"{root}/checkpoint",
                           trigger=None, batch=WINDOW)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sensor_dedup_live(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The live job started by its one call: what both of its outputs hold once the log is read."""
    run = _Run(spark, "sensor-dedup-live")
    _run_live(_messages_landed(spark, data_dir, run, batches_per_trigger), run.root)
    parts = [spark.read.parquet(f"{run.root}/{name}").select(
        F.lit(name).alias("output"), F.col("key").cast("string"), F.col("value").cast("string"))
        for name in ("forwarded", "quarantine")]
    return parts[0].unionByName(parts[1])


def stream_dedup_messages_quarantine(
    spark: SparkSession, data_dir: str, stop_before: dt.datetime = NOON, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The live job's quarantine after a stop at ``stop_before`` and a second, equal call."""
    run = _Run(spark, "sensor-dedup-quarantine")
    log = read_log(spark, table_path(data_dir, MESSAGES)).withColumn(WINDOW, arrival_batch())
    early = F.col("timestamp") < F.lit(stop_before)
    _run_live(_messages_landed(spark, data_dir, run, batches_per_trigger, early), run.root)
    land_batches(log.where(~early), run.landing, WINDOW)
    _run_live(stream_landed(spark, run.landing, log.schema, WINDOW, batches_per_trigger), run.root)
    return spark.read.parquet(f"{run.root}/quarantine").select("topic", "partition", "offset", "value", "missing")


def sensor_dedup_lost_checkpoint(
    spark: SparkSession, data_dir: str, lost_at: dt.datetime = NOON, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The whole job run until ``lost_at``, where it loses its checkpoint, and run again from the earliest message.

    The second run takes every sensor's mark from the messages already
    forwarded, so it forwards only what is still owed.  Those messages hold
    milliseconds; a reading within the mark's millisecond counts as forwarded.
    Each run has its own folder in the sink, since a folder sink numbers its
    commits by the checkpoint and would skip those of a new one.
    """
    run = _Run(spark, "sensor-dedup-lost")
    log = read_log(spark, table_path(data_dir, MESSAGES)).withColumn(WINDOW, arrival_batch())
    # The log lands once: the windows begun by then, of which the first run takes the early messages, and later the rest.
    begun = F.coalesce(arrival_batch() * BATCH_MICROS < int(lost_at.timestamp() * 1_000_000), F.lit(False))
    first = _messages_landed(spark, data_dir, run, batches_per_trigger, begun).where(F.col("timestamp") < F.lit(lost_at))
    run_bounded(sx.sensor_dedup_streams(first, batch=WINDOW)[0], f"{run.sink}/run=1", run.checkpoint)
    sent = decode(spark.read.parquet(f"{run.sink}/run=1"))
    marks, _ = stage(sent.groupBy("sensor_id").agg(
        (F.max("timestamp") + F.expr("INTERVAL 0.000999 SECOND")).alias("mark")), "marks-of-sink")
    land_batches(log.where(~begun), run.landing, WINDOW)
    whole = stream_landed(spark, run.landing, log.schema, WINDOW, batches_per_trigger)
    run_bounded(sx.sensor_dedup_streams(whole, batch=WINDOW, marks=marks)[0], f"{run.sink}/run=2", f"{run.root}/new-checkpoint")
    return spark.read.parquet(f"{run.sink}/run=1", f"{run.sink}/run=2").select("key", "value")


def stream_quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with an incomplete reading, streamed into a quarantine folder."""
    run = _Run(spark, "quarantine")
    stream = stream_log(spark, table_path(data_dir, MESSAGES))
    run_bounded(quarantine_stream(stream), run.sink, run.checkpoint)
    return spark.read.parquet(run.sink)


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages as text appended to a folder sink under a checkpoint, twice;
    the second run finds nothing new and adds nothing."""
    run = _Run(spark, "write-topic")
    for _ in range(2):
        stream = stream_log(spark, table_path(data_dir, MESSAGES))
        text = stream.select(F.col("key").cast("string").alias("key"),
                             F.col("value").cast("string").alias("value"))
        run_bounded(text, run.sink, run.checkpoint)
    return spark.read.parquet(run.sink)
