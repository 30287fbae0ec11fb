"""The whole job as one running query with two outputs.

:func:`start_live_job` takes all settings of a deployment in one call.  Each
trigger's messages are read and parsed once, and written to the shared
checkpoint folder in decoded form.  From there the readings that advance their
sensor's mark go to one output and the messages with incomplete readings to the
other, both under the trigger's number.  A trigger that is run again after a
failure replaces what it had written to folders, so each message is there
exactly once; Kafka topics may get a repeated trigger's messages twice.

A job can take over the marks of an earlier one, be taken back to an earlier
moment (:func:`marks_before`), keep future-dated readings out, hold readings
until late ones had time to arrive, and report what became of every message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.messages import conform, decode, encode
from eventsieve.functions.schema import SENSOR_FIELDS, SENSOR_SCHEMA
from eventsieve.session import discard, stage
from eventsieve.sources.kafka import kafka_options, read_topic, starting_offsets_json
from eventsieve.sources.log import starting_filter, stream_log
from eventsieve.streaming.batches import MarkedRounds
from eventsieve.streaming.held import HeldRounds

POSITION = ("topic", "partition", "offset")
ARRIVAL = "_arrival"  # two-minute window of a message's arrival, where the job needs one
_RULE = {"key": "sensor_id", "ts": "timestamp", "order": ["partition", "offset"]}


def _report(parsed: DataFrame, broken: Column, rows: DataFrame, batch: str) -> DataFrame:
    """Per batch, what became of its messages; ``rows`` are the forwarded ones as written."""
    event = [batch, "sensor_id", "timestamp"]
    received = parsed.groupBy(batch).agg(F.count("*").alias("received"), F.count_if(broken).alias("incomplete"))
    # Copies of an event time and its forwarded row meet in one shuffle; a join could broadcast a trigger's rows.
    copies = parsed.where(~broken).select(*event, F.lit(1).alias("copies"), F.lit(0).alias("sent"))
    events = copies.unionByName(rows.select(*event, F.lit(0).alias("copies"), F.lit(1).alias("sent"))).groupBy(*event).agg(
        F.sum("copies").alias("copies"), F.sum("sent").alias("sent"))
    sent = events.where("sent > 0").groupBy(batch).agg(
        F.count("*").alias("forwarded"), F.sum(F.col("copies") - 1).alias("repeated"))
    both = received.join(sent, batch, "left").na.fill(0, ["forwarded", "repeated"])
    stale = F.col("received") - F.col("incomplete") - F.col("repeated") - F.col("forwarded")
    return both.select(F.col(batch).cast("long").alias("batch"), "received", "incomplete", stale.alias("stale"), "repeated", "forwarded")


class _Outputs:
    """What one trigger does; ``rounds`` holds the marks after each trigger."""

    def __init__(self, rounds: MarkedRounds, forwarded: str, quarantine: str, batch: str | None, topics: Mapping[str, str] | None,
                 progress: str | None = None, max_ahead: str | None = None):
        self.rounds, self.forwarded, self.quarantine = rounds, forwarded, quarantine
        self.batch, self.topics = batch, topics
        self.progress, self.max_ahead = progress, max_ahead

    def _append(self, messages: DataFrame, place: str, number: int) -> None:
        if self.topics is None:
            messages.write.mode("overwrite").parquet(f"{place}/trigger={number}")
        else:
            messages.select("key", "value").write.format("kafka").options(**self.topics).option("topic", place).save()

    def run(self, messages: DataFrame, number: int) -> None:
        """Write both outputs of trigger ``number`` and the marks after it."""
        keep = [*POSITION, *([self.batch] if self.batch else [])]
        extra = ["_key", "_value"]
        raw = messages.select(*keep, F.col("key").alias("_key"), "value", F.col("value").alias("_value"),
                              *([F.col("timestamp").alias("_sent")] if self.max_ahead else []))
        broken = F.size("missing") > 0
        if self.max_ahead:
            extra.append("_sent")
            ahead = F.col("timestamp") > F.col("_sent") + F.expr(f"INTERVAL {self.max_ahead}")
            broken = broken | F.coalesce(ahead, F.lit(False))
        flagged = conform(decode(raw, keep=[*keep, *extra]), on_invalid="flag", keep=[*keep, *extra])
        # Only incomplete messages keep their text; the others are written in decoded form alone.
        parsed, _ = stage(flagged.withColumns({c: F.when(broken, F.col(c)) for c in ("_key", "_value")}), "trigger")
        rows = self.rounds.run_round(parsed.where(~broken).select(*keep, *SENSOR_FIELDS), number,
                                     self.rounds.last_finished(before=number), parsed)
        self._append(encode(rows, fields=SENSOR_FIELDS), self.forwarded, number)
        self._append(parsed.where(broken).select(*POSITION, F.col("_key").alias("key"), F.col("_value").alias("value"), "missing"),
                     self.quarantine, number)
        if self.progress is not None:
            batch = self.batch or "_trigger"
            numbered = [t if self.batch else t.withColumn(batch, F.lit(number)) for t in (parsed, rows)]
            _report(numbered[0], broken, numbered[1], batch).write.mode("overwrite").parquet(f"{self.progress}/trigger={number}")
        discard(parsed)


def marks_before(spark: SparkSession, checkpoint: str, number: int, batch: str | None = None) -> DataFrame:
    """Every sensor's mark (``sensor_id``, ``mark``) as a job under ``checkpoint`` had it before batch ``number``.

    Without ``batch``, the batches are the job's triggers, numbered from 0.
    Start a new job with these ``marks`` to go back to that moment.
    """
    return MarkedRounds(spark, f"{checkpoint}/rounds", batch=batch, schema=SENSOR_SCHEMA, **_RULE).marks_before(number)


def start_live_job(
    spark: SparkSession,
    source: str | DataFrame,
    forwarded: str,
    quarantine: str,
    checkpoint: str,
    starting_offsets: str | Mapping[int, int] = "earliest",
    trigger: str | None = "2 minutes",
    connection: Mapping[str, str] | None = None,
    batch: str | None = None,
    marks: DataFrame | None = None,
    max_ahead: str | None = None,
    hold_seconds: int | None = None,
    progress: str | None = None,
) -> StreamingQuery:
    """Start the whole job, or continue it where the same call left off before.

    With ``connection`` (arguments of :func:`eventsieve.sources.kafka.kafka_options`,
    which refuses unknown or incomplete security settings), ``source``,
    ``forwarded`` and ``quarantine`` are topics.  Without it they are folders:
    ``source`` in the log's shape, the outputs with one folder per trigger.
    ``starting_offsets`` is ``"earliest"`` or an offset per partition and counts
    only when the job starts anew.

    ``trigger`` is the interval; None processes what is there and stops.
    ``source`` may also be a stream of messages opened by the caller; ``batch``
    then names a column of landed batches, to be taken in order where a trigger
    carries several.  The forwarded output has ``key`` and ``value``, the
    quarantine also the message's position and its ``missing`` fields.

    ``marks`` (``sensor_id``, ``mark``) are those of an earlier job; like the
    starting offsets they count only when the job starts anew.  ``max_ahead``,
    such as ``"24 HOURS"``, sends readings dated further ahead of their message
    to the quarantine, with nothing in ``missing``.  With ``hold_seconds``, a
    reading is forwarded once it is that old at the end of a two-minute window
    (see :mod:`eventsieve.streaming.held`).  ``progress`` is a folder for a
    report with one row per batch: messages received, set aside (``incomplete``),
    ``stale``, ``repeated`` and ``forwarded``.
    """
    if progress is not None and hold_seconds is not None:
        raise ValueError("progress counts what became of a batch at once; it cannot be reported with hold_seconds")
    topics = None if connection is None else kafka_options(**connection)
    if isinstance(source, DataFrame):
        messages = source
    elif topics is None:
        messages = stream_log(spark, source).where(starting_filter(starting_offsets))
    else:
        start = starting_offsets if isinstance(starting_offsets, str) else starting_offsets_json(source, starting_offsets)
        messages = read_topic(spark, topics, source, start)
    if hold_seconds is None:
        rounds = MarkedRounds(spark, f"{checkpoint}/rounds", batch=batch, **_RULE)
    else:
        if batch is None:
            batch = ARRIVAL
            messages = messages.withColumn(batch, F.floor(F.unix_micros("timestamp") / HeldRounds.BATCH_MICROS))
        rounds = HeldRounds(spark, f"{checkpoint}/rounds", batch=batch, hold_seconds=hold_seconds, **_RULE)
    if marks is not None:
        rounds.begin_with(marks.select(F.col("sensor_id").try_cast("int").alias("sensor_id"), "mark").where("sensor_id IS NOT NULL"))
    outputs = _Outputs(rounds, forwarded, quarantine, batch, topics, progress, max_ahead)
    return (
        messages.writeStream.foreachBatch(outputs.run)
        .option("checkpointLocation", f"{checkpoint}/offsets")
        .trigger(**({"availableNow": True} if trigger is None else {"processingTime": trigger}))
        .start()
    )
