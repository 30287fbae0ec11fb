"""Running the live job day to day, over the stored log.

Each job lands the log as two-minute arrival windows, starts the live job with
one call and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.plans.messages import _DECODED, _FORWARDED, _VALUE, BATCH_MICROS, MESSAGES, messages
from eventsieve.plans.readings import MARKS
from eventsieve.plans.streams import BATCHES_PER_TRIGGER, NOON, WINDOW, _messages_landed, _Run, forward_to_sink
from eventsieve.session import stage
from eventsieve.sources.landing import land_batches, stream_landed
from eventsieve.sources.tables import read_table
from eventsieve.streaming.hourly import hourly_summary, start_hourly_summary
from eventsieve.streaming.live import marks_before, start_live_job

SENSOR_DEDUP_PROGRESS_SQL = f"""WITH {_DECODED}{_FORWARDED},
received AS (SELECT CAST(floor(epoch_us(arrived) / {BATCH_MICROS}) AS BIGINT) AS batch, count(*) AS received,
                    count(*) FILTER (sensor_id IS NULL OR temperature IS NULL OR humidity IS NULL
                                     OR "timestamp" IS NULL) AS incomplete
             FROM dec GROUP BY 1),
newer AS (SELECT batch, count(*) FILTER (rn = 1) AS forwarded, count(*) FILTER (rn > 1) AS repeated FROM c GROUP BY batch)
SELECT batch, received, incomplete,
       received - incomplete - coalesce(repeated, 0) - coalesce(forwarded, 0) AS stale,
       coalesce(repeated, 0) AS repeated, coalesce(forwarded, 0) AS forwarded
FROM received LEFT JOIN newer USING (batch)
"""

# The micro-batch rule over `todo`, continued from the marks in `before`.
_CONTINUED = f"""
tops AS (SELECT sensor_id, batch, max("timestamp") AS top FROM todo GROUP BY sensor_id, batch),
reached AS (SELECT sensor_id, batch, max(top) OVER (PARTITION BY sensor_id ORDER BY batch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top_before FROM tops),
sent AS (SELECT todo.*, row_number() OVER (PARTITION BY todo.sensor_id, todo.batch, todo."timestamp"
                                           ORDER BY todo."partition", todo."offset") AS place
         FROM todo JOIN reached ON todo.sensor_id = reached.sensor_id AND todo.batch = reached.batch
         LEFT JOIN before ON before.sensor_id = todo.sensor_id
         WHERE todo."timestamp" > greatest(TIMESTAMPTZ '1970-01-01 00:00:00+00', top_before, before.mark))
SELECT CAST(sensor_id AS VARCHAR) AS key, {_VALUE} AS value FROM sent WHERE place = 1
"""

SENSOR_DEDUP_TAKEOVER_SQL = f"""WITH {_DECODED},
steps AS (SELECT "partition", "offset",
                 24 * (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1)
                 // count(*) OVER (PARTITION BY "partition") AS batch
          FROM sensor_messages WHERE "offset" >= 100 * "partition"),
todo AS (SELECT ok.*, batch FROM ok JOIN steps ON ok."partition" = steps."partition" AND ok."offset" = steps."offset"),
before AS (SELECT * FROM sensor_marks),
{_CONTINUED}"""

SENSOR_DEDUP_REWIND_SQL = f"""WITH {_DECODED}{_FORWARDED},
before AS (SELECT sensor_id, max("timestamp") AS mark FROM fwd
           WHERE arrived < TIMESTAMPTZ '2026-03-02 12:00:00+00' GROUP BY sensor_id),
todo AS (SELECT *, CAST(floor(epoch_us(arrived) / {BATCH_MICROS}) AS BIGINT) AS batch FROM ok
         WHERE arrived >= TIMESTAMPTZ '2026-03-02 12:00:00+00' AND "timestamp" <= arrived + INTERVAL 24 HOUR),
{_CONTINUED}"""

HOURLY_SENSOR_SUMMARY_SQL = f"""WITH {_DECODED}{_FORWARDED},
figures AS (SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour,
                   CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
                   CASE WHEN NOT isnan(humidity) THEN CAST(humidity AS DOUBLE) END AS h FROM fwd)
SELECT sensor_id, hour, count(*) AS readings, round(avg(t), 6) AS temperature_avg, min(t) AS temperature_min,
       max(t) AS temperature_max, round(avg(h), 6) AS humidity_avg
FROM figures GROUP BY sensor_id, hour
"""


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_job(stream: DataFrame, run: _Run, **settings) -> DataFrame:
    """The live job over what has landed; returns the forwarded messages."""
    _finish(start_live_job(stream.sparkSession, stream, run.sink, f"{run.root}/quarantine", run.checkpoint,
                           trigger=None, **settings))
    return stream.sparkSession.read.parquet(run.sink).select("key", "value")


def sensor_dedup_progress(spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER) -> DataFrame:
    """What the running job reports of each batch: messages received, forwarded and dropped, and why."""
    run = _Run(spark, "sensor-dedup-progress")
    _run_job(_messages_landed(spark, data_dir, run, batches_per_trigger), run, batch=WINDOW, progress=f"{run.root}/progress")
    return spark.read.parquet(f"{run.root}/progress").drop("trigger")


def backlog_steps(log: DataFrame, steps: int) -> DataFrame:
    """Add ``step``: every partition's messages, by offset, in ``steps`` equal parts from 0."""
    by = ["topic", "partition"]
    placed = ops.position(log, by, ["offset"], "offset", "_place")
    sizes = log.groupBy(*by).agg(F.count("*").alias("_size"))
    step = F.expr(f"{int(steps)} * (_place - 1) div _size")
    return ops.join_checked(placed, sizes, by).select(*log.columns, step.alias("step"))


def sensor_dedup_takeover(spark: SparkSession, data_dir: str, steps: int = 24) -> DataFrame:
    """Take over from a job that left its marks and its place in the log, and no checkpoint.

    The earlier job's place in partition ``p`` is offset ``100 * p``.  What
    remains of the log is worked off in ``steps``, each a trigger of its own.
    """
    run = _Run(spark, "sensor-dedup-takeover")
    partitions = messages(spark, data_dir).select("partition").distinct().collect()
    rest, _ = stage(backlog_steps(messages(spark, data_dir, {r[0]: 100 * r[0] for r in partitions}), steps), "backlog")
    land_batches(rest, run.landing, "step")
    return _run_job(stream_landed(spark, run.landing, rest.schema, "step"), run, batch="step",
                    marks=read_table(spark, data_dir, MARKS))


def sensor_dedup_rewind(
    spark: SparkSession, data_dir: str, back_to: dt.datetime = NOON, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """Take a job that has read the whole log back to ``back_to`` and run it again from there.

    Marks become what they were then.  Readings dated over a day ahead of their
    message go to the quarantine this time.  Returns the second run's messages;
    the first run's sink stays as it was.
    """
    first, again = _Run(spark, "sensor-dedup-first"), _Run(spark, "sensor-dedup-rewound")
    _run_job(_messages_landed(spark, data_dir, first, batches_per_trigger), first, batch=WINDOW)
    marks = marks_before(spark, first.checkpoint, int(back_to.timestamp() * 1_000_000) // BATCH_MICROS, WINDOW)
    late = _messages_landed(spark, data_dir, again, batches_per_trigger, F.col("timestamp") >= F.lit(back_to))
    return _run_job(late, again, batch=WINDOW, marks=marks, max_ahead="24 HOURS")


def sensor_dedup_late_tolerant(
    spark: SparkSession, data_dir: str, hold_seconds: int = 600, batches_per_trigger: int = BATCHES_PER_TRIGGER
) -> DataFrame:
    """The whole job with each reading held until it is ten minutes old, so that late ones still pass."""
    run = _Run(spark, "sensor-dedup-held")
    return _run_job(_messages_landed(spark, data_dir, run, batches_per_trigger), run, batch=WINDOW, hold_seconds=hold_seconds)


def hourly_sensor_summary(spark: SparkSession, data_dir: str, batches_per_trigger: int = BATCHES_PER_TRIGGER) -> DataFrame:
    """Hourly temperature and humidity per sensor, kept by a second stream that follows the job's sink."""
    run = forward_to_sink(spark, data_dir, batches_per_trigger)
    sent = spark.readStream.schema("key string, value string").parquet(run.sink)
    _finish(start_hourly_summary(sent, f"{run.root}/hourly", f"{run.root}/hourly-checkpoint", trigger=None))
    return hourly_summary(spark, f"{run.root}/hourly")
