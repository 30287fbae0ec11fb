"""Dedup rules, marks and emit order over the ``sensor_readings`` table.

``sensor_readings`` holds decoded readings as landed: ``seq`` (arrival
order), ``batch_id`` (the landing micro-batch), ``sensor_id``,
``temperature``, ``humidity`` and ``event_ts``.  Rows equal in ``seq`` are
copies of one landed row and count once.

The ``*_SQL`` constants state each result in plain SQL over the same tables
(DuckDB dialect); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.functions.messages import encode
from eventsieve.session import stage, work_dir
from eventsieve.sources.tables import read_table

READINGS = "sensor_readings"
MARKS = "sensor_marks"
COLUMNS = ["seq", "batch_id", "sensor_id", "temperature", "humidity", "event_ts"]

_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

DEDUP_EXACT_SQL = """
SELECT seq, batch_id, sensor_id, temperature, humidity, event_ts
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY seq) AS rn
      FROM sensor_readings) t
WHERE rn = 1
"""

# Marks before each (sensor, batch), then the first arrival per time above them.
_MONOTONIC_BODY = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND event_ts > {_EPOCH}),
b AS (SELECT sensor_id, batch_id, max(event_ts) AS bmax FROM r GROUP BY sensor_id, batch_id),
m AS (SELECT sensor_id, batch_id,
             max(bmax) OVER (PARTITION BY sensor_id ORDER BY batch_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM b),
c AS (SELECT r.*, row_number() OVER (PARTITION BY r.sensor_id, r.batch_id, r.event_ts
                                     ORDER BY r.seq) AS rn
      FROM r JOIN m ON r.sensor_id = m.sensor_id AND r.batch_id = m.batch_id
      __STORED_JOIN__
      WHERE m.mark IS NULL OR r.event_ts > m.mark),
kept AS (SELECT seq, batch_id, sensor_id, temperature, humidity, event_ts FROM c WHERE rn = 1)
"""

DEDUP_MONOTONIC_SQL = (
    _MONOTONIC_BODY.replace("__STORED_JOIN__", "") + "SELECT * FROM kept"
)

DEDUP_FROM_PRIOR_MARKS_SQL = (
    _MONOTONIC_BODY.replace(
        "__STORED_JOIN__", "LEFT JOIN sensor_marks s ON r.sensor_id = s.sensor_id"
    ).replace(
        "WHERE m.mark IS NULL OR r.event_ts > m.mark",
        "WHERE (m.mark IS NULL OR r.event_ts > m.mark) AND (s.mark IS NULL OR r.event_ts > s.mark)",
    )
    + "SELECT * FROM kept"
)

DEDUP_STRICT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT seq, batch_id, sensor_id, temperature, humidity, event_ts
FROM (SELECT *, max(event_ts) OVER (PARTITION BY sensor_id ORDER BY seq
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM v) t
WHERE event_ts > {_EPOCH} AND (prev IS NULL OR event_ts > prev)
"""

HIGH_WATER_MARKS_SQL = f"""
SELECT sensor_id, max(event_ts) AS mark
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ts > {_EPOCH}
GROUP BY sensor_id
"""

UPSERT_MARKS_SQL = f"""
WITH n AS ({HIGH_WATER_MARKS_SQL})
SELECT CAST(coalesce(s.sensor_id, n.sensor_id) AS BIGINT) AS sensor_id,
       CASE WHEN s.mark IS NULL THEN n.mark
            WHEN n.mark IS NULL OR s.mark >= n.mark THEN s.mark
            ELSE n.mark END AS mark
FROM sensor_marks s FULL OUTER JOIN n ON s.sensor_id = n.sensor_id
"""

EMIT_ORDER_SQL = (
    _MONOTONIC_BODY.replace("__STORED_JOIN__", "")
    + """SELECT seq, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY batch_id, event_ts)
                      AS BIGINT) AS emit_rank
FROM kept"""
)

DROP_STALE_READINGS_SQL = f"""
SELECT r.seq, r.batch_id, r.sensor_id, r.temperature, r.humidity, r.event_ts
FROM sensor_readings r LEFT JOIN sensor_marks m ON r.sensor_id = m.sensor_id
WHERE r.sensor_id IS NOT NULL AND r.event_ts > {_EPOCH}
  AND (m.mark IS NULL OR r.event_ts > m.mark)
"""

DROPPED_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
b AS (SELECT sensor_id, batch_id, max(event_ts) AS bmax FROM r
      WHERE sensor_id IS NOT NULL AND event_ts > {_EPOCH} GROUP BY sensor_id, batch_id),
m AS (SELECT sensor_id, batch_id,
             max(bmax) OVER (PARTITION BY sensor_id ORDER BY batch_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM b),
x AS (SELECT r.*, coalesce(m.mark, {_EPOCH}) AS mark
      FROM r LEFT JOIN m ON r.sensor_id = m.sensor_id AND r.batch_id = m.batch_id),
k AS (SELECT seq FROM (SELECT seq, row_number() OVER (PARTITION BY sensor_id, batch_id, event_ts
                                                      ORDER BY seq) AS rn
                       FROM x WHERE sensor_id IS NOT NULL AND event_ts > mark) t
      WHERE rn = 1)
SELECT seq, batch_id, sensor_id, event_ts,
       CASE WHEN sensor_id IS NULL OR event_ts IS NULL THEN 'invalid'
            WHEN event_ts <= mark THEN 'stale'
            ELSE 'duplicate' END AS reason
FROM x WHERE seq NOT IN (SELECT seq FROM k)
"""

ENCODE_MESSAGES_SQL = """
SELECT seq, CAST(sensor_id AS VARCHAR) AS key,
       '{"sensor_id":' || sensor_id
       || ',"temperature":' || CASE WHEN CAST(temperature AS VARCHAR) ILIKE '%nan' THEN '"NaN"'
                                    ELSE CAST(temperature AS VARCHAR) END
       || ',"humidity":' || CAST(CAST(CAST(humidity AS FLOAT) AS DOUBLE) AS VARCHAR)
       || ',"timestamp":"' || strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"}'
       AS value
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND event_ts IS NOT NULL
"""


def publish_readings(spark: SparkSession, data_dir: str, topic: str = "sensor-readings") -> DataFrame:
    """Every reading published as a keyed JSON message on a 10-partition topic
    folder; the messages are read back with their partition and offset."""
    from eventsieve.sources.publish import to_messages, write_log

    path = work_dir(spark, "publish") + "/topic"
    write_log(to_messages(_readings(spark, data_dir), partitions=10), path, topic)
    log = spark.read.parquet(path)
    return log.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
    )


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per sensor and event time over all time; first arrival wins."""
    return ops.dedup_exact(_readings(spark, data_dir))


def dedup_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming job's rule, per sensor and landing batch, on the table."""
    return ops.dedup_monotonic(_readings(spark, data_dir))


def dedup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented rule: a reading newer than all earlier arrivals of its sensor."""
    return ops.dedup_strict(_readings(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's mark from the readings alone."""
    return ops.high_water_marks(_readings(spark, data_dir))


def emit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each forwarded reading in its sensor's output."""
    kept = ops.dedup_monotonic(_readings(spark, data_dir)).select("seq", "sensor_id", "batch_id", "event_ts")
    return ops.emit_order(stage(kept, "forwarded")[0]).select("seq", "emit_rank")


def dedup_from_prior_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The micro-batch rule continued from the marks an earlier run stored."""
    stored = read_table(spark, data_dir, MARKS)
    return ops.dedup_monotonic(_readings(spark, data_dir), initial_marks=stored)


def drop_stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly newer than their sensor's stored mark."""
    stored = read_table(spark, data_dir, MARKS)
    return ops.drop_stale(_readings(spark, data_dir), stored)


def upsert_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings' marks into a copy of the stored marks table, in place.

    The stored table is copied into a marks table under the checkpoint folder
    (the input folder is never written); the readings' marks are upserted
    into it and the table is read back.
    """
    table = ops.MarksTable(spark, work_dir(spark, "marks") + "/marks")
    table.create(read_table(spark, data_dir, MARKS))
    table.upsert(ops.high_water_marks(_readings(spark, data_dir)))
    return table.read()


def dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the micro-batch rule: readings it does not forward, with why.

    The dropped rows are written to a side table, which is read back.
    """
    classified = ops.classify_monotonic(_readings(spark, data_dir))
    dropped = classified.where(F.col("reason").isNotNull()).select(
        "seq", "batch_id", "sensor_id", "event_ts", "reason"
    )
    side = work_dir(spark, "dropped") + "/dropped"
    dropped.write.parquet(side)
    return spark.read.parquet(side)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings as keyed JSON messages in the emitted shape."""
    readings = _readings(spark, data_dir)
    complete = readings.where(
        F.col("sensor_id").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    return encode(
        complete,
        key="sensor_id",
        fields={"sensor_id": "sensor_id", "temperature": "temperature",
                "humidity": "humidity", "timestamp": "event_ts"},
        keep=["seq"],
    )
