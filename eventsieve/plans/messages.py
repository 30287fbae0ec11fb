"""Jobs over the stored message log, ``sensor_messages``.

``sensor_messages`` holds the log as a consumer sees it: Kafka's columns,
with the reading as JSON in ``value``.  ``(topic, partition, offset)``
identifies a message; the envelope ``timestamp`` is its arrival time.  A
live run's micro-batches are two-minute windows of arrival, so on the table
the batch of a message is ``floor(epoch microseconds / 120,000,000)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.functions.messages import conform, decode, encode
from eventsieve.session import stage, work_dir
from eventsieve.sources.log import read_log, spread
from eventsieve.sources.tables import table_path

MESSAGES = "sensor_messages"
POSITION = ["topic", "partition", "offset"]
BATCH_MICROS = 120_000_000

_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Decoding rules in SQL: a value is read only when it is one JSON object;
# each field must have the right JSON type; times are ISO-8601 date-times
# (fraction truncated to microseconds, UTC without a zone) or epoch seconds.
_DECODED = f"""
m AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                      AND json_type(decode(value)::JSON) = 'OBJECT'
                     THEN decode(value)::JSON END AS doc
      FROM sensor_messages),
f AS (SELECT topic, "partition", "offset", "timestamp" AS arrived, key, value,
             json_type(doc, '$.sensor_id') AS t_id,
             json_extract_string(doc, '$.sensor_id') AS s_id,
             json_type(doc, '$.temperature') AS t_temp,
             json_extract_string(doc, '$.temperature') AS s_temp,
             json_type(doc, '$.humidity') AS t_hum,
             json_extract_string(doc, '$.humidity') AS s_hum,
             json_type(doc, '$.timestamp') AS t_ts,
             json_extract_string(doc, '$.timestamp') AS s_ts
      FROM m),
dec AS (SELECT topic, "partition", "offset", arrived, key, value,
          CASE WHEN t_id IN ('UBIGINT', 'BIGINT')
                    AND TRY_CAST(s_id AS BIGINT) BETWEEN -2147483648 AND 2147483647
               THEN CAST(s_id AS INTEGER) END AS sensor_id,
          CASE WHEN t_temp IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s_temp AS DOUBLE)
               WHEN t_temp = 'VARCHAR' AND s_temp = 'NaN' THEN CAST('NaN' AS DOUBLE) END
            AS temperature,
          CASE WHEN t_hum IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s_hum AS FLOAT)
               WHEN t_hum = 'VARCHAR' AND s_hum = 'NaN' THEN CAST('NaN' AS FLOAT) END AS humidity,
          CASE WHEN t_ts IN ('UBIGINT', 'BIGINT') THEN to_timestamp(TRY_CAST(s_ts AS BIGINT))
               WHEN t_ts = 'VARCHAR' AND regexp_matches(s_ts, '{_TS_TEXT}')
               THEN TRY_CAST(
                      CASE WHEN regexp_matches(s_ts, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                           THEN regexp_replace(s_ts, '(\\.[0-9]{{6}})[0-9]+', '\\1')
                           ELSE regexp_replace(s_ts, '(\\.[0-9]{{6}})[0-9]+', '\\1') || '+00:00'
                      END AS TIMESTAMPTZ) END AS "timestamp"
        FROM f),
ok AS (SELECT * FROM dec WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
                           AND humidity IS NOT NULL AND "timestamp" IS NOT NULL)
"""

# The emitted message text: fields in order, NaN as a string, humidity as the
# double value of its float, UTC milliseconds with a literal Z.
_VALUE = """'{"sensor_id":' || sensor_id
  || ',"temperature":' || CASE WHEN CAST(temperature AS VARCHAR) ILIKE '%nan' THEN '"NaN"'
                               ELSE CAST(temperature AS VARCHAR) END
  || ',"humidity":' || CASE WHEN CAST(humidity AS VARCHAR) ILIKE '%nan' THEN '"NaN"'
                            ELSE CAST(CAST(humidity AS DOUBLE) AS VARCHAR) END
  || ',"timestamp":"' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"}'"""

_FORWARDED = """,
w AS (SELECT *, CAST(floor(epoch_us(arrived) / 120000000) AS BIGINT) AS batch FROM ok
      WHERE "timestamp" > TIMESTAMPTZ '1970-01-01 00:00:00+00'),
bm AS (SELECT sensor_id, batch, max("timestamp") AS bmax FROM w GROUP BY sensor_id, batch),
mk AS (SELECT sensor_id, batch, max(bmax) OVER (PARTITION BY sensor_id ORDER BY batch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
       FROM bm),
c AS (SELECT w.*, row_number() OVER (PARTITION BY w.sensor_id, w.batch, w."timestamp"
                                     ORDER BY w."partition", w."offset") AS rn
      FROM w JOIN mk ON w.sensor_id = mk.sensor_id AND w.batch = mk.batch
      WHERE mk.mark IS NULL OR w."timestamp" > mk.mark),
fwd AS (SELECT * FROM c WHERE rn = 1)
"""

READ_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM sensor_messages WHERE "partition" <> 0 OR "offset" >= 10000
"""

DECODE_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", sensor_id, temperature, humidity, "timestamp" FROM dec
"""

_MISSING = """list_filter([CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
                    CASE WHEN temperature IS NULL THEN 'temperature' END,
                    CASE WHEN humidity IS NULL THEN 'humidity' END,
                    CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL)"""

FLAG_INVALID_READINGS_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", sensor_id, temperature, CAST(humidity AS DOUBLE) AS humidity,
       "timestamp", {_MISSING} AS missing
FROM dec
"""

STREAM_QUARANTINE_INVALID_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", decode(value) AS value, {_MISSING} AS missing
FROM dec WHERE len({_MISSING}) > 0
"""

DEDUP_MESSAGES_SQL = f"""WITH {_DECODED}{_FORWARDED}
SELECT "partition", "offset", batch, CAST(sensor_id AS VARCHAR) AS key, {_VALUE} AS value FROM fwd
"""

SENSOR_DEDUP_STREAM_SQL = f"""WITH {_DECODED}{_FORWARDED}
SELECT CAST(sensor_id AS VARCHAR) AS key, {_VALUE} AS value FROM fwd
"""

SENSOR_DEDUP_REPLAY_SQL = f"""WITH {_DECODED},
c AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, "timestamp"
                                   ORDER BY "partition", "offset") AS rn
      FROM ok WHERE "timestamp" > TIMESTAMPTZ '1970-01-01 00:00:00+00')
SELECT CAST(sensor_id AS VARCHAR) AS key, {_VALUE} AS value FROM c WHERE rn = 1
"""

MILLISECOND_COLLISIONS_SQL = f"""WITH {_DECODED}{_FORWARDED}
SELECT sensor_id, date_trunc('millisecond', "timestamp") AS event_ms, count(*) AS readings
FROM fwd GROUP BY sensor_id, date_trunc('millisecond', "timestamp") HAVING count(*) >= 2
"""

KEY_VALUE_MISMATCH_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", decode(key) AS key, sensor_id
FROM dec
WHERE sensor_id IS NOT NULL AND (key IS NULL OR decode(key) <> CAST(sensor_id AS VARCHAR))
"""

PARTITION_AFFINITY_CHECK_SQL = f"""WITH {_DECODED}
SELECT sensor_id, count(DISTINCT "partition") AS partitions, count(*) AS messages
FROM dec WHERE sensor_id IS NOT NULL
GROUP BY sensor_id HAVING count(DISTINCT "partition") >= 2
"""

REPEATED_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies,
       first("partition" ORDER BY "partition", "offset") AS first_partition,
       first("offset" ORDER BY "partition", "offset") AS first_offset
FROM sensor_messages GROUP BY key, value HAVING count(*) >= 2
"""

SILENCED_SENSORS_SQL = f"""WITH {_DECODED},
fut AS (SELECT sensor_id, count(*) AS future_readings, max("timestamp") AS max_event_ts,
               min(arrived) AS first_arrival
        FROM ok WHERE "timestamp" > arrived + INTERVAL 24 HOUR GROUP BY sensor_id)
SELECT fut.sensor_id, fut.future_readings, fut.max_event_ts, fut.first_arrival,
       (SELECT count(*) FROM ok WHERE ok.sensor_id = fut.sensor_id
          AND ok.arrived > fut.first_arrival AND ok."timestamp" <= fut.max_event_ts)
         AS later_readings
FROM fut
"""

WRITE_TOPIC_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM sensor_messages
"""

_SENSOR_JSON = {
    "sensor_id": "sensor_id",
    "temperature": "temperature",
    "humidity": "humidity",
    "timestamp": "timestamp",
}


def arrival_batch(micros_per_batch: int = BATCH_MICROS) -> F.Column:
    """The micro-batch of a message: its arrival-time window number."""
    return F.floor(F.unix_micros(F.col("timestamp")) / F.lit(micros_per_batch)).cast("long")


def messages(spark: SparkSession, data_dir: str, starting_offsets="earliest") -> DataFrame:
    return read_log(spark, table_path(data_dir, MESSAGES), starting_offsets)


def _decoded(spark: SparkSession, data_dir: str, extra: dict | None = None) -> DataFrame:
    """Decoded readings with the position and any ``extra`` envelope columns."""
    extra = extra or {}
    log = messages(spark, data_dir).select(
        *POSITION, "value", *[c.alias(n) for n, c in extra.items()]
    )
    return decode(spread(log), keep=[*POSITION, *extra])


def _complete(spark: SparkSession, data_dir: str, extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    return conform(_decoded(spark, data_dir, extra), on_invalid="drop", keep=[*POSITION, *extra])


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log from per-partition starting positions: partition 0 from offset
    10,000, every other partition from its earliest message."""
    return messages(spark, data_dir, {0: 10_000})


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's reading parsed against the fixed schema, with its position."""
    return _decoded(spark, data_dir)


def conform_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings that must all be complete; the job fails on the first
    incomplete one, naming the missing field and the message's position."""
    dec = _decoded(spark, data_dir)
    return conform(dec, on_invalid="fail", context=POSITION)


def flag_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded, with the names of the required fields it lacks."""
    return conform(_decoded(spark, data_dir), on_invalid="flag", keep=POSITION)


def forwarded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings the whole job forwards, before encoding.

    Complete readings, per sensor and arrival window, strictly newer than the
    sensor's mark before the window, one per event time (smallest position).
    """
    # Messages are parsed once; the marks pass and the main pass both read
    # the narrow decoded readings written to the checkpoint folder.
    valid, _ = stage(_complete(spark, data_dir, {"batch": arrival_batch()}), "decoded")
    return ops.dedup_monotonic(
        valid, key="sensor_id", ts="timestamp", order=["partition", "offset"], batch="batch"
    )


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the stored log: decode, validate, dedup per window, encode."""
    kept = forwarded_readings(spark, data_dir)
    return encode(kept, fields=_SENSOR_JSON, keep=["partition", "offset", "batch"])


def sensor_dedup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """A restart from the earliest offset with no per-trigger cap: the whole log
    is one batch.  The forwarded messages are written to a folder and read back.
    """
    valid = _complete(spark, data_dir)
    kept = ops.dedup_monotonic(
        valid, key="sensor_id", ts="timestamp", order=["partition", "offset"], batch=None
    )
    out = encode(kept, fields=_SENSOR_JSON)
    sink = work_dir(spark, "replay") + "/forwarded"
    out.write.parquet(sink)
    return spark.read.parquet(sink)


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose log key is not the decimal text of the reading's sensor."""
    dec = _decoded(spark, data_dir, {"key": F.col("key").cast("string")})
    bad = F.col("key").isNull() | (F.col("key") != F.col("sensor_id").cast("string"))
    return dec.where(F.col("sensor_id").isNotNull() & bad).select(*POSITION, "key", "sensor_id")


def partition_affinity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose messages arrive in more than one log partition."""
    dec = _decoded(spark, data_dir).where(F.col("sensor_id").isNotNull())
    per = dec.groupBy("sensor_id").agg(
        F.countDistinct("partition").alias("partitions"), F.count(F.lit(1)).alias("messages")
    )
    return per.where(F.col("partitions") >= 2)


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once: same key and value bytes at several positions."""
    log = messages(spark, data_dir)
    groups = log.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "key",
        "value",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def silenced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that sent readings dated more than a day ahead of arrival.

    Such a reading raises the mark far ahead, so the sensor's later readings
    at or before it are dropped until real time catches up; ``later_readings``
    counts them.
    """
    rows = _complete(spark, data_dir, {"arrived": F.col("timestamp")})
    future = rows.where(F.col("timestamp") > F.col("arrived") + F.expr("INTERVAL 24 HOURS"))
    summary = future.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("future_readings"),
        F.max("timestamp").alias("max_event_ts"),
        F.min("arrived").alias("first_arrival"),
    )
    joined = ops.join_checked(rows.select("sensor_id", "timestamp", "arrived"), summary,
                              ["sensor_id"], "inner")
    later = joined.where(
        (F.col("arrived") > F.col("first_arrival")) & (F.col("timestamp") <= F.col("max_event_ts"))
    ).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("later_readings"))
    return summary.join(later, "sensor_id", "left").select(
        "sensor_id",
        "future_readings",
        "max_event_ts",
        "first_arrival",
        F.coalesce(F.col("later_readings"), F.lit(0)).cast("long").alias("later_readings"),
    )


def millisecond_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded readings distinct in microseconds that share a millisecond,
    so they look alike once the output's millisecond time format is applied."""
    kept = forwarded_readings(spark, data_dir)
    ms = kept.select("sensor_id", F.date_trunc("millisecond", "timestamp").alias("event_ms"))
    counts = ms.groupBy("sensor_id", "event_ms").agg(F.count(F.lit(1)).alias("readings"))
    return counts.where(F.col("readings") >= 2)


def lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-sensor percentiles of arrival delay in seconds.

    The delay is arrival time minus event time (negative when dated ahead).
    ``percentile_approx`` is a mergeable sketch, so a hot sensor is summarised
    in parts and merged; accuracy 10,000 keeps ranks within 0.01% of n.
    """
    rows = _complete(spark, data_dir, {"arrived": F.col("timestamp")})
    delay = (F.unix_micros("arrived") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], 10_000)
    per = rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return per.select(
        "sensor_id",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_events_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, an estimate of distinct event times: the state an exact
    streaming dedup must hold.  A HyperLogLog sketch at 1% relative error, which
    stays small for sensors with few readings."""
    rows = _complete(spark, data_dir)
    times = F.hll_sketch_agg(F.unix_micros("timestamp"), 14)
    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(times).alias("approx_distinct"),
    )
