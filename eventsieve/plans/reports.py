"""Reports that explain what the dedup rules keep and drop.

All are aggregates over ``sensor_readings`` (rows repeated in full count
once) joined on small per-sensor or per-batch tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.plans.readings import _MONOTONIC_BODY, DEDUP_STRICT_SQL, READINGS
from eventsieve.sources.tables import read_table

_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
_MONOTONIC_KEPT = _MONOTONIC_BODY.replace("__STORED_JOIN__", "")

DEDUP_RULE_COMPARISON_SQL = (
    _MONOTONIC_KEPT
    + f""",
strict AS ({DEDUP_STRICT_SQL}),
d AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
s AS (SELECT sensor_id, count(event_ts) AS readings, count(DISTINCT event_ts) AS exact_kept
      FROM d GROUP BY sensor_id),
mk AS (SELECT sensor_id, count(*) AS n FROM kept GROUP BY sensor_id),
sk AS (SELECT sensor_id, count(*) AS n FROM strict GROUP BY sensor_id)
SELECT s.sensor_id, s.readings, s.exact_kept,
       coalesce(mk.n, 0) AS monotonic_kept, coalesce(sk.n, 0) AS strict_kept
FROM s LEFT JOIN mk ON s.sensor_id = mk.sensor_id LEFT JOIN sk ON s.sensor_id = sk.sensor_id
"""
)

BATCH_FLOW_COUNTS_SQL = (
    _MONOTONIC_KEPT
    + """,
d AS (SELECT DISTINCT * FROM sensor_readings),
f AS (SELECT batch_id, count(*) AS rows_in,
             count(*) FILTER (WHERE sensor_id IS NULL OR event_ts IS NULL) AS invalid
      FROM d GROUP BY batch_id),
k AS (SELECT batch_id, count(*) AS forwarded, count(DISTINCT sensor_id) AS sensors_advanced
      FROM kept GROUP BY batch_id)
SELECT f.batch_id, f.rows_in, f.invalid, coalesce(k.forwarded, 0) AS forwarded,
       coalesce(k.sensors_advanced, 0) AS sensors_advanced
FROM f LEFT JOIN k ON f.batch_id = k.batch_id
"""
)

BATCH_BOUNDARY_EFFECT_SQL = (
    _MONOTONIC_KEPT
    + f""",
replay AS (SELECT seq, sensor_id, event_ts FROM (
             SELECT *, row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY seq) AS rn
             FROM (SELECT DISTINCT * FROM sensor_readings
                   WHERE sensor_id IS NOT NULL AND event_ts > {_EPOCH}) v) t
           WHERE rn = 1)
SELECT coalesce(l.seq, r.seq) AS seq, coalesce(l.sensor_id, r.sensor_id) AS sensor_id,
       coalesce(l.event_ts, r.event_ts) AS event_ts,
       CASE WHEN r.seq IS NULL THEN 'live_only' ELSE 'replay_only' END AS side
FROM kept l FULL OUTER JOIN replay r ON l.seq = r.seq
WHERE l.seq IS NULL OR r.seq IS NULL
"""
)

LATENESS_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL),
a AS (SELECT sensor_id, event_ts,
             max(event_ts) OVER (PARTITION BY sensor_id ORDER BY seq
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM v),
b AS (SELECT sensor_id,
             CASE WHEN ahead IS NULL THEN 'first'
                  WHEN event_ts > ahead THEN 'newer'
                  WHEN event_ts = ahead THEN 'equal'
                  WHEN ahead - event_ts <= INTERVAL 1 SECOND THEN '0-1s'
                  WHEN ahead - event_ts <= INTERVAL 10 SECOND THEN '1-10s'
                  WHEN ahead - event_ts <= INTERVAL 60 SECOND THEN '10-60s'
                  ELSE '60s+' END AS bucket
      FROM a)
SELECT sensor_id, bucket, count(*) AS rows FROM b GROUP BY sensor_id, bucket
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def dedup_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, and how many the exact, micro-batch and per-record
    rules keep.  ``strict_kept <= monotonic_kept <= exact_kept <= readings``."""
    table = _readings(spark, data_dir)
    rows = table.distinct()
    sensors = rows.where(F.col("sensor_id").isNotNull())
    base = sensors.groupBy("sensor_id").agg(
        F.count("event_ts").alias("readings"),
        F.countDistinct("event_ts").alias("exact_kept"),
    )
    # The rules count copies once themselves, so they read the table as is.
    rows = table
    mono = ops.dedup_monotonic(rows).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("monotonic_kept"))
    strict = ops.dedup_strict(rows).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("strict_kept"))
    out = base.join(mono, "sensor_id", "left").join(strict, "sensor_id", "left")
    return out.select(
        "sensor_id",
        "readings",
        "exact_kept",
        F.coalesce("monotonic_kept", F.lit(0)).cast("long").alias("monotonic_kept"),
        F.coalesce("strict_kept", F.lit(0)).cast("long").alias("strict_kept"),
    )


def batch_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: rows in, invalid rows, rows forwarded by the micro-batch
    rule, and sensors whose mark advanced (those with a forwarded row)."""
    table = _readings(spark, data_dir)
    rows = table.distinct()
    invalid = F.col("sensor_id").isNull() | F.col("event_ts").isNull()
    flow = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(invalid, F.lit(1))).alias("invalid"),
    )
    kept = ops.dedup_monotonic(table).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("forwarded"),
        F.countDistinct("sensor_id").alias("sensors_advanced"),
    )
    out = flow.join(kept, "batch_id", "left")
    return out.select(
        "batch_id",
        "rows_in",
        "invalid",
        F.coalesce("forwarded", F.lit(0)).cast("long").alias("forwarded"),
        F.coalesce("sensors_advanced", F.lit(0)).cast("long").alias("sensors_advanced"),
    )


def batch_boundary_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings forwarded by only one of the live per-batch run and a replay of
    the whole table as one batch, with ``side`` naming which."""
    rows = _readings(spark, data_dir)
    live = ops.dedup_monotonic(rows).select("seq", "sensor_id", "event_ts")
    replay = ops.dedup_monotonic(rows, batch=None).select("seq", "sensor_id", "event_ts")
    l = live.select("seq", F.col("sensor_id").alias("l_sensor"), F.col("event_ts").alias("l_ts"))
    r = replay.select("seq", F.col("sensor_id").alias("r_sensor"), F.col("event_ts").alias("r_ts"))
    both = l.join(r, "seq", "full_outer").where(F.col("l_sensor").isNull() | F.col("r_sensor").isNull())
    return both.select(
        "seq",
        F.coalesce("l_sensor", "r_sensor").alias("sensor_id"),
        F.coalesce("l_ts", "r_ts").alias("event_ts"),
        F.when(F.col("r_sensor").isNull(), F.lit("live_only")).otherwise(F.lit("replay_only")).alias("side"),
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how far each reading is behind the newest earlier arrival,
    in buckets: first, newer, equal, 0-1s, 1-10s, 10-60s, 60s+."""
    rows = _readings(spark, data_dir).distinct()
    valid = rows.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    scanned = ops.prefix_max(valid, ["sensor_id"], "seq", "event_ts", "ahead", inclusive=False)
    behind = F.unix_micros("ahead") - F.unix_micros("event_ts")
    bucket = (
        F.when(F.col("ahead").isNull(), "first")
        .when(F.col("event_ts") > F.col("ahead"), "newer")
        .when(F.col("event_ts") == F.col("ahead"), "equal")
        .when(behind <= 1_000_000, "0-1s")
        .when(behind <= 10_000_000, "1-10s")
        .when(behind <= 60_000_000, "10-60s")
        .otherwise("60s+")
    )
    return scanned.groupBy("sensor_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
