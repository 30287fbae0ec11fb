"""Disordered feeds and sample readings, as the sample producers make them.

The producers' data work runs here as distributed jobs: a disordered feed is
derived from an ordered event table (``events``: ``event_id``, ``ts``,
``user_id``, ``value``, ``props``), and sample readings are generated at the
size of a stored readings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.sources.tables import read_table

_FEED = """
e AS (SELECT event_id AS seq, CAST(user_id + 1 AS INT) AS sensor_id, ts, value,
             TRY_CAST(regexp_extract(props, '([0-9]+)', 1) AS INT) AS k
      FROM events),
c AS (SELECT *, coalesce(max(CASE WHEN k % 4 = 3 THEN ts END) OVER (
                           __PARTITION__ ORDER BY seq
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                         min(ts) OVER (__PARTITION__)) AS clock
      FROM e)
SELECT seq, CAST(floor((day(ts) - 1) / 8) AS INT) AS batch_id, sensor_id,
       value AS temperature, CAST(3000 + 19 * k AS DOUBLE) / 100 AS humidity,
       CASE WHEN k % 4 < 2 THEN clock - (1 + seq % 10) * INTERVAL '1' SECOND
            ELSE clock END AS event_ts
FROM c
"""

INJECT_DISORDER_SQL = "WITH " + _FEED.replace("__PARTITION__", "PARTITION BY sensor_id")
INJECT_DISORDER_SHARED_CLOCK_SQL = "WITH " + _FEED.replace("__PARTITION__", "")


def inject_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """A disordered readings feed from ``events``, one clock per sensor."""
    return ops.feed_from_events(read_table(spark, data_dir, "events"))


def inject_disorder_shared_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """A disordered readings feed from ``events``, one clock for all sensors."""
    return ops.feed_from_events(read_table(spark, data_dir, "events"), shared_clock=True)


def generate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample readings with as many rows and sensors as the stored readings table."""
    stored = read_table(spark, data_dir, "sensor_readings")
    rows, sensors = stored.agg(F.count(F.lit(1)), F.countDistinct("sensor_id")).first()
    return ops.generate_readings(spark, rows=int(rows), sensors=max(1, int(sensors)))
