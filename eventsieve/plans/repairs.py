"""Find and repair sensors whose marks run ahead of real time.

A reading dated far in the future raises its sensor's mark, and the job then
suppresses what the sensor sends until real time catches up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.functions.messages import encode
from eventsieve.plans.messages import _SENSOR_JSON, _complete, arrival_batch
from eventsieve.session import stage, work_dir

_RULE = {"key": "sensor_id", "ts": "timestamp", "order": ["partition", "offset"], "batch": "batch"}


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings with their batch and arrival time, parsed once."""
    return stage(_complete(spark, data_dir, {"batch": arrival_batch(), "arrived": F.col("timestamp")}), "decoded")[0]


def marks_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and batch, how far the sensor's mark is ahead of its last arrival.

    Readings are reduced to one row per sensor and batch before the running
    mark is taken, so a busy sensor weighs no more than its batches.
    """
    valid = _arrivals(spark, data_dir)
    received = valid.groupBy("sensor_id", "batch").agg(
        F.max("arrived").alias("last_arrival"), F.count("*").alias("received"))
    forwarded = ops.dedup_monotonic(valid, **_RULE).groupBy("sensor_id", "batch").agg(
        F.max("timestamp").alias("top"), F.count("*").alias("forwarded"))
    so_far = Window.partitionBy("sensor_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    epoch = F.timestamp_micros(F.lit(0)).cast(valid.schema["timestamp"].dataType)
    per = received.join(forwarded, ["sensor_id", "batch"], "left").withColumn(
        "mark", F.coalesce(F.max("top").over(so_far), epoch))
    return per.select(
        "sensor_id", "batch", "mark", "last_arrival",
        (F.unix_micros(F.col("mark").cast("timestamp")) - F.unix_micros(F.col("last_arrival").cast("timestamp"))).alias("ahead_us"),
        "received", F.coalesce("forwarded", F.lit(0)).cast("long").alias("forwarded"))


def recover_silenced(valid: DataFrame, ahead: str = "24 HOURS") -> tuple[DataFrame, DataFrame]:
    """``(readings, marks)`` that repair the sensors with a reading dated ``ahead`` of its arrival.

    ``valid`` holds complete readings with ``partition``, ``offset``, ``batch``
    and ``arrived``.  Readings: those the job would have forwarded without the
    future ones and did not.  Marks: ``sensor_id`` and ``mark`` of every sensor
    that has one; only the repaired sensors' marks differ from the job's, and a
    sensor that sent nothing but future readings has none.
    """
    future = F.col("timestamp") > F.col("arrived") + F.expr(f"INTERVAL {ahead}")
    silenced, _ = stage(valid.where(future).select("sensor_id").distinct(), "silenced")
    theirs, _ = stage(ops.join_checked(valid, silenced, ["sensor_id"], "left_semi"), "readings-of-silenced")
    clean, _ = stage(ops.dedup_monotonic(theirs.where(~future), **_RULE), "clean-run")
    live = ops.dedup_monotonic(theirs, **_RULE).select("sensor_id", "timestamp")
    others = ops.join_checked(valid, silenced, ["sensor_id"], "left_anti").where(F.unix_micros(F.col("timestamp").cast("timestamp")) > 0)
    marks = [rows.groupBy("sensor_id").agg(F.max("timestamp").alias("mark")) for rows in (others, clean)]
    return clean.join(live, ["sensor_id", "timestamp"], "left_anti"), marks[0].unionByName(marks[1])


def recover_silenced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages owed by sensors that a future-dated reading silenced.

    They are appended to a sink, with the corrected marks beside it; the
    sink is returned.
    """
    owed, marks = recover_silenced(_arrivals(spark, data_dir))
    root = work_dir(spark, "recovered")
    encode(owed, fields=_SENSOR_JSON, keep=["partition", "offset", "batch"]).write.mode("append").parquet(f"{root}/forwarded")
    marks.write.parquet(f"{root}/marks")
    return spark.read.parquet(f"{root}/forwarded").select("partition", "offset", "batch", "key", "value")
