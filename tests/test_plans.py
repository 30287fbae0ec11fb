"""Scale guards on table plans: no Python in the hot path, small sides
broadcast only when counted small, filters reach the scan."""

from __future__ import annotations

from eventsieve import operators as ops
from eventsieve.plans import messages, readings


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_rules_stay_in_the_jvm(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    for out in (ops.dedup_exact(df), ops.dedup_monotonic(df), ops.dedup_strict(df), ops.emit_order(ops.dedup_monotonic(df))):
        text = plan(out)
        assert "Python" not in text and "ArrowEval" not in text


def test_monotonic_broadcasts_counted_marks(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    assert "BroadcastHashJoin" in plan(ops.dedup_monotonic(df))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Beyond the row bound, and with Spark's own size-based broadcast off,
        # the marks are joined by a shuffle.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "SortMergeJoin" in plan(ops.dedup_monotonic(df, max_broadcast_rows=0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_strict_has_no_whole_key_window(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    windows = [line for line in plan(ops.dedup_strict(df, rows_per_block=1000)).splitlines() if "Window [" in line]
    # A table of more than one block has its rows windowed by sensor and block, never by the sensor
    # alone; only the window over block summaries is.
    rows = [line for line in windows if "_scan_part" not in line]
    assert rows and len(windows) == len(rows) + 1
    assert all("_scan_block" in line.split("], [")[1] for line in rows)


def test_start_positions_push_down(spark, sf001):
    text = plan(messages.read_topic(spark, sf001))
    assert "PushedFilters" in text and "offset" in text


def test_decode_reads_only_needed_columns(spark, sf001):
    text = plan(messages.decode_messages(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text or \
        "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in text


def test_readings_jobs_prune_columns(spark, sf001):
    text = plan(readings.high_water_marks(spark, sf001))
    assert "ReadSchema: struct<sensor_id:int,event_ts:timestamp>" in text
