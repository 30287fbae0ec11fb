"""Stream forms against table forms, including a stop and a restart."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from eventsieve.sources.landing import land_batches
from tests.test_dedup_rules import EDGE, SCHEMA

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def edge_table(spark):
    rows = [(s, b, k, 20.0 + s, 40.0, t) for s, b, k, t, *_ in EDGE]
    rows.append(rows[7])
    return spark.createDataFrame(rows, SCHEMA)


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_whole_stream_job_equals_table_job(spark, sf001, scratch):
    from eventsieve.plans import messages as M
    from eventsieve.plans import streams as S

    log = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    start = log.agg(F.min("timestamp")).first()[0]
    log.where(F.col("timestamp") < F.lit(start) + F.expr("INTERVAL 20 MINUTES")).write.parquet(
        f"{scratch}/sensor_messages.parquet")
    got = sorted(tuple(r) for r in S.sensor_dedup_stream(spark, scratch).collect())
    want = sorted(tuple(r) for r in M.dedup_messages(spark, scratch).select("key", "value").collect())
    assert got == want
    resumed = sorted(tuple(r) for r in S.sensor_dedup_resume(spark, scratch).collect())
    assert resumed == want


def test_log_lands_once_for_both_runs_around_a_lost_checkpoint(spark, scratch, monkeypatch):
    from eventsieve.plans import streams as S

    lost_at = dt.datetime(2026, 3, 2, 12, 1, tzinfo=dt.timezone.utc)  # within a two-minute window
    value = F.format_string('{"sensor_id":%d,"temperature":20.5,"humidity":40.0,"timestamp":"2026-03-02T12:%02d:00Z"}',
                            F.col("id") % 3, F.col("id"))
    spark.range(4).select(
        F.lit("0").cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds(F.lit(int(lost_at.timestamp())) + (F.col("id") - 2) * 40).alias("timestamp"),
        F.lit(0).alias("timestampType")).write.parquet(f"{scratch}/sensor_messages.parquet")
    landed = []
    monkeypatch.setattr(S, "land_batches", lambda df, *rest: landed.append(df.count()) or land_batches(df, *rest))
    got = sorted(tuple(r) for r in S.sensor_dedup_lost_checkpoint(spark, scratch, lost_at).collect())
    assert got == sorted(tuple(r) for r in S.sensor_dedup_stream(spark, scratch).collect()) and len(got) == 4
    assert sum(landed) == 4 + 4  # once for each job


def test_a_large_batch_can_be_read_by_several_tasks(spark, scratch):
    df = spark.range(400_000).select(F.lit(3).alias("batch_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert land_batches(df, f"{scratch}/landing") == 1
    (file,) = glob.glob(f"{scratch}/landing/batch_id=3/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 2
