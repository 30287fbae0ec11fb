"""Stream and replay results do not depend on how many batches a trigger holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.plans import rounds, streams
from eventsieve.streaming.batches import MarkedRounds
from eventsieve.streaming.live import start_live_job


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The readings of nine landing batches as a folder of tables."""
    path = str(tmp_path_factory.mktemp("tables"))
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    readings.where(F.col("batch_id") < 9).write.parquet(f"{path}/sensor_readings.parquet")
    return path


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


@pytest.mark.parametrize("many", [1, 4, 9])
def test_rules_match_the_tables(spark, folder, many):
    readings = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    want = seqs(ops.dedup_monotonic(readings))
    assert seqs(streams.stream_dedup_monotonic(spark, folder, many)) == want
    assert seqs(streams.stream_resume(spark, folder, 4, many)) == want
    assert seqs(rounds.replay_in_batches(spark, folder, many)) == want
    assert seqs(streams.stream_dedup_strict(spark, folder, many)) == seqs(ops.dedup_strict(readings))


def test_exact_rule_takes_the_earliest_batch(spark, folder):
    readings = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    pairs = readings.groupBy("sensor_id", "event_ts").agg(F.min("batch_id").alias("batch_id"))
    got = streams.stream_dedup_exact(spark, folder, 4).select("sensor_id", "event_ts", "batch_id")
    assert got.count() == pairs.count() and got.exceptAll(pairs).count() == 0


def test_a_first_round_may_forward_nothing(spark, scratch, folder):
    readings = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    marked = MarkedRounds(spark, scratch)
    marked.run_round(readings.where("false"), 0, None)
    marked.run_round(readings.where("batch_id = 3"), 1, marked.last_finished())
    assert seqs(marked.forwarded()) == seqs(ops.dedup_monotonic(readings.where("batch_id = 3")))


def test_live_job_continues_after_a_stop(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/sensor_messages.parquet").where("partition = 1")
    middle = log.approxQuantile("offset", [0.5], 0.1)[0]
    parts = [log.where(F.col("offset") <= middle), log.where(F.col("offset") > middle)]
    counts = []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        query = start_live_job(spark, *[f"{scratch}/{n}" for n in ("log", "forwarded", "quarantine", "checkpoint")], trigger=None)
        query.awaitTermination()
        assert query.exception() is None
        counts.append([spark.read.parquet(f"{scratch}/{n}").count() for n in ("forwarded", "quarantine")])
    assert counts[0][0] < counts[1][0]
    missing = decode_missing(log)
    assert counts[1][1] == missing


def decode_missing(log):
    from eventsieve.functions import conform, decode

    return conform(decode(log), on_invalid="flag").where(F.size("missing") > 0).count()
