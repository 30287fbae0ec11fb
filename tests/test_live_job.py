"""The live job: one call, one read of the log, both outputs, restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventsieve.functions.schema import LOG_SCHEMA
from eventsieve.streaming import live


def message(sensor, second, partition, offset):
    # Made-up messages; those without a sensor lack a required field.
    text = f'{{"sensor_id":{sensor},"temperature":1.0,"humidity":1.0,"timestamp":"2026-03-02T00:00:{second:02d}"}}'
    return str(sensor).encode(), text.encode(), "log", partition, offset, None, 0


@pytest.fixture()
def job(spark, scratch):
    places = [f"{scratch}/{name}" for name in ("log", "forwarded", "quarantine", "checkpoint")]

    class Job:
        log = places[0]

        def add(self, rows):
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(places[0])

        def run(self, source=None, **settings):
            query = live.start_live_job(spark, places[0] if source is None else source, *places[1:], trigger=None, **settings)
            query.awaitTermination()
            assert query.exception() is None

        def outputs(self):
            sent = spark.read.parquet(places[1]).select(F.get_json_object("value", "$.timestamp").substr(18, 2).cast("int"))
            held = spark.read.parquet(places[2]).select("partition", "offset", "missing", F.col("value").cast("string"))
            return sorted(r[0] for r in sent.collect()), sorted(tuple(r) for r in held.collect())

    return Job()


BROKEN = (1, 2, ["sensor_id"], message("null", 3, 1, 2)[1].decode())


def test_same_call_continues(job, utc):
    job.add([message(1, 5, 0, 1), message(1, 4, 0, 2), message(1, 5, 0, 3), message("null", 3, 1, 2)])
    job.run()
    assert job.outputs() == ([4, 5], [BROKEN])
    job.add([message(1, 3, 0, 4), message(1, 9, 0, 5)])
    job.run()
    job.run()
    assert job.outputs() == ([4, 5, 9], [BROKEN])


@pytest.mark.parametrize("step", range(4))
def test_trigger_cut_off_anywhere_adds_nothing_twice(job, utc, monkeypatch, step):
    """Fail before or after either output is written; the repeated trigger gives each message once."""
    job.add([message(1, 5, 0, 1), message(1, 7, 0, 2), message("null", 3, 1, 2)])
    real, calls = live._Outputs._append, []

    def cut(self, *args):
        calls.append(args)
        if len(calls) == step // 2 + 1:
            if step % 2:
                real(self, *args)
            raise RuntimeError("cut off")
        real(self, *args)

    monkeypatch.setattr(live._Outputs, "_append", cut)
    with pytest.raises(Exception, match="cut off"):
        job.run()
    monkeypatch.undo()
    job.run()
    assert job.outputs() == ([5, 7], [BROKEN])


def test_log_is_parsed_once_per_trigger(job, utc):
    job.add([message(1, i, 0, i) for i in range(1, 50)] + [message("null", 3, 1, 2)])
    seen = utc.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        seen.add(1)
        return value

    source = utc.readStream.schema(LOG_SCHEMA).parquet(job.log)
    job.run(source.withColumn("value", counted.asNondeterministic()("value")))
    assert len(job.outputs()[0]) == 49 and seen.value == 50


def test_starting_offsets_and_settings(job, utc):
    job.add([message(1, i, 0, i) for i in range(1, 6)])
    job.run(starting_offsets={0: 4})
    assert job.outputs()[0] == [4, 5]
    for settings in ({"security_protocol": "SASL_SSL"}, {"security_protocol": "TELNET"}):
        with pytest.raises(ValueError):
            job.run(connection={"bootstrap_servers": "broker:9092", **settings})


def test_report_joins_no_single_messages(spark):
    at = [F.timestamp_seconds(F.lit(s)) for s in (1, 2)]
    parsed = spark.range(5).select(F.lit(7).cast("long").alias("w"), F.lit(1).alias("sensor_id"), F.when(F.col("id") < 3, at[0]).otherwise(at[1]).alias("timestamp"),
                                   (F.col("id") == 4).alias("bad"))
    rows = spark.range(1).select(F.lit(7).cast("long").alias("w"), F.lit(1).alias("sensor_id"), at[0].alias("timestamp"))
    report = live._report(parsed, F.col("bad"), rows, "w")
    assert [tuple(r) for r in report.collect()] == [(7, 5, 1, 1, 2, 1)]
    # Only the two tables with one row per batch meet in a join.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
