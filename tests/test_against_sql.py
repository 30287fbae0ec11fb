"""Every table job against the SQL statement of its result, on stored tables.

The statements run in DuckDB over the same parquet files.  ``odd`` holds
nulls, repeated rows and repeated keys; sf0.01 is a regular table.
"""

from __future__ import annotations

import pytest

from eventsieve.plans import messages, readings, reports, rounds, synthetic
from tests.helpers import assert_same, duck, spark_rows, sql_rows

CASES = [
    (readings.dedup_exact, readings.DEDUP_EXACT_SQL),
    (readings.dedup_monotonic, readings.DEDUP_MONOTONIC_SQL),
    (readings.dedup_strict, readings.DEDUP_STRICT_SQL),
    (readings.high_water_marks, readings.HIGH_WATER_MARKS_SQL),
    (readings.upsert_marks, readings.UPSERT_MARKS_SQL),
    (readings.emit_order, readings.EMIT_ORDER_SQL),
    (readings.dedup_from_prior_marks, readings.DEDUP_FROM_PRIOR_MARKS_SQL),
    (readings.drop_stale_readings, readings.DROP_STALE_READINGS_SQL),
    (readings.dropped_readings, readings.DROPPED_READINGS_SQL),
    (readings.encode_messages, readings.ENCODE_MESSAGES_SQL),
    (rounds.process_batch_with_marks, rounds.PROCESS_BATCH_WITH_MARKS_SQL),
    (reports.dedup_rule_comparison, reports.DEDUP_RULE_COMPARISON_SQL),
    (reports.batch_flow_counts, reports.BATCH_FLOW_COUNTS_SQL),
    (reports.batch_boundary_effect, reports.BATCH_BOUNDARY_EFFECT_SQL),
    (reports.lateness_profile, reports.LATENESS_PROFILE_SQL),
    (synthetic.inject_disorder, synthetic.INJECT_DISORDER_SQL),
    (synthetic.inject_disorder_shared_clock, synthetic.INJECT_DISORDER_SHARED_CLOCK_SQL),
    (messages.read_topic, messages.READ_TOPIC_SQL),
    (messages.decode_messages, messages.DECODE_MESSAGES_SQL),
    (messages.flag_invalid_readings, messages.FLAG_INVALID_READINGS_SQL),
    (messages.dedup_messages, messages.DEDUP_MESSAGES_SQL),
    (messages.sensor_dedup_replay, messages.SENSOR_DEDUP_REPLAY_SQL),
    (messages.millisecond_collisions, messages.MILLISECOND_COLLISIONS_SQL),
    (messages.key_value_mismatch, messages.KEY_VALUE_MISMATCH_SQL),
    (messages.partition_affinity_check, messages.PARTITION_AFFINITY_CHECK_SQL),
    (messages.repeated_messages, messages.REPEATED_MESSAGES_SQL),
    (messages.silenced_sensors, messages.SILENCED_SENSORS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(spark_rows(job(spark, data_dir)), sql_rows(duck(data_dir), sql))


def test_results_do_not_depend_on_session_zone(spark, data_root):
    data_dir = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for job, sql in CASES[:3] + CASES[15:17] + CASES[18:21]:
            assert_same(spark_rows(job(spark, data_dir)), sql_rows(duck(data_dir), sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
