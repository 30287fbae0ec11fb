"""The blocked running aggregates against brute force, with hot keys, ties
and many small blocks."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventsieve.operators import block_of, emit_order, position, prefix_max, scan


def brute_prefix(rows, inclusive):
    out = {}
    for i, (k, o, v) in enumerate(rows):
        seen = [vv for kk, oo, vv in rows if kk == k and (oo <= o if inclusive else oo < o) and vv is not None]
        out[i] = max(seen) if seen else None
    return out


def run_prefix(spark, rows, inclusive, per_block):
    df = spark.createDataFrame([(i, k, o, v) for i, (k, o, v) in enumerate(rows)],
                               "i long, k int, o long, v long")
    got = prefix_max(df, ["k"], "o", "v", "m", inclusive, rows_per_block=per_block)
    return {r.i: r.m for r in got.collect()}


def test_prefix_max_hot_key_many_blocks(spark):
    rnd = random.Random(7)
    # Made-up rows: key 1 holds about half, order values repeat (ties).
    rows = [(1 if rnd.random() < 0.5 else rnd.randint(2, 6), rnd.randint(0, 300),
             rnd.choice([None, *range(1000)])) for _ in range(400)]
    for inclusive in (True, False):
        assert run_prefix(spark, rows, inclusive, per_block=25) == brute_prefix(rows, inclusive)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 50))),
                min_size=1, max_size=60),
       st.booleans(), st.integers(1, 30))
def test_prefix_max_property(spark, rows, inclusive, per_block):
    assert run_prefix(spark, rows, inclusive, per_block) == brute_prefix(rows, inclusive)


def test_global_prefix_max(spark):
    rows = [(0, o, (o * 37) % 101) for o in range(200)]
    df = spark.createDataFrame([(o, v) for _, o, v in rows], "o long, v long")
    got = prefix_max(df, [], "o", "v", "m", inclusive=True, rows_per_block=16)
    want = brute_prefix(rows, True)
    assert {r.o: r.m for r in got.collect()} == {o: want[o] for o in range(200)}


def test_position_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), b, t) for b in range(6) for t in rnd.sample(range(1000), 30)]
    df = spark.createDataFrame(rows, "k int, b int, t long")
    got = position(df, ["k"], [F.col("b"), F.col("t")], F.col("b") * 1000 + F.col("t"), "pos", rows_per_block=20)
    for k in (1, 2, 3):
        ordered = sorted((b, t) for kk, b, t in rows if kk == k)
        want = {bt: i + 1 for i, bt in enumerate(ordered)}
        for r in got.where(F.col("k") == k).collect():
            assert r.pos == want[(r.b, r.t)]


@pytest.fixture()
def window_sizes(monkeypatch):
    """Record the rows of the largest group of every window that a scan builds."""
    sizes, real = [], scan.Window.partitionBy

    class Watched(scan.Window):
        @staticmethod
        def partitionBy(*cols):
            sizes.append(cols)
            return real(*cols)

    monkeypatch.setattr(scan, "Window", Watched)
    return sizes


def test_no_window_holds_a_dominant_key(spark, monkeypatch, window_sizes):
    """One sensor sends nine of ten readings, in few batches; one reading has a far-off order and time."""
    monkeypatch.setattr(scan, "FAN_OUT", 5)
    rows = [(i if i else 10**15, i // 500, 1 if i % 10 else 2, i * 1000 if i != 7 else 10**15) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, batch_id int, sensor_id int, us long").withColumn(
        "event_ts", F.timestamp_micros("us"))
    ranked = emit_order(df, rows_per_block=20)
    for key in (1, 2):
        got = [r.us for r in ranked.where(F.col("sensor_id") == key).orderBy("emit_rank").collect()]
        assert got == [us for _, _, k, us in sorted(rows, key=lambda r: (r[1], r[3])) if k == key]
    # Rows are windowed by sensor and block; 100 blocks are added up in groups of 5, three levels deep.
    assert sorted(window_sizes) == sorted([
        ("sensor_id", "_scan_block"), ("sensor_id", "_scan_group"), ("sensor_id", "_scan_group"), ("sensor_id",)])
    for order in ("seq", "us"):  # the one far-off value takes no other rows along
        block, blocks = block_of(df, order, rows_per_block=20)
        most = df.groupBy(block.alias("b")).count().agg(F.max("count")).first()[0]
        assert blocks >= 90 and most <= 40
    top = prefix_max(df, ["sensor_id"], "seq", "us", "m", inclusive=True, rows_per_block=20)
    want = brute_prefix([(k, s, us) for s, _, k, us in rows], True)
    assert {r.seq: r.m for r in top.collect()} == {rows[i][0]: m for i, m in want.items()}
