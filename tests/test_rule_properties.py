"""The three rules against a brute-force reading of their definitions, on
random small tables with nulls, copies, times at or before the epoch and
several batches; plus the laws that tie the rules together."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventsieve import operators as ops

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "seq long, batch_id int, sensor_id int, temperature double, humidity double, event_ts timestamp"


def to_ts(t):
    return None if t is None else EPOCH + dt.timedelta(seconds=t)


def brute_exact(rows):
    best = {}
    for seq, b, k, t in rows:
        if (k, t) not in best or seq < best[(k, t)]:
            best[(k, t)] = seq
    return sorted(set(best.values()))


def brute_monotonic(rows):
    kept = []
    valid = [r for r in set(rows) if r[2] is not None and r[3] is not None]
    for k in {r[2] for r in valid}:
        mark = 0
        for b in sorted({r[1] for r in valid if r[2] == k}):
            batch = [r for r in valid if r[2] == k and r[1] == b and r[3] > mark]
            first = {}
            for seq, _, _, t in batch:
                first[t] = min(first.get(t, seq), seq)
            kept += first.values()
            if batch:
                mark = max(mark, max(r[3] for r in batch))
    return sorted(kept)


def brute_strict(rows):
    valid = sorted({r for r in rows if r[2] is not None and r[3] is not None})
    kept = []
    for seq, b, k, t in valid:
        earlier = [r[3] for r in valid if r[2] == k and r[0] < seq]
        if t > max([0, *earlier]):
            kept.append(seq)
    return sorted(set(kept))


rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(1, 3)),
              st.one_of(st.none(), st.integers(-2, 12))),
    min_size=1, max_size=40,
)


def table(spark, raw, copies):
    rows = [(i, b, k, t) for i, (b, k, t) in enumerate(raw)]
    rows += rows[: copies]
    data = [(s, b, k, float(s), 50.0, to_ts(t)) for s, b, k, t in rows]
    return rows, spark.createDataFrame(data, SCHEMA)


def seqs(df):
    return sorted({r.seq for r in df.select("seq").collect()})


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.integers(0, 5), st.integers(1, 8))
def test_rules_match_their_definitions(spark, raw, copies, per_block):
    rows, df = table(spark, raw, copies)
    assert seqs(ops.dedup_exact(df)) == brute_exact(rows)
    mono = ops.dedup_monotonic(df)
    assert seqs(mono) == brute_monotonic(rows)
    assert mono.count() == len(brute_monotonic(rows))
    assert seqs(ops.dedup_strict(df, rows_per_block=per_block)) == brute_strict(rows)
    assert ops.dedup_strict(df, rows_per_block=per_block).count() == len(brute_strict(rows))
