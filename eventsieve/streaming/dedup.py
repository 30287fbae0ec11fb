"""The dedup rules on streams.

* :func:`stream_dedup_monotonic`: per key, one checkpointed mark that never
  expires; each micro-batch forwards the key's rows newer than the mark, one
  per time, in time order, then raises the mark.  Only keys (not events) are
  held in state, since any repeat of an earlier batch's time is at or below
  the mark by then.
* :func:`stream_dedup_strict`: the per-record rule, also one mark per key.
* :func:`stream_dedup_exact`: ``dropDuplicates`` on ``(key, ts)``, whose state
  holds every pair seen.

Outputs are append-only.  Where a trigger carries several landed batches,
``batch`` names their column and the rules go through them in order, so the
output is that of one trigger per batch.  The rows of a key in one trigger are
handled by one task, so the trigger's size bounds the work of a hot key.  Keys
are dealt by hash into a fixed number of groups that share one piece of state,
so a trigger's cost follows its rows, not the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventsieve.functions.timecols import from_micros, to_micros
from eventsieve.streaming import state as st
from eventsieve.streaming.packed import GROUP, PACKED, ROWS, pack, unpack

# Groups of keys that share one piece of state; a checkpoint is bound to their number.
KEY_GROUPS = 256
# The same for the exact rule, per span of event time.
SPAN_GROUPS = 64
# Event times that share one piece of the exact rule's state.
_SPAN_US = 3_600_000_000
_NO_TIME = -(1 << 63)


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# Other types of keys are held in state as text, which Spark casts back exactly.
_PLAIN_KEYS = (T.IntegralType, T.StringType, T.BinaryType)


def _group_of(keys: list[str], groups: int):
    return F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")


def _with_marks(d: DataFrame, keys: list[str], rule) -> DataFrame:
    """Run ``rule`` on groups of keys, with one mark per key as state."""
    marks = T.StructType([T.StructField(k, T.ArrayType(d.schema[k].dataType)) for k in keys]
                         + [T.StructField(st.MARK, T.ArrayType(T.LongType()))])
    packed = d.withColumn(GROUP, _group_of(keys, KEY_GROUPS)).mapInArrow(pack, PACKED)
    kept = packed.groupBy(GROUP).applyInPandasWithState(
        rule, f"{ROWS} binary", marks, "append", GroupStateTimeout.NoTimeout)
    return kept.mapInArrow(unpack, d.schema)


def _prepared(df: DataFrame, keys: list[str], ts: str, floor_us: int):
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    micros = to_micros(F.col(ts), df.schema[ts].dataType)
    d = df.where(cond).withColumn(ts, micros).where(F.col(ts) > F.lit(floor_us))
    texts = {k: df.schema[k].dataType for k in keys if not isinstance(df.schema[k].dataType, _PLAIN_KEYS)}
    for name in texts:
        d = d.withColumn(name, F.col(name).cast("string"))
    return d, texts


def _restored(out: DataFrame, df: DataFrame, ts: str, texts: dict) -> DataFrame:
    out = out.withColumn(ts, from_micros(F.col(ts), df.schema[ts].dataType))
    for name, dtype in texts.items():
        out = out.withColumn(name, F.col(name).cast(dtype))
    return out.select(*df.columns)


def stream_dedup_monotonic(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    order: Sequence[str] | str = "seq",
    floor_us: int = 0,
    batch: str | None = None,
) -> DataFrame:
    """The micro-batch rule on a stream; see :func:`eventsieve.operators.dedup_monotonic`.

    Without ``batch`` every trigger is one batch."""
    keys = _names(key)
    d, texts = _prepared(df, keys, ts, floor_us)
    out = _with_marks(d, keys, st.monotonic(keys, ts, _names(order), batch))
    return _restored(out, df, ts, texts)


def stream_dedup_strict(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    order: str = "seq",
    floor_us: int = 0,
    batch: str | None = None,
) -> DataFrame:
    """The per-record rule on a stream: rows arrive by trigger, then ``batch``,
    then ``order``.  Equal to the table form as long as each key's rows arrive
    in ``order``."""
    keys = _names(key)
    d, texts = _prepared(df, keys, ts, floor_us)
    out = _with_marks(d, keys, st.strict(keys, ts, order, batch))
    return _restored(out, df, ts, texts)


def stream_dedup_exact(
    df: DataFrame,
    key: Sequence[str] | str = "sensor_id",
    ts: str = "event_ts",
    batch: str | None = None,
) -> DataFrame:
    """Each ``(key, ts)`` pair once, in the first micro-batch that carries it.

    Which row of that batch is emitted is not defined; the state keeps every
    pair, so size it with the distinct-events estimate.  With ``batch``, a
    trigger may carry several batches and the smallest one's row is emitted;
    the state then holds the times seen per group of keys and hour of event time.
    """
    keys = _names(key)
    if batch is None:
        return df.dropDuplicates([*keys, ts])
    micros = F.coalesce(to_micros(F.col(ts), df.schema[ts].dataType), F.lit(_NO_TIME))
    texts = {f.name: f.dataType for f in df.schema.fields if f.name not in (ts, batch)}
    d = df.select(*[F.col(c).cast("string").alias(c) if c in texts else F.col(c) for c in df.columns if c != ts],
                  micros.alias("_time")).withColumns(
        {"_span": F.floor(F.col("_time") / _SPAN_US), GROUP: _group_of(keys, SPAN_GROUPS)})
    seen = T.StructType([*[T.StructField(f"key{i}", T.ArrayType(T.StringType())) for i in range(len(keys))],
                         T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("times", T.BinaryType())])
    out = d.groupBy(GROUP, "_span").applyInPandasWithState(
        st.exact(keys, "_time", batch), d.schema, seen, "append", GroupStateTimeout.NoTimeout)
    time = F.when(F.col("_time") != _NO_TIME, F.col("_time"))
    return _restored(out.withColumn(ts, time), df, ts, texts)
