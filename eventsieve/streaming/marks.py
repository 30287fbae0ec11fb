"""Read the marks held in a stopped dedup stream's checkpointed state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.streaming.state import MARK


def state_marks(
    spark: SparkSession,
    checkpoint: str,
    key: Sequence[str] | str = "sensor_id",
    mark_type: T.DataType = T.TimestampType(),
    mark: str = "mark",
) -> DataFrame:
    """One row per key with a mark in the stream's state store, with the mark.

    Reads the state itself (Spark's ``statestore`` source), not the stream's
    output.
    """
    keys = [key] if isinstance(key, str) else list(key)
    state = spark.read.format("statestore").load(checkpoint)
    held = "value.groupState" if "groupState" in state.schema["value"].dataType.names else "value"
    lists = state.select(*[F.col(f"{held}.{c}").alias(c) for c in (*keys, MARK)])
    each = lists.select(F.explode(F.arrays_zip(*keys, MARK)).alias("_each")).select("_each.*")
    value = F.col(MARK)
    if isinstance(mark_type, T.TimestampNTZType):
        m = F.timestamp_add("MICROSECOND", value, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    else:
        m = F.timestamp_micros(value)
    return each.select(*keys, m.alias(mark))
