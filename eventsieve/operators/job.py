"""The whole message-to-message job as one function, for tables and streams.

``dedup_messages`` composes the building blocks: decode each message's JSON
against the schema, drop incomplete readings, apply the micro-batch rule (or
the per-record rule with ``strict=True``) per key, and encode the survivors
as keyed messages.  On a table, ``batch`` names the micro-batch column (for
example the arrival window); on a stream the micro-batches are the
triggers.  Between a Kafka source and sink this is the whole streaming job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventsieve.functions.messages import conform, decode, encode
from eventsieve.functions.schema import SENSOR_SCHEMA
from eventsieve.operators.dedup import dedup_monotonic, dedup_strict


def dedup_messages(
    log: DataFrame,
    schema: T.StructType = SENSOR_SCHEMA,
    key: str = "sensor_id",
    ts: str = "timestamp",
    order: Sequence[str] = ("partition", "offset"),
    batch: str | None = None,
    strict: bool = False,
    arrival: str | None = None,
) -> DataFrame:
    """Forwarded ``key``/``value`` messages from log messages.

    ``log`` has a binary or text ``value`` plus the ``order`` columns (and
    ``batch`` on tables).  With ``strict=True`` the per-record rule is used;
    it needs ``arrival``, an integer column that rises with arrival over all
    partitions (offsets of several partitions do not).
    """
    if strict and not arrival:
        raise ValueError("strict=True needs arrival, an integer column in arrival order over all partitions")
    keep = list(dict.fromkeys([*order, *([batch] if batch else []), *([arrival] if arrival else [])]))
    decoded = decode(log.select(*keep, "value"), schema, keep=keep)
    fields = [f.name for f in schema.fields]
    valid = conform(decoded, required=fields, on_invalid="drop", keep=keep)
    if strict:
        kept = dedup_strict(valid, key=key, ts=ts, order=arrival)
    else:
        kept = dedup_monotonic(valid, key=key, ts=ts, order=list(order), batch=batch)
    return encode(kept, key=key, fields=fields, keep=list(order))
