"""Table operators: dedup rules, marks, emit order, scans and generators."""

from eventsieve.operators.dedup import (
    batch_marks,
    classify_monotonic,
    dedup_exact,
    dedup_monotonic,
    dedup_strict,
    first_per_group,
)
from eventsieve.operators.disorder import feed_from_events, generate_readings, inject_disorder
from eventsieve.operators.job import dedup_messages
from eventsieve.operators.order import emit_order
from eventsieve.operators.scan import block_of, position, prefix_max
from eventsieve.operators.sizing import fits, join_checked

__all__ = [
    "batch_marks",
    "block_of",
    "classify_monotonic",
    "dedup_exact",
    "dedup_messages",
    "dedup_monotonic",
    "dedup_strict",
    "emit_order",
    "feed_from_events",
    "first_per_group",
    "fits",
    "generate_readings",
    "inject_disorder",
    "join_checked",
    "position",
    "prefix_max",
]
