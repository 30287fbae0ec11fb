"""Stream forms of the dedup rules and of the whole message job."""

from eventsieve.streaming.batches import MarkedRounds
from eventsieve.streaming.dedup import (
    stream_dedup_exact,
    stream_dedup_monotonic,
    stream_dedup_strict,
)
from eventsieve.streaming.marks import state_marks

__all__ = [
    "MarkedRounds",
    "state_marks",
    "stream_dedup_exact",
    "stream_dedup_monotonic",
    "stream_dedup_strict",
]
