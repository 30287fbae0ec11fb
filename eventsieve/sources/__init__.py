"""Sources and sinks: stored tables, the message log, landing folders."""

from eventsieve.sources.tables import read_table

__all__ = ["read_table"]
