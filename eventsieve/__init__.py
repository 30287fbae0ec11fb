"""eventsieve: clean keyed event streams (such as sensor readings) on Spark.

Readings arrive as JSON messages on a partitioned log, with repeats and out of
event-time order.  The library decodes them, keeps one reading per key and
event time, drops readings that are no newer than their key's latest accepted
one (its *mark*), and encodes the rest back into keyed messages.  Every rule
has a table form (DataFrame windows, joins and aggregates) and a stream form
(Structured Streaming with one checkpointed mark per key).

Sub-packages:

* ``functions`` -- column-level codecs: decode, conform and encode messages.
* ``operators`` -- table operators: the dedup rules, marks, emit order,
  skew-safe prefix scans and the disorder generators.
* ``sources``   -- the message log (Kafka or Kafka-shaped folders), landing
  folders for replaying tables as streams, publishing tables as messages.
* ``streaming`` -- stateful stream forms of the dedup rules and the whole job.
* ``plans``     -- ready-made jobs over a folder of tables, plus reports.
"""

from eventsieve.functions.schema import SENSOR_FIELDS, SENSOR_SCHEMA

__all__ = ["SENSOR_FIELDS", "SENSOR_SCHEMA"]
