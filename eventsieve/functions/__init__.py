"""Column-level building blocks: the reading schema and the message codecs."""

from eventsieve.functions.messages import conform, decode, encode, missing_fields
from eventsieve.functions.schema import SENSOR_FIELDS, SENSOR_SCHEMA
from eventsieve.functions.timecols import floor_value, from_micros, to_micros

__all__ = [
    "SENSOR_FIELDS",
    "SENSOR_SCHEMA",
    "conform",
    "decode",
    "encode",
    "missing_fields",
    "floor_value",
    "from_micros",
    "to_micros",
]
