"""Time helpers that behave the same in every session time zone.

Marks are compared in integer microseconds since the UTC epoch, so that
results never depend on ``spark.sql.session.timeZone``.  ``timestamp`` columns
convert with ``unix_micros``; zone-less ``timestamp_ntz`` columns are measured
from the zone-less epoch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NTZ_EPOCH = _dt.datetime(1970, 1, 1)


def _ntz_epoch() -> Column:
    return F.lit(_NTZ_EPOCH).cast(T.TimestampNTZType())


def to_micros(col: Column, dtype: T.DataType) -> Column:
    """Microseconds since the epoch of a timestamp or timestamp_ntz column."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", _ntz_epoch(), col)
    return F.unix_micros(col)


def from_micros(col: Column, dtype: T.DataType) -> Column:
    """Inverse of :func:`to_micros`, giving a column of type ``dtype``."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_add("MICROSECOND", col, _ntz_epoch())
    return F.timestamp_micros(col)


def floor_value(dtype: T.DataType, floor_us: int = 0) -> Column:
    """The floor mark (default: the epoch) as a literal of the column's type."""
    return from_micros(F.lit(floor_us).cast("long"), dtype)
