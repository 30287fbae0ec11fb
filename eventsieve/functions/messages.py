"""Decode, validate and encode sensor messages.

* :func:`decode` parses each message's JSON value against a fixed schema, in
  UTC, keeping chosen envelope columns such as the log position.  A value that
  is not one JSON object gives all-null fields; a missing or mistyped field is
  null alone; field names match case-sensitively.
* :func:`conform` makes the record complete: it fails the job on the first
  incomplete reading (the default), drops incomplete readings, or flags them
  with the names of their missing fields.
* :func:`encode` writes readings back as keyed JSON messages in the emitted
  shape: numbers as JSON numbers, NaN as ``"NaN"``, humidity as the double
  value of its 32-bit float, and the time in UTC milliseconds with a ``Z``.

All three are column expressions, so they stay inside whole-stage codegen and
work the same on tables and streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.schema import SENSOR_FIELDS, SENSOR_SCHEMA

# Output time format: UTC, truncated to milliseconds, literal Z.
MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Lossless alternative for consumers that compare microseconds.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_JSON_READ_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# A date and time of day, with an optional fraction and an optional offset or Z.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
# White space that may stand around a JSON value.
_JSON_SPACE = " \t\r\n"
_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
_STRING = r'"(?:[^"\\]|\\.)*+"'
# Words that the parser takes for numbers but that are not JSON outside a string.
_NOT_A_NUMBER = "NaN|INF|Infinity"


def _bare_words(text: Column) -> Column:
    """Whether such a word stands outside the strings; only texts that have one are looked at closely."""
    found = text.contains("NaN") | text.contains("INF") | text.contains("Infinity")
    return found & F.regexp_replace(text, _STRING, "").rlike(_NOT_A_NUMBER)


def _time(text: Column, quoted: Column) -> Column:
    """Date-times (UTC unless they say otherwise) and unquoted epoch seconds; other text is null."""
    zoned = F.when(text.endswith("Z") | text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    seconds = F.timestamp_micros(F.floor(text.try_cast("decimal(28,9)") * 1_000_000).cast("long"))
    return F.when(text.rlike(_DATE_TIME), zoned.try_cast("timestamp")).when(
        text.rlike(_NUMBER) & ~quoted, seconds)


def _finite(value: Column) -> Column:
    """Numbers and NaN; infinities are not readings."""
    return F.when(F.isnan(value) | (F.abs(value) < float("inf")), value)


def decode(
    df: DataFrame,
    schema: T.StructType = SENSOR_SCHEMA,
    keep: Sequence[str] = (),
    value: str = "value",
) -> DataFrame:
    """Parse ``value`` (UTF-8 bytes or text) into the fields of ``schema``.

    ``keep`` names envelope columns carried through in front, such as
    ``topic``, ``partition`` and ``offset``.  The envelope's own ``timestamp``
    is not kept unless asked for under another name, since the reading has a
    field of that name too.
    """
    text = F.col(value).cast("string")
    text = F.when(text.startswith("{") & text.endswith("}"), text).otherwise(F.trim(text, F.lit(_JSON_SPACE)))
    # As the only element of an array, a value with anything after its object is malformed.
    framed = F.when(text.startswith("{") & text.endswith("}") & ~_bare_words(text), F.concat(F.lit("["), text, F.lit("]")))
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    raw = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in schema.fields])
    parsed = F.from_json(framed, T.ArrayType(raw), _JSON_READ_OPTIONS)
    one = F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 1, p[0]))
    # The reading is unpacked through a generator: filters on its fields then
    # stay above the parse instead of being pushed below it with a copy of
    # from_json per field, so every message is parsed exactly once.
    out = df.select(*[F.col(c) for c in keep], F.inline(one), text.alias("_text"))
    fields = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in times:
            # As a double, only an unquoted number is read.  Few times are numbers, and only those are read again.
            number = F.from_json("_text", T.StructType([T.StructField(f.name, T.DoubleType())]), _JSON_READ_OPTIONS)
            c = _time(c, number[f.name].isNull())
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = _finite(c)
        fields.append(c.alias(f.name))
    return out.select(*[F.col(c) for c in keep], *fields)


def missing_fields(fields: Iterable[str] = SENSOR_FIELDS) -> Column:
    """Array of the names of the null fields among ``fields``, in that order."""
    names = [F.when(F.col(f).isNull(), F.lit(f)) for f in fields]
    return F.array_compact(F.array(*names))


def _widened(df: DataFrame, fields: Sequence[str]) -> list[Column]:
    out = []
    for f in fields:
        dtype = df.schema[f].dataType
        c = F.col(f)
        if isinstance(dtype, T.FloatType):
            c = c.cast(T.DoubleType())
        out.append(c.alias(f))
    return out


def conform(
    df: DataFrame,
    required: Sequence[str] = SENSOR_FIELDS,
    on_invalid: str = "fail",
    keep: Sequence[str] = (),
    context: Sequence[str] = (),
) -> DataFrame:
    """Make decoded readings complete records; floats widen to double.

    ``keep`` columns are carried through in front.  ``context`` columns (for
    example ``partition`` and ``offset``) are named in the error message of
    ``"fail"`` mode to locate the bad reading.

    ``on_invalid``:

    * ``"fail"``: the query stops on the first reading with a null required
      field, with an error naming that field and the reading's position.
    * ``"drop"``: incomplete readings are left out.
    * ``"flag"``: every reading stays, with ``missing`` listing its null
      required fields (empty when complete).  NaN is a value, not a null.
    """
    cols = _widened(df, required)
    lead = [F.col(c) for c in keep]
    if on_invalid == "flag":
        return df.select(*lead, *cols, missing_fields(required).alias("missing"))
    if on_invalid == "drop":
        complete = F.lit(True)
        for f in required:
            complete = complete & F.col(f).isNotNull()
        return df.where(complete).select(*lead, *cols)
    if on_invalid != "fail":
        raise ValueError(f"on_invalid must be 'fail', 'drop' or 'flag', not {on_invalid!r}")
    where = [F.lit(" at")]
    for c in [*keep, *context]:
        where += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    message = F.concat(F.lit("incomplete reading: required field '"), F.element_at(missing_fields(required), 1),
                       F.lit("' is null"), *where)
    complete = F.lit(True)
    for f in required:
        complete = complete & F.col(f).isNotNull()
    # As a filter, the check runs whatever columns the query goes on to use.
    return df.where(F.when(complete, True).otherwise(F.raise_error(message).cast("boolean"))).select(*lead, *cols)


def encode(
    df: DataFrame,
    key: str = "sensor_id",
    fields: Sequence[str] | dict[str, str] = SENSOR_FIELDS,
    timestamp_format: str = MILLIS_FORMAT,
    float_fields: Sequence[str] = ("humidity",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn rows into ``(key, value)`` messages.

    ``key`` becomes decimal text.  ``fields`` are the JSON object's fields in
    order; a dict maps output field names to source columns (for example
    ``{"timestamp": "event_ts"}``).  Fields named in ``float_fields`` are
    rounded to a 32-bit float and written as that float's double value, as a
    reader that parses them as float would see them.  Null fields are left
    out of the object.
    """
    mapping = dict(fields) if isinstance(fields, dict) else {f: f for f in fields}
    parts = []
    for out_name, src in mapping.items():
        c = F.col(src)
        if out_name in float_fields:
            c = c.cast(T.FloatType()).cast(T.DoubleType())
        parts.append(c.alias(out_name))
    opts = {"timestampFormat": timestamp_format, "timeZone": "UTC"}
    value = F.to_json(F.struct(*parts), opts)
    return df.select(*[F.col(c) for c in keep], F.col(key).cast("string").alias("key"), value.alias("value"))
