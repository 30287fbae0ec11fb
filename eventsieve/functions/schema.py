"""The sensor reading: the fixed four-field schema messages are parsed against."""

from pyspark.sql import types as T

# The reading as producers send it.  Humidity is parsed as a 32-bit float and
# widened to double afterwards, so 45.67 leaves as 45.66999816894531.
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("humidity", T.FloatType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

SENSOR_FIELDS = tuple(f.name for f in SENSOR_SCHEMA.fields)

# Kafka's consumer columns; Kafka-shaped folders carry the same ones.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
