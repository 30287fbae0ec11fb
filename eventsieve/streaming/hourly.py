"""An hourly table of temperature and humidity, kept from forwarded messages.

Each trigger reduces its new messages to one row per sensor and hour and writes
them under its own number; a trigger that is run again replaces them.  The table
is the sum of these parts, so hours never close: a message counts however old or
far ahead its reading is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.messages import conform, decode

HOUR_MICROS = 3_600_000_000
_FIGURES = ("temperature", "humidity")
# Decimal sums do not depend on the order of adding; values outside the type's range are summed as doubles.
_EXACT = "decimal(38,18)"
_PART = "sensor_id int, hour timestamp, readings long, " + ", ".join(
    f"{f}_n long, {f}_exact_n long, {f}_exact {_EXACT}, {f}_sum double, {f}_min double, {f}_max double" for f in _FIGURES)


def _part(messages: DataFrame) -> DataFrame:
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
    figures = []
    for f in _FIGURES:
        value = F.when(~F.isnan(f), F.col(f))
        exact = value.try_cast(_EXACT)
        figures += [F.count(value).alias(f"{f}_n"), F.count(exact).alias(f"{f}_exact_n"), F.try_sum(exact).alias(f"{f}_exact"),
                    F.sum(value).alias(f"{f}_sum"), F.min(value).alias(f"{f}_min"), F.max(value).alias(f"{f}_max")]
    readings = conform(decode(messages), on_invalid="drop")
    return readings.groupBy("sensor_id", hour.alias("hour")).agg(F.count("*").alias("readings"), *figures)


def start_hourly_summary(messages: DataFrame, folder: str, checkpoint: str, trigger: str | None = "2 minutes") -> StreamingQuery:
    """Keep the parts of the summary in ``folder`` from a stream of forwarded messages.

    The stream must give each message once, as a folder written by
    :func:`eventsieve.streaming.job.start_to_folder` does.  The same call again
    continues after the last message counted.  ``trigger=None`` stops when all
    messages there are have been counted.
    """
    def count(new: DataFrame, number: int) -> None:
        _part(new).write.mode("overwrite").parquet(f"{folder}/trigger={number}")

    return (
        messages.writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"availableNow": True} if trigger is None else {"processingTime": trigger}))
        .start()
    )


def _mean(figure: str) -> Column:
    n = F.sum(f"{figure}_n")
    exact = F.when(F.sum(f"{figure}_exact_n") == n, F.try_sum(f"{figure}_exact"))
    return F.when(n > 0, F.coalesce(F.round(exact / n, 6).cast("double"), F.round(F.sum(f"{figure}_sum") / n, 6)))


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary as it stands: one row per sensor and UTC hour of event time.

    NaN is left out of all figures; a figure without any other value is null.
    Means are rounded to 6 decimals.
    """
    return spark.read.schema(_PART).parquet(folder).groupBy("sensor_id", "hour").agg(
        F.sum("readings").alias("readings"),
        _mean("temperature").alias("temperature_avg"),
        F.min("temperature_min").alias("temperature_min"),
        F.max("temperature_max").alias("temperature_max"),
        _mean("humidity").alias("humidity_avg"))
