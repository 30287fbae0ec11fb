"""Compare what a sink of forwarded messages holds with what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_sink(sink: DataFrame, owed: DataFrame) -> DataFrame:
    """Every ``(key, value)`` that ``sink`` holds more or less often than ``owed``.

    ``finding`` is ``missing`` (held too rarely), ``unowed`` (should not be there
    at all) or ``repeated`` (held too often).  Order plays no part, null keys and
    values are equal to each other, and equal tables give no row.  Copies are
    counted before the shuffle, so a message repeated very often costs no more.
    """
    sides = [df.select("key", "value", F.lit(o).alias("owed"), F.lit(f).alias("found")) for df, o, f in ((owed, 1, 0), (sink, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("key", "value").agg(F.sum("owed").alias("owed"), F.sum("found").alias("found"))
    finding = F.when(F.col("found") < F.col("owed"), "missing").when(F.col("owed") == 0, "unowed").otherwise("repeated")
    return counts.where(F.col("owed") != F.col("found")).withColumn("finding", finding)
