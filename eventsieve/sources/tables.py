"""Stored tables: one parquet file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    A table stored as fewer splits than the session has cores is spread over
    all of them (see :func:`eventsieve.sources.log.spread`); a large table
    is read as it is.
    """
    from eventsieve.sources.log import spread

    return spread(spark.read.parquet(table_path(data_dir, name)))
