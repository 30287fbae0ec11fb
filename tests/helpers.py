"""Comparison helpers for tests: rows as plain, time-zone-free tuples."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ("sensor_readings", "sensor_marks", "sensor_messages", "events")


def _plain(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    """Rows of ``df`` with timestamps as epoch microseconds."""
    cols = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name == "timestamp":
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif name == "timestamp_ntz":
            epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            cols.append(F.timestamp_diff("MICROSECOND", epoch, F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_plain(v) for v in row) for row in df.select(*cols).collect())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    """Rows of a SQL statement with timestamps as epoch microseconds."""
    rel = con.sql(sql)
    cols = [
        f'epoch_us("{n}") AS "{n}"' if "TIMESTAMP" in str(t) else f'"{n}"'
        for n, t in zip(rel.columns, rel.types)
    ]
    rows = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return Counter(tuple(_plain(v) for v in row) for row in rows)


def assert_same(got: Counter, expected: Counter) -> None:
    if got != expected:
        extra = list((got - expected).items())[:3]
        missing = list((expected - got).items())[:3]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
