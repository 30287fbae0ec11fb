"""Landing folders: replay a stored table as a stream, one micro-batch per batch.

Readings land in windows; to replay a stored table through a streaming job
with the same micro-batches, :func:`land_batches` writes it as one file per
batch value (``<folder>/<batch>=<value>/part-*.parquet``) and gives the files
modification times that increase with the batch value.  The file source
takes files in modification-time order, so :func:`stream_landed` (one file
per trigger) replays the batches in order.  Landing more batches later, with
later times, lets a stopped stream resume where it left off.

Modification times are set through Hadoop's ``FileSystem.setTimes``, which
local and HDFS folders support.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Row groups of this size let several tasks read one large batch.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _landed_files(spark: SparkSession, folder: str, batch_col: str) -> dict[str, int]:
    fs, _ = _fs(spark, folder)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{batch_col}=*/*.parquet")
    found = fs.globStatus(pattern) or []
    return {str(s.getPath().toString()): int(s.getModificationTime()) for s in found}


def land_batches(
    df: DataFrame,
    folder: str,
    batch_col: str = "batch_id",
    spacing_ms: int = 10,
) -> int:
    """Append ``df`` to ``folder`` as one file per value of ``batch_col``.

    Files get modification times in ascending batch order, after every file
    already in the folder.  Returns the number of batches landed.
    """
    spark = df.sparkSession
    before = _landed_files(spark, folder, batch_col)
    df.repartition(batch_col).write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        batch_col).parquet(folder)
    after = _landed_files(spark, folder, batch_col)
    new = [p for p in after if p not in before]

    def batch_value(path: str):
        text = path.split(f"/{batch_col}=")[1].split("/")[0]
        try:
            return (0, int(text))
        except ValueError:
            return (1, text)

    new.sort(key=batch_value)
    start = max(before.values(), default=int(time.time() * 1000) - spacing_ms * (len(new) + 1) - 60_000)
    fs, _ = _fs(spark, folder)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    for i, path in enumerate(new, start=1):
        fs.setTimes(jvm_path(path), start + i * spacing_ms, -1)
    return len(new)


def stream_landed(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    batch_col: str = "batch_id",
    batches_per_trigger: int = 1,
) -> DataFrame:
    """Read a landing folder as a stream, ``batches_per_trigger`` landed batches at a time.

    ``schema`` is the landed table's schema; the batch column comes from the
    folder names and keeps its type from ``schema``.  Columns keep the order
    of ``schema``.
    """
    fields = [f for f in schema.fields if f.name != batch_col]
    batch_type = schema[batch_col].dataType if batch_col in schema.names else T.LongType()
    read_schema = T.StructType(fields + [T.StructField(batch_col, batch_type, True)])
    stream = spark.readStream.schema(read_schema).option("maxFilesPerTrigger", batches_per_trigger).parquet(folder)
    return stream.select(*[f.name for f in schema.fields]) if batch_col in schema.names else stream
