"""Where jobs keep intermediate and output folders.

Jobs that write (checkpoints, sinks, side tables, marks tables) place their
folders under the cluster's shared checkpoint folder, which the session names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder; on a cluster a missing setting is an error,
because a machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Partitions of a stream started before most executors have registered.
LEAST_PARTITIONS = 16

# Tables that `stage` returned in this process, with the folders made for them.
_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set from the session if unset locally."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventsieve-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/eventsieve/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def partitions_for_stream(spark: SparkSession) -> Iterator[None]:
    """Streams started inside shuffle into about two partitions per core, or fewer if the session asks for fewer.

    A stream shuffles into the number of partitions that the session names at
    its start, without merging small ones.  Every trigger writes files for each
    partition, also for those with little or no data, so many partitions cost
    far more than the rows they hold.  A restarted stream with state keeps the
    number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    asked = spark.conf.get(name)
    spark.conf.set(name, str(min(int(asked), max(LEAST_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, asked)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small text file in place at once, complete or not at all; False if ``path`` is taken."""
    fs, target = file_system(spark, path)
    _, draft = file_system(spark, f"{target.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, jpath = file_system(spark, path)
    source = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def stage(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int]:
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Cuts the lineage, so later jobs read the written files instead of
    recomputing ``df``, and gives the planner the table's real size.
    Returns ``(table, bytes_on_disk)``.  The folder stays until the caller
    hands the table to :func:`discard`.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    fs, jpath = file_system(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    _staged[table] = path
    return table, int(fs.getContentSummary(jpath).getLength())


def discard(*tables: DataFrame) -> None:
    """Delete the folders behind tables from :func:`stage` that nothing will read again."""
    for table in tables:
        path = _staged.pop(table)
        fs, jpath = file_system(table.sparkSession, path)
        fs.delete(jpath, True)
