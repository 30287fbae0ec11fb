"""One trigger's work on tables, and a resumable batch-by-batch replay.

:func:`process_batch` is what one micro-batch of the streaming job does,
written as table operations against a stored :class:`MarksTable`: forward
the batch's readings strictly newer than their sensor's stored mark, one per
``(sensor, event time)`` (smallest ``seq``), then raise the stored marks of
the sensors it forwarded.

:class:`Replay` runs a stored readings table through the same rule, one
batch per round in ascending ``batch_id``.  Each round is one job that
writes the round's forwarded rows together with the marks after it, so the
marks are persisted atomically with their batch.  A stopped replay resumes
after the last committed round; an uncommitted round is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import operators as ops
from eventsieve.plans.readings import COLUMNS, MARKS, READINGS
from eventsieve.session import work_dir
from eventsieve.streaming.batches import MarkedRounds
from eventsieve.sources.tables import read_table

PROCESS_BATCH_WITH_MARKS_SQL = """
SELECT seq, batch_id, sensor_id, temperature, humidity, event_ts
FROM (SELECT r.*, row_number() OVER (PARTITION BY r.sensor_id, r.event_ts ORDER BY r.seq) AS rn
      FROM (SELECT DISTINCT * FROM sensor_readings WHERE batch_id = 300) r
      LEFT JOIN sensor_marks m ON r.sensor_id = m.sensor_id
      WHERE r.sensor_id IS NOT NULL
        AND r.event_ts > coalesce(m.mark, TIMESTAMPTZ '1970-01-01 00:00:00+00')) t
WHERE rn = 1
"""


def process_batch(batch_rows: DataFrame, marks: ops.MarksTable, out_path: str) -> DataFrame:
    """Forward one batch against the stored marks, write it, then raise the marks.

    Rows pass when strictly newer than their sensor's stored mark (the epoch
    without one); one per ``(sensor, event time)`` stays, the smallest
    ``seq``.  The forwarded rows are written to ``out_path`` first and the
    marks are raised from what was written.  A retry finds the committed
    rows and only raises the marks again (which changes nothing the second
    time), so no row is forwarded twice or lost.  Returns the forwarded rows
    as written.
    """
    spark = batch_rows.sparkSession
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{out_path}/_SUCCESS")
    written = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)
    if not written:
        fresh = ops.drop_stale(batch_rows, marks.read())
        # An existing, uncommitted folder is refused rather than replaced.
        ops.first_per_group(fresh, ["sensor_id", "event_ts"], ["seq"]).write.mode(
            "errorifexists").parquet(out_path)
    forwarded = spark.read.parquet(out_path)
    marks.upsert(ops.high_water_marks(forwarded))
    return forwarded


def process_batch_with_marks(spark: SparkSession, data_dir: str, batch_id: int = 300) -> DataFrame:
    """One trigger on tables: batch ``batch_id`` of the readings against a copy
    of the stored marks; the copy's marks are raised afterwards."""
    root = work_dir(spark, "trigger")
    marks = ops.MarksTable(spark, f"{root}/marks").create(read_table(spark, data_dir, MARKS))
    batch = read_table(spark, data_dir, READINGS).where(F.col("batch_id") == batch_id)
    return process_batch(batch, marks, f"{root}/forwarded")


class Replay:
    """A resumable replay of a readings table, ``batches_per_round`` batches at a time.

    Folders under ``root``: ``input`` (the readings, one folder per batch)
    and ``rounds`` (a :class:`MarkedRounds`, whose rounds bear the number of
    their last batch).  The rule goes through a round's batches in order, so
    the result does not depend on how many a round holds.  A round is finished
    when its marks are committed; a stopped replay resumes after the last
    finished round.
    """

    def __init__(self, spark: SparkSession, root: str, batches_per_round: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.input = f"{self.root}/input"
        self.batches_per_round = batches_per_round
        self.rounds = MarkedRounds(spark, f"{self.root}/rounds", batch="batch_id")

    def _staged_batches(self) -> list[int]:
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.input)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch_id="):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _schema(self):
        if self.rounds._schema is None:
            self.rounds._schema = self.spark.read.parquet(self.input).select(*COLUMNS).schema
        return self.rounds._schema

    def last_finished(self) -> int | None:
        """The last batch whose round finished, or None before the first."""
        return self.rounds.last_finished()

    def start(self, readings: DataFrame) -> "Replay":
        """Stage the readings with one folder per batch.

        Range partitioning on ``(batch_id, seq)`` keeps the number of files
        small without making one task write all of a large batch.
        """
        readings.repartitionByRange("batch_id", "seq").write.partitionBy("batch_id").parquet(
            self.input)
        return self

    def batches(self) -> list[int]:
        """Batch ids still to process, ascending."""
        done = self.last_finished()
        return [b for b in self._staged_batches() if done is None or b > done]

    def run(self, max_rounds: int | None = None) -> int:
        """Process up to ``max_rounds`` rounds (all when None); returns rounds run."""
        self._schema()
        previous, todo = self.last_finished(), self.batches()
        groups = [todo[i : i + self.batches_per_round] for i in range(0, len(todo), self.batches_per_round)]
        for group in groups[:max_rounds]:
            rows = self.spark.read.option("basePath", self.input).parquet(
                *[f"{self.input}/batch_id={b}" for b in group]).select(*COLUMNS)
            self.rounds.run_round(rows, group[-1], previous)
            previous = group[-1]
        return len(groups[:max_rounds])

    def result(self) -> DataFrame:
        """All finished rounds' forwarded rows."""
        self._schema()
        return self.rounds.forwarded()


def replay_in_batches(spark: SparkSession, data_dir: str, batches_per_round: int = 72) -> DataFrame:
    """The micro-batch rule over the stored readings, a group of batches per
    round, carrying the marks between rounds; equal to the table form."""
    readings = read_table(spark, data_dir, READINGS)
    replay = Replay(spark, work_dir(spark, "replay-batches"), batches_per_round).start(readings)
    replay.run()
    return replay.result()
