"""The micro-batch rule on a stream as table operations per trigger.

``applyInPandasWithState`` hands one key's rows of a trigger to a single pandas
call, so a key holding a large share of a large trigger needs that much memory
in one task.  :class:`MarkedRounds` instead runs every trigger (through
``foreachBatch``) as Spark jobs over aggregates and joins: the round's
forwarded rows are written first, then the marks after it, taken from what was
written.  The next round reads only the latest marks, so state stays one row
per key, and nothing ever holds a whole key in one task.

A round that is re-run after a failure has the same id and the same input and
replaces its own folders: the output is exactly once.  Marks that a run wrote
are removed by that run once outdated; the last two of a stopped run stay.  The same rounds also
drive a stored table replayed batch by batch
(:class:`eventsieve.plans.rounds.Replay`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventsieve.operators.dedup import dedup_monotonic

# A round's marks are broadcast up to this many rows; a job of many rounds sends them through the driver each time.
ROUND_BROADCAST_ROWS = 100_000
TAKEN_OVER = -1  # the round whose marks came from an earlier job


class MarkedRounds:
    """Rounds of the micro-batch rule under ``root``: ``rows/round=N`` and ``marks/round=N``.

    With ``batch``, a round may hold several batches, taken in order.
    """

    state = ("marks",)  # folders that a round starts from

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "sensor_id",
        ts: str = "event_ts",
        order: Sequence[str] = ("seq",),
        batch: str | None = None,
        schema: T.StructType | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.ts = ts
        self.order = list(order)
        self.batch = batch
        self._schema = schema  # of the rows; taken from the first round if not given
        self._own_marks: list[int] = []  # written by this object, removed once outdated

    # -- folders --------------------------------------------------------
    def _fs(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def last_finished(self, before: int | None = None) -> int | None:
        """The latest committed round (earlier than ``before``), or None."""
        fs, p = self._fs(f"{self.root}/marks")
        if not fs.exists(p):
            return None
        ids = sorted((int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
                      if s.getPath().getName().startswith("round=")), reverse=True)
        for i in ids:
            if (before is None or i < before) and fs.exists(self._fs(f"{self.root}/marks/round={i}/_SUCCESS")[1]):
                return i
        return None

    def marks_after(self, round_id: int | None) -> DataFrame:
        """Marks (``key``, ``mark``) after round ``round_id``; none before the first."""
        schema = T.StructType([T.StructField(self.key, self._schema[self.key].dataType),
                               T.StructField("mark", self._schema[self.ts].dataType)])
        if round_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/marks/round={round_id}")

    def begin_with(self, marks: DataFrame) -> None:
        """Start from ``marks`` (``key``, ``mark``) of an earlier job; without effect once there are marks."""
        if self.last_finished() is None:
            marks.select(self.key, "mark").write.mode("overwrite").parquet(f"{self.root}/marks/round={TAKEN_OVER}")

    def marks_before(self, number: int) -> DataFrame:
        """Marks as they stood before batch ``number`` (round ``number`` where rounds are the batches).

        They are taken from the rows forwarded until then, which stay for good,
        and the marks that the first round began with.
        """
        fs, p = self._fs(f"{self.root}/marks/round={TAKEN_OVER}/_SUCCESS")
        begun = self.marks_after(TAKEN_OVER if fs.exists(p) else None)
        at = self.batch or "round"
        schema = T.StructType([self._schema[self.key], self._schema[self.ts], T.StructField(at, T.LongType())])
        last = self.last_finished()
        if last is None or last == TAKEN_OVER:
            return begun
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/rows")
        early = rows.where(F.col(at) < number).select(self.key, F.col(self.ts).alias("mark"))
        return begun.unionByName(early).groupBy(self.key).agg(F.max("mark").alias("mark"))

    # -- one round ------------------------------------------------------
    def run_round(self, rows: DataFrame, round_id: int, previous: int | None, arrived: DataFrame | None = None) -> DataFrame:
        """Forward ``rows`` against the marks after ``previous``; returns round ``round_id`` as written.

        ``arrived`` holds the batches of all messages of the round, also of those
        without a reading, for rules that go by time.
        """
        if self._schema is None:
            self._schema = rows.schema
        stored = self.marks_after(previous)
        path = f"{self.root}/rows/round={round_id}"
        dedup_monotonic(rows, self.key, self.ts, self.order, batch=self.batch,
                        initial_marks=stored, max_broadcast_rows=ROUND_BROADCAST_ROWS).write.mode("overwrite").parquet(path)
        return self._finish(path, round_id, previous, stored)

    def _finish(self, path: str, round_id: int, previous: int | None, stored: DataFrame) -> DataFrame:
        """Write the marks after the rows in ``path``, which ends the round."""
        written = self.spark.read.schema(self._schema).parquet(path)
        reached = written.select(self.key, F.col(self.ts).alias("mark"))
        stored.unionByName(reached).groupBy(self.key).agg(F.max("mark").alias("mark")).write.mode(
            "overwrite").parquet(f"{self.root}/marks/round={round_id}")
        # The marks before this round stay for a re-run of it.
        for old in [r for r in self._own_marks if previous is not None and r < previous]:
            for name in self.state:
                fs, p = self._fs(f"{self.root}/{name}/round={old}")
                fs.delete(p, True)
            self._own_marks.remove(old)
        self._own_marks.append(round_id)
        return written

    # -- as a stream sink ----------------------------------------------
    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.run_round(batch, batch_id, self.last_finished(before=batch_id))

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        trigger: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        """Run the rule on ``stream``, one round per trigger."""
        self._schema = stream.schema
        return (
            stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 minutes"}))
            .start()
        )

    def forwarded(self) -> DataFrame:
        """Every committed round's forwarded rows."""
        last = self.last_finished()
        if last is None:
            return self.spark.createDataFrame([], self._schema)
        schema = T.StructType([*self._schema.fields, T.StructField("round", T.LongType())])
        out = self.spark.read.schema(schema).parquet(f"{self.root}/rows")
        return out.where(F.col("round") <= last).select(*self._schema.names)

    def marks(self) -> DataFrame:
        """The marks after the last committed round."""
        return self.marks_after(self.last_finished())
