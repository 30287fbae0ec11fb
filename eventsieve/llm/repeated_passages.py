"""Remove passages that an earlier document has, by refining buckets of 100-byte strings.

Strings start in coarse buckets, and only buckets whose strings differ are cut
into finer ones, in three steps:

1. Every 100-byte string contains one smallest hash of 25 bytes, its anchor.
   Neighbouring strings with the same anchor form a run, whose bucket is the
   anchor.
2. Where a bucket has several runs, as at the edges of a repeated passage, their
   strings are dealt by where the anchor lies in them.  Up to eight neighbours form
   a group, whose bucket is the 93 bytes that all of them contain.  Its number
   comes from those of the 50 bytes at two later places.
3. Where such a bucket has several groups, their strings are compared one by one.

In each step, the documents that have a run, group or string after another one
lose it, and only the first one's goes on to the next step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.hashing import chunks, constants, mix
from eventsieve.session import discard, stage

# Equal bytes that count as a repeat, and those of an anchor (a quarter).
PASSAGE = 100
_FIRST = PASSAGE // 4
# Neighbouring strings in a group.
_GROUP = 8
# Places within a text start again from 0 after this many bits.  That can only cut
# a run in two, and buckets with several runs are refined.
_PLACE_BITS = np.uint64(26)
_LOW = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
_BYTE = constants(256, seed=91)
_PARTS = "doc_id long, bucket long, part long"


def _joined(left: np.ndarray, factor: np.uint64, right: np.ndarray, by: int) -> np.ndarray:
    """``left * factor`` plus ``right`` from ``by`` places on, for the places where both are."""
    n = max(0, min(len(left), len(right) - by))
    out = left[:n] * factor
    out += right[by : by + n]
    return out


def passage_ids(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 25, the 50 and the 100 bytes that start at every place with as many bytes left."""
    step = constants(9, seed=92)
    one = _BYTE[data]
    runs = {1: one}
    for i, n in enumerate((1, 2, 4, 8)):
        runs[2 * n] = _joined(runs[n], step[3 + i], runs[n], n)
    end = _joined(runs[8], step[7], one * step[8], 8)
    first = mix(_joined(runs[16], np.uint64(1), end, 16))  # 16 + 8 + 1 bytes
    half = mix(_joined(first, step[1], first, _FIRST))
    return first, half, mix(_joined(half, step[2], half, 2 * _FIRST))


class _Strings:
    """The 100-byte strings of a few texts, in runs with one anchor."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        first, self.half, self.whole = passage_ids(data)
        places = np.arange(len(first), dtype=np.uint64)
        smallest = (first & ~_LOW) | (_LOW - (places & _LOW))
        span = PASSAGE - _FIRST + 1
        reach = 1
        while 2 * reach <= span:
            smallest = np.minimum(smallest[:-reach], smallest[reach:])
            reach *= 2
        smallest = np.minimum(smallest[: reach - span], smallest[span - reach :])
        strings = np.maximum(0, np.diff(at) - PASSAGE + 1)
        own_row = np.repeat(np.arange(len(at) - 1), strings)
        good = np.arange(len(own_row)) + np.repeat(at[:-1] - np.cumsum(strings) + strings, strings)
        owner = smallest[good]
        new = np.flatnonzero((owner[1:] != owner[:-1]) | (own_row[1:] != own_row[:-1])) + 1
        starts = np.concatenate([[0], new])[: len(good)].astype(np.int64)
        # First and last string of every run, its text, its anchor and where in the first string that lies.
        self.first, self.last = good[starts], good[np.append(starts[1:], len(good))[: len(starts)] - 1] + 1
        self.row, self.anchor = own_row[starts], (owner[starts] >> _PLACE_BITS).view(np.int64)
        self.within = ((_LOW - (owner[starts] & _LOW) - self.first.astype(np.uint64)) & _LOW).astype(np.int64)
        self.run = self._together(good, starts)

    def _together(self, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One number for each set of neighbouring strings; ``starts`` are their first places."""
        if not len(starts):
            return np.zeros(0, np.int64)
        count = np.diff(np.append(starts, len(places))).astype(np.uint64)
        return mix(np.add.reduceat(self.whole[places], starts) + count).view(np.int64)

    def groups(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut some runs into groups: first and last string, bucket and number of each."""
        length = (self.last - self.first)[runs]
        run = np.repeat(np.arange(len(runs)), length)
        places = np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length) + self.first[runs][run]
        anchor = (self.first + self.within)[runs][run]
        line = (anchor - places) // _GROUP
        starts = np.flatnonzero(np.diff(run, prepend=-1) | np.diff(line, prepend=-1))
        core = (anchor - line * _GROUP)[starts]  # start of the bytes that all strings of the group contain
        bucket = mix(self.half[core] * np.uint64(3) + self.half[core + PASSAGE // 2 - _GROUP + 1])
        ends = np.append(starts[1:], len(places))[: len(starts)]
        return places[starts], places[ends - 1] + 1, bucket.view(np.int64), self._together(places, starts)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _known(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """Numbers noted for a document in a list column."""
    cell = batch.column(name)[row]
    return np.sort(cell.values.to_numpy()) if cell.is_valid else np.zeros(0, np.int64)


def _rows(ids, bucket: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": ids, "bucket": bucket, "part": part})


def _run_rows(batches):
    for batch in batches:
        for row, data, at in chunks(batch.column("text")):
            s = _Strings(data, at)
            _, keep = np.unique(mix((s.run + s.row).view(np.uint64)), return_index=True)
            yield _rows(batch.column("doc_id").slice(row, len(at) - 1).take(pa.array(s.row[keep])), s.anchor[keep], s.run[keep])


def _finer_rows(single: bool):
    """The groups of the runs to refine, or the single strings of the groups to refine."""

    def run(batches):
        for batch in batches:
            for row, data, at in chunks(batch.column("text")):
                s = _Strings(data, at)
                for k in range(len(at) - 1):
                    a, b = np.searchsorted(s.row, [k, k + 1])
                    runs = np.flatnonzero(_among(s.run[a:b], _known(batch, "finer_runs", row + k))) + a
                    first, last, bucket, part = s.groups(runs)
                    if single:
                        wanted = np.flatnonzero(_among(part, _known(batch, "finer_groups", row + k)))
                        strings = [s.whole[first[i] : last[i]] for i in wanted]
                        part = bucket = np.concatenate([np.zeros(0, np.uint64), *strings]).view(np.int64)
                    part, keep = np.unique(part, return_index=True)
                    if len(part):
                        yield _rows(np.full(len(part), batch.column("doc_id")[row + k].as_py(), np.int64), bucket[keep], part)

    return run


def _removed_rows(batches):
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for row, data, at in chunks(batch.column("text")):
            s = _Strings(data, at)
            found, kept = [], []
            for k in range(len(at) - 1):
                n, base = int(at[k + 1] - at[k]), int(at[k])
                starts = max(0, n - PASSAGE + 1)
                ids = s.whole[base : base + starts].view(np.int64)
                again = np.zeros(starts, bool)
                ordered = np.sort(ids)
                if (ordered[1:] == ordered[:-1]).any():  # few texts repeat themselves, and finding places takes longer
                    again[:] = True
                    again[np.unique(ids, return_index=True)[1]] = False
                again |= _among(ids, _known(batch, "late_strings", row + k))
                a, b = np.searchsorted(s.row, [k, k + 1])
                late = np.flatnonzero(_among(s.run[a:b], _known(batch, "late_runs", row + k))) + a
                first, last, _, part = s.groups(np.flatnonzero(_among(s.run[a:b], _known(batch, "finer_runs", row + k))) + a)
                groups = _among(part, _known(batch, "late_groups", row + k))
                for i, j in zip([*s.first[late], *first[groups]], [*s.last[late], *last[groups]]):
                    again[i - base : j - base] = True
                change = np.zeros(n + 1, np.int64)
                hits = np.flatnonzero(again)
                change[hits] += 1
                change[hits + PASSAGE] -= 1
                gone = np.cumsum(change)[:n] > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                found.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(data[base : base + n][~gone].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(row, len(kept)), "n_bytes": np.diff(at),
                "removed": pa.array(found, spans), "kept": pa.array(kept, pa.binary())})


def _judged(rows: DataFrame, name: str) -> DataFrame:
    """Find out what each document has later than another one, and what to refine.

    ``rows`` has one ``part`` of a ``bucket`` per document.  Returns per
    document two lists of parts: ``late_<name>``, which an earlier document has
    too, and ``finer_<name>``, which it has first but whose bucket holds other
    parts as well.
    """
    every, _ = stage(rows, name)
    common = every.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    rows, _ = stage(every.join(common.select("bucket"), "bucket", "left_semi"), name)
    discard(every)
    first = rows.groupBy("bucket", "part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    several = rows.groupBy("bucket").agg((F.min("part") < F.max("part")).alias("several")).where("several")
    shared, _ = stage(first.join(several, "bucket", "left").where("first < last or several"), name)
    met = rows.join(shared.select("bucket", "part", "first", "several"), ["bucket", "part"])
    late = F.col("doc_id") > F.col("first")
    noted, _ = stage(met.groupBy("doc_id").agg(
        F.collect_list(F.when(late, F.col("part"))).alias(f"late_{name}"),
        F.collect_list(F.when(~late & F.col("several").isNotNull(), F.col("part"))).alias(f"finer_{name}")), name)
    discard(rows, shared)
    return noted


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Texts are taken as UTF-8 bytes (null as empty) and matches never leave a
    document.  Earlier means a smaller ``doc_id``, or the same document and an
    earlier start; strings are judged on the input.  Returns per row
    ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, end exclusive) and
    ``kept`` (the other bytes).  Rows without ``doc_id`` lose only what they
    repeat themselves; rows that share a ``doc_id`` do not count as earlier
    than each other.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    named = docs.where("doc_id is not null")
    runs = _judged(named.mapInArrow(_run_rows, _PARTS), "runs")
    noted = named.join(runs.where(F.size("finer_runs") > 0), "doc_id")
    groups = _judged(noted.mapInArrow(_finer_rows(single=False), _PARTS), "groups")
    noted = noted.join(groups.where(F.size("finer_groups") > 0), "doc_id")
    strings = _judged(noted.mapInArrow(_finer_rows(single=True), _PARTS), "strings")
    known = runs.join(groups, "doc_id", "left").join(strings, "doc_id", "left")
    return docs.join(known, "doc_id", "left").mapInArrow(
        _removed_rows, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeats_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages take from the whole ``documents`` table, with a digest of the rest."""
    out = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
