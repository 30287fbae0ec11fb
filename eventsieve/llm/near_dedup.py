"""Near-duplicate documents by MinHash with tensored banding, then exact checks.

A table key of ordinary banding needs its own MinHash values.  Here two small
collections of ``tuples`` values each are computed, and every pair of one from
either collection is a table key, so ``tuples**2`` keys cost only
``2 * tuples * hashes`` MinHash values.  Documents that share a key are
candidates; candidates are compared on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.components import components
from eventsieve.llm.hashing import chunks, constants, mix, shingle_sets
from eventsieve.operators.sizing import fits
from eventsieve.session import stage

# Two blocks of a candidate group are compared in one task: at most about this
# many documents and shingles each.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000
# Most pairs exactly at the threshold that may share no table key, as a share.
MISSED = 0.0004
_SLAB = 2048


def _fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set of shingles."""
    a, b = constants(2, seed=21)
    return np.array([mix(shingles * a).sum(dtype=np.uint64), mix(shingles ^ b).sum(dtype=np.uint64)]).tobytes()


def _signatures(width: int, tuples: int, hashes: int):
    multipliers = constants(2 * tuples * hashes, seed=3).reshape(2, tuples, hashes)
    joiners = constants(hashes, seed=4)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, at in chunks(batch.column("text")):
                sets, rows = shingle_sets(data, at, width)
                n = len(at) - 1
                full = np.flatnonzero(np.diff(rows) > 0)
                halves = np.zeros((2, tuples, len(full)), np.uint64)
                if len(full):
                    for side in range(2):
                        for i in range(tuples):
                            for c, j in zip(multipliers[side, i], joiners):
                                least = np.minimum.reduceat((sets * c) >> np.uint64(16), rows[full])
                                halves[side, i] += mix(least * j)
                keys = [mix(halves[0, i] * np.uint64(3) + halves[1, j] + np.uint64(i * tuples + j))
                        for i in range(tuples) for j in range(tuples)]
                table = np.full(n, -1)
                table[full] = np.arange(len(full))
                keyed = np.stack(keys, 1).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.slice(row, n),
                    "n_shingles": pa.array(np.diff(rows), pa.int64()),
                    "set_id": pa.array([_fingerprint(sets[a:b]) if b > a else None
                                        for a, b in zip(rows[:-1], rows[1:])], pa.binary()),
                    "keys": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum((table >= 0) * len(keys))]), pa.int32()),
                        pa.array(keyed.ravel(), pa.int64())),
                })

    return run


def _full_sets(width: int):
    def run(batches):
        for batch in batches:
            for row, data, at in chunks(batch.column("text")):
                sets, rows = shingle_sets(data, at, width)
                n = len(at) - 1
                wanted = batch.column("set_id").slice(row, n).to_pylist()
                parts = [sets[a:b] for a, b in zip(rows[:-1], rows[1:])]
                same = [k for k, (p, w) in enumerate(zip(parts, wanted)) if len(p) and _fingerprint(p) == w]
                rest = batch.slice(row, n).take(pa.array(same, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rest.column("doc_id"), rest.column("group"), rest.column("blocks"),
                     pa.array([parts[k].tobytes() for k in same], pa.binary())],
                    ["doc_id", "group", "blocks", "shingles"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a few sets, as one matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), _SLAB):
        a, b = np.searchsorted(column, [low, low + _SLAB])
        slab = np.zeros((len(sets), _SLAB), np.float32)
        slab[owner[a:b], column[a:b] - low] = 1
        out += slab @ slab.T
    return out


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets], np.int64)
        both = overlaps(sets).astype(np.int64)
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        u, v, left = [], [], np.ones(len(ids), bool)
        for i in range(len(ids)):  # a spanning tree of every component says as much as all links
            frontier = np.array([i]) if left[i] else np.zeros(0, int)
            left[i] = False
            while len(frontier):
                found = np.flatnonzero(linked[frontier].any(0) & left)
                left[found] = False
                u += [ids[i]] * len(found)
                v += ids[found].tolist()
                frontier = found
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def tuples_for(percent: int, hashes: int) -> int:
    """Fewest values a collection needs so that a pair at the threshold is missed in at most ``MISSED``."""
    tuples, share = 1, (percent / 100) ** hashes
    while 1 - (1 - (1 - share) ** tuples) ** 2 > MISSED:
        tuples += 1
    return tuples


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85, tuples: int | None = None,
                    hashes: int = 3) -> DataFrame:
    """Give every document the component of near-duplicates it belongs to.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of non-space characters with A-Z lower-cased.  Two
    documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of distinct ``width``-word shingles.  Returns, per input row,
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable over links) and ``kept`` (whether it is that document).

    A text of fewer than ``width`` words is one shingle.  A null, empty or
    blank text has none and is linked with nothing.  Rows that repeat a
    ``doc_id`` are one document.  A row without ``doc_id`` is linked with
    nothing and kept, with a null component.  An empty table gives an empty
    result.

    Two documents at the threshold share a table key with probability
    ``(1 - (1 - J**hashes)**tuples)**2``, and more above it.  By default there
    are as many ``tuples`` as make it 0.9996: 9 at J = 0.85, 12 at 0.8.

    Equal sets are represented once.  Documents that share keys, directly or
    in a chain, form a candidate group.  Groups are cut into blocks of bounded
    size, and each pair of blocks is compared in one task that returns only a
    spanning tree of the links it finds, so a very large group is spread over
    many tasks and never expanded into pairs of rows.
    """
    tuples = tuples or tuples_for(percent, hashes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed, _ = stage(docs.mapInArrow(
        _signatures(width, tuples, hashes),
        "doc_id long, n_shingles long, set_id binary, keys array<long>"), "signatures")
    known = signed.where("doc_id is not null and set_id is not null")
    first, _ = stage(known.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "sets")

    keyed = known.join(first.select(F.col("first_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
    keyed = keyed.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("u"), F.max("doc_id").alias("last")).where("u < last")
    meetings = keyed.join(shared.select("key", "u"), "key").where("u < doc_id")
    groups = components(meetings.select("u", F.col("doc_id").alias("v")))

    members = groups.select(F.col("v").alias("doc_id"), F.col("u").alias("group")).union(
        groups.select("u", F.col("u")).distinct())
    members = members.join(first.withColumnRenamed("first_id", "doc_id"), "doc_id").join(
        known.select("doc_id", "set_id", "n_shingles").distinct(), ["doc_id", "set_id"])
    members, _ = stage(members, "members")
    sizes = members.groupBy("group").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    wanted = members.select("doc_id", "set_id", "group").join(sizes, "group")
    texts = docs.join(F.broadcast(wanted) if fits(members) else wanted, "doc_id")
    sets = texts.mapInArrow(_full_sets(width), "doc_id long, group long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = sets.withColumn("own", block.cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("doc_id", "shingles", "group", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"))
    found = pairs.groupBy("group", "low", "high").applyInArrow(_links(percent), "u long, v long")

    linked = components(found)
    top = first.join(linked, first.first_id == linked.v, "left").select(
        "set_id", F.coalesce("u", "first_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(top, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
