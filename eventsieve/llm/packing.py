"""Pack token pieces into sequences of fixed length with few gaps.

Pieces start in a best-fit-decreasing packing.  A local search then takes the
emptiest sequences one by one and moves their pieces out: into free room, or
in exchange for a smaller piece (one for one, or two for one).  Every step
raises the sum of squared fills, and a sequence that loses all its pieces is
saved.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventsieve.llm.tokenize import token_pieces
from eventsieve.session import stage

# Pieces that one task packs together.  A larger pack leaves fewer gaps at its
# edges; each pack wastes less than one sequence or so.
PACK_PIECES = 20_000


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Best-fit-decreasing packing: lists of item numbers, each of at most ``size``."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some bin has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty underfull bins by moves and swaps until a whole pass saves none."""
    lengths = lengths.astype(np.int64)
    fill = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    while True:
        open_bins = np.flatnonzero((fill < size) & (fill > 0))
        if len(open_bins) < 2:
            break
        free = int((size - fill[open_bins]).sum())
        if free < size:  # the gaps together hold no whole sequence
            break
        item = np.concatenate([np.array(bins[b], np.int64) for b in open_bins])
        home = np.repeat(open_bins, [len(bins[b]) for b in open_bins])
        item = np.concatenate([item, np.full(len(open_bins), -1)])  # -1: nothing comes back
        home = np.concatenate([home, open_bins])
        weight = np.where(item >= 0, lengths[item], 0)
        saved = 0
        for donor in open_bins[np.argsort(fill[open_bins], kind="stable")]:
            moved = True
            while moved and 0 < fill[donor] < size:
                moved = False
                own = np.flatnonzero((home == donor) & (item >= 0))
                own = own[np.argsort(-weight[own], kind="stable")]
                groups = [(a,) for a in own] + [(a, b) for k, a in enumerate(own) for b in own[k + 1 :]]
                for group in groups:
                    out = int(weight[list(group)].sum())
                    gain = out - weight
                    ok = (gain > 0) & (gain <= size - fill[home]) & (home != donor) & (fill[home] > 0)
                    # squared fill rises only if the receiver ends fuller than the donor was
                    ok &= fill[home] + gain > fill[donor]
                    if not ok.any():
                        continue
                    best = int(np.argmax(np.where(ok, gain, 0)))
                    to, change = home[best], int(gain[best])
                    home[list(group)] = to
                    if item[best] >= 0:
                        home[best] = donor
                    fill[to] += change
                    fill[donor] -= change
                    moved = True
                    break
            saved += fill[donor] == 0
        real = item >= 0
        for b in open_bins:
            bins[b] = []
        for i, b in zip(item[real].tolist(), home[real].tolist()):
            bins[b].append(i)
        if not saved:
            break
    return [b for b in bins if b]


def _pack(size: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
        lengths = table.column("length").to_numpy()
        bins = improve(best_fit(lengths, size), lengths, size)
        order = np.array([i for b in bins for i in b], np.int64)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[0], np.cumsum([len(b) for b in bins])[:-1]]).astype(np.int64)
        before = (ends - lengths[order])[first]
        pack = table.column("pack")[0].as_py()
        out = table.take(pa.array(order)).drop_columns(["pack"])
        return (out.append_column("sequence_id", pa.array((pack << 32) + number, pa.int64()))
                .append_column("offset", pa.array(ends - lengths[order] - before[number], pa.int64())))

    return run


def pack_pieces(pieces: DataFrame, size: int = 2048, pack_pieces: int = PACK_PIECES) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``size``); all
    columns are kept.  Offsets run gapless from 0 in each sequence.  Pieces
    are dealt at random into packs of about ``pack_pieces``; one task packs
    one pack, so memory is bounded and the work grows with the pieces.
    Repeated rows are packed once each.  An empty table gives an empty result.
    Reruns over equal input give equal packings.
    """
    full = pieces.where(F.col("length") >= size)
    rest = pieces.where(F.col("length") < size)
    packs = max(1, round(pieces.count() / pack_pieces))
    pack = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(packs))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    packed = rest.withColumn("pack", pack).groupBy("pack").applyInArrow(_pack(size), schema)
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = pack_pieces(stage(digests, "pieces")[0])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
