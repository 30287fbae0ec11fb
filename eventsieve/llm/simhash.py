"""Near-duplicate documents by SimHash with deletion-variant signatures.

Documents get a 64-bit fingerprint in which each bit is the majority vote of
their shingles' hashes.  To find fingerprints that differ in few bits, they are
cut into so few segments that one segment differs in at most one bit.  Every
segment is indexed once for each of its bits left out, so two such segments
share a signature exactly, and an equality join finds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.components import components
from eventsieve.llm.tiles import stacks, tiled, whole_tiles
from eventsieve.session import stage

BITS = 64
# Fingerprints that share a signature are compared in one task up to this many.
TILE_ROWS = 50_000
# Tiles up to this size are compared in stacks, larger ones one fingerprint at a time.
_SMALL = 16
_SLAB = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, width: int) -> Iterator[list[bytes]]:
    """Shingles of a text in lists of bounded size, repeats included."""
    at, carry, any_yet = 0, [], False
    while at < len(text):
        stop = _SPACE.search(text, at + _SLAB)
        end = stop.start() if stop else len(text)
        words = carry + text[at:end].lower().split()
        at = end
        if len(words) >= width:
            line = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
            yield [line[a:b] for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())]
            any_yet = True
        carry = words[-(width - 1) :] if width > 1 else []
    if carry and not any_yet:
        yield [b" ".join(carry)]


def fingerprint(text: bytes, width: int = 4) -> bytes:
    """The eight bytes of a UTF-8 text's fingerprint, highest bit first; zero without words.

    A bit is 1 if it is set in more than half of the XXH64 hashes (seed 42) of
    the text's ``width``-word shingles.
    """
    votes, n = np.zeros(BITS, np.int64), 0
    for part in _shingles(text, width):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in part], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        n += len(part)
    return np.packbits(2 * votes > n).tobytes()


def _fingerprints(width: int):
    def run(batches):
        for batch in batches:
            made = b"".join(fingerprint(t or b"", width) for t in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.frombuffer(made, ">i8").astype(np.int64))], ["doc_id", "bits"])

    return run


def signatures(bits: Column, distance: int) -> Column:
    """One signature per bit: its segment without that bit.

    There are ``distance // 2 + 1`` segments, so if two fingerprints differ in
    at most ``distance`` bits, some segment differs in at most one and gives
    both the same signature.
    """
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    made = []
    for low, high in zip(edges[:-1], edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) ^ (1 << bit)
            part = bits.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))
            made.append(F.xxhash64(F.lit(bit), part))
    return F.array(*made)


def _links(distance: int):
    def run(batches):
        for rows, first, size in whole_tiles(batches):
            ids, bits = rows.column("doc_id").to_numpy(), rows.column("bits").to_numpy().view(np.uint64)
            u, v = [], []
            small = size <= _SMALL
            for left, right in stacks(first[small], size[small], 1_000_000):
                near = np.bitwise_count(bits[left][:, :, None] ^ bits[right][:, None, :]) <= distance
                tile, i, j = np.nonzero(near & (left[:, :, None] < right[:, None, :]))
                u.append(left[tile, i])
                v.append(right[tile, j])
            for at, n in zip(first[~small].tolist(), size[~small].tolist()):
                # Every fingerprint is linked once, by the first one that reaches it.
                rest = np.arange(at, at + n)
                while len(rest):
                    frontier, rest = [rest[0]], rest[1:]
                    while frontier and len(rest):
                        near = np.bitwise_count(bits[rest] ^ bits[frontier[-1]]) <= distance
                        found = rest[near]
                        u.append(np.full(len(found), frontier.pop()))
                        v.append(found)
                        frontier += found.tolist()
                        rest = rest[~near]
            if u:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[np.concatenate(u)]), pa.array(ids[np.concatenate(v)])], ["u", "v"])

    return run


def similar_fingerprints(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Give every document its fingerprint and the component of similar ones it belongs to.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of non-space characters with A-Z lower-cased; a text of
    fewer than ``width`` words is one shingle.  Fingerprints are linked when
    they differ in at most ``distance`` bits.  Returns, per input row,
    ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included).

    A null, empty or blank text has fingerprint zero and is linked like any
    other.  Each row is judged by its own text, also where rows share a
    ``doc_id``.  A row without ``doc_id`` links nothing and has no component.
    An empty table gives an empty result.

    Equal fingerprints are indexed once, so copies cost nothing more.  A
    signature that very many different fingerprints share is split over
    several tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    signed, _ = stage(texts.mapInArrow(_fingerprints(width), "doc_id long, bits long"), "fingerprints")
    first, _ = stage(signed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct")
    keyed = first.select("doc_id", "bits", F.explode(signatures(F.col("bits"), distance)).alias("key"))
    found = tiled(keyed, "bits", F.lit(1), TILE_ROWS).mapInArrow(_links(distance), "u long, v long")
    linked = components(found)
    top, _ = stage(first.join(linked, first.doc_id == linked.v, "left").select(
        "bits", F.coalesce("u", "doc_id").alias("component_id")), "components")
    return signed.join(top, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Similar fingerprints of the whole ``documents`` table."""
    return similar_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
