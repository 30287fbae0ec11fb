"""Mix document sources to target weights by pivotal dependent rounding.

A source that should give 1.6 times its words takes every document once and
60% of them a second time.  Which ones is decided by pivotal rounding: two
documents with fractional copies trade mass at random until one is whole, so
the source's total never moves and every document keeps its expected share.
Each task rounds one bounded part of a source and passes its single
unfinished document on; those meet in the next level until one is left.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.hashing import constants, mix
from eventsieve.session import stage

# Documents that one task rounds, and unfinished documents that meet in one
# task of the next level.
PART_DOCUMENTS = 10_000
_WORD = r"[^\x20\x09-\x0D]+"


def capped_shares(sizes: Mapping, weights: Mapping, cap: float) -> dict:
    """Split the sum of ``sizes`` by ``weights``, no share above ``cap`` times its size.

    What a capped source cannot take is shared again by weight among the rest.
    """
    shares, open_keys = {}, [k for k in sizes if sizes[k] > 0 and weights[k] > 0]
    left = float(sum(sizes.values()))
    while open_keys:
        unit = left / sum(weights[k] for k in open_keys)
        over = [k for k in open_keys if unit * weights[k] >= cap * sizes[k]]
        if not over:
            shares.update({k: unit * weights[k] for k in open_keys})
            break
        shares.update({k: cap * float(sizes[k]) for k in over})
        left -= sum(cap * float(sizes[k]) for k in over)
        open_keys = [k for k in open_keys if k not in over]
    return {k: shares.get(k, 0.0) for k in sizes}


def _uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64) * constants(1, seed + 31)[0]) >> np.uint64(11)) / float(1 << 53)


def round_pairwise(share: np.ndarray, mass: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round fractional ``share`` to 0 or 1 but for one item, keeping ``sum(share * mass)``."""
    share = share.astype(float).tolist()
    mass, chance = mass.tolist(), chance.tolist()
    held = None
    for j in range(len(share)):
        if not 0 < share[j] < 1:
            continue
        if held is None:
            held = j
            continue
        a, b = share[held] * mass[held], share[j] * mass[j]
        up, down = min(mass[held] - a, b), min(a, mass[j] - b)
        if chance[j] * (up + down) < down:  # the held one gains
            whole_held = mass[held] - a <= b
            share[held], share[j] = (1.0, (b - up) / mass[j]) if whole_held else ((a + up) / mass[held], 0.0)
        else:
            whole_held = a <= mass[j] - b
            share[held], share[j] = (0.0, (b + down) / mass[j]) if whole_held else ((a - down) / mass[held], 1.0)
        held = j if 0 < share[j] < 1 else held if 0 < share[held] < 1 else None
    return np.array(share)


def _round_part(seed: int):
    def run(table: pa.Table) -> pa.Table:
        # large ones first, so that a small document is likely to stay unfinished
        table = table.sort_by([("mass", "descending"), ("doc_id", "ascending"), ("size", "ascending")])
        chance = _uniform(table.column("doc_id").fill_null(-1).to_numpy(), seed)
        share = round_pairwise(table.column("share").to_numpy(), table.column("mass").to_numpy(), chance)
        return table.set_column(table.column_names.index("share"), "share", pa.array(share, pa.float64()))

    return run


def mix_sources(docs: DataFrame, weigh: Callable[[list], Mapping], cap: float = 3.0, seed: int = 0) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    ``docs`` needs ``doc_id`` (long), ``text`` and ``source``; other columns
    are ignored.  A document's size is its number of words (runs of non-space
    characters; a null text has none).  ``weigh`` maps the list of sources to
    their weights; a null source is a source of its own.  Sources share the
    total size by weight, none above ``cap`` times its own.

    Returns one row per distinct ``(doc_id, source, size)``: these, ``rows``
    (how often it was given), ``source_size``, ``target`` and ``copies``, from
    0 to ``cap`` rounded up (never above a whole ``cap``).  A source's taken
    words miss its target by less than one document.  Empty documents are kept
    once.  Reruns agree.  An empty table gives an empty result.

    The driver collects one row per source, so sources must be the classes of
    a mix that somebody weighs, not a key of the data.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    sized, _ = stage(sized, "sizes")
    found = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("n"), F.count("*").alias("docs"))
    rows = {r["source"]: r for r in found.collect()}
    weights = weigh(list(rows))
    targets = capped_shares({s: r["n"] for s, r in rows.items()}, weights, cap)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(s, r["n"], float(targets[s]), targets[s] / r["n"] if r["n"] else 1.0, -(-r["docs"] // PART_DOCUMENTS))
         for s, r in rows.items()],
        "in_source string, source_size long, target double, rate double, parts long")
    now = sized.join(F.broadcast(plan), sized.source.eqNullSafe(plan.in_source)).drop("in_source")
    now = now.withColumn("base", F.floor(F.when(F.col("size") > 0, F.col("rate")).otherwise(1)).cast("int"))
    now = now.withColumn("share", F.when(F.col("size") > 0, F.col("rate") - F.col("base")).otherwise(0.0))
    now = now.withColumn("mass", (F.col("size") * F.col("rows")).cast("double")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")).drop("rate", "parts")
    parts, level, done = max([r["docs"] for r in rows.values()], default=0), 0, []
    unfinished = (F.col("share") > 0) & (F.col("share") < 1)
    while True:
        parts = -(-parts // PART_DOCUMENTS)
        schema = now.schema
        now, _ = stage(now.groupBy("source", "part").applyInArrow(_round_part(seed + level), schema), "rounded")
        done.append(now.where(~unfinished))
        now = now.where(unfinished)
        if parts <= 1:
            break
        now, level = now.withColumn("part", F.floor(F.col("part") / PART_DOCUMENTS)), level + 1
    luck = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    out = now.withColumn("share", F.when(luck < F.col("share"), 1.0).otherwise(0.0))
    for part in done:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "size", "rows", "source_size", "target",
                      (F.col("base") + F.col("share")).cast("int").alias("copies"))


def rising_weights(sources: list) -> dict:
    """Weights 1, 2, 3, 1, 2, 3, ... over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, (s or "").encode()))
    return {s: 1 + i % 3 for i, s in enumerate(ordered)}


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed with rising weights, with each document's taken words."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), rising_weights)
    each = mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")
