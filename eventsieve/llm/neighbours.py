"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

Vectors on the same sides of a few random planes are compared first, which gives
every vector some near ones.  A neighbour of a neighbour is likely to be a
neighbour too, so each round then joins every vector's neighbours, and the vectors that have it as neighbour, with their
vectors, compares them with each other, and keeps what improves somebody's
list.  A query walks the finished graph, always on from the nearest vectors
found so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eventsieve.session import stage

# Vectors compared with each other in one group of the start, at most about.
START_GROUP = 2048
# Ways to cut all vectors into such groups.
START_CUTS = 8
_EDGES = "node long, near long, score double"


def _unit(values: list) -> np.ndarray:
    x = np.asarray(values, np.float64)
    return x / np.sqrt((x * x).sum(-1, keepdims=True))


def _sides(planes: int):
    """For every cut, the number of the cell that a vector falls in: one bit for each random plane."""

    def run(batches):
        for batch in batches:
            n, cells = batch.num_rows, np.zeros((0, START_CUTS), np.int64)
            if n:
                x = batch.column("embedding").flatten().to_numpy().reshape(n, -1)
                normals = np.random.default_rng(5).normal(size=(x.shape[1], START_CUTS * planes))
                bits = (x @ normals > 0).reshape(n, START_CUTS, planes)
                cells = (bits << np.arange(planes)).sum(2) * START_CUTS + np.arange(START_CUTS)
            offsets = pa.array(np.arange(n + 1) * START_CUTS, pa.int32())
            yield batch.append_column("cells", pa.ListArray.from_arrays(offsets, pa.array(cells.ravel(), pa.int64())))

    return run


def _near_in_group(k: int):
    """Every member's ``k`` nearest within one group."""

    def run(group: pa.Table) -> pa.Table:
        ids, n = group.column("vec_id").to_numpy(), group.num_rows
        x = _unit(group.column("embedding").combine_chunks().flatten().to_numpy().reshape(n, -1))
        score = x @ x.T
        np.fill_diagonal(score, -2)
        k_here = min(k, n - 1)
        top = np.argpartition(-score, max(0, k_here - 1), axis=1)[:, :k_here]
        return pa.table({"node": np.repeat(ids, k_here), "near": ids[top].ravel(),
                         "score": np.take_along_axis(score, top, 1).ravel()})

    return run


def _first_neighbours(vectors: DataFrame, n: int, k: int) -> DataFrame:
    planes = max(0, math.ceil(math.log2(max(1, n) / START_GROUP)))
    plain = vectors.select("vec_id", "embedding")
    schema = StructType([*plain.schema, StructField("cells", ArrayType(LongType()))])
    placed = plain.mapInArrow(_sides(planes), schema).withColumn("cell", F.explode("cells"))
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * START_GROUP)).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))  # cells that many vectors share are dealt out
    return placed.join(parts, "cell").select("vec_id", "embedding", "cell", part.alias("part")).groupBy(
        "cell", "part").applyInArrow(_near_in_group(k), _EDGES)


def _best_pairs(k: int):
    """Within each list of vectors, every member's ``k`` nearest that beat its worst neighbour."""

    def run(batches):
        for batch in batches:
            nodes, nears, scores = [], [], []
            for members in batch.column("members"):
                members = members.values
                ids = members.field("vec_id").to_numpy()
                if len(ids) < 2:
                    continue
                x = _unit(members.field("embedding").flatten().to_numpy().reshape(len(ids), -1))
                score = x @ x.T
                score[ids[:, None] == ids[None, :]] = -2
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(score, top, 1)
                better = value > np.maximum(members.field("worst").to_numpy(), -1.5)[:, None]
                row, column = np.nonzero(better)
                nodes.append(ids[row])
                nears.append(ids[top[row, column]])
                scores.append(value[row, column])
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)) for a in (nodes, nears, scores)], ["node", "near", "score"])

    return run


def _top(edges: DataFrame, k: int, by: str = "node") -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), "near")
    best = edges.groupBy(by, "near").agg(F.max("score").alias("score"))
    return best.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that have a direction: no null, non-finite or all-zero ones."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
        & F.exists("embedding", lambda v: v != 0))


def neighbour_graph(vectors: DataFrame, k: int = 24, rounds: int = 8, settled: float = 0.02) -> DataFrame:
    """Approximate ``k`` nearest neighbours of every vector: ``node``, ``near``, ``score`` (cosine).

    ``vectors`` come from :func:`usable_vectors`, all of one length.  Rounds
    end when fewer than ``settled`` of all places change.  A vector that is
    near to very many lends itself to ``k`` of them, chosen anew each round.
    """
    n = vectors.count()
    listed = F.collect_list(F.struct("vec_id", "embedding", "worst")).alias("members")
    graph, _ = stage(_top(_first_neighbours(vectors, n, k), k), "neighbours")
    for turn in range(rounds):
        back = graph.select(F.col("near").alias("node"), F.col("node").alias("near"),
                            (F.xxhash64("node", "near", F.lit(turn)) % 1_000_003).cast("double").alias("score"))
        around = graph.select("node", "near").union(_top(back, k).select("node", "near")).union(
            vectors.select("vec_id", "vec_id")).distinct()
        worst = graph.groupBy("node").agg(F.min("score").alias("worst"), F.count("*").alias("have"))
        known = vectors.join(worst, vectors.vec_id == worst.node, "left").select(
            "vec_id", "embedding", F.when(F.col("have") >= k, F.col("worst")).otherwise(-2.0).alias("worst"))
        lists = around.join(known, around.near == known.vec_id).groupBy(around.node).agg(listed)
        found = lists.select("members").mapInArrow(_best_pairs(8), _EDGES)
        after, _ = stage(_top(graph.unionByName(found), k), "neighbours")
        changed = after.join(graph, ["node", "near"], "left_anti").count()
        graph = after
        if changed <= settled * n * k:
            break
    return graph


def _score_pairs(batches):
    for batch in batches:
        a, b = (_unit(batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1)) if batch.num_rows else None
                for c in ("asked", "found"))
        score = (a * b).sum(1) if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("near"), pa.array(score)],
                                         ["query", "near", "score"])


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Equal vectors as one row: ``vec_id`` (the smallest), ``embedding`` and ``copies``, the ``k + 1`` smallest ids.

    So many ids are enough for anyone's ``k`` nearest.  Spark drops the others
    before the shuffle, so a vector with very many copies does not meet in one task.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("_place", place).where(F.col("_place") <= k + 1)
    return few.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.array_sort(F.collect_set("vec_id")).alias("copies"))


def _walk(starts: DataFrame, vectors: DataFrame, graph: DataFrame, pool: int, steps: int) -> DataFrame:
    """The ``pool`` nearest nodes found from each start, itself included: ``query``, ``near``, ``score``."""
    both = graph.select("node", "near").union(graph.select("near", "node")).distinct()
    links, _ = stage(both, "links")
    asked = starts.select(F.col("vec_id").alias("query"), F.col("embedding").alias("asked"))
    now = asked.select("query", F.col("query").alias("near"), F.lit(1.0).alias("score"), F.lit(False).alias("seen"))
    for _ in range(steps):
        fresh = now.where(~F.col("seen")).select("query", F.col("near").alias("node"))
        reached = fresh.join(links, "node").select("query", "near").distinct().join(now, ["query", "near"], "left_anti")
        pairs = reached.join(asked, "query").join(
            vectors.select(F.col("vec_id").alias("near"), F.col("embedding").alias("found")), "near")
        scored = pairs.select("query", "near", "asked", "found").mapInArrow(
            _score_pairs, "query long, near long, score double")
        every = now.withColumn("seen", F.lit(True)).unionByName(scored.withColumn("seen", F.lit(False)))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "near")
        now, _ = stage(every.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pool + 1).drop("place"),
                       "found")
        if now.where(~F.col("seen")).isEmpty():
            break
    return now.select("query", "near", "score")


def nearest(table: DataFrame, queries: Column, k: int = 5, pool: int = 96, steps: int = 12) -> DataFrame:
    """The ``k`` nearest found for the rows of ``table`` where ``queries`` holds.

    ``table`` needs ``vec_id`` and ``embedding``, all of one length; rows that
    :func:`usable_vectors` drops take no part.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score`` (cosine).  Every query keeps a pool of the nearest
    vectors found; each step goes on to the graph neighbours of those not
    visited yet, until the pool's are all visited.  Nearest first, ties by
    smaller ``vec_id``; a query never finds itself.  Repeated rows count once.
    An empty table, or one vector alone, gives an empty result.
    """
    usable, _ = stage(usable_vectors(table), "vectors")
    nodes, _ = stage(distinct_vectors(usable, k), "distinct-vectors")
    asking, _ = stage(usable.where(queries).distinct().withColumnRenamed("vec_id", "query_id").join(
        nodes.select("embedding", "vec_id"), "embedding").select("query_id", F.col("vec_id").alias("query")), "queries")
    starts, _ = stage(nodes.join(asking.select(F.col("query").alias("vec_id")).distinct(), "vec_id", "left_semi"), "starts")
    found = _walk(starts, nodes, neighbour_graph(nodes), pool, steps)
    # nearest nodes first; the copies of k + 1 nodes hold the k + 1 nearest vectors
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1)
    answers = found.join(nodes.select(F.col("vec_id").alias("near"), "copies"), "near").select(
        "query", "score", F.explode("copies").alias("vec_id")).groupBy("query").agg(best.alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return asking.join(answers, "query").select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every vector whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
