"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.session import discard, stage


def _to_smallest(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Point neighbours of each ``a`` at the smallest of them (``a`` included)."""
    # Written first: both sides of the join are then plain shuffles, which
    # adaptive execution splits where one vertex has very many neighbours.
    low, _ = stage(pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), "smallest")
    joined = pairs.join(low, "a")
    if keep_larger:
        joined = joined.where("b > a")
    out = joined.select(F.col("b").alias("v"), F.col("m").alias("u"))
    if not keep_larger:
        out = out.union(low.select(F.col("a").alias("v"), F.col("m").alias("u")))
    pointed, _ = stage(out.where("u < v").distinct(), "edges")
    discard(low)
    return pointed


def components(edges: DataFrame) -> DataFrame:
    """Return ``(v, u)``: every linked vertex and the smallest vertex it can reach.

    ``edges`` has two long columns ``u`` and ``v``.  The smallest vertex of a
    component points at nothing and is not returned.  Null ends and loops are
    ignored.  Each round is two aggregations and joins over the edges; the
    number of rounds grows with the logarithm of the component's size.
    """
    both = edges.select(F.greatest("u", "v").alias("v"), F.least("u", "v").alias("u"))
    now, _ = stage(both.where("u < v").distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before = state
        undirected = now.select(F.col("u").alias("a"), F.col("v").alias("b")).union(
            now.select(F.col("v").alias("a"), F.col("u").alias("b")))
        large = _to_smallest(undirected, keep_larger=True)
        small = _to_smallest(large.select(F.col("v").alias("a"), F.col("u").alias("b")), keep_larger=False)
        discard(now, large)
        now = small
