"""Whitening of embeddings with exact covariances from bit-sliced counts.

Entries become small integers.  Each bit of a dimension, across many rows, is
packed into 64-bit words, so ``popcount(a AND b)`` counts the rows in which two
bits are set.  Those counts, weighted by the bits' values, add up to the exact
cross-products of all dimensions.  Sums are centred as integers; floating point
starts at the covariance matrix, just before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 64
SHIFT = 1_000_000
_SUMS = pa.decimal128(38, 0)
# Vector entries handled at a time.
_ENTRIES = 2_000_000


class Fit(NamedTuple):
    """What whitening needs to know of the fit list; whole numbers are exact."""

    n: int
    sums: list[int]  # of the steps of each dimension
    components: np.ndarray  # one unit eigenvector per line, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray


def _usable(table: DataFrame) -> DataFrame:
    """Rows whose vector has entries, none of them null, not finite or too large for a long."""
    limit = 2.0**62 / STEPS
    return table.where(F.coalesce((F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit)), F.lit(False)))


def _pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece has a bounded number of vector entries."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, _ENTRIES // max(1, len(batch.column(column)[0])))
            yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors in whole steps of 1/64, one per line."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(batch.num_rows, -1)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of ``values[:, i] * values[:, j]`` for integers of at least 0, as Python integers."""
    bits = max(1, int(values.max()).bit_length())
    rows = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    rows[:, : len(values)] = values.T
    # planes[b, i] holds bit b of dimension i, 64 rows to a word.
    planes = np.stack([np.packbits((rows >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])
    total = np.zeros((values.shape[1],) * 2, object)
    for a in range(bits):
        for i in range(values.shape[1]):
            both = np.bitwise_count(planes & planes[a, i]).sum(-1, dtype=np.int64)
            for b in range(bits):
                total[i] += both[b].astype(object) << (a + b)
    return total


def _partial_sums(batches):
    for batch in _pieces(batches, "embedding"):
        steps = _steps(batch)
        n, low = len(steps), steps.min(0)
        above = steps - low
        low, sums = low.astype(object), above.sum(0).astype(object)
        products = cross_products(above) + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
        i, j = np.triu_indices(len(low))
        # Line -1 carries the dimensions' own sums, with the row count at place -1.
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([i, np.full(len(low) + 1, -1)]), pa.int32()),
            pa.array(np.concatenate([j, np.arange(-1, len(low))]), pa.int32()),
            pa.array([*map(int, products[i, j]), n, *map(int, sums + n * low)], _SUMS)], ["i", "j", "total"])


def fit_whitening(vectors: DataFrame) -> Fit | None:
    """Exact sums over all vectors, then the eigenvectors of their covariance; None without vectors.

    The driver receives one number per pair of dimensions, however many rows there are.
    """
    totals = {(i, j): int(t) for i, j, t in vectors.select("embedding").mapInArrow(
        _partial_sums, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total")).collect()}
    if not totals:
        return None
    n = totals[-1, -1]
    sums = [totals[-1, i] for i in range(max(j for _, j in totals) + 1)]
    covariance = np.empty((len(sums),) * 2)
    for i, a in enumerate(sums):
        for j in range(i, len(sums)):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - a * sums[j]) / n**2
    eigenvalues, vectors_ = np.linalg.eigh(covariance)
    eigenvalues, components = eigenvalues[::-1], vectors_.T[::-1]
    real = eigenvalues > max(eigenvalues[0], 0) * len(sums) * np.finfo(float).eps
    return Fit(n, sums, components[real], eigenvalues[real], eigenvalues[real] / np.trace(covariance))


def _deviations(centred: np.ndarray) -> list[int]:
    """Exact sums of squares, with Python integers where a long could overflow."""
    largest = int(np.abs(centred).max())
    exact = centred if largest**2 * centred.shape[1] < 2**63 else centred.astype(object)
    return [int(x) for x in (exact * exact).sum(1)]


def _project(fit: Fit, components: int):
    scaled = fit.components[:components] / np.sqrt(fit.eigenvalues[:components, None])
    small = fit.n * 2**40 < 2**63 and max(map(abs, fit.sums)) < 2**62

    def run(batches):
        for batch in _pieces(batches, "embedding"):
            steps = _steps(batch)
            if not small or np.abs(steps).max() >= 2**39:
                steps = steps.astype(object)
            centred = fit.n * steps - np.array(fit.sums, steps.dtype)
            whitened = (centred / fit.n).astype(np.float64) @ scaled.T
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(_deviations(centred), _SUMS),
                pa.ListArray.from_arrays(pa.array(np.arange(len(whitened) + 1) * len(scaled), pa.int32()),
                                         pa.array(whitened.ravel()))], ["vec_id", "deviation", "whitened"])

    return run


def _moments(batches):
    for batch in _pieces(batches, "whitened"):
        w = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1)
        w = np.column_stack([np.ones(len(w)), w])
        i, j = np.triu_indices(w.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array((w.T @ w)[i, j])],
                                         ["i", "j", "total"])


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured over all rows."""
    sums = {(i, j): t for i, j, t in whitened.select("whitened").mapInArrow(
        _moments, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect()}
    n = sums[0, 0]
    return max(abs(t / n - sums[0, i] * sums[0, j] / n**2 - (i == j)) for (i, j), t in sums.items() if i)


def whiten(table: DataFrame, components: int = 32) -> DataFrame:
    """Project embeddings on their leading principal components, each scaled to variance 1.

    ``table`` needs ``vec_id`` and ``embedding`` (array of numbers); other
    columns are ignored.  An entry ``c`` counts as ``floor(64 * c)`` steps.
    Returns, for each vector and component (from 1, by falling eigenvalue),
    ``vec_id``, ``component``, ``n`` (vectors in the fit), ``deviation``
    (decimal; the exact sum over dimensions of ``(n * x - S)**2`` for steps
    ``x`` and their sums ``S``), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (over all rows; near 0).

    Vectors that are null, empty, or hold a null, a non-finite entry or one
    beyond ``2**56`` take no part, nor do vectors shorter or longer than most
    (on ties the longer ones stay).  Repeated rows count each time.  Directions
    without variance are no components, so equal vectors, and an empty table,
    give an empty result.
    """
    usable = _usable(table.select("vec_id", "embedding"))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("embedding") == (lengths.length if lengths else 0))
    fit = fit_whitening(usable)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if fit is None or not len(fit.eigenvalues):
        none = {"component": "int", "n": "long", "deviation": "decimal(38,0)"}
        return usable.where("false").select("vec_id", *[F.lit(None).cast(none.get(c, "double")).alias(c) for c in columns[1:]])
    kind = table.schema["vec_id"].dataType.simpleString()
    projected = usable.mapInArrow(_project(fit, components), f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    error = identity_error(projected)
    explained = F.array(*[F.lit(float(x)) for x in fit.explained[:components]])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``embeddings`` table whitened; ``deviation`` is a long, null where it exceeds one."""
    found = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
