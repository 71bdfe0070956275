"""Whitening embeddings: projections on the principal components, each with variance 1.

Two passes give the sums and the centred products of all vectors; only one
matrix of dimension by dimension reaches the driver, where contour integration
(``hirelake.llm.eigen``) finds its largest components.  A last pass projects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.eigen import largest
from hirelake.llm.vectors import matrix

#: Components are counted in steps of 1 / STEPS from OFFSET.
STEPS, OFFSET = 64, 1_000_000
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_steps(column: pa.Array) -> np.ndarray:
    """floor(64 * c) + 1000000 of every component as int64; beyond 2**40 it stays there."""
    return np.clip(np.floor(matrix(column) * STEPS), -2.0 ** 40, 2.0 ** 40).astype(np.int64) + OFFSET


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the matrix ``part(steps)`` of ``kind`` long or double."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(whole_steps(batch["vector"]))
                total = new if total is None else total + new
        if total is not None:
            width = total.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(total), dtype=np.int32), width)),
                                              pa.array(np.tile(np.arange(width, dtype=np.int32), len(total))), pa.array(total.ravel())], ["i", "j", "x"])

    rows = vectors.select("vector").mapInArrow(add, f"i int, j int, x {kind}").groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow()
    i, j, x = (rows[c].to_numpy() for c in ("i", "j", "x"))
    out = np.zeros((i.max() + 1, j.max() + 1), x.dtype)
    out[i, j] = x
    return out


def deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The sum of (n * x - sum)**2 over each row, exact; null where it exceeds 64 bits."""
    far = n * steps - sums
    rough = (far.astype(float) ** 2).sum(1)
    return pa.array((far * far).sum(1), mask=rough > 9.2e18)


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1, by falling
    variance), n (vectors fitted), deviation (squared distance from the mean, times
    n squared), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity).

    Null and empty vectors, those with null or non-finite components, and those of
    another length than most are left out.  Repeated rows count each time.
    Directions without variance have no component, so equal vectors alone, a
    single vector and an empty table give no rows.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.select("vec_id", vector.alias("vector")).filter(finite & (F.size(vector) > 0))
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    spark = embeddings.sparkSession
    if common is None:
        return spark.createDataFrame([], SCHEMA)
    n = common["count"]
    usable = usable.filter(F.size("vector") == common["length"])

    sums = _total(usable, lambda steps: steps.sum(0, keepdims=True), "long")[0]
    centre = sums // n
    rest = (sums - n * centre) / n

    def products(steps: np.ndarray) -> np.ndarray:
        near = (steps - centre).astype(float)
        return near.T @ near

    covariance = _total(usable, products, "double") / n - np.outer(rest, rest)
    values, axes = largest(covariance, components)
    if not len(values):
        return spark.createDataFrame([], SCHEMA)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                steps = whole_steps(part["vector"])
                rows = np.repeat(np.arange(len(part)), k)
                white = ((steps - centre).astype(float) - rest) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(rows), n)), deviations(steps, n, sums).take(pa.array(rows)), pa.array(white.ravel()),
                     pa.array(np.tile(explained, len(part))), pa.array(np.full(len(rows), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, SCHEMA)
