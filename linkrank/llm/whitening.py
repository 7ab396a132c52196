"""Whitening of vectors: their strongest principal components, scaled to unit variance.

The covariance matrix is never built. A block of directions is multiplied with it by one pass over all
rows, which sums up each row's centred vector times its products with the directions. Passes follow the
Chebyshev recurrence, which damps every component weaker than the block's weakest and lifts the wanted
ones. Between them the block is made orthogonal (QR) and turned to its own principal directions
(Rayleigh-Ritz), until multiplying each wanted direction gives that direction again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import as_matrix

#: Directions worked on per component wanted.
BLOCK = 3
#: Most passes between two turns of the block.
DEGREE = 12
#: Between two turns no direction may grow this much more than another, or the others drown in rounding.
GROWTH = 1e8
#: A component is found when multiplying it leaves at most this part of the largest variance beside it.
CERTAIN = 1e-13
#: Rounding can stop progress earlier; up to this part that is accepted.
ROUNDING = 1e-9


@dataclass
class Whitening:
    """Components of a table of vectors, strongest first."""

    count: int
    """Vectors that the components were found from."""
    total: np.ndarray
    """Sum of the vectors by dimension, exact for vectors of whole numbers."""
    axes: np.ndarray
    """Unit vectors, one column per component."""
    variances: np.ndarray
    explained: np.ndarray
    """Each component's part of the total variance."""

    def apply(self, vector: Column) -> Column:
        """Whitened form of ``vector``: its place along every component, in standard deviations."""
        centre, scaled = self.total / self.count, self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            found = (as_matrix(vectors) - centre) @ scaled if len(vectors) else np.empty((0, scaled.shape[1]))
            ends = np.arange(len(vectors) + 1) * scaled.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))

        return project(vector)


def sum_over(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``measure`` over all vectors, given to it as matrices of some rows each.

    Every task adds up its own rows; Spark adds the results of the tasks place by place.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(as_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = rows.select(vector).mapInArrow(add, f"place long, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([row["value"] for row in sums])


def covariance(rows: DataFrame, vector: str) -> np.ndarray:
    """Covariance matrix of short vectors, centred before multiplying, divided by their number."""
    count = rows.count()
    centre = sum_over(rows, vector, lambda x: x.sum(0)) / count
    size = len(centre)
    return sum_over(rows, vector, lambda x: (x - centre).T @ (x - centre)).reshape(size, size) / count


def find_components(rows: DataFrame, count: int, vector: str) -> Whitening | None:
    """The ``count`` strongest principal components of all vectors of ``rows``, or as many as vary.

    Vectors must be of one length, without nulls. Each pass reads ``rows`` once, so they should be
    stored. None without rows, or when all vectors are equal.
    """
    n = rows.count()
    if not n:
        return None
    kind = rows.schema[vector].dataType.elementType.simpleString()
    total = sum_over(rows, vector, lambda x: x.sum(0), "long" if kind in ("int", "bigint") else "double")
    centre, size = total / n, len(total)
    trace = sum_over(rows, vector, lambda x: ((x - centre) ** 2).sum(0)).sum() / n
    if not trace:
        return None

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``, by one pass."""

        def multiply(x: np.ndarray) -> np.ndarray:
            x = x - centre
            return x.T @ (x @ block)

        return sum_over(rows, vector, multiply).reshape(block.shape) / n

    block = np.linalg.qr(np.random.default_rng(5).normal(size=(size, min(size, BLOCK * count))))[0]
    low, before = np.inf, np.inf
    while True:
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        turn, values = turn[:, ::-1], values[::-1]
        block, product = block @ turn, product @ turn
        apart = np.linalg.norm(product - block * values, axis=0)
        worst = apart[:count].max() / values[0]
        if worst <= CERTAIN or (worst <= ROUNDING and worst > before / 2):
            break
        before = worst
        # Everything between the weakest directions seen so far and the block's weakest one is damped.
        low = max(0.0, min(low, (values - apart).min()))
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-6 * values[0])
        grows = np.arccosh(max((values[0] - middle) / half, 1 + 1e-6))
        last, block = block, (product - middle * block) / half
        for _ in range(min(DEGREE, int(np.log(GROWTH) / grows)) - 1):
            last, block = block, 2 * (times(block) - middle * block) / half - last
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
    kept = values[:count] > 1e-12 * values[0]
    return Whitening(n, total, block[:, :count][:, kept], values[:count][kept], values[:count][kept] / trace)
