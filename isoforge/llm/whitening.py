"""Whiten embeddings: centre them, turn them to their main axes and give each unit variance.

The axes are leading eigenvectors of the covariance, found by Chebyshev-filtered subspace
iteration. A block of vectors goes through a polynomial of the covariance that stays small
over the unwanted part of the spectrum and grows fast above it; the block is then made
orthonormal (QR) and turned to the axes of the covariance within it (Rayleigh-Ritz). Every
degree of the polynomial is one pass over the data, which sums the products of the centred
rows with the block; the covariance itself is never built, and a pass returns no more than
the size of the block. The iteration ends when the residual of every wanted axis certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoforge.llm.store import settle

# Vectors in one stored block.
BLOCK_VECTORS = 4096
# Degree of the polynomial between two checks, and the most checks.
DEGREE, MAX_CHECKS = 10, 60
# Vectors in the iterated block per wanted axis; more of them converge in fewer passes.
BLOCK_WIDTH = 4


@dataclass
class Whitening:
    """``count`` vectors with ``sums`` per dimension (exact for whole numbers below 2^53);
    ``axes`` as columns with their ``variances``, falling; the variance of all dimensions
    together; and the largest difference of the whitened covariance from the identity."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1.0)


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or empty, holds only finite numbers and has the most
    frequent length (the larger one of two that are equally frequent)."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    finite = vectors.filter(F.coalesce(whole & (F.size(vector_col) > 0), F.lit(False)))
    lengths = finite.groupBy(F.size(vector_col).alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"].alias("length")).first()["length"]
    return finite.filter(F.size(vector_col) == F.lit(usual or 0))


def _blocks(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The vectors as doubles, thousands to a row, in the shared folder."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.column(0).slice(at, BLOCK_VECTORS)
                values = part.flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([len(part)], pa.int64()), pa.array([values.tobytes()])], names=["size", "cells"])

    return settle(vectors.select(F.col(vector_col).cast("array<double>")).mapInArrow(kernel, "size long, cells binary"), "vector_blocks")


def _summed(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` gives a row per dimension and ``width`` columns for each block; their sum."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for size, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = measure(np.frombuffer(cells.as_buffer(), np.float64).reshape(size, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, np.ascontiguousarray(total.T))], names=names)

    names = ["dim", *(f"c{i}" for i in range(width))]
    rows = blocks.mapInArrow(kernel, "dim int, " + ", ".join(f"{c} double" for c in names[1:]))
    return rows.groupBy("dim").agg(*(F.sum(c).alias(c) for c in names[1:])).toPandas().sort_values("dim")[names[1:]].to_numpy()


def leading_axes(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, tolerance: float, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` leading eigenvalues, falling, their eigenvectors as columns, and the
    products of those with the matrix that ``product`` multiplies by.

    An axis is certified when its residual is below ``tolerance`` times the largest
    eigenvalue. Fails if that isn't reached.
    """
    width = min(dims, BLOCK_WIDTH * wanted)
    wanted = min(wanted, dims)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    low = np.inf
    for _ in range(MAX_CHECKS):
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)
        if (residuals[:wanted] <= tolerance * abs(values[0])).all():
            return values[:wanted], block[:, :wanted], image[:, :wanted]
        # The unwanted spectrum reaches from the lowest value seen so far, less its residual,
        # to the lowest value within the block.
        low = max(0.0, min(low, (values - residuals).min()))
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])
        # Scaled by the growth at the largest value, so that numbers stay in range.
        scale = half / (values[0] - centre)
        first = scale
        before, block = block, (image - centre * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, block = block, (product(block) - centre * block) * (2 * following / half) - before * (scale * following)
            scale = following
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"axes not certified after {MAX_CHECKS} checks: residuals {residuals[:wanted]}")


def fit(vectors: DataFrame, components: int = 8, tolerance: float = 1e-13, vector_col: str = "embedding") -> Whitening:
    """Learn the whitening of all rows of ``usable_vectors``; covariances have divisor n.

    There are as many axes as ``components`` or dimensions, whichever is less, and none for
    an empty table. Repeated rows count as often as they occur.
    """
    blocks = _blocks(vectors, vector_col)
    sizes = blocks.agg(F.sum("size")).first()[0]
    if not sizes:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    sums = _summed(blocks, 1, lambda x: x.sum(axis=0)[:, None])[:, 0]
    mean = sums / sizes
    total = _summed(blocks, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum() / sizes

    def product(block: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(blocks, block.shape[1], measure) / sizes

    variances, axes, image = leading_axes(product, len(sums), components, tolerance)
    variances = np.where(variances > 1e-12 * max(variances[0], 0), variances, 0.0)
    spread = np.sqrt(variances[variances > 0])
    inner = (axes.T @ image)[: len(spread), : len(spread)] / np.outer(spread, spread)
    return Whitening(sizes, sums, axes, variances, total, float(np.abs(inner - np.eye(len(spread))).max(initial=0.0)))


def whitened(model: Whitening, vector_col: str = "embedding") -> Column:
    """The whitened vector, one number per axis, for a row of ``usable_vectors``. An axis
    without variance has null."""
    mean, flat = model.sums / max(model.count, 1), model.variances == 0
    turn = model.axes / np.sqrt(np.where(flat, 1, model.variances))

    @F.pandas_udf("array<double>")
    def turned(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        places = ((np.stack(vectors).astype(np.float64) - mean) @ turn).astype(object)
        places[:, flat] = None
        return pd.Series(list(places), vectors.index)

    return turned(vector_col)
