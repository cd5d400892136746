"""Matrix-free solver for the leading eigenpairs of a covariance matrix, using Chebyshev-filtered subspace iteration.

Follows Zhou, Saad, Tiago and Chelikowsky (2006). A Chebyshev polynomial is bounded by 1 on an interval and grows
faster outside it than any comparable polynomial. Mapped onto the unwanted eigenvalues and applied to a block of
vectors, it amplifies the wanted directions. QR reorthonormalizes the block, and the Rayleigh-Ritz step extracts its
best approximate eigenpairs. The residuals bound the error: a true eigenvalue lies within the residual of each estimate.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Oversampling factor for the block. A matrix product costs one pass over the data regardless of block width.
BLOCK_FACTOR = 3
# Stop filtering once a vector has grown by this factor, before slower-growing directions are lost to rounding error.
MAX_GROWTH = 1e8
MAX_DEGREE = 24
# Eigenvalue clusters larger than the block slow convergence, so its width is doubled after every this many products.
PRODUCTS_PER_WIDTH = 72

MatrixProduct = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and the matrix-vector products."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray

    @property
    def residuals(self) -> np.ndarray:
        return np.linalg.norm(self.products - self.vectors * self.values, axis=0)

    def part(self, indices: slice | np.ndarray) -> Eigenpairs:
        return Eigenpairs(*(field[..., indices] for field in self))


def leading_eigenpairs(
    matmul: MatrixProduct, dimensions: int, count: int, tolerance: float
) -> Eigenpairs:
    """Return the top ``count`` eigenpairs of the positive semidefinite matrix that ``matmul`` applies to a block.

    Every residual is at most ``tolerance`` times the largest eigenvalue, unless the block has grown to span the whole
    space, where only rounding error remains. The iteration therefore always terminates with a converged result.
    """
    rng = np.random.default_rng(0)
    block = rng.normal(size=(dimensions, BLOCK_FACTOR * count))
    low, high, num_products = math.inf, 0.0, 0
    while True:
        pairs = _rayleigh_ritz(matmul, block)
        residuals = pairs.residuals
        threshold = tolerance * abs(pairs.values[0])
        if len(pairs.values) == dimensions or residuals[:count].max() <= threshold:
            return pairs.part(slice(count))
        # An eigenvalue below the damped interval is also amplified, so it enters the block and lowers the next interval.
        low = max(min(low, pairs.values[-1] - residuals[-1]), 0)
        high = max(high, pairs.values[-1])
        center = (high + low) / 2
        radius = max((high - low) / 2, threshold)
        growth_rate = math.acosh(
            max((pairs.values[count - 1] - center) / radius, 1.001)
        )
        degree = min(
            math.ceil(math.log(2 * residuals[:count].max() / threshold) / growth_rate),
            MAX_DEGREE,
        )
        block, degree = _apply_chebyshev_filter(
            matmul, pairs, int(np.argmax(residuals > threshold)), center, radius, degree
        )
        num_products += degree
        if num_products >= PRODUCTS_PER_WIDTH:
            block = np.hstack([block, rng.normal(size=block.shape)])
            high = 0.0
            num_products = 0


def _rayleigh_ritz(matmul: MatrixProduct, block: np.ndarray) -> Eigenpairs:
    basis = np.linalg.qr(block).Q
    products = matmul(basis)
    values, rotation = np.linalg.eigh((basis.T @ products + products.T @ basis) / 2)
    return Eigenpairs(values, basis @ rotation, products @ rotation).part(
        slice(None, None, -1)
    )


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    pairs: Eigenpairs,
    num_converged: int,
    center: float,
    radius: float,
    degree: int,
) -> tuple[np.ndarray, int]:
    """Run the three-term recurrence with the first ``num_converged`` pairs locked; return the block and degree reached."""
    locked = pairs.vectors[:, :num_converged]
    active = pairs.part(slice(num_converged, None))

    def shift_and_deflate(vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
        shifted = (products - center * vectors) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = active.vectors
    current = shift_and_deflate(active.vectors, active.products)
    current_degree = 1
    while current_degree < degree and np.abs(current).max() < MAX_GROWTH:
        previous, current, current_degree = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
            current_degree + 1,
        )
    return np.hstack([locked, current]), current_degree
