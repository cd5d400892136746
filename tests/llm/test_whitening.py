"""Tests for embedding whitening. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ladderkey.llm import chebyshev
from ladderkey.llm.vectors import pack_vectors, unpack_vectors
from ladderkey.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import assert_columns_preserved, documents

SCHEMA = "vec_id long, embedding array<double>, whitened string"
SPECTRA = {
    "falling": 1 / np.arange(1, 201),
    "steep": 0.3 ** np.arange(200),
    "flat": np.linspace(70, 58, 200),
    "one giant": np.append(1e7, np.linspace(2, 1, 199)),
    "flat with a constant direction": np.append(np.linspace(70, 58, 199), 0),
    "low rank": np.append([3, 2, 1], np.zeros(197)),
    "ties": np.repeat([5.0, 4, 1], [5, 40, 155]),
    "crowded beyond the block": np.append(
        1 + 1e-7 * np.arange(60, 0, -1), np.linspace(0.9, 0, 140)
    ),
    "zero": np.zeros(200),
}


def solve_eigenpairs(spectrum, count=8):
    """Return a matrix with the given spectrum, its leading eigenpairs and the block size of each matrix product."""
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    block_sizes = []
    matrix = basis * spectrum @ basis.T

    def matmul(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    return (
        matrix,
        chebyshev.leading_eigenpairs(matmul, len(spectrum), count, 1e-13),
        block_sizes,
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_within_tolerance_for_each_spectrum(name):
    matrix, (eigvals, eigvecs, _), _ = solve_eigenpairs(SPECTRA[name])
    tolerance = 2e-13 * SPECTRA[name][0]
    np.testing.assert_allclose(eigvals, SPECTRA[name][:8], rtol=0, atol=tolerance)
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(8), atol=1e-13)
    assert (
        np.linalg.norm(matrix @ eigvecs - eigvecs * eigvals, axis=0).max() <= tolerance
    )


def test_chebyshev_filter_needs_fewer_matrix_products_than_subspace_iteration():
    spectrum = np.linspace(1, 0, 200) ** 2
    _, _, block_sizes = solve_eigenpairs(spectrum)
    assert (
        max(block_sizes) == 24
        and len(block_sizes) < math.log(1e-13, spectrum[24] / spectrum[7]) / 3
    )


def table(spark, vectors):
    return documents(
        spark, [(i or None, vector, "mine") for i, vector in enumerate(vectors)], SCHEMA
    )


def test_packing_is_lossless_and_uses_float32_when_exact(spark):
    vectors = [
        [0.5, -3.0],
        [0.1, 1.0],
        [1e300, 5e-324],
        [2.0**24, 1e6],
        [2.0**24 + 1, 0.0],
    ]
    df = table(spark, vectors).selectExpr("embedding AS vector")
    (batch,) = pack_vectors(df, 2).toArrow().combine_chunks().to_batches()
    assert sorted(map(len, batch["singles"].to_pylist())) == [0, 0, 0, 8, 8]
    assert sorted(
        row
        for part in (batch[:2], batch[2:])
        for row in unpack_vectors(part, 2).tolist()
    ) == sorted(vectors)


def test_matches_dense_decomposition_with_large_offset_duplicates_and_invalid_rows(
    spark,
):
    rng = np.random.default_rng(0)
    unshifted = np.round(
        rng.normal(size=(400, 20))
        * 1000
        * 0.7 ** np.arange(20)
        @ rng.normal(size=(20, 20))
    )
    distinct = (unshifted + 1e12).tolist()
    invalid = [
        None,
        [],
        distinct[0] * 500,
        *([x, *distinct[0][1:]] for x in (None, math.nan, math.inf)),
    ]
    df = table(spark, distinct + distinct[:1] * 200 + invalid)
    model = fit_whitening(df, 3)
    actual = sorted(whiten(df, model).collect(), key=lambda row: row.vec_id or 0)

    eigvals, eigvecs = np.linalg.eigh(np.cov(unshifted.T, bias=True))
    eigvecs *= np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), range(20)])
    expected = ((unshifted - unshifted.mean(axis=0)) @ eigvecs / np.sqrt(eigvals))[
        [*range(400), *[0] * 200], :-4:-1
    ]
    np.testing.assert_allclose(
        [row.whitened for row in actual[:600]], expected, rtol=0, atol=1e-10
    )
    assert [row.whitened for row in actual[600:]] == [None] * len(invalid)
    assert model.centre.rows == 400 and model.identity_error < 1e-12
    assert model.explained == pytest.approx(eigvals[:-4:-1] / eigvals.sum(), rel=1e-12)
    assert_columns_preserved(actual)


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], [None]),
        ([[1.0, 2.0]] * 2, [[], []]),
        ([[0.0, 7.0, 0.0], [-0.0, 7.0, 0.0], [3.0, 7.0, 4.0]], [[-1], [-1], [1]]),
    ],
    ids=["empty table", "no vector", "one vector", "two vectors"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = table(spark, vectors)
    actual = whiten(df, fit_whitening(df, 2)).collect()
    assert [row.whitened for row in actual] == [
        vector and pytest.approx(vector) for vector in expected
    ]
