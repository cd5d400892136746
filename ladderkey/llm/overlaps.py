"""Exact intersection sizes between a bounded block of sets and any number of probe sets, using an inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ladderkey.llm.arrays import RaggedArray, ranges, run_bounds

# Elements in at least 1 / COMMON_ONE_IN of the indexed sets are counted by a matrix product, the rest by posting lists.
COMMON_ONE_IN = 16
SLAB_SETS = 256
SLAB_CELLS = 1 << 21


def iter_overlap_counts(
    indexed: RaggedArray, probes: RaggedArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice and an overlap matrix per batch of ``probes``, with probes as rows and ``indexed`` as columns."""
    n_indexed = len(indexed.lengths)
    order = np.argsort(indexed.values)
    postings = RaggedArray(indexed.owners[order], run_bounds(indexed.values[order]))
    elements = indexed.values[order][postings.offsets[:-1]]
    frequencies = postings.lengths
    is_common = frequencies * COMMON_ONE_IN >= n_indexed
    column_idx = np.cumsum(is_common) - 1
    n_common = np.count_nonzero(is_common)

    def build_incidence(
        set_idx: np.ndarray, element_idx: np.ndarray, n_rows: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, n_common))
        common_mask = is_common[element_idx]
        matrix[set_idx[common_mask], column_idx[element_idx[common_mask]]] = 1
        return matrix

    common_matrix = build_incidence(postings.values, postings.owners, n_indexed).T
    batch_size = int(np.clip(SLAB_CELLS // max(n_common, n_indexed), 1, SLAB_SETS))
    for start in range(0, len(probes.lengths), batch_size):
        offsets = probes.offsets[start : start + batch_size + 1]
        batch, n_rows = (
            RaggedArray(probes.values[offsets[0] : offsets[-1]], offsets - offsets[0]),
            len(offsets) - 1,
        )
        element_idx = np.searchsorted(elements, batch.values)
        is_indexed = elements.take(element_idx, mode="clip") == batch.values
        set_idx, element_idx = batch.owners[is_indexed], element_idx[is_indexed]
        n_postings = np.where(is_common[element_idx], 0, frequencies[element_idx])
        flat_idx = (
            set_idx.repeat(n_postings) * n_indexed
            + postings.values[ranges(postings.offsets[element_idx], n_postings)]
        )
        rare_counts = np.bincount(flat_idx, minlength=n_rows * n_indexed).reshape(
            n_rows, n_indexed
        )
        yield slice(start, start + n_rows), rare_counts + (
            build_incidence(set_idx, element_idx, n_rows) @ common_matrix
        ).astype(np.int64)
