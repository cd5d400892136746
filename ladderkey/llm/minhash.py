"""Shingling, one-permutation MinHash signatures and LSH banding for a batch of documents."""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from ladderkey.llm import arrays
from ladderkey.llm.arrays import RaggedArray

# Probability that two sets exactly at the threshold share no LSH band. It drops quickly as similarity increases.
MISS_PROBABILITY = 1e-6


def choose_band_params(threshold: float) -> tuple[int, int]:
    """Return the number of bands and bins per band, so that about a quarter of the bands match at the threshold."""
    threshold = min(threshold, 0.95)
    bins_per_band = max(round(math.log(0.25, threshold)), 1)
    return (
        math.ceil(math.log(MISS_PROBABILITY, 1 - threshold**bins_per_band)),
        bins_per_band,
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct word-shingle hashes. Short non-empty texts are padded to one shingle."""
    words = arrays.word_hashes(
        pa.array([text.lower() for text in texts.to_pylist()], pa.large_binary())
    )
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(words.values, words.offsets[1:].repeat(pad_lengths), 0)
    words = RaggedArray(padded, words.offsets + arrays.lengths_to_offsets(pad_lengths))
    starts = arrays.window_starts(words, shingle_size)
    shingles = arrays.window_hashes(words.values, shingle_size)[starts.values]
    for start, end in pairwise(starts.offsets.tolist()):
        shingles[start:end].sort()
    distinct_bounds = arrays.run_bounds(shingles, starts.owners)
    return RaggedArray(
        shingles[distinct_bounds[:-1]], np.searchsorted(distinct_bounds, starts.offsets)
    )


def minhash_signatures(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return each set's minimum hash in each of ``num_bins`` equal-width bins, or all zeros for an empty set.

    Each empty bin probes other bins in its own pseudorandom order, shared by all sets, and copies the first
    non-empty one (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    cells = sets.owners * num_bins + ((sets.values >> 32) * num_bins >> 32).view(
        np.int64
    )
    min_indices = arrays.run_bounds(cells)[:-1]
    minima = np.zeros(len(sets.lengths) * num_bins, np.uint64)
    is_filled = np.repeat(sets.lengths == 0, num_bins)
    minima[cells[min_indices]], is_filled[cells[min_indices]] = (
        sets.values[min_indices],
        True,
    )

    empty_cells = np.flatnonzero(~is_filled)
    empty_bins = empty_cells % num_bins
    all_bins = np.arange(num_bins)
    for attempt in count():
        if not len(empty_cells):
            return minima.reshape(-1, num_bins)
        probe_offsets = (
            arrays.hash_columns(all_bins + attempt * num_bins) % num_bins
        ).view(np.int64) - all_bins
        probed_cells = empty_cells + probe_offsets[empty_bins]
        is_hit = is_filled[probed_cells]
        minima[empty_cells[is_hit]] = minima[probed_cells[is_hit]]
        empty_cells = empty_cells[~is_hit]
        empty_bins = empty_bins[~is_hit]


def band_buckets(sets: RaggedArray, num_bands: int, bins_per_band: int) -> RaggedArray:
    """Return one LSH bucket per band for each set. Empty sets get no buckets."""
    banded = minhash_signatures(sets, num_bands * bins_per_band).reshape(
        -1, num_bands, bins_per_band
    )[sets.lengths > 0]
    buckets = arrays.hash_columns(np.arange(num_bands), *np.moveaxis(banded, 2, 0))
    return RaggedArray(
        buckets.ravel().view(np.int64),
        arrays.lengths_to_offsets((sets.lengths > 0) * num_bands),
    )
