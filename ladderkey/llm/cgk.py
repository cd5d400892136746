"""Locality-sensitive hashing for edit distance, using the embedding of Chakraborty, Goldenberg and Koucký (2016).

The embedding is a random walk over a string. Each step emits the current symbol, and a random function of the step
and that symbol decides whether to advance. When an edit misaligns two strings, their walks drift until they
resynchronize and then stay aligned, so a small edit distance gives a small Hamming distance, which is detected by
sampling a few coordinates. Strings are represented as rows of a matrix of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, product

import numpy as np

from ladderkey.llm.arrays import hash_columns

SAMPLED_COORDINATES = 3
CALIBRATION_TRIALS = 400
REPETITIONS_PER_BATCH = 8

# Deletion, substitution and insertion, each encoded as the number of symbols that replace the original one.
_EDIT_KINDS = 0, 1, 2


def bucket_keys(strings: np.ndarray, repetitions: range) -> np.ndarray:
    """Return one LSH key per repetition (row) and string (column). Each repetition has its own walk and sample."""
    length = strings.shape[1]
    # A walk advances every other step on average, so it reaches the end after about this many steps.
    num_steps = 2 * length
    repetition_ids = np.array(repetitions)
    sampled = (
        hash_columns(
            repetition_ids,
            np.arange(num_steps, num_steps + SAMPLED_COORDINATES)[:, None],
        )
        % num_steps
    )

    # A walk can stop after its last sample. Sort longest first so that the active walks are always the leading rows.
    order = np.argsort(num_steps - sampled.max(axis=0), kind="stable")
    multipliers = hash_columns(np.arange(num_steps)[:, None], repetition_ids[order]) | 1
    sampled = sampled[:, order]
    is_sampled = (sampled == np.arange(num_steps)[:, None, None]).any(axis=1)
    active_counts = (sampled.max(axis=0) >= np.arange(num_steps)[:, None]).sum(axis=1)

    # Walks wrap around at the end of the string so that every sample carries information.
    symbols = np.tile(strings, 2).ravel()
    positions = np.tile(np.arange(len(strings)) * num_steps, (len(order), 1))
    keys = multipliers[-1, :, None].repeat(len(strings), axis=1)
    for multiplier, sampled_rows, num_active in zip(
        multipliers, map(np.flatnonzero, is_sampled), active_counts
    ):
        hashes = symbols[positions[:num_active]]
        hashes *= multiplier[:num_active, None]
        keys[sampled_rows] += hashes[sampled_rows]
        hashes >>= 63
        positions[:num_active] += hashes.view(np.int64)
    return keys[np.argsort(order)]


def estimate_repetitions(length: int, num_edits: int, recall: float) -> int:
    """Estimate the repetitions needed to match a string to a copy with ``num_edits`` edits at the target ``recall``.

    Random strings are simulated for each of the ``_edit_patterns``, and each pattern must stay within half the allowed
    miss rate as a margin for sampling error. A copy matches if the window aligned to its start or end shares a key.
    """
    rng = np.random.default_rng(length)
    windows = np.concatenate(list(_edit_patterns(length, num_edits, rng)))
    symbols = rng.integers(1 << 64, size=(len(windows), 4 * length), dtype=np.uint64)
    edited = np.take_along_axis(symbols[:, None], windows, axis=2)
    strings = np.concatenate([symbols[:, None, :length], edited], axis=1)
    unmatched = np.arange(len(windows))
    for num_repetitions in count(REPETITIONS_PER_BATCH, REPETITIONS_PER_BATCH):
        keys = bucket_keys(
            strings[unmatched].reshape(-1, length),
            range(num_repetitions - REPETITIONS_PER_BATCH, num_repetitions),
        )
        keys = keys.reshape(len(keys), len(unmatched), -1)
        unmatched = unmatched[(keys[..., 1:] != keys[..., :1]).all(axis=(0, 2))]
        if (
            np.bincount(unmatched // CALIBRATION_TRIALS).max(initial=0)
            <= CALIBRATION_TRIALS * (1 - recall) / 2
        ):
            return num_repetitions


def _edit_patterns(
    length: int, num_edits: int, rng: np.random.Generator
) -> Iterator[list]:
    """Yield the trials' ``_edited_windows`` per pattern: random edits, then each edit kind evenly spaced or contiguous."""
    yield [
        _edited_windows(
            length,
            rng.permutation(length)[:num_edits],
            rng.choice(_EDIT_KINDS, num_edits),
        )
        for _ in range(CALIBRATION_TRIALS)
    ]
    evenly_spaced = [(2 * i + 1) * length // (2 * num_edits) for i in range(num_edits)]
    runs = [
        range(start, start + num_edits)
        for start in np.linspace(0, length - num_edits, 5, dtype=int)
    ]
    for positions, kind in product([evenly_spaced, *runs], _EDIT_KINDS):
        yield [
            _edited_windows(length, positions, [kind] * num_edits)
        ] * CALIBRATION_TRIALS


def _edited_windows(
    length: int, positions: Sequence[int], kinds: Sequence[int]
) -> np.ndarray:
    """Return an edited copy's start and end windows as indices into the original; those past its end are new symbols."""
    edited = list(range(length))
    for position, kind in sorted(zip(positions, kinds), reverse=True):
        edited[position : position + 1] = [length + position, position][:kind]
    padded = [*range(2 * length, 3 * length), *edited, *range(3 * length, 4 * length)]
    return np.array([padded[length : 2 * length], padded[-2 * length : -length]])
