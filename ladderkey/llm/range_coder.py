"""An adaptive context-mixing range coder for token ids.

Four predictors share the coder's range: the id that last followed the previous two ids (order 2), the id that last
followed the previous one (order 1), the frequencies of the block so far (order 0), and a uniform distribution over
the vocabulary. Their mixing weights are learned within the block, separately for each *state*: which of the two
contexts have been seen recently. An id is coded in the subrange of the highest order that predicts it.

The model is reset for every block, so blocks can be decoded independently. This also allows vectorizing across the
blocks of a file, with one NumPy array lane per block. The decoder updates its model id by id; the encoder has all
ids up front and computes the same predictions faster by sorting. The output depends on integer arithmetic only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ladderkey.llm.arrays import RaggedArray, lengths_to_offsets

BLOCK_IDS = 2048
ID_BITS = 20

ORDER_2, ORDER_1, ORDER_0, UNSEEN = range(4)
_NUM_STATES = 4
# Frequencies and weights are recomputed after this many ids, and then each time the count doubles.
_FIRST_UPDATE_STEP = 16
_LANES_IN_CACHE = 32

_PROBABILITY_BITS = 26
_WORD_BITS = 32
_MIN_RANGE = 1 << 30
_WORD_MASK = (1 << _WORD_BITS) - 1
# Contexts are hashed with an odd multiplier; the top bits select a slot, and the next bits detect collisions.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLOT_BITS = 8
_EMPTY_SLOT = (1 << ID_BITS) - 1


def encode(ids: np.ndarray, vocabulary: int) -> RaggedArray:
    """Encode each block of ``BLOCK_IDS`` ids as 32-bit words. Requires id < ``vocabulary`` < 2^20 for every id."""
    lanes = -(-len(ids) // BLOCK_IDS)
    steps = min(len(ids), BLOCK_IDS)
    blocks = np.zeros((lanes, steps), np.uint32)
    blocks.ravel()[: len(ids)] = ids
    starts, sizes = np.empty((2, steps, lanes), np.uint32)
    for first_lane in range(0, lanes, _LANES_IN_CACHE):
        batch = slice(first_lane, first_lane + _LANES_IN_CACHE)
        starts.T[batch], sizes.T[batch] = _intervals(blocks[batch], vocabulary)

    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, _MIN_RANGE << _WORD_BITS)
    sums = np.zeros((steps + 2) * lanes, np.int64)
    write_pos = np.arange(lanes)
    for start, size in zip(starts, sizes):
        width >>= _PROBABILITY_BITS
        low += width * start
        width *= size
        (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
        flush_pos = write_pos[renorm_lanes]
        sums[flush_pos], low[renorm_lanes], write_pos[renorm_lanes] = (
            low[renorm_lanes],
            0,
            flush_pos + lanes,
        )
        width[renorm_lanes] <<= _WORD_BITS
    sums[write_pos] = low
    lengths = write_pos // lanes + 2
    by_lane = sums.reshape(-1, lanes)[: lengths.max()].T
    return RaggedArray(
        _propagate_carries(by_lane[np.arange(lengths.max()) < lengths[:, None]]),
        lengths_to_offsets(lengths),
    )


def decode(words: RaggedArray, count: int, vocabulary: int) -> np.ndarray:
    """Decode ``count`` ids from consecutive blocks produced by ``encode``."""
    lanes = len(words.lengths)
    steps = min(count, BLOCK_IDS)
    blocks = np.zeros((lanes, steps), np.uint32)
    model = _ContextModel(lanes, vocabulary)
    read_pos = words.offsets[:-1] + 2
    code = (
        words.values[read_pos - 2].astype(np.int64) << _WORD_BITS
        | words.values[read_pos - 1]
    )
    width = np.full(lanes, _MIN_RANGE << _WORD_BITS)

    for segment in _update_intervals(steps):
        bases, units = _mixture_shares(model.wins, segment.start, vocabulary)
        upper_bounds = [bases[predictor:] for predictor in (ORDER_1, ORDER_0, UNSEEN)]
        order_0_table = _order_0_steps(blocks[:, : segment.start])
        lane_offsets = (1 + np.arange(lanes) * segment.start).astype(np.uint32)
        decoded = np.empty((segment.stop - segment.start, lanes), np.uint32)
        for next_ids in decoded:
            predictions, cells = model.predict()
            scale = width >> _PROBABILITY_BITS
            # Float division is several times faster than int64 division, and overestimates by at most one here.
            target = (code / scale + 0.001).astype(np.uint32)
            target -= target * scale > code
            missed = [
                (target >= base[cells]).astype(np.uint32) for base in upper_bounds
            ]
            cells += missed[ORDER_2] + missed[ORDER_1] + missed[ORDER_0]
            base, unit = bases[cells], units[cells]
            unit_index = (target - base) // unit
            entry = order_0_table.take(
                (lane_offsets + unit_index) * (missed[ORDER_1] - missed[ORDER_0])
            )
            interval = entry.astype(np.uint32)
            unseen_id = unit_index * missed[ORDER_0]
            predicted_id = predictions[ORDER_2] * (1 - missed[ORDER_2]) + predictions[
                ORDER_1
            ] * (missed[ORDER_2] - missed[ORDER_1])
            next_ids[:] = entry >> 32
            next_ids += unseen_id + predicted_id
            model.learn(next_ids, cells)

            code -= scale * (base + unit * ((interval >> 16) + unseen_id))
            width = scale * (unit * (interval & 0xFFFF))
            (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
            refill_pos = read_pos[renorm_lanes]
            code[renorm_lanes], read_pos[renorm_lanes] = (
                code[renorm_lanes] << _WORD_BITS | words.values[refill_pos],
                refill_pos + 1,
            )
            width[renorm_lanes] <<= _WORD_BITS
        blocks[:, segment] = decoded.T
    return blocks.ravel()[:count]


def _update_intervals(steps: int) -> Iterator[slice]:
    start = 0
    while start < steps:
        stop = min(max(2 * start, _FIRST_UPDATE_STEP), steps)
        yield slice(start, stop)
        start = stop


def _mixture_shares(
    hits: np.ndarray, num_seen: int, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subrange start and unit size of each (lane, state, predictor) *cell*, weighted by its ``hits``.

    Orders 2 and 1 span one unit each, order 0 spans ``num_seen`` units, and the uniform predictor one per id.
    """
    num_units = np.array([1, 1, max(num_seen, 1), vocabulary])
    hits = hits.reshape(-1, 4).astype(np.int64)
    unit = 1 + hits * ((1 << _PROBABILITY_BITS) - num_units.sum()) // (
        hits.sum(axis=1, keepdims=True) * num_units
    )
    base = np.cumsum(unit * num_units, axis=1) - unit * num_units
    return base.ravel().astype(np.uint32), unit.ravel().astype(np.uint32)


def _order_1_hash(ids: np.ndarray) -> np.ndarray:
    return ids * _HASH_MULTIPLIER


def _order_2_hash(prev_order_1_hash: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return ((prev_order_1_hash >> 15 ^ prev_order_1_hash) + ids) * _HASH_MULTIPLIER


def _slots_and_checks(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split context hashes into slot indices and check bits.

    A slot stores check bits and an id. If the check bits do not match, it reads as an out-of-vocabulary id.
    """
    return contexts >> (32 - _SLOT_BITS), contexts >> (ID_BITS - _SLOT_BITS) << ID_BITS


def _state_cell_offsets(predictions: np.ndarray, vocabulary: int) -> np.ndarray:
    """Return the offset, within its lane, of the first cell of the state selected by ``predictions``."""
    is_valid = (predictions < vocabulary).view(np.uint8)
    return 8 * is_valid[ORDER_2] + 4 * is_valid[ORDER_1]


class _ContextModel:
    """The decoder's per-lane order-2 and order-1 hash tables and mixing weights."""

    def __init__(self, lanes: int, vocabulary: int):
        self._vocabulary = vocabulary
        self._contexts = np.zeros((2, lanes), np.uint32)
        # Interleave the tables for cache locality: the slots of a frequent context end up adjacent.
        self._successors = np.full(2 * lanes << _SLOT_BITS, _EMPTY_SLOT, np.uint32)
        self._tables = np.arange(2 * lanes, dtype=np.uint32)
        self._first_cells = np.arange(lanes) * _NUM_STATES * 4
        self.wins = np.ones(lanes * _NUM_STATES * 4, np.int16)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the order-2 and order-1 predictions, and the first cell of each lane's state."""
        slots, self._checks = _slots_and_checks(self._contexts)
        self._slots = (slots.ravel() * len(self._tables) + self._tables).astype(np.intp)
        predictions = self._successors[self._slots].reshape(2, -1) ^ self._checks
        return predictions, self._first_cells + _state_cell_offsets(
            predictions, self._vocabulary
        )

    def learn(self, ids: np.ndarray, cells: np.ndarray) -> None:
        """Update the model with the decoded ids and the cells in which they were coded."""
        self._checks |= ids
        self._successors[self._slots] = self._checks.ravel()
        self.wins[cells] += 1
        self._contexts[ORDER_2] = _order_2_hash(self._contexts[ORDER_1], ids)
        self._contexts[ORDER_1] = _order_1_hash(ids)


def _order_0_steps(history: np.ndarray) -> np.ndarray:
    """Build the order-0 lookup table, lane by lane. Each unit's entry packs its id, cumulative count and count.

    The first entry is a sentinel for the other predictors, with a cumulative count of 0 and a count of 1.
    """
    sorted_ids = np.sort(history, axis=1)
    run_starts = np.flatnonzero(_is_run_start(sorted_ids))
    counts = np.diff(run_starts, append=sorted_ids.size)
    cum_counts = run_starts.astype(np.uint32) % max(history.shape[1], 1)
    entries = (
        sorted_ids.ravel()[run_starts].astype(np.int64) << 32
        | cum_counts << 16
        | counts
    )
    return np.repeat(np.append(1, entries), np.append(1, counts))


def _intervals(blocks: np.ndarray, vocabulary: int) -> np.ndarray:
    """Compute the start and size of each id's coding interval for a batch of lanes, matching the decoder."""
    lane = np.arange(len(blocks), dtype=np.uint32)[:, None]
    predictions = _predict_ids(blocks)
    missed_order_2 = blocks != predictions[ORDER_2]
    missed_both = missed_order_2 & (blocks != predictions[ORDER_1])
    cells_if_seen = lane * _NUM_STATES * 4 + (
        _state_cell_offsets(predictions, vocabulary) + missed_order_2 + missed_both
    )
    sorted_ids, sort_indices = _sort_lanes(blocks)
    symbols = np.empty(blocks.shape, np.intp)
    symbols.ravel()[sort_indices] = np.cumsum(_is_run_start(sorted_ids))

    hits = np.ones(len(blocks) * _NUM_STATES * 4, np.int64)
    counts = np.zeros(symbols.max() + 1, np.uint32)
    starts, sizes = intervals = np.empty((2, *blocks.shape), np.uint32)
    for segment in _update_intervals(blocks.shape[1]):
        bases, units = _mixture_shares(hits, segment.start, vocabulary)
        symbol = symbols[:, segment].copy()
        missed = missed_both[:, segment].astype(np.uint32)
        count = counts.take(symbol) * missed
        is_order_0 = (count > 0).astype(np.uint32)
        cum_counts = (np.cumsum(counts, dtype=np.uint32) - counts).take(
            symbol
        ) - lane * segment.start
        is_unseen = missed - is_order_0
        cells = (cells_if_seen[:, segment] + is_unseen).astype(np.intp)
        unit = units.take(cells)
        starts[:, segment] = bases.take(cells) + unit * (
            cum_counts * is_order_0 + blocks[:, segment] * is_unseen
        )
        sizes[:, segment] = unit * (count + 1 - is_order_0)
        if segment.stop < blocks.shape[1]:
            hits += np.bincount(cells.ravel(), minlength=len(hits))
            counts += np.bincount(symbol.ravel(), minlength=len(counts)).astype(
                np.uint32
            )
    return intervals


def _predict_ids(blocks: np.ndarray) -> np.ndarray:
    """Compute the ``_ContextModel`` predictions for all steps: each step reads the last value written to its slot."""
    contexts = np.zeros((2, *blocks.shape), np.uint32)
    contexts[ORDER_1, :, 1:] = _order_1_hash(blocks[:, :-1])
    contexts[ORDER_2, :, 1:] = _order_2_hash(contexts[ORDER_1, :, :-1], blocks[:, :-1])
    slots, checks = _slots_and_checks(contexts)
    sorted_slots, sort_indices = _sort_lanes(slots.reshape(-1, blocks.shape[1]))
    prev_entries = np.roll((checks | blocks).ravel()[sort_indices], 1)
    prev_entries[np.flatnonzero(_is_run_start(sorted_slots))] = _EMPTY_SLOT
    slot_entries = np.empty_like(checks)
    slot_entries.ravel()[sort_indices] = prev_entries
    return slot_entries ^ checks


def _sort_lanes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort each row and return the sorted values with their original flat indices."""
    step_bits, (lanes, steps) = 32 - ID_BITS, values.shape
    keys = values << step_bits | np.arange(steps, dtype=np.uint32)
    keys.sort(axis=1)
    sort_indices = (keys & (1 << step_bits) - 1) + np.arange(lanes, dtype=np.uint32)[
        :, None
    ] * steps
    return keys >> step_bits, sort_indices.ravel().astype(np.intp)


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(sorted_values.shape, bool)
    is_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
    return is_start


def _propagate_carries(sums: np.ndarray) -> np.ndarray:
    """Add two-word sums that overlap by one word, propagating carries. Carries never cross a block boundary."""
    words = sums >> _WORD_BITS
    words[1:] += sums[:-1] & _WORD_MASK
    (overflowing,) = (words > _WORD_MASK).nonzero()
    while len(overflowing):
        words[overflowing] &= _WORD_MASK
        words[overflowing - 1] += 1
        overflowing = overflowing[words[overflowing - 1] > _WORD_MASK] - 1
    return words.astype("<u4")
