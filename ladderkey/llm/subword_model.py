"""A binary text classifier that feeds averaged character n-gram embeddings into a linear softmax layer.

This is the model of Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with the hashed
subwords of Bojanowski et al. (2017). A misspelled word keeps most of its n-grams, so its embedding stays similar.

Only one word in hundreds may be predictive, while every text has rare n-grams that the model could overfit to.
Every n-gram has an embedding, but its learning rate is scaled by the evidence of its association with a label.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderkey.llm import arrays
from ladderkey.llm.arrays import RaggedArray, lengths_to_offsets

GRAM_LENGTHS = 3, 4, 5, 6
BUCKET_BITS = 20
DIMENSIONS = 8
# Every bag is padded with this many zero vectors, so that a single n-gram cannot dominate a very short text.
BAG_PADDING = 200

EPOCHS = 200
LEARNING_RATE = 1.0
BIAS_LEARNING_RATE = 0.05
# Regularization strength for each n-gram's contribution to the margin, relative to the summed loss of all texts.
SPARSITY = 2e-4
# Likelihood-ratio statistic at which a vector gets the full learning rate; one bucket in a million hits it by chance.
# If there are too few texts for any bucket to reach it, the highest statistic is used instead.
FULL_EVIDENCE = 25.0
# Vectors are updated in batches of this size, which keeps the working arrays in the CPU cache.
UPDATE_ROWS = 1 << 12
CHUNK_BYTES = 1 << 16

_GAP = ord(" ")
_PUNCTUATION_TO_GAP = bytes(
    byte if in_word else _GAP for byte, in_word in enumerate(arrays.ALPHANUMERIC)
)
_MULTIPLIER = np.uint32(0x9E3779B1)


class SubwordModel(NamedTuple):
    """The embedding ``vectors`` of the listed n-gram ``buckets`` (all others are zero) and the softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def folded(self) -> SubwordModel:
        """Return a smaller model with the same predictions by reducing each vector to its margin contribution."""
        bucket_margins = self.vectors @ (self.weights[:, 1:] - self.weights[:, :1])
        return self._replace(
            vectors=bucket_margins.astype(np.float32), weights=np.array([[0.0, 1.0]])
        )

    def to_bytes(self) -> bytes:
        """Serialize the model in ``.npz`` format."""
        content = io.BytesIO()
        np.savez(content, **self._asdict())
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> SubwordModel:
        """Deserialize a model produced by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text, scored without truncation."""
        # Averaging commutes with the linear layer, so only each n-gram's margin contribution is needed.
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        means = [
            np.add.reduceat(
                margins.take(bag.buckets).sum(axis=0, dtype=float), bag.starts
            )
            / bag.sizes()
            for bag in _iter_ngram_bags(texts)
        ]
        return _softmax_of_margin(
            np.concatenate([[], *means]) + self.bias[1] - self.bias[0]
        )


class _NgramBags(NamedTuple):
    """N-gram buckets for a batch of texts, by length (row) and position (column); 0 if the n-gram spans two words."""

    buckets: np.ndarray
    starts: np.ndarray
    first_text: int

    def sizes(self) -> np.ndarray:
        return (
            np.add.reduceat(np.count_nonzero(self.buckets, axis=0), self.starts)
            + BAG_PADDING
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs as two parallel arrays."""
        text_idx = np.repeat(
            np.arange(len(self.starts)),
            np.diff(self.starts, append=self.buckets.shape[1]),
        )
        pairs = np.sort((text_idx << BUCKET_BITS | self.buckets)[self.buckets > 0])
        pairs = pairs[arrays.run_bounds(pairs)[:-1]]
        return (pairs >> BUCKET_BITS) + self.first_text, pairs & (1 << BUCKET_BITS) - 1


class _NgramFrequencies:
    """Relative frequencies of ``buckets`` in each text's bag, as two sparse factors: texts by words, words by buckets.

    No n-gram spans two words, so the n-grams of a word are stored and summed once, however many texts use it.
    """

    def __init__(self, texts: pa.Array, buckets: np.ndarray):
        chunks = [_word_counts(texts[rows]) for rows in arrays.chunk_slices(texts)]
        encoded = pa.concat_arrays([words for words, _ in chunks]).dictionary_encode()
        self._word_count = len(encoded.dictionary)
        self._bucket_count = len(buckets)
        bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_index[buckets] = np.arange(len(buckets))

        self._blocks, ngram_counts = [], []
        for bags in _iter_ngram_bags(encoded.dictionary):
            bucket_idx = bucket_to_index[bags.buckets.T]
            lengths = np.add.reduceat((bucket_idx >= 0).sum(axis=1), bags.starts)
            (words,) = lengths.nonzero()
            self._blocks.append(
                (
                    words + bags.first_text,
                    RaggedArray(
                        bucket_idx[bucket_idx >= 0], lengths_to_offsets(lengths[words])
                    ),
                )
            )
            ngram_counts.append(bags.sizes() - BAG_PADDING)

        self._batches = []
        ngram_counts = np.concatenate(ngram_counts)
        vocab_ids_by_chunk = np.split(
            encoded.indices.to_numpy(), np.cumsum([len(words) for words, _ in chunks])
        )
        for rows, (_, (text_idx, word_idx, counts)), vocab_ids in zip(
            arrays.chunk_slices(texts), chunks, vocab_ids_by_chunk
        ):
            sizes = (
                np.bincount(
                    text_idx,
                    counts * ngram_counts[vocab_ids[word_idx]],
                    rows.stop - rows.start,
                )
                + BAG_PADDING
            )
            self._batches.append(
                (rows, text_idx, vocab_ids[word_idx], counts / sizes[text_idx])
            )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's bag."""
        word_sums = np.zeros(self._word_count, bucket_values.dtype)
        for words, bucket_idx in self._blocks:
            word_sums[words] = np.add.reduceat(
                bucket_values.take(bucket_idx.values), bucket_idx.offsets[:-1]
            )
        return np.concatenate(
            [
                np.bincount(
                    text_idx,
                    word_sums.take(word_idx) * frequency,
                    rows.stop - rows.start,
                )
                for rows, text_idx, word_idx, frequency in self._batches
            ]
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``text_values`` for each bucket, weighted by its relative frequency in each bag."""
        word_sums = np.zeros(self._word_count)
        for rows, text_idx, word_idx, frequency in self._batches:
            np.add.at(word_sums, word_idx, text_values[rows].take(text_idx) * frequency)
        bucket_sums = np.zeros(self._bucket_count)
        for words, bucket_idx in self._blocks:
            np.add.at(
                bucket_sums,
                bucket_idx.values,
                word_sums[words].repeat(bucket_idx.lengths),
            )
        return bucket_sums


def train(texts: pa.Array, labels: np.ndarray, importance: np.ndarray) -> SubwordModel:
    """Fit embeddings and softmax jointly with Adam, on the cross entropy of 0/1 ``labels`` weighted by ``importance``.

    With empty or single-class input, every prediction is close to the positive rate, or 0 if there are no positives.
    """
    buckets, lr_scales = _bucket_learning_rates(texts, labels)
    importance = importance / max(importance.sum(), 1e-300)
    positive_rate = np.clip(importance @ labels, 1e-6, 1 - 1e-6)
    weights = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
    vectors = np.zeros((len(buckets), DIMENSIONS), np.float32)
    model = SubwordModel(
        buckets, vectors, weights, np.log([1 - positive_rate, positive_rate])
    )
    if not len(buckets):
        return model

    frequencies = _NgramFrequencies(texts, buckets)
    vector_optimizer = _AdamOptimizer(model.vectors, LEARNING_RATE * lr_scales)
    weight_optimizer = _AdamOptimizer(model.weights, LEARNING_RATE)
    bias_optimizer = _AdamOptimizer(model.bias[None], BIAS_LEARNING_RATE)
    contrast = np.array([-1.0, 1.0])
    for _ in range(EPOCHS):
        direction = (model.weights @ contrast).astype(np.float32)
        bucket_margins = model.vectors @ direction
        margin = frequencies.means(bucket_margins) + model.bias @ contrast
        error = (_softmax_of_margin(margin) - labels) * importance
        bucket_grads = frequencies.spread(error).astype(np.float32) + SPARSITY / len(
            labels
        ) * np.tanh(bucket_margins)
        weight_optimizer.step(bucket_grads @ model.vectors, contrast)
        vector_optimizer.step(bucket_grads, direction)
        bias_optimizer.step(error.sum(keepdims=True), contrast)
    return model


class _AdamOptimizer:
    """Adam optimizer that updates one matrix in place, with a scalar or per-row learning rate."""

    def __init__(self, parameter: np.ndarray, learning_rate: np.ndarray | float):
        self._parameter = parameter
        self._rate = np.full(len(parameter), learning_rate, parameter.dtype)
        self._mean = np.zeros_like(parameter)
        self._square = np.zeros_like(parameter)
        self._steps = 0

    def step(self, row_factor: np.ndarray, column_factor: np.ndarray) -> None:
        """Apply one update. The gradient is the outer product of the two factors and is never fully materialized."""
        self._steps += 1
        for start in range(0, len(row_factor), UPDATE_ROWS):
            rows = slice(start, start + UPDATE_ROWS)
            gradient = np.outer(row_factor[rows], column_factor)
            self._mean[rows] = mean = 0.9 * self._mean[rows] + 0.1 * gradient
            self._square[rows] = mean_square = (
                0.99 * self._square[rows] + 0.01 * gradient**2
            )
            mean = mean / (1 - 0.9**self._steps)
            mean_square = mean_square / (1 - 0.99**self._steps)
            self._parameter[rows] -= (
                self._rate[rows, None] * mean / (np.sqrt(mean_square) + 1e-12)
            )


def _softmax_of_margin(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _word_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and a sparse count matrix as three rows: text index, word index and count."""
    words = [
        text.translate(_PUNCTUATION_TO_GAP).lower().split()
        for text in texts.to_pylist()
    ]
    word_lists = pa.array(words, pa.list_(pa.binary()))
    encoded = word_lists.flatten().dictionary_encode()
    pair_keys = (
        pc.list_parent_indices(word_lists).to_numpy() << 32 | encoded.indices.to_numpy()
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return encoded.dictionary, np.array(
        [pair_keys >> 32, pair_keys & (1 << 32) - 1, counts], np.int32
    )


def _iter_ngram_bags(texts: pa.Array) -> Iterator[_NgramBags]:
    """Yield n-gram bags per chunk. Text is case-folded and split on ASCII punctuation; spaces mark word boundaries."""
    for rows in arrays.chunk_slices(texts, CHUNK_BYTES):
        cleaned = (
            text.translate(_PUNCTUATION_TO_GAP) for text in texts[rows].to_pylist()
        )
        normalized = [text.decode(errors="replace").casefold() for text in cleaned]
        characters = np.frombuffer(
            f" {' '.join(normalized)}{' ' * max(GRAM_LENGTHS)}".encode("utf-32-le"),
            "<u4",
        )
        offsets = arrays.lengths_to_offsets([len(text) + 1 for text in normalized])
        count, in_word = offsets[-1], characters != _GAP
        hashes = characters[:count] * _MULTIPLIER
        is_single_word = np.ones(count, bool)
        by_length = []
        for last in range(1, max(GRAM_LENGTHS)):
            hashes = (
                (hashes >> 15 ^ hashes) + characters[last : last + count]
            ) * _MULTIPLIER
            if last + 1 in GRAM_LENGTHS:
                by_length.append((hashes >> (32 - BUCKET_BITS)) * is_single_word)
            is_single_word &= in_word[last : last + count]
        yield _NgramBags(np.stack(by_length), offsets[:-1], rows.start)


def _bucket_learning_rates(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted observed buckets and their learning rate multipliers, from a G-test on distinct text counts."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for label in (0, 1):
        for bags in _iter_ngram_bags(texts.filter(labels == label).unique()):
            np.add.at(doc_freqs[label], bags.pairs()[1], np.int32(1))
    (seen_buckets,) = doc_freqs.any(axis=0).nonzero()
    observed = doc_freqs[:, seen_buckets]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-300))
    ).sum(axis=0)
    threshold = min(FULL_EVIDENCE, g_statistic.max(initial=1))
    return seen_buckets.astype(np.int32), np.minimum(g_statistic / threshold, 1) ** 4
