"""Lempel-Ziv phrase fingerprints for estimating the overlap between two texts' compression dictionaries.

Each text is parsed with LZ78 into the shortest previously unseen phrases, and the smallest phrase hashes form its
fingerprint (a bottom-k sketch). Comparing fingerprints estimates the Jaccard similarity of the dictionaries (Raff and
Nicholas, "An Alternative to NCD for Large Sequences", 2017). Unrelated texts in the same language share short
phrases, so they score around 0.2 rather than 0. Both column functions are row-wise and require no shuffle.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ladderkey.llm.arrays import mix64
from ladderkey.llm.frames import utf8_bytes

SIGNATURE_HASHES = 128
_HASH_DTYPE = np.dtype("<u4")


def phrase_fingerprint(text: str | Column, size: int = SIGNATURE_HASHES) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes as binary. Null or empty text gives an empty fingerprint.

    The result depends only on the text, so duplicate rows get identical fingerprints, other columns cannot conflict,
    and empty input gives empty output. Long texts are parsed in full, using task memory of about 20 times their size.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_signature(text.as_py().decode(errors="replace"), size) for text in texts],
            pa.binary(),
        )

    return arrow_udf(compute_signatures, "binary")(utf8_bytes(text))


def fingerprint_similarity(
    left: str | Column, right: str | Column, size: int = SIGNATURE_HASHES
) -> Column:
    """Estimate Jaccard similarity from fingerprints built with ``size``. Equal ones score 1; null counts as empty."""

    def compute_similarities(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        pairs = zip(left_signatures.to_pylist(), right_signatures.to_pylist())
        return pa.array(
            [
                _signature_similarity(left or b"", right or b"", size)
                for left, right in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(compute_similarities, "double")(left, right)


def lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of ``text``, in which each phrase extends an earlier one by one character."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _signature(text: str, size: int) -> bytes:
    checksums = np.fromiter(
        map(zlib.crc32, map(str.encode, lz78_phrases(text))), np.int64
    )
    hashes = np.sort(mix64(checksums.view(np.uint64)).astype(_HASH_DTYPE))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])[:size].tobytes()


def _signature_similarity(left: bytes, right: bytes, size: int) -> float:
    if left == right:
        return 1.0
    signatures = [np.frombuffer(signature, _HASH_DTYPE) for signature in (left, right)]
    merged = np.sort(np.concatenate(signatures))
    # A full signature may be truncated, so hashes above its maximum cannot be compared.
    for signature in signatures:
        if len(signature) >= size:
            merged = merged[merged <= signature[-1]]
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)
