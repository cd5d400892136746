"""Tokenization with the ``tokenizers`` library, caching token ids per distinct word where that is safe."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from ladderkey.llm.arrays import RaggedArray, lengths_to_offsets, ranges, text_bytes

REMEMBERED_WORDS = 2_000_000

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))

# The preprocessing steps of a tokenizer that lowercases, drops whitespace and uses end-of-word markers.
_WORD_END_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def create_task_tokenizer(definition: str) -> TaskTokenizer:
    """Create the fastest tokenizer that gives exact results for this JSON tokenizer definition."""
    config = json.loads(definition)
    marks_word_ends = all(
        config.get(name) == step for name, step in _WORD_END_STEPS.items()
    )
    no_normalized_tokens = not any(
        token["normalized"] for token in config.get("added_tokens", ())
    )
    return (
        WordEndTokenizer if marks_word_ends and no_normalized_tokens else TaskTokenizer
    )(definition)


class TaskTokenizer:
    """Encodes whole texts without adding special tokens, producing exactly the same ids as the library."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _never_merges_words(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(
            re.escape(token.content) for token in added_tokens
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        if self._by_word:
            self._spelling = {
                ord(character): self._split(character)[0]
                for character in f" {_LATIN_LETTERS}"
            }
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        has_added_token = (
            self._added_tokens
            and pc.any(pc.match_substring_regex(texts, self._added_tokens)).as_py()
        )
        if self._by_word and not has_added_token and _is_utf8(texts):
            return self._encode_by_word(text_bytes(texts))
        encoded = [
            self._encode_whole(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), RaggedArray(
            np.zeros(0, np.uint32), np.zeros(1, np.int64)
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_by_word(self, texts: RaggedArray) -> RaggedArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        splits = _word_split_points(texts)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits.astype(np.int32), texts.values))
        )
        words = words.dictionary_encode()
        slots = self._numbers_of(words.dictionary)
        word_indices = words.indices.to_numpy()
        counts = self._ids.offsets[slots + 1] - self._ids.offsets[slots]
        lookup = RaggedArray(
            self._ids.values.take(ranges(self._ids.offsets[slots], counts)),
            lengths_to_offsets(counts),
        )
        counts = counts.take(word_indices)
        ids = lookup.values.take(ranges(lookup.offsets.take(word_indices), counts))
        return RaggedArray(
            ids, lengths_to_offsets(counts)[np.searchsorted(splits, texts.offsets)]
        )

    def _numbers_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache slot of each word, adding any uncached words to the cache."""
        positions = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        slots, (cache_hits,) = (
            np.full(len(distinct_words), -1),
            (positions >= 0).nonzero(),
        )
        slots[positions[cache_hits]] = cache_hits
        new_words = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        self._learn(new_words)
        return slots

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, using token byte lengths to recover the word boundaries."""
        tokenize = self._tokenizer.model.tokenize
        ids = np.array(
            [token.id for part in self._parts(words) for token in tokenize(part)],
            np.uint32,
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            np.cumsum(pc.binary_length(words).to_numpy()),
        )
        self._ids = RaggedArray(
            np.append(self._ids.values, ids),
            np.append(self._ids.offsets, len(self._ids.values) + ends),
        )
        self._words = pa.concat_arrays([self._words, words])

    def _parts(self, words: pa.Array) -> Iterator[str]:
        """Pre-tokenize words. Latin-letter words only need a character mapping, so they skip the slow pre-tokenizer."""
        latin_mask = pc.match_substring_regex(words, f"^ ?[{_LATIN_LETTERS}]+$")
        for word, is_latin in zip(
            np.asarray(words).tolist(), np.asarray(latin_mask).tolist()
        ):
            if is_latin:
                yield word.translate(self._spelling)
            else:
                yield from self._split(word)

    def _split(self, text: str) -> list[str]:
        return [
            part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class WordEndTokenizer(TaskTokenizer):
    """Tokenizer for ``_WORD_END_STEPS``. No step crosses ``_word_split_points``, so words can be cached here too."""

    def __init__(self, definition: str):
        super().__init__(definition)
        by_letter = {
            letter: self._split(self._tokenizer.normalizer.normalize_str(letter))
            for letter in _LATIN_LETTERS
        }
        self._spelling = {
            ord(letter): parts[0]
            for letter, parts in by_letter.items()
            if len(parts) == 1
        }
        self._by_word = True

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. Latin-letter words are character-mapped and passed straight to the model."""
        latin_mask = pc.match_substring_regex(
            words, f"^ ?[{''.join(map(chr, self._spelling))}]+$"
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [
                    token.id
                    for token in tokenize(word.lstrip().translate(self._spelling))
                ]
                if is_latin
                else encode(word, add_special_tokens=False).ids
            )
            for word, is_latin in zip(
                np.asarray(words).tolist(), np.asarray(latin_mask).tolist()
            )
        ]
        ends = len(self._ids.values) + np.cumsum(list(map(len, ids)), dtype=np.int64)
        values = np.append(
            self._ids.values, np.fromiter(chain.from_iterable(ids), np.uint32)
        )
        self._ids = RaggedArray(values, np.append(self._ids.offsets, ends))
        self._words = pa.concat_arrays([self._words, words])


def _never_merges_words(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, whose tokens cover every byte and never cross ``_word_split_points``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _word_split_points(texts: RaggedArray) -> np.ndarray:
    """Return the text boundaries and the byte offsets where the pre-tokenizer splits regardless of wider context."""
    data = texts.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    ends_visible = (data > ord(" ")) & (data < 0x7F)
    starts_visible = ends_visible.copy()
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    ends_letter = is_letter.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    # Two-byte characters from U+00C0 upward are never whitespace.
    ends_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[1:-1] |= ends_visible[:-1] & (is_newline[1:] | (data[1:] == ord(" ")))
    is_split[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & starts_visible[2:]
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True
