"""Word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hoptime.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        spellings: The distinct words, as bytes.
        codes: All words in order, as indices into `spellings`.
        offsets: The start and end offsets of each text in `codes`.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        vocabulary = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return self.spelling_hashes()[self.codes]


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace."""
    return _split_words(pc.ascii_lower(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercased runs of Unicode letters and digits. Texts must be valid UTF-8."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = flatten_bytes(normalized)
    return _split_words(
        binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )


def _split_words(texts: pa.Array) -> Words:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return Words(
        vocabulary,
        codes[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes)


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every `width`-word shingle, including duplicates.

    A text with fewer words yields one shingle of all its words. A text with no words yields none.
    """
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + width * len(lengths), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return window_hashes(padded, width)[concat_ranges(starts, counts)], parent_indices(
        counts
    )
