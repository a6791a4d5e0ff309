"""Byte-level BPE encoding and decoding of Arrow batches with the `tokenizers` library.

The library operates on characters, so each byte is mapped to a printable character. Neither
encoding nor decoding shuffles, and a task holds only a few megabytes of text at a time.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from hoptime.llm.arrays import (
    BatchTransform,
    binary_array,
    split_batches,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from hoptime.llm.corpus import select_texts
from hoptime.sources.inputs import repartition_if_needed

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_CHUNK_CACHE_SIZE = 400_000

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def byte_characters() -> list[str]:
    """Return the byte-to-character table, remapping non-visible bytes to code points from 256."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file of base64 tokens and ranks, by default from TOKENIZER_DIR.

    Every split of a token into two vocabulary tokens becomes a merge with that token's rank.
    Pre-tokens already in the vocabulary skip merging. The tokenizer uses the library's byte-level
    pre-tokenizer and has no special tokens.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    byte_to_char = byte_characters()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes for each token id by inverting the byte table. Unused ids are null."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary())


def encode(docs: DataFrame, tokenizer: Tokenizer, offsets: bool = False) -> DataFrame:
    """Tokenize each row's full text and return its `doc_id` and token `ids`.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, regardless of `doc_id`, and other columns are ignored.

    Args:
        offsets: Also return each token's character offsets as `starts` and `ends`. If a character
            is split across tokens, each of their spans includes it.
    """
    schema = _ENCODED_SCHEMA + offsets * ", starts array<int>, ends array<int>"
    return filter_valid_texts(docs).mapInArrow(
        batch_encoder(tokenizer, offsets), schema
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode token ids and return `doc_id`, `ids`, `bytes` and `text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A truncated character is preserved in `bytes` and becomes U+FFFD in `text`. A null or unknown id
    becomes U+FFFD in both, and a null list decodes to an empty string.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return _with_decoded_text(ids_df, batch_decoder(tokenizer))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    encoder = batch_encoder(tokenizer)
    decoder = batch_decoder(tokenizer)
    return _with_decoded_text(
        filter_valid_texts(docs), lambda batches: decoder(encoder(batches))
    )


def filter_valid_texts(docs: DataFrame) -> DataFrame:
    """Prepare texts for `batch_encoder`, repartitioning if needed and replacing invalid UTF-8."""
    return repartition_if_needed(select_texts(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )


def batch_encoder(tokenizer: Tokenizer, offsets: bool = False) -> BatchTransform:
    """Return the Arrow batch transform for `encode`, which can be chained with others in a task."""
    token_sizes = pc.binary_length(token_bytes(tokenizer)).fill_null(0).to_numpy()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(tokenizer)
        for batch in split_batches(batches):
            data, text_offsets = flatten_bytes(batch["text"])
            ids, id_offsets = encoder.encode(data, text_offsets)
            columns = {"doc_id": batch["doc_id"], "ids": list_array(ids, id_offsets)}
            if offsets:
                text_starts = np.repeat(text_offsets[:-1], np.diff(id_offsets))
                starts, ends = _character_spans(data, token_sizes[ids], text_starts)
                columns["starts"] = list_array(starts, id_offsets)
                columns["ends"] = list_array(ends, id_offsets)
            yield pa.record_batch(columns)

    return encode_batches


def batch_decoder(tokenizer: Tokenizer) -> BatchTransform:
    """Return an Arrow batch transform that decodes `ids` and appends a `bytes` column."""
    vocab = token_bytes(tokenizer)
    bytes_by_id = pa.concat_arrays([vocab, pa.nulls(1, pa.binary())]).fill_null(
        "\ufffd".encode()
    )
    unk_id = len(vocab)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", 1 << 19):
            ids = batch["ids"].flatten().fill_null(unk_id).to_numpy()
            data, token_offsets = flatten_bytes(
                bytes_by_id.take(np.minimum(ids.view("u4"), unk_id))
            )
            id_offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield batch.append_column(
                "bytes", binary_array(data, token_offsets[id_offsets])
            )

    return decode_batches


def _with_decoded_text(df: DataFrame, transform: BatchTransform) -> DataFrame:
    decoded_df = df.mapInArrow(transform, f"{_ENCODED_SCHEMA}, bytes binary")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("bytes").cast("string"))
    )


class _ChunkEncoder:
    """Encoder that caches token ids per chunk and calls the tokenizer only on cache misses.

    Chunks are roughly words, which repeat often enough that caching saves 90% of the merge work.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.characters = "".join(byte_characters())
        self.known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        boundaries = _find_chunk_boundaries(data, text_offsets)
        dict_encoded = binary_array(data, boundaries).dictionary_encode()
        chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > _CHUNK_CACHE_SIZE:
            self.known = {
                chunk: self.known[chunk] for chunk in chunks if chunk in self.known
            }
        encoded_chunks = [
            self.known.get(chunk) or self._learn(chunk) for chunk in chunks
        ]
        packed_ids = pa.array(encoded_chunks, pa.large_binary())
        ids, chunk_offsets = flatten_bytes(packed_ids.take(dict_encoded.indices))
        return (
            ids.view(np.int32),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _learn(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if text.removeprefix(" ").isalpha():
            # A single word is already one pre-token, so it only needs byte-to-character mapping.
            tokens = self.merge(
                codecs.charmap_decode(chunk, "strict", self.characters)[0]
            )
        else:
            tokens = [
                token
                for pre_token, _ in self.split(text)
                for token in self.merge(pre_token)
            ]
        self.known[chunk] = ids = array("i", [token.id for token in tokens]).tobytes()
        return ids


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are pre-token boundaries regardless of the surrounding context.

    These occur between an ASCII letter and a following ASCII non-letter, and before a space or line
    feed that follows a non-whitespace character.
    """
    is_ascii = data < 0x80
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_non_space = data > 0x20
    maybe_unicode_space = np.logical_or.reduce(
        [data[:-1] == byte for byte in _WIDE_SPACE_BYTES]
    )
    ends_non_space[1:] &= is_ascii[1:] | ~maybe_unicode_space
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]) | (
        ends_non_space[:-1] & is_separator[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _character_spans(
    data: np.ndarray, sizes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of consecutive tokens, relative to their texts."""
    char_index = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    token_offsets = lengths_to_offsets(sizes)
    base = char_index[text_starts]
    return (
        char_index[token_offsets[:-1]] - base,
        char_index[token_offsets[1:] - 1] + 1 - base,
    )
