"""Test that BPE encoding matches tiktoken and decoding restores the original text."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken

from hoptime.llm import bpe, queries
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    read_table_rows,
    make_edge_case_rows,
    table,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")


def generate_edge_case_texts():
    """Generate random texts that exercise the split pattern's boundary cases."""
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200b",
        "  ",
        " \n ",
    ]
    fragments += [
        *"'sStdm1٣½.!@[`{éЖ語🙂\u0301\x7f",
        "'ll",
        "re",
        "ve",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    rows = make_edge_case_rows() + list(enumerate(generate_edge_case_texts()))
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows, clashing=True), tokenizer), tokenizer
    )
    expected = [(doc_id, expected_ids(text), text or "") for doc_id, text in rows]
    assert collect_sorted_rows(
        decoded_df, "doc_id", "ids", "text"
    ) == collect_sorted_rows(expected)


def test_unicode_splitting_matches_tiktoken(spark, tokenizer, expected_ids):
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[start::50])
        for start in range(50)
    ]
    encoded_df = bpe.encode(make_documents_df(spark, list(enumerate(texts))), tokenizer)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        list(enumerate(map(expected_ids, texts)))
    )


def test_offsets_match_underlying_tokenizer(spark, tokenizer):
    texts = ["", *generate_edge_case_texts()[:200]]
    encoded_df = bpe.encode(
        make_documents_df(spark, list(enumerate(texts))), tokenizer, offsets=True
    )
    for doc_id, _, starts, ends in collect_sorted_rows(encoded_df):
        assert list(zip(starts, ends)) == tokenizer.encode(texts[doc_id]).offsets


def test_decode_handles_partial_characters_and_unknown_ids(
    spark, tokenizer, expected_ids
):
    ids = expected_ids("𓀀")
    assert len(ids) > 1
    rows = [(1, ids), (2, ids[:1]), (3, [None, -1, 10**6]), (4, None)]
    decoded_df = bpe.decode(
        table(spark, "doc_id bigint, ids array<int>", rows), tokenizer
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, "𓀀"),
        (2, "\ufffd"),
        (3, "\ufffd" * 3),
        (4, ""),
    ]
    assert "𓀀".encode().startswith(
        collect_sorted_rows(decoded_df.filter("doc_id = 2"), "bytes")[0][0]
    )


def test_empty_input(spark, tokenizer):
    assert bpe.round_trip(make_documents_df(spark, []), tokenizer).isEmpty()


def test_query_matches_tiktoken(spark, given_data, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_table_rows(given_data)
    ]
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, given_data)
    ) == collect_sorted_rows(expected)
