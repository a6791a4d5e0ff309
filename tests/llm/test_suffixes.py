"""Test duplicate span removal against a brute-force sliding-window lookup."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptime.llm import exchange, queries, string_runs, suffixes
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    read_table_rows,
    id_order,
    make_edge_case_rows,
    generate_text,
)


def brute_force(rows, window=50):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded_rows, key=lambda row: id_order(row[0])):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] != doc_id:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [a for a, _ in spans],
                [b for _, b in spans],
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, window=50):
    result_df = suffixes.remove_duplicate_spans(
        make_documents_df(spark, rows, clashing=True), window
    )
    assert collect_sorted_rows(result_df.drop("text")) == collect_sorted_rows(
        brute_force(rows, window)
    )


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, f"({passage[:49]})")]
    rows += [(4, passage[:25]), (5, passage[25:])]
    result_df = suffixes.remove_duplicate_spans(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, "[]"),
        *rows[2:],
    ]


def test_edge_case_rows_and_periodic_texts_match_brute_force(spark):
    periodic_texts = [
        "a" * 49,
        "a" * 50,
        "b" + "a" * 500,
        "ab" * 200,
        "ba" * 30 + "c",
        "\0" * 80,
    ]
    periodic_texts += ["\0" * 60 + "x", "word " * 300, f"xx {'word ' * 9}y"]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + list(enumerate(periodic_texts))
    )


@pytest.mark.parametrize("window", [17, 50, 120])
def test_texts_with_shared_substrings_match_brute_force(
    spark, many_parts, monkeypatch, window
):
    monkeypatch.setattr(suffixes, "_MAX_RANGES", 9)
    rng = random.Random(window)
    source_text = "".join(rng.choices("aé", k=20_000))
    fragments = [
        source_text[offset : offset + rng.randrange(150)]
        for offset in rng.choices(range(20_000), k=900)
    ]
    texts = ["".join(fragments[start : start + 3]) for start in range(0, 900, 3)]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(1000), 300), texts)), window
    )


def test_skewed_seed_is_split_across_range_partitions(spark):
    rows = [
        (n, f"{n * 7919 % 400:03d}{generate_text(5, 20)[:44]}{n * 31 % 400:03d}")
        for n in range(900)
    ]
    keyed_df = make_documents_df(spark, rows).selectExpr(
        "doc_id AS doc", "0L AS variant", "text"
    )
    partitioner = suffixes._build_range_partitioner(
        keyed_df, exchange.compute_corpus_stats(keyed_df)._replace(parts=8), 50
    )
    assert len(partitioner.crowded) and len(set(partitioner.splitters)) == 7
    assert_matches_brute_force(spark, rows)


def test_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, "short"), (2, "short"), (3, None)])


def test_query_matches_brute_force(spark, given_data):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, kept_bytes in brute_force(
            read_table_rows(given_data)
        )
    ]
    assert collect_sorted_rows(
        queries.suffix_dedup(spark, given_data)
    ) == collect_sorted_rows(expected)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(1, 400), min_size=1, max_size=12),
    st.integers(2, 9),
    st.integers(0),
)
def test_front_coded_runs_merge_in_sorted_order_with_correct_lcps(
    run_lengths, fan_in, seed
):
    rng = np.random.default_rng(seed)
    runs = [rng.integers(0, 3, (length, 6), np.uint8) for length in run_lengths]
    runs = [run[np.argsort(string_runs.as_sort_keys(run))] for run in runs]
    strings = np.vstack(runs)
    lcps = np.concatenate([string_runs.adjacent_lcps(run) for run in runs])
    lengths = np.array([len(bytes(row).rstrip(b"\0")) for row in strings])
    tails = string_runs.front_encode(strings, lcps, lengths)
    assert np.array_equal(string_runs.front_decode(tails, lcps, lengths, 6), strings)

    order, merged_lcps = string_runs.merge_runs(
        strings, lcps, np.array(run_lengths), fan_in
    )
    expected = sorted(map(bytes, strings))
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == expected
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert merged_lcps.tolist() == [0, *expected_lcps]
