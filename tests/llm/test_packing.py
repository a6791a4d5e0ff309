"""Test best-fit decreasing packing and document reconstruction from packed sequences."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hoptime.llm import bpe, packing, queries
from hoptime.llm.corpus import read_table
from hoptime.llm.packing import PackingConfig
from tests.llm.support import collect_sorted_rows, table

ENCODED_SCHEMA = "doc_id bigint, ids array<int>, n_tokens string"


def segments(sequences_df, config):
    """Return (doc_id, offset, tokens) for each segment, validating position IDs and padding."""
    arrow_table = sequences_df.toArrow()
    segment_rows = []
    matrices = config.matrix(arrow_table["input_ids"]), config.matrix(
        arrow_table["position_ids"]
    )
    assert len(set(arrow_table["sequence_id"].to_pylist())) == len(arrow_table)
    for row, ids, positions in zip(arrow_table.to_pylist(), *matrices):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert set(ids[row["n_tokens"] :]) <= {config.pad_id}
        spans = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in spans:
            assert positions[start:end].tolist() == list(range(end - start))
            segment_rows.append((doc_id, offset, ids[start:end].tolist()))
    return collect_sorted_rows(segment_rows)


def split_into_chunks(rows, length):
    return collect_sorted_rows(
        [
            (doc_id, offset, ids[offset : offset + length])
            for doc_id, ids in rows
            for offset in range(0, len(ids or []), length)
        ]
    )


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 70))
def test_best_fit_decreasing_matches_linear_scan(data, capacity):
    sizes = np.array(data.draw(st.lists(st.integers(1, capacity), max_size=80)), int)
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(
        np.bincount(packing.best_fit_decreasing(sizes, capacity), sizes)
    ) == sorted(loads)


@pytest.mark.parametrize(
    "layout", [PackingConfig(999, 64), PackingConfig(70_000, 100, pool_tokens=500)]
)
def test_preserves_all_tokens_and_splits_only_long_documents(spark, tmp_path, layout):
    rng = np.random.default_rng(0)
    sizes = [0, 1, 64, 65, 100, 128, 600_000, *rng.integers(1, 90, 200)]
    rows = [
        (n, rng.integers(0, layout.pad_id, size).tolist())
        for n, size in enumerate(sizes)
    ]
    rows += [(500, None), (None, [1, 2]), (501, [7]), (501, [7])]
    sequences_df = packing.pack(table(spark, ENCODED_SCHEMA, rows), layout)
    written_df = packing.write_packed(sequences_df, f"{tmp_path}/packed")
    assert segments(written_df, layout) == split_into_chunks(rows, layout.length)


@pytest.mark.parametrize("ids", [[None], [-1], [10]])
def test_rejects_null_and_out_of_range_token_ids(spark, ids):
    with pytest.raises(PythonException, match="between 0 and 9"):
        packing.pack(
            table(spark, ENCODED_SCHEMA, [(1, ids)]), PackingConfig(9)
        ).collect()


def test_input_without_tokens_produces_no_sequences(spark, tmp_path):
    for i, rows in enumerate([[], [(1, []), (2, None)]]):
        sequences_df = packing.pack(
            table(spark, ENCODED_SCHEMA, rows), PackingConfig(9)
        )
        assert packing.write_packed(sequences_df, f"{tmp_path}/{i}").isEmpty()


def test_query_packs_documents_with_little_padding(spark, given_data):
    tokenizer = bpe.load_tokenizer()
    sequences_df = queries.packed_sequences(spark, given_data)
    encoded_rows = collect_sorted_rows(
        bpe.encode(read_table(spark, given_data, "documents"), tokenizer)
    )
    assert segments(
        sequences_df, PackingConfig(tokenizer.get_vocab_size())
    ) == split_into_chunks(encoded_rows, 2048)
    assert sum(len(ids) for _, ids in encoded_rows) > 0.98 * 2048 * sequences_df.count()
