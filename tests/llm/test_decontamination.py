"""Test decontamination against brute-force tiling of every document and benchmark item pair."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptime.llm import decontamination, queries
from hoptime.llm.decontamination import ContaminationConfig
from hoptime.llm.tiling import greedy_tiles
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    read_table_rows,
    make_edge_case_rows,
    generate_words,
    table,
    generate_text,
)
from tests.support import get_physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string, item string"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_tiles(pattern, text, min_match):
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = 0, 0, 0
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = p, t, length
        p, t, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[p : p + length], text[t : t + length] = ["used"] * length, [
            "taken"
        ] * length


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=40)] * 2, st.integers(1, 4))
def test_running_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    tiles = greedy_tiles(dict(enumerate(pattern)), dict(enumerate(text)), min_match)
    assert tiles == brute_force_tiles(pattern, text, min_match)


@pytest.mark.parametrize("slots", [1, 1 << 22])
def test_seed_join_finds_all_matching_pairs(spark, monkeypatch, slots):
    monkeypatch.setattr(decontamination, "_MAX_SLOTS", slots)
    rng = random.Random(0)
    config = ContaminationConfig(min_match=3, percent=60)
    items, texts = (
        [
            " ".join(rng.choices("abcd", k=rng.randrange(word_limit)))
            for _ in range(count)
        ]
        for count, word_limit in ((25, 20), (60, 50))
    )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(
                tokenize_words(item), tokenize_words(text), config.min_match
            )
            n_covered = sum(length for _, _, length in tiles)
            n_words = len(tokenize_words(item))
            if tiles and 100 * n_covered >= config.percent * n_words:
                expected.append((doc_id, item_id, n_covered / n_words))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df, config
    )
    assert 50 < len(expected) < 1000
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage"
    ) == collect_sorted_rows(expected)


def test_flags_reordered_passages_without_edge_case_false_positives(spark):
    item = generate_words(1, 20)
    filler = generate_text(2, 30)
    rows = [
        (1, f"{' '.join(item[12:])}. {filler} “{', '.join(item[:12]).upper()}”"),
        (2, f"{generate_text(3, 50_000)} {' '.join(item[:10])}"),
        (3, f"{' '.join(item[:9])} " * 5),
        (4, " ".join(item[9:14])),
        *make_edge_case_rows(),
    ]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, None),
        (9, "x"),
        (None, generate_text(73, 40)),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)
    flagged_df = decontamination.flag_leaks(docs_df, benchmark_df)
    assert collect_sorted_rows(flagged_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )
    assert collect_sorted_rows(flagged_df.filter("contaminated")) == [
        (1, True, 1, 7, 1.0),
        (2, True, 1, 7, 0.5),
        (None, True, 1, None, 1.0),
    ]
    clean_df = decontamination.drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == collect_sorted_rows(
        flagged_df.filter("NOT contaminated"), "doc_id"
    )


def test_salts_joins_for_skewed_benchmark_item(spark, salted_joins):
    items = [(i, generate_text(1000 + i, 20)) for i in range(3)]
    item_by_doc = dict.fromkeys(range(0, 300, 3), items[0]) | {1: items[1]}
    rows = [
        (n, f"{generate_text(n, 30)} {item_by_doc[n][1] if n in item_by_doc else ''}")
        for n in range(300)
    ]
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    plan_lines = get_physical_plan(leaks_df).splitlines()
    assert sum("Join" in line and "_their_salt" in line for line in plan_lines) == 3
    expected = [(doc_id, item_id, 1.0) for doc_id, (item_id, _) in item_by_doc.items()]
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage"
    ) == collect_sorted_rows(expected)


def test_empty_documents_or_benchmark(spark):
    row = (1, generate_text(1, 9))
    flagged_df = decontamination.flag_leaks(
        make_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, [row])
    )
    assert flagged_df.isEmpty()
    flagged_df = decontamination.flag_leaks(
        make_documents_df(spark, [row]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_rows(flagged_df) == [(1, False, 0, None, 0.0)]


def test_query_flags_documents_containing_benchmark_items(spark, given_data):
    items = [
        " ".join(tokenize_words(text))
        for (text,) in read_table_rows(given_data, "benchmark", ["text"])
    ]
    normalized_texts = {
        doc_id: " ".join(tokenize_words(text))
        for doc_id, text in read_table_rows(given_data)
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flagged_df = queries.benchmark_leaks(spark, given_data)
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated"
    ) == collect_sorted_rows(expected)
