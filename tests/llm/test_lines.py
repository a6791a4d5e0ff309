"""Test that line deduplication matches an in-memory reference and uses no Python UDFs."""

import random
from collections import defaultdict

import pytest

from hoptime.llm import lines, queries
from hoptime.llm.lines import LineDedupConfig
from hoptime.llm.queries_sql import KEPT_LINES
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    id_order,
    make_edge_case_rows,
    run_sql,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force(rows, config):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=lambda r: id_order(r[0])
    )
    for row in rows:
        for position, line in enumerate(row[1].split("\n")):
            docs_by_line[normalize_line(line)].add(row)
            first_occurrence.setdefault(normalize_line(line), (row, position))
    results = []
    for row in rows:
        doc_lines = row[1].split("\n")
        kept_lines = [
            line
            for position, line in enumerate(doc_lines)
            if len(key := normalize_line(line)) < config.min_length
            or len(docs_by_line[key]) < config.min_documents
            or (config.keep_first and first_occurrence[key] == (row, position))
        ]
        results.append(
            (
                row[0],
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(2, min_length=4, keep_first=True)]
)
def test_random_and_edge_case_documents_match_brute_force(spark, rule):
    rng = random.Random(0)
    line_pool = [
        "",
        " ",
        "Menu",
        "\tMENU \r",
        "Été",
        "été",
        "ÉTé",
        "\xa0menu",
        "x",
    ] * 30
    line_pool += [f"line {i}" for i in range(300)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(30)))) for n in range(400)
    ]
    rows += [
        (400, "\n".join(rng.choices(line_pool, k=100_000))),
        *make_edge_case_rows(),
    ]
    result_df = lines.dedup_lines(make_documents_df(spark, rows, clashing=True), rule)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        brute_force(rows, rule)
    )


def test_threshold_counts_distinct_documents_not_occurrences(spark):
    rows = [(n, "nine\nnine\nten") for n in range(9)] + [
        (0, "nine\nnine\nten"),
        (9, "ten\nTEN\nz"),
    ]
    docs_df = make_documents_df(spark, [*rows, (10, None)], clashing=True)
    assert collect_sorted_rows(lines.compute_keep_bitmaps(docs_df)) == [
        *((n, [2, 1]) for n in range(9)),
        (9, [0, 2]),
    ]
    deduped_df = lines.drop_common_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.where("doc_id > 7"), "text") == [
        ("nine\nnine",),
        ("z",),
        (None,),
    ]


def test_empty_input(spark):
    assert lines.dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(
    spark, given_data, written_plans
):
    result_df = queries.line_dedup(spark, given_data)
    assert_same_rows(result_df, run_sql(given_data, KEPT_LINES))
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert "rangepartitioning" in plans
    assert not [
        operator for operator in ("Python", "Pandas", "Arrow") if operator in plans
    ]
