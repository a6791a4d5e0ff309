"""Test each corpus pipeline stage on typical, edge-case and empty inputs."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from hoptime.llm.corpus import read_table
from hoptime.sources.folders import materialize
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    table,
    generate_text,
)

# Runs every job in a process whose executors cannot import the library.
RUN_FROM_SOURCE_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from hoptime.cli import named_jobs
from hoptime.llm import queries
from hoptime.session import build_session
config = {"spark.master": "local[4]", "spark.sql.shuffle.partitions": "4"}
with build_session(config=config) as spark:
    for name, job in named_jobs([queries]).items():
        print(name, len(job(spark, sys.argv[2]).collect()))
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, f"{generate_text(n, 80)}\nAll rights reserved") for n in range(30)]
    rows += [(n, f"CHEAP{n}!! " * 60) for n in range(30, 45)]
    rows += [
        (50, " ".join(replace_random_words(generate_words(3, 80), 1, 1))),
        (51, generate_text(4, 80)),
    ]
    rows += [(52, f"{generate_text(52, 50)} {generate_text(99, 20)}")]
    make_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels_df = table(
        spark, "doc_id bigint, quality int", [(n, int(n < 30)) for n in range(5, 40)]
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    benchmark_df = table(
        spark, "item_id bigint, text string", [(1, generate_text(99, 20))]
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_content(spark, folder):
    docs_df, removed_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        removed_ids.append(
            [
                n
                for (n,) in collect_sorted_rows(
                    docs_df.join(result_df, "doc_id", "left_anti"), "doc_id"
                )
            ]
        )
        docs_df = result_df
    assert removed_ids == [list(range(30, 45)), [], [50, 51], [52]]
    expected = [(n, generate_text(n, 80), len(generate_text(n, 80))) for n in range(30)]
    assert collect_sorted_rows(
        docs_df, "doc_id", "text", "n_chars"
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_inputs(
    spark, folder, name, stage, rows
):
    docs_df = make_documents_df(spark, rows, clashing=True)
    result_df = materialize(stage(spark, docs_df, folder))
    assert name == "tokenization" or result_df.dtypes == docs_df.dtypes
    if name == "quality":
        assert (
            result_df.exceptAll(docs_df).isEmpty()
            and result_df.filter("text IS NULL").isEmpty()
        )
    else:
        n_removed = {"line_dedup": 5, "near_duplicates": 3}.get(name, 0) if rows else 0
        assert result_df.count() == len(rows) - n_removed


def test_jobs_run_without_library_installed_on_executors(given_data, tmp_path):
    root = Path(corpus_pipeline.__file__).parent
    process = subprocess.run(
        [sys.executable, "-c", RUN_FROM_SOURCE_SCRIPT, root, given_data],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        stdout=subprocess.PIPE,
        check=True,
        timeout=600,
    )
    assert len(process.stdout.splitlines()) == 10
