"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc variant row count first label position line node cell tokens ids bytes starts score "
    "host path evidence keep_runs n_shingles component_id item_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 34 !!",
    "\x00\x00 nul \x00",
    "École ÉCOLE école  wide\u3000space \u0085",
    "日本語のテキスト 🙂🙂 he'll   go\n\n \n",
    "a" * 3000,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of `count` random words."""
    return " ".join(generate_words(seed, count))


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = rng.choice(["the", "of", f"new{seed}"])
    return edited_words


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a three-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    column_names = ("doc_id", "text", "lang", "source")
    arrow_table = make_arrow_table(
        DOCUMENTS_SCHEMA, [dict(zip(column_names, row)) for row in rows]
    )
    for name in CONFLICTING_COLUMNS * clashing:
        arrow_table = arrow_table.append_column(
            name, pa.array([f"my {name}"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given schema from tuples."""
    column_names = make_arrow_table(schema, []).column_names
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(column_names, row)) for row in rows])
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge cases: unusual and long texts, duplicate rows and ids, and null or extreme ids."""
    duplicate_text = generate_text(71, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id + 50, generate_text(70, 60_000)),
        (first_id + 51, duplicate_text),
        (first_id + 51, duplicate_text),
        (first_id + 52, duplicate_text),
        (first_id + 52, generate_text(72, 40)),
        (None, duplicate_text),
        (None, generate_text(73, 40)),
        (None, None),
        (-(2**63), generate_text(74, 40)),
    ]


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def read_table_rows(
    data_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the `documents` Parquet table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | list[tuple], *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    if isinstance(result, DataFrame):
        arrow_table = result.select(*columns or result.columns).toArrow()
        result = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(result, key=repr)
