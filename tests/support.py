"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoptime.schemas import INPUT_SCHEMAS

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)


def data_dir(scale: str) -> str:
    """Return the directory of the provided dataset for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `MONDAY`."""
    return MONDAY + timedelta(seconds=seconds)


def report(obs_id: int, stop: str, seconds: float, **overrides) -> dict:
    """Build an `observations` row recorded at `seconds`, with poll times ordered by `obs_id`."""
    return {
        "obs_id": obs_id,
        "polled_at": at(30 * obs_id),
        "vehicle_ref": "V",
        "route_id": "R",
        "direction_id": "0",
        "trip_id": "T",
        "next_stop_id": stop,
        "recorded_at": at(seconds),
    } | overrides


def make_segment(row_id: int, seconds: int, arrival: float = 1800, **overrides) -> dict:
    """Build a `raw_segments` row from stop A to stop B with a travel time of `seconds`."""
    return {
        "id": row_id,
        "route_id": "R",
        "direction_id": "0",
        "vehicle_ref": "V",
        "trip_id": "T",
        "from_stop_id": "A",
        "to_stop_id": "B",
        "depart_time_utc": at(arrival - seconds).isoformat(),
        "arrive_time_utc": at(arrival).isoformat(),
        "travel_time_seconds": seconds,
        "recorded_at_utc": at(arrival + 20).isoformat(),
    } | overrides


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with nulls."""
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Build a DataFrame from records using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(INPUT_SCHEMAS[table_name], records))


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def evaluate(
    spark: SparkSession, expression: Column, value_type: str, values: list
) -> list:
    """Evaluate an expression over a `value` column holding `values`, preserving their order."""
    table = make_arrow_table(
        f"value {value_type}", [{"value": value} for value in values]
    )
    results = spark.createDataFrame(table).select(expression).toArrow().column(0)
    return [_normalize_value(result) for result in results.to_pylist()]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match on the columns of `expected`, allowing for float summation order."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = collect_rows(actual, *columns)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{columns}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
