"""Test idempotency, incremental loads and failure recovery for batch jobs that persist tables."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoptime import service
from hoptime.operators import outliers
from hoptime.operators.reports import get_valid_reports
from hoptime.plans import (
    cleaning,
    cleaning_sql,
    coverage_sql,
    prediction,
    prediction_sql,
    statistics,
    statistics_sql,
    tracking,
)
from hoptime.settings import CleaningSettings
from hoptime.sources.folders import Folder
from hoptime.sources.inputs import read_input
from hoptime.sources.ledgers import BatchKeyLedger
from hoptime.warehouse.cleaned import (
    CleanedHistory,
    IncrementalCleanedHistory,
    IncrementalStats,
)
from hoptime.warehouse.history import (
    History,
    DeduplicatedMovements,
    archive_by_date,
    quarantine_invalid_rows,
)
from tests import odd_city
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    report,
    collect_rows,
    run_sql,
    make_segment,
    write_inputs,
)


@pytest.fixture
def history(spark, odd_data):
    return read_input(spark, odd_data, "raw_segments")


def run_incrementally(spark, tmp_path, job, table_name, *batches):
    """Yield the job's result for each batch, using default arguments and one output directory."""
    for index, records in enumerate(batches):
        yield job(
            spark,
            write_inputs(tmp_path / str(index), **{table_name: records}),
            tmp_path / "out",
        )


def test_reruns_ingest_only_new_observations(spark, tmp_path):
    observations = [
        report(index, stop, 60 * index) for index, stop in enumerate("ABCD")
    ]
    inputs = "observations", observations[:2], observations, observations
    state_dfs = run_incrementally(
        spark, tmp_path / "a", tracking.upsert_vehicle_state, *inputs
    )
    assert [collect_rows(df, "current_stop_id") for df in state_dfs] == [
        [("B",)],
        [("D",)],
        [("D",)],
    ]
    appended_dfs = run_incrementally(
        spark, tmp_path / "b", tracking.append_segments_to_history, *inputs
    )
    assert [len(set(collect_rows(df, "id"))) for df in appended_dfs] == [1, 3, 3]
    assert History(spark, tmp_path / "b/out").read().count() == 3


@pytest.mark.parametrize(
    "job, columns, first, then",
    [
        (statistics.incremental_stats_merge, ["sample_count"], [(2,)], [(3,)]),
        (cleaning.refresh_outlier_flags, ["id"], [(11,)], [(5,)]),
        (
            cleaning.merge_repeated_segments,
            ["id", "copies"],
            [(10, 1), (11, 1)],
            [(5, 2), (11, 1)],
        ),
    ],
)
def test_reruns_ingest_only_new_segments(spark, tmp_path, job, columns, first, then):
    segments = [
        make_segment(10, 60),
        make_segment(11, 70, 1800 + 8 * 7 * 86400),
        make_segment(5, 60),
    ]
    result_dfs = run_incrementally(
        spark, tmp_path, job, "raw_segments", segments[:2], segments, segments[1:]
    )
    assert [collect_rows(df, *columns) for df in result_dfs] == [first, then, then]


def test_failed_load_is_retried_before_next_load(spark, tmp_path):
    ledger = BatchKeyLedger(spark, tmp_path, "id")
    applied_loads = {}

    def apply_load(new_df, load_id):
        applied_loads[load_id] = collect_rows(new_df)

    with pytest.raises(ZeroDivisionError):
        ledger.take_in(spark.range(2), lambda *_: 1 / 0)
    with pytest.raises(ValueError, match="unfinished"):
        ledger.take_in(spark.range(1, 3), apply_load)
    ledger.take_in(spark.range(3), apply_load)
    assert applied_loads == {"load-000000": [(0,), (1,)], "load-000001": [(2,)]}


def test_incremental_load_rewrites_only_partitions_with_new_rows_or_changed_flags(
    spark, tmp_path
):
    weekly_segments = [
        make_segment(n, x, 1800 + n * 7 * 86400) for n, x in enumerate([100, 900, 110])
    ]
    cleaned_history = IncrementalCleanedHistory(spark, tmp_path)
    cleaned_history.add(
        make_input_df(
            spark, "raw_segments", [*weekly_segments[:2], make_segment(9, 60, 90_000)]
        ),
        "first",
    )
    cleaned_history.add(
        make_input_df(spark, "raw_segments", weekly_segments[2:]), "second"
    )
    assert collect_rows(cleaned_history.table.read_latest_of("first"), "id") == [
        (0,),
        (9,),
    ]
    assert collect_rows(
        cleaned_history.table.read_latest_of("second"), "id", "is_outlier"
    ) == [(1, 1), (2, 0)]
    assert collect_rows(
        cleaned_history.stats.table.read_latest_of("first"), "week_hour"
    ) == [(25,)]


def test_end_to_end_rerun_ingests_new_polls(spark, odd_data, tmp_path):
    tables = odd_city.generate_tables()
    tables["feed_polls"] = [
        poll for poll in tables["feed_polls"] if poll["polled_at"] < at(900)
    ]
    out_dir = tmp_path / "out"
    prediction.feed_to_predictions(
        spark, write_inputs(tmp_path / "earlier", **tables), out_dir
    )
    predictions_df = prediction.feed_to_predictions(spark, odd_data, out_dir)
    assert len(History(spark, out_dir).loads()) == 3
    assert_same_rows(
        predictions_df, run_sql(odd_data, prediction_sql.PREDICTIONS_WITH_FEED)
    )


def test_append_assigns_unique_ids_and_preserves_existing_rows(
    spark, odd_data, history, tmp_path
):
    appended_df = tracking.append_segments_to_history(spark, odd_data, tmp_path)
    stored_df = History(spark, tmp_path).read()
    assert (
        stored_df.select("id").distinct().count()
        == history.count() + appended_df.count()
    )
    assert_same_rows(stored_df, history.unionByName(appended_df.drop("obs_id")))
    ((written_at,),) = collect_rows(appended_df.select("recorded_at_utc").distinct())
    assert abs(
        datetime.now(timezone.utc) - datetime.fromisoformat(written_at)
    ) < timedelta(hours=1)


def test_incremental_loads_match_full_rebuild(spark, odd_data, history, tmp_path):
    stats, cleaned_history, movements = (
        table_cls(spark, tmp_path)
        for table_cls in (
            IncrementalStats,
            IncrementalCleanedHistory,
            DeduplicatedMovements,
        )
    )
    in_target_hour = F.col("arrive_time_utc").startswith("2025-03-04T12")
    row_load_id = F.when(in_target_hour, 2).otherwise(F.pmod("id", 2))
    for table in (stats, cleaned_history, movements):
        for load_id in (0, 1, 0, 2):
            table.add(history.filter(row_load_id == load_id), str(load_id))
    assert_same_rows(stats.table.read(), run_sql(odd_data, statistics_sql.BUCKET_STATS))
    assert_same_rows(
        cleaned_history.table.read(), run_sql(odd_data, cleaning_sql.CLEAN_SEGMENTS)
    )
    assert_same_rows(
        movements.read(), run_sql(odd_data, cleaning_sql.DISTINCT_MOVEMENTS)
    )


def test_rebuild_replaces_both_tables_atomically(spark, history, tmp_path, monkeypatch):
    records = [
        make_segment(index, seconds)
        for index, seconds in enumerate([100, 110, 120, 130, 900])
    ]
    tables = CleanedHistory(spark, tmp_path)
    tables.rebuild(history)
    tables.rebuild(make_input_df(spark, "raw_segments", records))

    original_segments_clean = outliers.segments_clean
    monkeypatch.setattr(
        outliers,
        "segments_clean",
        lambda *args: original_segments_clean(*args).filter(
            "assert_true(id < 0) IS NULL"
        ),
    )
    with pytest.raises(PySparkException):
        tables.rebuild(history)

    assert collect_rows(tables.stats()) == [
        ("R", "0", "A", "B", 0, 0, "Mon-00", 5, 120, 10, 100, 900)
    ]
    assert collect_rows(tables.clean(), "id", "is_outlier") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


@pytest.mark.parametrize("failing_rename", [0, 1])
def test_failed_publish_leaves_both_tables_consistent(
    spark, tmp_path, monkeypatch, failing_rename
):
    def rebuild(stop):
        tables.rebuild(
            make_input_df(spark, "raw_segments", [make_segment(1, 60, to_stop_id=stop)])
        )

    tables = CleanedHistory(spark, tmp_path)
    successful_renames = iter([Folder.adopt] * failing_rename)
    rebuild("old")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(
            Folder, "adopt", lambda *args: next(successful_renames, None)(*args)
        )
        rebuild("failed")
    assert (
        collect_rows(tables.stats(), "to_stop_id")
        == collect_rows(tables.clean(), "to_stop_id")
        == [("old",)]
    )
    assert service.superseded(spark, tmp_path).isEmpty()

    rebuild("new")
    for name in ("segment_stats", "segments_clean"):
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/cleaned/{name}"), "to_stop_id"
        ) == [("new",)]
    ((superseded_dir,),) = collect_rows(service.superseded(spark, tmp_path))
    assert collect_rows(
        spark.read.parquet(f"{superseded_dir}/segment_stats"), "to_stop_id"
    ) == [("old",)]


def test_report_lists_top_routes_and_low_coverage_buckets(
    spark, odd_data, history, tmp_path
):
    tables = CleanedHistory(spark, tmp_path)
    tables.rebuild(history)
    report = tables.report(history)
    assert_same_rows(report.top_routes, run_sql(odd_data, coverage_sql.TOP_ROUTES))
    assert_same_rows(
        report.thinnest_buckets, run_sql(odd_data, coverage_sql.LOW_COVERAGE_BUCKETS)
    )


def test_report_applies_and_includes_cleaning_settings(spark, tmp_path):
    durations = [15, 100, 110, 120, 130, 160, 900]
    raw_df = make_input_df(
        spark, "raw_segments", [make_segment(*args) for args in enumerate(durations)]
    )
    tables = CleanedHistory(spark, tmp_path, CleaningSettings(20, 600, 2))
    tables.rebuild(raw_df)
    assert collect_rows(tables.report(raw_df).totals) == [(7, 4, 1, 1, 0, 20, 600, 2.0)]


def test_reloading_dates_preserves_other_partitions(spark, tmp_path):
    def load(seconds, days, dates=None):
        raw_df = make_input_df(
            spark,
            "raw_segments",
            [make_segment(day, seconds, day * 86400) for day in days],
        )
        return collect_rows(
            archive_by_date(raw_df, str(tmp_path), dates), "id", "travel_time_seconds"
        )

    load(60, [0, 1, 2])
    assert load(70, [1]) == [(0, 60), (1, 70), (2, 60)]
    assert load(80, [0, 1, 2], [date(2025, 3, 5)]) == [(0, 60), (1, 70), (2, 80)]


def test_union_of_valid_and_quarantined_rows_equals_input(history, tmp_path):
    valid_df, quarantined_df = quarantine_invalid_rows(history, tmp_path)
    assert_same_rows(
        valid_df.unionByName(quarantined_df.select(*valid_df.columns)), history
    )
