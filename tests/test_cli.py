import pytest

from hoptime import cli
from hoptime.plans import prediction_sql
from hoptime.settings import CleaningSettings, StreamSettings, TrackerSettings
from hoptime.sources.inbox import Inbox
from hoptime.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    make_segment,
    write_inputs,
)


def run(spark, command_line):
    cli.run(spark, cli.build_parser().parse_args(command_line.split()))


def test_passes_settings_to_job_and_saves_result(spark, tmp_path):
    segments = [
        make_segment(1, 50, 0),
        make_segment(2, 500, 0),
        make_segment(3, 60, 600),
        make_segment(4, 200, 600),
    ]
    input_dir = write_inputs(tmp_path / "in", raw_segments=segments)
    run(
        spark,
        f"backtest_by_time_bucket --data-dir {input_dir} --max-seconds 100"
        f" --split 2025-03-03T00:05 --save {tmp_path}/result",
    )
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_rows(saved_df, "test_count", "bias_seconds") == [(1, -10)]


def test_predictions_match_reference_after_alternating_collect_and_clean(
    spark, odd_data, tmp_path
):
    polls_df = read_input(spark, odd_data, "feed_polls")
    inbox = Inbox(spark, tmp_path / "inbox", "feed_polls", "json")
    for batch_df in (polls_df.filter(polls_df["polled_at"] < at(900)), polls_df):
        inbox.land(batch_df, "polled_at")
        run(
            spark,
            f"collect --inbox-dir {inbox.folder.path} --out-dir {tmp_path} --once",
        )
        run(
            spark,
            f"clean --out-dir {tmp_path} --earlier-history {odd_data}/raw_segments.parquet",
        )
    run(
        spark,
        f"answer --out-dir {tmp_path} --requests {odd_data}/prediction_requests.parquet"
        f" --save {tmp_path}/answers",
    )
    expected = run_sql(odd_data, prediction_sql.PREDICTIONS_WITH_FEED).drop_columns(
        "new_sample_count"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answers"), expected)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.named_jobs())


@pytest.mark.parametrize(
    "kind, values",
    [
        (TrackerSettings, {"min_seconds": 20, "max_seconds": 10}),
        (TrackerSettings, {"idle_seconds": 0}),
        (CleaningSettings, {"min_seconds": 0}),
        (CleaningSettings, {"z_cutoff": -1}),
        (StreamSettings, {"period_hours": 0}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
