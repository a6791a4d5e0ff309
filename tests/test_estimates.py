"""Test approximate jobs: error bounds for sketches and holdout accuracy for models."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoptime.models import glitches
from hoptime.models.travel_time import TravelTimeModel
from hoptime.operators import history
from hoptime.plans import (
    coverage,
    coverage_sql,
    learning,
    learning_sql,
    statistics,
    statistics_sql,
)
from hoptime.schemas import PAIR
from hoptime.settings import CleaningSettings
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import read_input
from tests.odd_city import WEEK_SECONDS
from tests.support import (
    data_dir,
    make_input_df,
    collect_rows,
    run_sql,
    make_segment,
    write_inputs,
)

LATER_OFFSET_SECONDS = 8 * WEEK_SECONDS


def columns(result, *column_names):
    return np.array(collect_rows(result, "id", *column_names)).T


@pytest.mark.parametrize("tables", ["given_data", "odd_data"])
def test_approx_percentile_rank_error_is_within_half_a_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    approx_rows = collect_rows(statistics.approx_pair_percentiles(spark, input_dir))
    exact_rows = collect_rows(run_sql(input_dir, statistics_sql.SORTED_PAIR_DURATIONS))
    for approx_row, (*pair, durations) in zip(approx_rows, exact_rows, strict=True):
        n, *percentiles = approx_row[len(PAIR) :]
        assert (list(approx_row[: len(PAIR)]), n) == (pair, len(durations))
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


@pytest.mark.parametrize("tables", ["given_data", "odd_data"])
def test_approx_coverage_growth_is_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    approx_rows = collect_rows(coverage.approx_coverage_growth(spark, input_dir))
    exact_rows = collect_rows(
        run_sql(input_dir, coverage_sql.EXACT_CUMULATIVE_COVERAGE)
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_model_beats_pair_median_baseline_on_holdout(spark, given_data):
    column_names = ("actual_seconds", "predicted_seconds")
    ids, actual, predicted = columns(
        learning.learned_travel_time(spark, given_data), *column_names
    )
    baseline = columns(
        run_sql(given_data, learning_sql.NAIVE_PREDICTIONS), *column_names
    )
    assert np.array_equal([ids, actual], baseline[:2])
    assert 10 <= predicted.min() and predicted.max() <= 1800
    assert np.abs(predicted - actual).mean() < np.abs(baseline[2] - actual).mean()


def test_prediction_intervals_cover_about_80_percent_and_beat_baseline(
    spark, given_data
):
    def interval_score(_, actual, low, high):
        return (high - low + 10 * np.abs(actual - np.clip(actual, low, high))).mean()

    column_names = ("actual_seconds", "low_seconds", "high_seconds")
    learned = columns(learning.learned_travel_ranges(spark, given_data), *column_names)
    baseline = columns(
        run_sql(given_data, learning_sql.NAIVE_PREDICTIONS), *column_names
    )
    _, actual, low, high = learned
    assert np.array_equal(learned[:2], baseline[:2])
    assert np.all((10 <= low) & (low <= high) & (high <= 1800))
    assert 0.7 <= ((low <= actual) & (actual <= high)).mean() <= 0.9
    assert interval_score(*learned) <= 0.8 * interval_score(*baseline)


@pytest.mark.parametrize(
    "job", [learning.learned_travel_time, learning.learned_travel_ranges]
)
def test_holdout_data_does_not_leak_into_training(spark, tmp_path, job):
    def train_and_predict(run_name, train_rows, test_seconds):
        test_rows = [
            make_segment(-1, test_seconds, LATER_OFFSET_SECONDS),
            make_segment(-2, 30, LATER_OFFSET_SECONDS, to_stop_id="unseen"),
        ]
        input_dir = write_inputs(
            tmp_path / run_name, raw_segments=train_rows + test_rows
        )
        return collect_rows(job(spark, input_dir).drop("actual_seconds"))

    predictions = train_and_predict("quick", [make_segment(1, 60)], 20)
    assert len(predictions) == 2 and all(None not in row for row in predictions)
    assert train_and_predict("slow", [make_segment(1, 60)], 1700) == predictions
    assert train_and_predict("untrained", [], 20) == []


def test_saved_model_generalizes_rush_hour_effect_to_unseen_route(spark, tmp_path):
    def make_samples(records):
        return history.extract_samples(make_input_df(spark, "raw_segments", records))

    off_peak_rows = [
        make_segment(index, 100, 3600 * (index % 6)) for index in range(3000)
    ]
    peak_rows = [make_segment(-index, 150, 3600 * 12) for index in range(1, 1500)]
    TravelTimeModel.fit(make_samples(off_peak_rows + peak_rows), str(tmp_path))

    test_df = make_samples(
        [
            make_segment(1, 10, 0, route_id="new"),
            make_segment(2, 10, 3600 * 36, route_id="new"),
        ]
    )
    model = TravelTimeModel.load(spark, tmp_path)
    _, predicted = columns(model.predict(test_df), "predicted_seconds")
    assert predicted == pytest.approx([100, 150], rel=0.06)


def test_pairs_are_assigned_to_nearest_centroid(spark, given_data):
    assignments = collect_rows(
        learning.cluster_pair_profiles(spark, given_data), "profile", "cluster_id"
    )
    profiles, labels = map(np.array, zip(*assignments))
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, shapes):
    records = []
    for pair in range(30):
        delay_seconds = 20 * pair if pair < shapes else 0
        for trip in range(20):
            seconds, arrival = (60 + delay_seconds, 3 * 3600) if trip < 5 else (60, 0)
            records.append(
                make_segment(len(records), seconds, arrival, to_stop_id=f"S{pair}")
            )
    clustered_df = learning.cluster_pair_profiles(
        spark, write_inputs(tmp_path, raw_segments=records)
    )
    clusters = set(collect_rows(clustered_df, "cluster_id", "profile"))
    assert sorted(label for label, _ in clusters) == list(range(shapes))


def test_detects_glitches_in_buckets_too_sparse_for_outlier_rule(spark, tmp_path):
    # Generate synthetic trips and inject an anomalous duration into about 5% of segments.
    rng = random.Random(5)
    records = []
    injected_ids = set()
    for trip in range(400):
        hour = trip if trip < 150 else 160
        offset_seconds = hour * 3600 + WEEK_SECONDS * (trip % 9)
        for from_stop, to_stop in zip("ABCDE", "BCDEF"):
            seconds = round(rng.gauss(80, 6))
            if rng.random() < 0.05:
                seconds = rng.choice([11, 400])
                injected_ids.add(len(records))
            offset_seconds += seconds
            overrides = {
                "from_stop_id": from_stop,
                "to_stop_id": to_stop,
                "vehicle_ref": f"V{trip}",
            }
            records.append(
                make_segment(len(records), seconds, offset_seconds, **overrides)
            )

    scored_df = learning.learned_glitch_scores(
        spark, write_inputs(tmp_path, raw_segments=records)
    )

    unlabelled = dict(
        collect_rows(scored_df.filter("rule_label IS NULL"), "id", "glitch_score")
    )
    assert len(injected_ids & set(unlabelled)) > 20
    assert {
        row_id for row_id, score in unlabelled.items() if score > 0.5
    } == injected_ids & set(unlabelled)


def test_every_segment_gets_a_glitch_score(spark, odd_data):
    ids, scores = columns(
        learning.learned_glitch_scores(spark, odd_data), "glitch_score"
    )
    assert np.array_equal(
        [ids], columns(run_sql(odd_data, "SELECT id FROM raw_segments"))
    )
    assert 0 <= scores.min() < scores.max() <= 1


def test_glitch_scores_predict_holdout_labels_not_leaked_by_features(spark):
    history_df = read_input(spark, data_dir("sf0.1"), "raw_segments")
    features_df = materialize(glitches.glitch_features(history_df, CleaningSettings()))
    masked_df = features_df.withColumn(
        "label", F.when(F.col("id") % 3 > 0, F.col("label"))
    )
    holdout_df = features_df.filter(
        "id % 3 = 0 AND label IS NOT NULL AND impossible + turns_back = 0"
    )
    scored_df = glitches.glitch_scores(masked_df).join(
        holdout_df.select("id", "label"), "id"
    )
    _, scores, labels = columns(scored_df, "glitch_score", "label")
    assert labels.sum() > 200
    assert np.searchsorted(np.sort(scores[labels == 0]), scores[labels == 1]).mean() > (
        0.8 * (labels == 0).sum()
    )
