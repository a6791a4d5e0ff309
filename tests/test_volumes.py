"""Check how many rows jobs read, buffer and shuffle, to catch unnecessary data movement."""

import math

import pytest
from pyspark.sql import functions as F

from hoptime.models import glitches
from hoptime.operators import joins, keysets
from hoptime.plans.cleaning import refresh_outlier_flags
from hoptime.settings import CleaningSettings, StreamSettings
from hoptime.sources.inputs import read_input
from hoptime.sources.ledgers import BatchKeyLedger
from hoptime.streaming.requests import OutcomeMatcher, Predictor
from hoptime.warehouse.cleaned import CleanedHistory, IncrementalCleanedHistory
from hoptime.warehouse.history import History, DeduplicatedMovements
from tests.support import at, make_input_df, collect_rows, make_segment, write_inputs

LARGE_ROW_COUNT = 20_000


def collect_stage_metrics(spark, action):
    """Run `action` and return the metrics of its Spark stages."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.range(1).write.format("noop").mode("append").save()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    start_id = run_marker_stage()
    action()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_id, run_marker_stage()),
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action):
    """Run `action` and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def write_and_read_history(spark, base_dir, records):
    return read_input(
        spark, write_inputs(base_dir / "in", raw_segments=records), "raw_segments"
    )


@pytest.fixture
def tight(spark):
    """Return a session with a low broadcast threshold to simulate joins between large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


@pytest.mark.parametrize("bits", [64, keysets.SIEVE_BITS])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, bits):
    monkeypatch.setattr(keysets, "SIEVE_BITS", bits)
    df = spark.range(500).withColumn("key", F.nullif("id", F.lit(0)))
    bloom = keysets.BloomFilter.of(df.filter("id % 10 = 0"), ["key"])
    matched = collect_rows(bloom.caught(df), "id")
    unmatched = collect_rows(bloom.passed(df), "id")
    assert unmatched and set(matched) >= {(n,) for n in range(0, 500, 10)}
    assert sorted(matched + unmatched) == collect_rows(df, "id")


def test_late_segment_does_not_trigger_rematch_of_logged_segments(tight, tmp_path):
    stop_pair = {"route_id": "R", "from_stop_id": "A", "to_stop_id": "B"}
    request_records = [
        {"request_id": 1, "asked_at": at(0), "travel_at": at(1800), **stop_pair}
    ]
    segments = [make_segment(n, 60, 1900 + n / 20) for n in range(LARGE_ROW_COUNT)]
    initial_dir = write_inputs(
        tmp_path / "first", raw_segments=segments, prediction_requests=request_records
    )
    late_dir = write_inputs(
        tmp_path / "late", raw_segments=[make_segment(LARGE_ROW_COUNT, 70, 1850)]
    )
    matcher = OutcomeMatcher(
        tight, tmp_path / "out", pacing=StreamSettings(poll_seconds=None)
    )
    tables = "raw_segments", "prediction_requests"
    matcher.replay(initial_dir, *tables, deliveries=1)

    inboxes = [matcher.replay_inbox(table) for table in tables]
    inboxes[0].land(tight.read.parquet(f"{late_dir}/raw_segments.parquet"), "id")
    streams = [inbox.stream() for inbox in inboxes]
    assert (
        count_shuffled_rows(tight, lambda: matcher.start(*streams).awaitTermination())
        < 100
    )
    assert collect_rows(matcher.read()) == [(1, LARGE_ROW_COUNT, at(1850), 70)]


def test_id_bitmap_is_exact_across_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 2, 2**63 - 1]
    ids_df = spark.createDataFrame([(n,) for n in [*ids, None]], "id bigint")
    for known_ids in (ids[::2], ids[1::2]):
        unmatched_df = keysets.IdBitmap(
            ids_df.filter(F.col("id").isin(known_ids)), "id"
        ).others(ids_df)
        assert collect_rows(unmatched_df) == [
            (n,) for n in [*ids, None] if n not in known_ids
        ]


def test_ledger_finds_new_rows_without_shuffling_existing_rows(tight, tmp_path):
    history_df = write_and_read_history(
        tight, tmp_path, [make_segment(n, 60) for n in range(LARGE_ROW_COUNT)]
    )
    ledger = BatchKeyLedger(tight, tmp_path / "ledger", "id")
    new_ids = []
    ledger.take_in(history_df.filter("id != 7"), lambda *_: None)
    assert (
        count_shuffled_rows(
            tight, lambda: new_ids.extend(collect_rows(ledger.unseen(history_df), "id"))
        )
        < 1000
    )
    assert new_ids == [(7,)]


def test_outlier_flag_update_does_not_shuffle_stored_rows(tight, tmp_path):
    unrelated = [make_segment(n, 60, to_stop_id="C") for n in range(3, LARGE_ROW_COUNT)]
    cleaned = IncrementalCleanedHistory(tight, tmp_path / "out")
    cleaned.add(
        write_and_read_history(
            tight, tmp_path, [make_segment(0, 100), make_segment(1, 900), *unrelated]
        ),
        "a",
    )
    batch_df = make_input_df(tight, "raw_segments", [make_segment(2, 110)])
    original_conf = tight.conf.getAll

    assert count_shuffled_rows(tight, lambda: cleaned.add(batch_df, "b")) < 100
    assert collect_rows(cleaned.changed_by("b"), "id", "is_outlier") == [(1, 1), (2, 0)]
    assert cleaned.table.read().count() == LARGE_ROW_COUNT
    split_size_key = "spark.sql.files.maxPartitionBytes"
    assert tight.conf.getAll.get(split_size_key) == original_conf.get(split_size_key)


def test_glitch_features_shuffle_each_segment_at_most_twice(tight, tmp_path):
    segments = [
        make_segment(n, 60, n // 500 * 60, vehicle_ref=f"V{n % 500}")
        for n in range(LARGE_ROW_COUNT)
    ]
    history_df = write_and_read_history(tight, tmp_path, segments)

    def build_features():
        assert (
            len(collect_rows(glitches.glitch_features(history_df, CleaningSettings())))
            == LARGE_ROW_COUNT
        )

    assert count_shuffled_rows(tight, build_features) < 2.5 * LARGE_ROW_COUNT


@pytest.mark.parametrize("crowd", [2, joins.ROWS_PER_SALT])
def test_adjacent_segments_are_matched_across_midnight(spark, monkeypatch, crowd):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", crowd)
    reverse = {"from_stop_id": "B", "to_stop_id": "A"}
    consecutive = [
        make_segment(1, 200, -20),
        make_segment(2, 50, 30, **reverse),
        *[make_segment(3, 400, 430)] * 2,
    ]
    baseline = [
        make_segment(n, 100, vehicle_ref=None, **(reverse if n % 2 else {}))
        for n in range(10, 20)
    ]
    history_df = make_input_df(spark, "raw_segments", consecutive + baseline)
    features_df = glitches.glitch_features(history_df, CleaningSettings()).filter(
        "id <= 10"
    )
    log_2 = pytest.approx(math.log(2))
    log_4 = pytest.approx(math.log(4))
    assert collect_rows(
        features_df, "id", "previous_oddness", "next_oddness", "turns_back"
    ) == [
        (1, 0, log_2, 0),
        (2, log_2, log_4, 1),
        (3, log_2, 0, 1),
        (3, log_2, 0, 1),
        (10, 0, 0, 0),
    ]


def test_merging_late_duplicate_shuffles_only_hashes_of_other_movements(
    tight, tmp_path
):
    first_batch = [
        make_segment(n, 60, n, vehicle_ref=None) for n in range(LARGE_ROW_COUNT)
    ]
    movements = DeduplicatedMovements(tight, tmp_path / "out")
    movements.add(write_and_read_history(tight, tmp_path, first_batch), "a")
    late_df = make_input_df(
        tight, "raw_segments", [make_segment(-1, 60, 7, vehicle_ref="")]
    )

    assert (
        count_shuffled_rows(tight, lambda: movements.add(late_df, "b"))
        < LARGE_ROW_COUNT + 100
    )
    unique_rows = [(n, "", 1) for n in range(LARGE_ROW_COUNT) if n != 7]
    assert collect_rows(movements.read(), "id", "vehicle_ref", "copies") == [
        (-1, "", 2),
        *unique_rows,
    ]


def test_rebuild_shuffles_inliers_only_for_output_partitioning(tight, tmp_path):
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = [
        make_segment(n, 100 + n % 5 if n else 900) for n in range(LARGE_ROW_COUNT)
    ]
    history_df = write_and_read_history(tight, tmp_path, records)
    cleaned = CleanedHistory(tight, tmp_path)

    assert (
        count_shuffled_rows(tight, lambda: cleaned.rebuild(history_df))
        < LARGE_ROW_COUNT + 100
    )
    assert collect_rows(cleaned.clean(), "id", "is_outlier") == [
        (n, int(n == 0)) for n in range(LARGE_ROW_COUNT)
    ]


def test_rebuild_scales_aggregation_tasks_with_history_size(
    tight, tmp_path, monkeypatch
):
    monkeypatch.setattr("hoptime.session._SMALL_PARTITION", 8 << 10)
    tight.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    tight.conf.set("spark.sql.shuffle.partitions", "1")
    # A rebuild leaves this default explicitly set, so set it before capturing the config.
    tight.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    records = [
        make_segment(n, 60 + n % 4, to_stop_id=str(n // 4))
        for n in range(LARGE_ROW_COUNT)
    ]
    history_df = write_and_read_history(tight, tmp_path, records)
    cleaned = CleanedHistory(tight, tmp_path)
    original_conf = tight.conf.getAll

    stages = collect_stage_metrics(tight, lambda: cleaned.rebuild(history_df))

    count_stage, agg_stage, write_stage = (
        stage for stage in stages if stage.shuffleReadRecords() == LARGE_ROW_COUNT
    )
    assert min(count_stage.numTasks(), agg_stage.numTasks()) >= 10
    assert write_stage.peakExecutionMemory() == 0
    assert collect_rows(cleaned.stats(), "sample_count", "median_seconds") == [
        (4, 61.5)
    ] * (LARGE_ROW_COUNT // 4)
    assert tight.conf.getAll == original_conf


@pytest.mark.parametrize("days", [0, 3, 40])
def test_history_write_avoids_sort_regardless_of_date_count(tight, tmp_path, days):
    records = [
        make_segment(n // 2, 60, n % days * 86_400, route_id=None)
        for n in range(3 * days)
    ]
    raw_df = write_and_read_history(tight, tmp_path, records)
    history = History(tight, tmp_path)

    stages = collect_stage_metrics(tight, lambda: history.start_from(raw_df))

    assert not any(stage.peakExecutionMemory() for stage in stages)
    assert collect_rows(history.read()) == collect_rows(raw_df)


def test_rebuild_handles_dirty_input_without_size_estimate(tight, tmp_path):
    # The unparseable timestamp is synthetic test data.
    records = [
        *[make_segment(1, 60, route_id=None)] * 2,
        make_segment(2, 60, arrive_time_utc="noon"),
    ]
    raw_df = make_input_df(tight, "raw_segments", records)
    cleaned = CleanedHistory(tight, tmp_path)
    cleaned.rebuild(tight.createDataFrame(raw_df.rdd, raw_df.schema))
    assert (
        collect_rows(cleaned.clean(), "id", "route_id", "is_outlier")
        == [(1, "", 0)] * 2
    )


def test_pooling_directions_does_not_double_shuffle_volume(tight, tmp_path):
    records = [
        make_segment(n, 60 + n % 100, to_stop_id=str(n // 100))
        for n in range(LARGE_ROW_COUNT)
    ]
    history_df = write_and_read_history(tight, tmp_path, records)
    predictor = Predictor(tight, tmp_path)

    assert (
        count_shuffled_rows(tight, lambda: predictor.learn(history_df))
        < 2.1 * LARGE_ROW_COUNT
    )
    assert (
        collect_rows(predictor.book.read(), "sample_count", "predicted_seconds")
        == [(100, 109.5)] * 400
    )


def test_request_batch_shuffles_only_matching_predictions(tight, tmp_path):
    samples = [("0", 60), ("0", 60), ("0", 90), ("1", 60), ("1", 200), (None, 70)]
    segments = [
        make_segment(0, seconds, direction_id=direction)
        for direction, seconds in samples
    ]
    unrelated = [
        make_segment(n, 60 + n % 999, route_id=None, to_stop_id=str(n))
        for n in range(1, LARGE_ROW_COUNT)
    ]
    defaults = {
        "route_id": "R",
        "from_stop_id": "A",
        "to_stop_id": "B",
        "travel_at": at(1800),
    }
    variants = [{"direction_id": direction} for direction in (None, "0", "")]
    variants += [{"route_id": None, "to_stop_id": "1"}, {"travel_at": None}]
    request_records = [
        {"request_id": n, "asked_at": at(0), **defaults, **variant}
        for n, variant in enumerate(variants)
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        raw_segments=segments + unrelated,
        prediction_requests=request_records * 2,
    )
    predictor = Predictor(
        tight, tmp_path / "out", pacing=StreamSettings(poll_seconds=None)
    )
    predictor.learn(read_input(tight, data_dir, "raw_segments"))

    stages = collect_stage_metrics(
        tight, lambda: predictor.replay(data_dir, "prediction_requests", deliveries=1)
    )

    records_written = sum(stage.shuffleWriteRecords() for stage in stages)
    assert sum(stage.shuffleReadRecords() for stage in stages) <= records_written < 100
    assert collect_rows(predictor.answers.read()) == [
        (0, 6, 65, 90, 60, 200),
        (1, 3, 60, 70, 60, 90),
        (2, 1, 70, 70, 70, 70),
        (3, 0, None, None, None, None),
        (4, 0, None, None, None, None),
    ]


@pytest.mark.parametrize("requests", [0, 3])
def test_empty_lookup_table_returns_misses_without_broadcast(tight, tmp_path, requests):
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request_records = [{"request_id": n, "asked_at": at(n)} for n in range(requests)]
    data_dir = write_inputs(tmp_path / "in", prediction_requests=request_records)
    predictor = Predictor(
        tight, tmp_path / "out", pacing=StreamSettings(poll_seconds=None)
    )
    predictor.learn(read_input(tight, data_dir, "raw_segments"))
    predictor.replay(data_dir, "prediction_requests", deliveries=2)
    misses = [(n, 0) for n in range(requests)]
    assert (
        collect_rows(predictor.answers.read(), "request_id", "sample_count") == misses
    )


def test_flag_refresh_avoids_extra_scans_for_join_planning(tight, tmp_path):
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing = [make_segment(0, 100, route_id=None), make_segment(1, 900, route_id="")]
    unrelated = [make_segment(n, 60, to_stop_id="C") for n in range(4, LARGE_ROW_COUNT)]
    # The unparseable timestamp is synthetic test data. ID 0 is already loaded; ID 3 is duplicated.
    incoming = [
        make_segment(2, 110, route_id=None, recorded_at_utc="noon"),
        make_segment(0, 70, 3000),
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_segments=[
            *existing,
            *unrelated,
            *incoming,
            *[make_segment(3, 80, 3000)] * 2,
        ],
    )
    results = []

    stages = collect_stage_metrics(
        tight,
        lambda: results.append(refresh_outlier_flags(tight, data_dir, split=at(2000))),
    )

    assert collect_rows(results[0]) == [
        (1, "updated", 0, 1),
        (2, "inserted", None, 0),
        (3, "inserted", None, 0),
        (3, "inserted", None, 0),
    ]
    assert sum(stage.inputRecords() for stage in stages) < 8.5 * LARGE_ROW_COUNT


def test_histograms_identify_skewed_durations_for_salting(
    tight, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned = IncrementalCleanedHistory(tight, tmp_path)
    cleaned.add(
        make_input_df(tight, "raw_segments", [make_segment(n, 900) for n in range(10)]),
        "a",
    )
    cleaned.add(
        make_input_df(
            tight, "raw_segments", [make_segment(n, 100 + n) for n in range(10, 40)]
        ),
        "b",
    )

    salted_lines = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "_their_salt" in line
    ]
    assert all(
        any(join_type in line for line in salted_lines)
        for join_type in ("LeftOuter", "Inner")
    )
    assert collect_rows(cleaned.table.read(), "id", "is_outlier") == [
        (n, int(n < 10)) for n in range(40)
    ]
