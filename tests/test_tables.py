from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from hoptime.sources.folders import (
    materialize,
    scratch_scope,
    get_scratch_root,
    resolve_work_dir,
)
from hoptime.sources.inbox import Inbox
from hoptime.sources.tables import (
    RETAINED_VERSIONS,
    AppendTable,
    MergeTable,
    PeriodLog,
    SchemaMismatch,
    SnapshotTable,
)
from tests.support import assert_same_rows, at, make_input_df, report, collect_rows

SCHEMA = "key int NOT NULL, value string, part int"


def values(spark, *records):
    rows_sql = ", ".join(str(record).replace("None", "int(NULL)") for record in records)
    return spark.sql(f"VALUES {rows_sql} AS t(key, value, part)")


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    for table_cls in (AppendTable, SnapshotTable, MergeTable):
        df = table_cls(spark, tmp_path / table_cls.__name__, SCHEMA, "part").read()
        assert (df.columns, df.count()) == (["key", "value", "part"], 0)


def test_rejects_mismatched_schemas(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    with pytest.raises(SchemaMismatch, match="value must be string, not int"):
        table.append(values(spark, (1, 2, 3)), "first")
    with pytest.raises(SchemaMismatch):
        AppendTable(spark, tmp_path, "key int")


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.append(values(spark, (1, "a", 0)), "first")
    table.append(values(spark, (1, "again", 0)), "first")
    with pytest.raises(PySparkException, match="required column key is null"):
        table.append(
            values(spark, (2, "b", 0), (None, "c", 0)).repartition(2), "second"
        )
    table.append(values(spark, (2, "b", 0)), "second")
    assert collect_rows(table.read()) == [(1, "a", 0), (2, "b", 0)]
    assert_same_rows(spark.read.parquet(str(tmp_path)), table.read())


def test_snapshot_changes_only_when_published(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    table.replace(values(spark, (1, "old", 0)))
    draft = table.draft(values(spark, (2, "new", 0)))
    assert collect_rows(table.read()) == [(1, "old", 0)]
    table.publish(draft)
    assert collect_rows(SnapshotTable(spark, tmp_path, SCHEMA).read()) == [
        (2, "new", 0)
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, tmp_path, SCHEMA, "part")
    table.upsert(values(spark, (1, "a", 0), (2, "b", 1), (3, "c", 1)), "first", ["key"])
    unaffected_files = table.read([0]).inputFiles()
    table.upsert(values(spark, (2, "B", 1), (4, "d", -2)), "second", ["key"])
    table.upsert(values(spark, (2, "again", 1)), "first", ["key"])
    assert collect_rows(table.read()) == [
        (1, "a", 0),
        (2, "B", 1),
        (3, "c", 1),
        (4, "d", -2),
    ]
    assert table.read([0]).inputFiles() == unaffected_files


def test_cleanup_drops_only_own_superseded_versions(spark, tmp_path):
    MergeTable(spark, tmp_path, SCHEMA, "part").upsert(
        values(spark, (1, "a", 0)), "other", ["key"]
    )
    table = MergeTable(spark, tmp_path, SCHEMA, "part")
    table.upsert(values(spark, (2, "b", 1)), "current", ["key"])
    for version in range(RETAINED_VERSIONS + 2):
        table.upsert(values(spark, (1, "z", 0)), str(version), ["key"])
    table.drop_superseded()
    assert table.loads() == [
        "other",
        "current",
        *map(str, range(2, RETAINED_VERSIONS + 2)),
    ]
    assert collect_rows(table.read()) == [(1, "z", 0), (2, "b", 1)]


def test_period_log_appends_idempotently_and_reads_by_period(spark, tmp_path):
    log = PeriodLog(spark, tmp_path, SCHEMA, "part")
    for _ in range(2):
        assert log.append(values(spark, (1, "a", -1), (2, "b", 5)), "first") == [-1, 5]
    log.append(values(spark, (3, "c", 5)), "second")
    assert collect_rows(log.read([5, 6])) == [(2, "b", 5), (3, "c", 5)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_inbox_writes_deliveries_in_order_exactly_once(spark, tmp_path, file_format):
    records = [
        report(obs_id, "A", 0, polled_at=at(obs_id / 1e6)) for obs_id in range(30)
    ]
    observations_df = make_input_df(spark, "observations", records)
    inbox = Inbox(spark, tmp_path, "observations", file_format)
    row_counts = []
    for _ in inbox.deliveries(observations_df.filter("obs_id < 21"), "polled_at", 3):
        landed_ids = collect_rows(inbox.read(), "obs_id")
        assert landed_ids == [(obs_id,) for obs_id in range(len(landed_ids))]
        row_counts.append(len(landed_ids))
    inbox.land(observations_df, "polled_at")
    assert row_counts == [7, 14, 21]
    assert_same_rows(inbox.read(), observations_df)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert resolve_work_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert resolve_work_dir(spark) != resolve_work_dir(spark)


def test_scratch_scope_removes_only_its_own_files(spark):
    root = Path(get_scratch_root(spark))
    existing_df = materialize(spark.range(3))
    paths_before = set(root.iterdir())
    with scratch_scope():
        assert materialize(existing_df).count() == 3
        assert set(root.iterdir()) > paths_before
    assert set(root.iterdir()) == paths_before


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_scratch_root(make_stub_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))
