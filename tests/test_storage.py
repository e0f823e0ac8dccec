"""Test versioned and keyed Parquet tables."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows
from ticketrail.operators import joins
from ticketrail.operators.joins import build_key_range_filter
from ticketrail.schemas import BOOLEAN, LONG, LOG_POSITION_SCHEMA, record
from ticketrail.storage.files import FileSystem
from ticketrail.storage.keyed import CounterTable, KeyedTable, ReplicaTable
from ticketrail.storage.tables import (
    VERSIONS_PER_FOLDER,
    AppendTable,
    PartitionedTable,
    Segment,
    SnapshotTable,
    publish,
)
from ticketrail.storage.workspace import materialize, get_checkpoint_dir

ENTRY_SCHEMA = record(key=LONG, value=LONG)
CHANGE_SCHEMA = record(*ENTRY_SCHEMA, is_deleted=BOOLEAN, position=LOG_POSITION_SCHEMA)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def keys(spark, *values):
    return make_dataframe(spark, [(value,) for value in values], "key long")


def test_failed_write_preserves_previous_version(spark, path):
    table = SnapshotTable(spark, path, ENTRY_SCHEMA)
    table.overwrite(make_dataframe(spark, [(1, 1)], ENTRY_SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('disk full'), id) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(SnapshotTable(spark, path).read()) == [(1, 1)]


def test_files_without_success_marker_are_ignored(spark, path):
    table = AppendTable(spark, path, ENTRY_SCHEMA)
    table.append(make_dataframe(spark, [(1, 1)], ENTRY_SCHEMA), 1)
    (marker,) = Path(path).glob("*/*/_SUCCESS")
    marker.unlink()
    assert collect_sorted_rows(table.read()) == []
    table.append(make_dataframe(spark, [(2, 2)], ENTRY_SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [(2, 2)]


def test_append_is_idempotent_per_version(spark, path):
    table = AppendTable(spark, path, ENTRY_SCHEMA)
    table.append(make_dataframe(spark, [(1, 1)], ENTRY_SCHEMA), 3)
    assert (
        collect_sorted_rows(
            table.append(make_dataframe(spark, [(2, 2)], ENTRY_SCHEMA), 3)
        )
        == collect_sorted_rows(table.read())
        == [(1, 1)]
    )


def test_read_last_append_handles_version_gaps(spark, path):
    table = AppendTable(spark, path, ENTRY_SCHEMA)
    for version in (1, 2, 6):
        table.append(make_dataframe(spark, [(version, 0)], ENTRY_SCHEMA), version)
    results = [
        collect_sorted_rows(table.read_last_append(before))
        for before in (0, 1, 3, 6, None)
    ]
    assert results == [[], [], [(2, 0)], [(2, 0)], [(6, 0)]]


def test_append_does_not_list_full_version_history(spark, path, monkeypatch):
    table = AppendTable(spark, path, ENTRY_SCHEMA)
    original_glob = FileSystem.glob
    listed_paths = []
    versions = [*range(3 * VERSIONS_PER_FOLDER + 5), 10 * VERSIONS_PER_FOLDER]
    for version in versions:
        segment_dir = Path(table.folder(Segment.new(version, version, 0)))
        segment_dir.mkdir(parents=True)
        (segment_dir / "_SUCCESS").touch()
    assert [segment.last for segment in table.segments()] == versions
    monkeypatch.setattr(
        FileSystem,
        "glob",
        lambda *args: listed_paths.extend(original_glob(*args)) or original_glob(*args),
    )
    table.append(make_dataframe(spark, [(1, 1)], ENTRY_SCHEMA))
    assert table.version() == versions[-1] + 1 and len(listed_paths) < 20


def test_reader_keeps_snapshot_after_new_version_is_published(spark, path):
    previous_df = publish(make_dataframe(spark, [(1, 1)], ENTRY_SCHEMA), path)
    publish(make_dataframe(spark, [(2, 2)], ENTRY_SCHEMA), path)
    assert (
        collect_sorted_rows(previous_df),
        collect_sorted_rows(SnapshotTable(spark, path).read()),
    ) == ([(1, 1)], [(2, 2)])


def test_writer_expires_only_its_own_versions(spark, path):
    publish(make_dataframe(spark, [(0, 0)], ENTRY_SCHEMA), path)
    table = SnapshotTable(spark, path, ENTRY_SCHEMA)
    table.retention_seconds = 0
    for value in (1, 2, 3):
        table.overwrite(make_dataframe(spark, [(value, value)], ENTRY_SCHEMA))
    assert [segment.last for segment in table.segments()] == [0, 3]


def test_table_path_may_contain_glob_characters(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/run [1] {{a,b}}", ENTRY_SCHEMA)
    table.append(make_dataframe(spark, [(1, 1)], ENTRY_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_partition_overwrite_preserves_other_partitions(spark, path):
    table = PartitionedTable(spark, path, ENTRY_SCHEMA, partition_by=["key"])
    table.overwrite_partitions(
        make_dataframe(spark, [(1, 1), (1, 2), (2, 3), (None, 4)], ENTRY_SCHEMA)
    )
    table.overwrite_partitions(make_dataframe(spark, [(1, 9), (3, 9)], ENTRY_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 4), (1, 9), (2, 3), (3, 9)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_replica_keeps_latest_change_across_compactions(
    spark, path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    table = ReplicaTable(spark, path, ENTRY_SCHEMA, ["key"])
    table.max_segments, table.min_bytes_to_prune, table.retention_seconds = 3, 0, 0
    table.block_bytes = 2000
    rng, latest_by_key = Random(broadcast_limit), {}
    for version, lsn in enumerate(rng.sample(range(100), 8), 1):
        batch = [
            (key, lsn, rng.random() < 0.4)
            for key in rng.sample([None, -5, 0, 1, 2, 3, 2**40], 4)
        ]
        table.apply(
            make_dataframe(
                spark, [(*change, {"lsn": lsn}) for change in batch], CHANGE_SCHEMA
            ),
            version,
        )
        for key, _, is_deleted in batch:
            latest_by_key[key] = max(
                latest_by_key.get(key, (-1, True)), (lsn, is_deleted)
            )
        active_rows = [
            (key, lsn)
            for key, (lsn, is_deleted) in latest_by_key.items()
            if not is_deleted
        ]
        assert_same_rows(table.read(), active_rows)
        assert len(table.segments()) <= 3
    assert_same_rows(
        table.lookup(keys(spark, None, 1, 77)),
        [row for row in active_rows if row[0] in (None, 1)],
    )
    table.compact()
    assert len(table.segments()) == 1
    assert_same_rows(table.read(), active_rows)


def test_replace_writes_only_changed_rows(spark, path):
    table = KeyedTable(spark, path, ENTRY_SCHEMA, ["key"])
    table.create_if_missing(
        make_dataframe(spark, [(1, 1), (2, 2), (3, 3), (4, 4)], ENTRY_SCHEMA)
    )
    table.create_if_missing(make_dataframe(spark, [(9, 9)], ENTRY_SCHEMA))
    table.replace(
        table.lookup(keys(spark, 1, 2, 3)),
        make_dataframe(spark, [(1, 1), (2, None), (5, 5)], ENTRY_SCHEMA),
        1,
    )
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, None), (4, 4), (5, 5)]
    assert spark.read.parquet(table.folder(table.segments()[-1])).count() == 3


def test_counters_accumulate_across_compactions_and_omit_zero_totals(spark, path):
    table = CounterTable(spark, path, ENTRY_SCHEMA, ["key"])
    table.max_segments = 2
    batches = [
        [(1, 2), (None, 1), (1, 1)],
        [(2, 1)],
        [(1, -3)],
        [(None, 4), (2, -1)],
        [(2, 7)],
    ]
    for version, batch in enumerate(batches, 1):
        table.add(make_dataframe(spark, batch, ENTRY_SCHEMA), version)
        table.add(make_dataframe(spark, batch, ENTRY_SCHEMA), version)
    assert collect_sorted_rows(table.read()) == [(None, 5), (2, 7)]
    assert collect_sorted_rows(table.read(before=5)) == [(None, 5)]


def test_key_range_filter_matches_all_keys_when_ranges_are_capped(spark):
    keys_df = keys(spark, None, -(2**63), *(n * 2**21 for n in range(40)), 2**63 - 1)
    range_filter = build_key_range_filter(keys_df, "key", max_ranges=4)
    assert keys_df.filter(range_filter).count() == 43
    assert keys(spark, -1, 2**50).filter(range_filter).isEmpty()


def test_key_range_filter_matches_all_string_keys(spark):
    keys_df = make_dataframe(
        spark,
        [(text,) for text in [None, "", "it's", "ax", "ay", "少", "😀b"]],
        "key string",
    )
    for max_ranges in (1, 5, 128):
        assert (
            keys_df.filter(build_key_range_filter(keys_df, "key", max_ranges)).count()
            == 7
        )
    assert (
        make_dataframe(spark, [("b",)], "key string")
        .filter(build_key_range_filter(keys_df, "key", 5))
        .isEmpty()
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
