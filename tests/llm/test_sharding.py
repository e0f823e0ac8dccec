"""Tests for jump consistent hashing against a scalar reference, and for slot numbering."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from ticketrail.errors import SettingError
from ticketrail.llm.queries import document_shards
from ticketrail.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [0, 2**64 - 1, *(Random(seed).getrandbits(64) for seed in range(300))]
    assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_adding_shards_moves_minimal_rows_and_only_to_new_shards(spark):
    moved_rows = find_rows_to_move(spark.range(20_000), 8, 10, "id").collect()
    assert len(moved_rows) == pytest.approx(4000, rel=0.05)
    assert {row.grown_shard for row in moved_rows} == {8, 9}


def test_shards_are_balanced_and_slots_are_independent_of_partitioning(
    spark, cluster_like
):
    rows = assign_shards(spark.range(8000), 4, "id").collect()
    assert_contiguous_slots(rows)
    assert all(
        count == pytest.approx(2000, rel=0.08)
        for count in Counter(row.shard for row in rows).values()
    )
    assert collect_sorted_rows(
        assign_shards(cluster_like.range(8000, numPartitions=3), 4, "id")
    ) == collect_sorted_rows(rows)


def test_null_and_duplicate_keys_get_same_shard_and_distinct_slots(spark):
    docs_df = make_dataframe(
        spark,
        [(None, None), (None, "a"), (1, "b"), (1, "b"), (1, "c"), (-(2**63), "")],
        DOCUMENTS_SCHEMA,
    )
    rows = assign_shards(with_conflicting_columns(docs_df), 3).collect()
    assert len(rows) == 6 and len({(row.doc_id, row.shard) for row in rows}) == 3
    assert_contiguous_slots(rows)
    assert_columns_preserved(rows, "shard", "slot")


def test_hot_key_slot_numbering_is_distributed_across_tasks(cluster_like):
    sharded_df = assign_shards(
        cluster_like.range(3000).selectExpr("id", "'web' AS source", "map(1, 2)"),
        8,
        "source",
    )
    rows = sharded_df.selectExpr(
        "shard", "slot", "spark_partition_id() AS task"
    ).collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 1500


@pytest.mark.parametrize(
    "shards, value", [(8, "if(id % 2 = 0, 0, id)"), (100_000, "id")]
)
def test_splitting_duplicate_rows_and_hot_keys_across_tasks_preserves_slots(
    cluster_like, shards, value
):
    skewed_df = cluster_like.range(4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{value} AS value"
    )
    rows = (
        assign_shards(skewed_df, shards, "key", run_rows=10)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows if row.key == 0).values()) < 900
    assert sorted(row[:-1] for row in rows) == sorted(
        map(tuple, assign_shards(skewed_df, shards, "key").collect())
    )


def test_written_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, make_edge_case_texts()), 3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_sorted_by_id(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded_df.columns)
    ) == collect_sorted_by_id(sharded_df)


def test_manifest_sizes_and_checksums_use_utf8_bytes(spark, tmp_path):
    documents(spark, make_edge_case_texts()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_sorted_by_id(document_shards(spark, tmp_path))
    encoded_texts = [(text or "").encode() for text in make_edge_case_texts()]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    ]
    assert all(row.law == "key" and row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
    with pytest.raises(SettingError):
        assign_shards(documents(spark, []), 0)
