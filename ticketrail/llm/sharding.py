"""Sharding by jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).

A row's shard depends only on its key and the number of shards; no hash ring or lookup table is needed.
Growing from ``n`` to ``m`` shards moves a fraction ``1 - n / m`` of the keys, all into the new shards.

Keys are hashed as strings, so 7 and "7" map to the same shard. All null keys share one shard.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.errors import SettingError
from ticketrail.llm.frames import column, columns_except, expand_struct
from ticketrail.operators.joins import broadcast_if_small
from ticketrail.storage.workspace import materialize

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)
_RANGES_PER_TASK = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key. Each key takes about ``ln(num_shards)`` jumps."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = np.floor(
            (shard_ids[active_indices] + 1.0) * (2**31 / ((state >> 33) + 1.0))
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard ID of ``key``, from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise SettingError("The number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    *,
    run_rows: int = 1_000_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, so each shard has a deterministic pseudorandom order and rows with
    the same key are still spread across tasks. Duplicate rows get consecutive slots.

    To avoid processing a whole shard in one task, each is split into hash ranges that are counted and numbered
    independently. If skew from a hot key or duplicate rows makes a range exceed both ``run_rows`` and the average
    rows per task, the data is repartitioned into ranges of similar size. This does not change the slots.
    """
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    hash_input = F.struct(*map(column, hashable_cols))
    sharded_df = df.select(
        F.struct(*columns_except(df, "shard", "slot")).alias("row"),
        F.coalesce(shard_for_key(column(key_col), num_shards), F.lit(0)).alias("shard"),
        F.xxhash64(F.lit("slot"), hash_input).alias("draw"),
        F.xxhash64(F.lit("tie"), hash_input).alias("tie_break"),
    )
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(1, (_RANGES_PER_TASK * num_tasks // num_shards).bit_length())
    sharded_df = sharded_df.withColumn("run", F.shiftright("draw", 64 - range_bits))
    counts_df = materialize(sharded_df.groupBy("shard", "run").count())
    max_range_rows, total_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
    if total_rows and max_range_rows > max(run_rows, total_rows / num_tasks):
        sharded_df = _split_into_ranges(sharded_df, _RANGES_PER_TASK * num_tasks)
        counts_df = sharded_df.groupBy("shard", "run").count()

    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets_df = broadcast_if_small(
        counts_df.select("shard", "run", first_slot.alias("first_slot")),
        num_shards + (num_shards << range_bits),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("draw", "tie_break")
    )
    numbered_df = sharded_df.withColumn("place", row_number).join(
        offsets_df, ["shard", "run"]
    )
    return numbered_df.selectExpr("row.*", "shard", "first_slot + place - 1 AS slot")


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to a different ``grown_shard`` when resharding to ``new_num_shards``."""
    assignments = F.struct(
        shard_for_key(column(key_col), num_shards).alias("shard"),
        shard_for_key(column(key_col), new_num_shards).alias("grown_shard"),
    )
    return expand_struct(df, assignments).filter("shard != grown_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``sharded_df`` to a new Parquet directory partitioned by shard, with consecutive slots in each file."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _split_into_ranges(sharded_df: DataFrame, num_ranges: int) -> DataFrame:
    """Repartition rows in slot order into ``num_ranges`` balanced ranges, salting duplicates by input partition ID."""
    salted_df = sharded_df.withColumn("split", F.spark_partition_id())
    repartitioned_df = salted_df.repartitionByRange(
        num_ranges, "shard", "draw", "tie_break", "split"
    )
    return materialize(repartitioned_df.withColumn("run", F.spark_partition_id()))
