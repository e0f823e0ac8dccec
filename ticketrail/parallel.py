"""Partitioning and concurrency helpers that use all cores on small inputs and bound task size on large ones."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Spark sizes tasks by compressed bytes, but a narrow row is twenty times larger in memory.
# For narrow rows, each limit corresponds to about 300 MB.
SORTED_ROWS_PER_TASK = 2_000_000
GROUPED_ROWS_PER_TASK = 500_000


def repartition_if_needed(source_df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame evenly if at least half the cores would otherwise be idle.

    Parsing a row costs several times as much as shuffling it, so this is worthwhile for a topic with three
    partitions or a single highly compressed file. An input with enough splits is not shuffled.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        source_df.repartition(num_cores)
        if 0 < 2 * source_df.rdd.getNumPartitions() <= num_cores
        else source_df
    )


def repartition_for_aggregation(
    rows: DataFrame, max_groups: int, *partition_cols: str
) -> DataFrame:
    """Repartition ``rows`` to bound the groups per task in an aggregation of at most ``max_groups`` groups.

    ``partition_cols`` are some or all of the grouping columns, and should have no hot keys.
    """
    if max_groups <= GROUPED_ROWS_PER_TASK:
        return rows
    return rows.repartition(
        _get_num_partitions(rows, max_groups / GROUPED_ROWS_PER_TASK), *partition_cols
    )


def sort_in_bounded_partitions(
    rows: DataFrame, size: int, *sort_cols: str
) -> DataFrame:
    """Sort an input of at most ``size`` rows in bounded range partitions. Range sampling reads it an extra time."""
    return rows.repartitionByRange(
        _get_num_partitions(rows, size / SORTED_ROWS_PER_TASK), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _get_num_partitions(rows: DataFrame, min_partitions: float) -> int:
    return max(
        math.ceil(min_partitions), rows.sparkSession.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised. They inherit the caller's job group, so
    stopping a stream also cancels them.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
