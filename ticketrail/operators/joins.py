"""Join and union helpers.

All tables grow over time, so none is broadcast without a size check. Spark broadcasts a side that it has
measured to be small, and otherwise shuffles both sides and splits the partitions of hot keys (adaptive skew
join). By default it skips this split when an aggregation on the same key follows the join in the same stage,
so such jobs aggregate first, or materialize between the two.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.schemas import LONG, TEXT
from ticketrail.storage.workspace import materialize

# About 50 MB as a hash table, for rows of a few numbers or short names.
MAX_BROADCAST_ROWS = 500_000
# With many more ranges, the generated filter method is too large to JIT-compile and is interpreted for every row.
MAX_FILTER_RANGES = 16


def broadcast_if_small(
    rows: DataFrame, row_count_bound: int | None = None
) -> DataFrame:
    """Add a broadcast hint if narrow ``rows`` fit the row limit. Runs a count unless an upper bound is given."""
    is_small = (
        rows.count() if row_count_bound is None else row_count_bound
    ) <= MAX_BROADCAST_ROWS
    return F.broadcast(rows) if is_small else rows


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, with null-safe key equality and an optional extra ``condition``."""
    aliases = {name: f"_right_{name}" for name in on}
    keys_match = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def join_aggregate(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``summary`` that was just aggregated on the join key.

    Spark would otherwise run the join in the aggregation's stage, where it cannot split a skewed partition.
    Rebalancing the summary, the smaller side, forces a stage boundary and gives Spark its actual size.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def join_small_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a narrow ``lookup`` that is usually small, but whose size Spark cannot estimate.

    Spark would start shuffling ``rows`` before it knew that size. The lookup is therefore materialized
    and counted first, and ``rows`` are shuffled only if it is too large to broadcast.
    """
    return rows.join(broadcast_if_small(materialize(lookup)), on, how)


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``rows`` is within Spark's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def build_key_range_filter(
    keys: DataFrame, key_col: str, max_ranges: int = 128
) -> Column:
    """Build a predicate of at most ``max_ranges`` ranges covering every long or string value in ``keys[key_col]``.

    Nearby values share a range, and ranges get coarser as the number of values grows. A scan can skip the gaps
    between ranges using the statistics of sorted Parquet files or a database index.
    """
    key = F.col(key_col)
    if keys.schema[key_col].dataType == TEXT:
        bucket_exprs = [key, *(F.left(key, F.lit(length)) for length in (2, 1, 0))]
    elif keys.schema[key_col].dataType == LONG:
        bucket_exprs = [F.shiftright(key, bits) for bits in (12, 20, 28, 40, 63)]
    else:
        return F.lit(True)
    for bucket_expr in bucket_exprs:
        ranges = (
            keys.filter(key.isNotNull())
            .groupBy(bucket_expr.alias("_group"))
            .agg(F.min(key), F.max(key))
        )
        if len(range_rows := ranges.take(max_ranges + 1)) <= max_ranges:
            break
    bounds = _merge_ranges(sorted((low, high) for _, low, high in range_rows))
    return _any_of(
        [key.isNull(), *((key >= low) & (key <= high) for low, high in bounds)]
    )


def _merge_ranges(ranges: Sequence[tuple]) -> Sequence[tuple]:
    """Merge sorted ``ranges`` into at most ``MAX_FILTER_RANGES``, preserving the widest gaps for numeric keys."""
    if len(ranges) <= MAX_FILTER_RANGES:
        return ranges
    if isinstance(ranges[0][0], str):
        split_points = [
            len(ranges) * i // MAX_FILTER_RANGES for i in range(1, MAX_FILTER_RANGES)
        ]
    else:
        indices_by_gap_desc = sorted(
            range(1, len(ranges)), key=lambda idx: ranges[idx - 1][1] - ranges[idx][0]
        )
        split_points = sorted(indices_by_gap_desc[: MAX_FILTER_RANGES - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *split_points, len(ranges)])
    ]


def _any_of(predicates: Sequence[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
