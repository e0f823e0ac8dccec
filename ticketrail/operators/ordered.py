"""Skew-resistant window calculations that distribute hot keys across tasks.

A window function sends all rows of a key to one task, which is fine for all but a few hot keys. Their rows
are instead globally sorted by key and sort order, which range-partitions them into *slices* of roughly
equal size, regardless of key boundaries. Each slice is processed independently. Only its first and last key
can span other slices, so the carry-over state between slices is at most two rows per slice, and is
broadcast.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketrail.operators.joins import broadcast_if_small, join_null_safe
from ticketrail.storage.workspace import materialize

# A key with more rows than this is treated as a hot key.
MAX_WINDOW_ROWS = 200_000


class WindowMeasure(NamedTuple):
    """Defines how to compute a value within a slice and combine it with results from the key's other slices."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowMeasure:
    """Build a lag measure: ``value`` from the key's previous row, or null for its first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead(value: Column) -> WindowMeasure:
    """Build a lead measure: ``value`` from the key's next row, or null for its last row."""
    return _offset_measure(value, F.lead, F.min_by)


def running_sum(value: Column) -> WindowMeasure:
    """Build a per-key cumulative sum that includes the current row. ``value`` must not be null."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.sum(value),
        carry=lambda summary, carry_window: F.sum(summary).over(
            _preceding_frame(carry_window)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Build a measure for the maximum non-null ``value`` in the key's rows before the current row."""
    return _preceding_extreme_measure(value, F.max, F.greatest)


def preceding_min(value: Column) -> WindowMeasure:
    """Build a measure for the minimum non-null ``value`` in the key's rows before the current row."""
    return _preceding_extreme_measure(value, F.min, F.least)


def with_window_measures(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``key`` and sorted by ``order_by``.

    If ``key`` is empty, all rows form one window. Null keys are grouped like any other value.
    """
    if not key:
        return with_window_measures(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by, **measures
        ).drop("_all")

    rows = materialize(rows)
    if rows.count() <= MAX_WINDOW_ROWS:
        return _compute_over_keys(rows, key, order_by, measures)
    hot_keys = broadcast_if_small(
        materialize(
            rows.groupBy(*key)
            .count()
            .filter(F.col("count") > MAX_WINDOW_ROWS)
            .select(*key)
        )
    )
    unskewed_df = _compute_over_keys(
        join_null_safe(rows, hot_keys, key, "left_anti"), key, order_by, measures
    )
    return unskewed_df.union(
        _compute_over_slices(
            join_null_safe(rows, hot_keys, key, "left_semi"), key, order_by, measures
        )
    )


def _compute_over_keys(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    key_window = Window.partitionBy(*key).orderBy(*order_by)
    return rows.withColumns(
        {
            name: m.combine(m.within(key_window), F.lit(None))
            for name, m in measures.items()
        }
    )


def _compute_over_slices(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    sliced_df = _sort_into_slices(rows, [*key, *order_by])
    num_slices = max(sliced_df.rdd.getNumPartitions(), 1)
    slice_window = Window.partitionBy("_slice", *key).orderBy("_row")
    # Partition by slice id: the window's hash partitioning would put several slices of a hot key in one task.
    partial_df = sliced_df.repartitionById(num_slices, "_slice").withColumns(
        {f"_own_{name}": m.within(slice_window) for name, m in measures.items()}
    )
    if num_slices > 1:
        carry_df = F.broadcast(_compute_slice_carries(sliced_df, key, measures))
        partial_df = partial_df.withColumn("_key", F.struct(*key)).join(
            carry_df, ["_slice", "_key"], "left"
        )
    else:
        partial_df = partial_df.withColumns(
            {f"_carry_{name}": F.lit(None) for name in measures}
        )
    result_cols = {
        name: m.combine(F.col(f"_own_{name}"), F.col(f"_carry_{name}"))
        for name, m in measures.items()
    }
    return partial_df.withColumns(result_cols).selectExpr(*rows.columns, *measures)


def with_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], name: str = "place"
) -> DataFrame:
    """Prepend a consecutive, 1-based global row number sorted by ``order_by``. Requires one sort."""
    sliced_df = _sort_into_slices(rows, order_by)
    # Collects one row per slice, so the result is bounded by the number of shuffle partitions.
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sliced_df.selectExpr(f"_row + {offset_expr} AS {name}", *rows.columns)


def join_as_of(
    left: DataFrame, right: DataFrame, key: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Add to each left row the maximum ``right[name]`` with the same key at or before its ``time_col``.

    Both sides are unioned into one timeline instead of being joined, so the work is linear in the
    number of rows per key. Left rows with a null ``time_col`` get null.
    """
    right = (
        right.filter(F.col(time_col).isNotNull())
        .groupBy(*key, time_col)
        .agg(F.max(name).alias("_fact"))
    )
    # Left rows with the same key and time can be in any order; the hash lets the sort split them across partitions.
    timeline = left.withColumn("_probe", F.xxhash64(*left.columns))
    timeline = timeline.unionByName(right, allowMissingColumns=True)
    order_by = [time_col, F.asc_nulls_first("_probe")]
    windowed_df = with_window_measures(
        timeline, key, order_by, **{name: preceding_max(F.col("_fact"))}
    )
    return windowed_df.filter("_probe IS NOT NULL").drop("_probe", "_fact")


def _sort_into_slices(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort ``rows`` and add ``_slice``, the partition id, and ``_row``, the 0-based index within the partition."""
    # The generated id holds the partition id in its upper bits and the row index in its lower 33 bits.
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id() % 2**33,
    }
    # Range partition boundaries come from a random sample; materialize so every later pass sees the same ones.
    return materialize(rows.orderBy(*order_by).withColumns(position_cols))


def _compute_slice_carries(
    sliced_df: DataFrame, key: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the values that each slice's first and last key carry over from their other slices."""
    keyed_df = sliced_df.withColumn("_key", F.struct(*key))
    # A key that spans slices is the first key of at least one of them, and each slice has only one first key.
    boundary_keys = keyed_df.filter("_row = 0").select("_key")
    summaries = (
        keyed_df.join(F.broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_slice", "_key")
        .agg(*(m.summary.alias(name) for name, m in measures.items()))
    )
    carry_window = Window.partitionBy("_key").orderBy("_slice")
    carry_cols = [
        m.carry(F.col(name), carry_window).alias(f"_carry_{name}")
        for name, m in measures.items()
    ]
    return summaries.select("_slice", "_key", *carry_cols)


def _offset_measure(
    value: Column, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped_value = F.struct(value.alias("value"))
    return WindowMeasure(
        within=lambda rows: offset_fn(wrapped_value).over(rows),
        summary=boundary_fn(wrapped_value, "_row"),
        carry=lambda summary, carry_window: offset_fn(summary).over(carry_window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _preceding_extreme_measure(
    value: Column, agg_fn: Callable[..., Column], combine_fn: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda rows: agg_fn(value).over(_preceding_frame(rows)),
        summary=agg_fn(value),
        carry=lambda summary, carry_window: agg_fn(summary).over(
            _preceding_frame(carry_window)
        ),
        combine=combine_fn,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
