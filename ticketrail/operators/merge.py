"""Deduplicate, upsert and delete rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.joins import join_null_safe


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; the remaining columns break ties.

    This uses an aggregation rather than a window, so each task reduces a hot key to one row before
    the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    max_row = F.expr(f"max(struct({', '.join([*order_by, *other_cols])})) AS _row")
    return df.groupBy(*key_cols).agg(max_row).selectExpr(*key_cols, "_row.*")


def apply_deletes(state: DataFrame, delete_keys: DataFrame) -> DataFrame:
    """Remove the rows matching ``delete_keys`` from ``state``. Unmatched keys are ignored."""
    return join_null_safe(state, delete_keys, delete_keys.columns, "left_anti")


def apply_upserts(
    state: DataFrame, upserts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert rows into ``state``, inserting new keys and replacing the entire row for existing keys."""
    return apply_deletes(state, upserts.select(*key_cols)).unionByName(upserts)
