"""Facet counts and top-k rankings of orders for the dashboard.

These functions take pre-aggregated *order counts*: rows of ``restaurant``, ``category`` and ``count``.
This lets callers aggregate orders by id before joining dimension labels.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.ordered import with_row_number

FACETS = ("restaurant", "category")
# The number of buckets that the dashboard shows per facet.
FACET_SIZE = 10
TOTAL = "total"


def unpivot_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator expression that unpivots ``columns`` into rows of ``label_col`` and ``value_col``."""
    pairs = [
        F.struct(F.lit(name).alias(label_col), column.alias(value_col))
        for name, column in columns.items()
    ]
    return F.inline(F.array(*pairs))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``group_cols`` is empty, with their rank in ``place``.

    Each task shuffles only its local top ``k`` rows per group, so the final ranking costs no more
    for a large group than for a small one.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def ratio_to_max(group_cols: Sequence[str] = ()) -> Column:
    """Return ``count`` divided by its group's maximum. Intended for rows already limited to the top k."""
    return F.col("count") / F.max("count").over(Window.partitionBy(*group_cols))


def rank_counts(counts: DataFrame, label_col: str) -> DataFrame:
    """Rank all rows of a gold table by ``total_orders`` descending, then by label with nulls last."""
    return with_row_number(
        counts, [F.desc("total_orders"), F.asc_nulls_last(label_col)]
    )


def get_top_facets(
    order_counts: DataFrame, groups: DataFrame, size: int = FACET_SIZE
) -> DataFrame:
    """Return the order total and the top restaurants and categories for each row of ``groups``.

    The columns of ``groups`` must also be in ``order_counts``. A group with no counts has a total of
    0. Null labels count toward the total but get no bucket.
    """
    group_cols = groups.columns
    null_name = F.lit(None).cast("string")
    buckets = unpivot_columns(
        {TOTAL: null_name, **{facet: F.col(facet) for facet in FACETS}}, "facet", "name"
    )
    zero_totals = groups.withColumns(
        {"facet": F.lit(TOTAL), "name": null_name, "count": F.lit(0)}
    )
    bucket_counts = (
        order_counts.select(*group_cols, buckets, "count")
        .filter((F.col("facet") == TOTAL) | F.col("name").isNotNull())
        .unionByName(zero_totals)
        .groupBy(*group_cols, "facet", "name")
        .agg(F.sum("count").alias("count"))
    )
    top_buckets = top_k_per_group(
        bucket_counts, [*group_cols, "facet"], [F.desc("count"), "name"], size
    )
    return top_buckets.select(*group_cols, "facet", "place", "name", "count")


def summarize_facets(order_counts: DataFrame, size: int = FACET_SIZE) -> DataFrame:
    """Compute the dashboard's order total and the data for its two bar charts; ``pct`` is the bar width."""
    global_group = order_counts.sparkSession.range(1, numPartitions=1).select()
    pct = F.when(F.col("facet") != TOTAL, ratio_to_max(["facet"]) * 100)
    return (
        get_top_facets(order_counts, global_group, size)
        .withColumn("pct", pct)
        .withColumnRenamed("facet", "section")
    )


def to_summary_document(summary: DataFrame) -> DataFrame:
    """Nest the small output of :func:`summarize_facets` into one row with the total and a ranked list per facet."""

    def collect_buckets(facet: str) -> Column:
        buckets = F.collect_list(
            F.when(F.col("section") == facet, F.struct("place", "name", "count"))
        )
        return F.transform(
            F.sort_array(buckets), lambda bucket: bucket.dropFields("place")
        )

    total = F.max(F.when(F.col("section") == TOTAL, F.col("count"))).alias(
        "total_orders"
    )
    return summary.agg(
        total, *(collect_buckets(facet).alias(f"orders_by_{facet}") for facet in FACETS)
    )


def compute_headline_metrics(
    order_counts: DataFrame, size: int = FACET_SIZE
) -> DataFrame:
    """Count orders and distinct restaurants and categories in one row; ``*_shown`` counts are capped at ``size``."""
    metrics = order_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_orders"),
        F.count_distinct("restaurant").alias("restaurants"),
        F.count_distinct("category").alias("categories"),
    )
    return metrics.withColumns(
        {
            f"{name}_shown": F.least(name, F.lit(size))
            for name in ("restaurants", "categories")
        }
    )
