"""Exact item co-occurrence counts for market basket analysis, with no cap on basket size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.joins import join_aggregate
from ticketrail.storage.workspace import materialize

ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` has one row per ``basket`` and ``item`` and is scanned several times. In the result,
    ``shared`` counts the baskets with both items, and ``support_a`` and ``support_b`` those with each item.

    Enumerating all pairs would be quadratic in the size of the largest basket. However, two items that
    share several baskets share one that is the largest for neither, so each item's largest basket is
    excluded from candidate generation and only probed afterwards. A very large basket therefore generates
    no pairs unless its items co-occur elsewhere. The remaining items of a large basket are paired in
    blocks to spread the work across tasks.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_size_df = join_aggregate(basket_items, basket_sizes, "basket")
    largest_basket = F.max(F.struct("size", "basket"))["basket"]
    frequent_items = materialize(
        with_size_df.groupBy("item")
        .agg(
            F.count("*").alias("support"),
            F.when(F.lit(min_support > 1), largest_basket).alias("set_aside"),
        )
        .filter(F.col("support") >= min_support)
    )
    candidate_items = (
        with_size_df.filter("size > 1")
        .join(frequent_items, "item")
        .filter("NOT basket <=> set_aside")
    )
    num_blocks = F.ceil(F.col("size") / items_per_block).alias("blocks")
    pairs = _count_pairs(
        materialize(
            candidate_items.select("basket", num_blocks, *frequent_items.columns)
        )
    )

    for side, other_side in ("ab", "ba"):
        probe_df = basket_items.select(
            F.col("basket").alias(f"set_aside_{side}"),
            F.col("item").alias(f"item_{other_side}"),
            F.lit(1).alias(f"found_{side}"),
        )
        pairs = pairs.join(
            probe_df, [f"set_aside_{side}", f"item_{other_side}"], "left"
        )
    # If each item is in the other's largest basket, it is the same basket, so count it once.
    pair_support = F.col("count") + F.coalesce("found_a", "found_b", F.lit(0))
    pair_counts = pairs.select(
        "item_a", "item_b", pair_support.alias("shared"), "support_a", "support_b"
    )
    return pair_counts.filter(F.col("shared") >= min_support)


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count the baskets for each item pair. Item attributes are carried in the grouping key to avoid two joins."""

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        item_cols = [
            F.col(name).alias(f"{name}_{suffix}")
            for name in ("item", "support", "set_aside")
        ]
        return basket_items.select("basket", block.alias("block"), *item_cols)

    item_block = F.pmod(F.xxhash64("item"), F.col("blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (
        build_join_side("a", item_block)
        .join(build_join_side("b", all_blocks), ["basket", "block"])
        .filter("item_a < item_b")
    )
    return pairs.groupBy(*pairs.drop("basket", "block").columns).count()
