"""Sales reports that extend the gold counts with breakdowns by day, item, customer and restaurant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.inputs import read_order_changes
from ticketrail.operators.baskets import find_frequent_pairs
from ticketrail.operators.enrich import RESTAURANTS
from ticketrail.operators.joins import union_all
from ticketrail.operators.ordered import running_sum, with_window_measures
from ticketrail.sources.tables import ORDERS, TableSource, open_source, read_table
from ticketrail.storage.tables import export, publish
from ticketrail.storage.workspace import resolve_output_dir, materialize


def daily_order_rollup(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Roll up orders, quantities, customers and value at menu prices by day, category and restaurant.

    Includes a grand total. ``level`` distinguishes rolled-up columns from null values. All measures are additive
    across levels except the distinct customer count. Overwrites the gold table ``daily_orders``.
    """
    tables = open_source(spark, source)
    orders = RESTAURANTS.attach(_get_priced_orders(tables), tables).withColumn(
        "day", F.col("created_at").cast("date")
    )
    level = F.lit(["restaurant", "category", "day", "all"])[
        F.bit_count(F.grouping_id())
    ]
    measures = {
        "total_orders": F.count("*"),
        "total_quantity": F.coalesce(F.sum("quantity"), F.lit(0)),
        "customers": F.count_distinct("customer_id"),
        "amount": _to_money_total(F.sum("amount")),
    }
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    group_cols = ["day", "category", "restaurant_id"]
    rollup = (
        orders.rollup(*group_cols)
        .agg(level.alias("level"), *aggregates)
        .select("level", *group_cols, *measures)
    )
    if tables.read(ORDERS).isEmpty():
        # Spark's rollup omits the grand total row for empty input.
        rollup = rollup.unionByName(
            orders.agg(F.lit("all").alias("level"), *aggregates),
            allowMissingColumns=True,
        )
    return export(rollup, f"{resolve_output_dir(spark, out)}/daily_orders")


def menu_item_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank each restaurant's menu items by order count, including items with no orders.

    An order counts towards its item regardless of the order's restaurant. Ties go to the lower item id, and
    items without a restaurant are ranked as one group.
    """
    tables = open_source(spark, source)
    sales = tables.read(ORDERS).groupBy("menu_item_id")
    sales = sales.agg(
        F.count("*").alias("total_orders"), F.sum("quantity").alias("total_quantity")
    )
    items = tables.read("menu_items").selectExpr(
        "id AS menu_item_id", "restaurant_id", "name AS menu_item"
    )
    menu = items.join(sales, "menu_item_id", "left").fillna(
        0, ["total_orders", "total_quantity"]
    )
    return with_window_measures(
        menu,
        ["restaurant_id"],
        [F.desc("total_orders"), "menu_item_id"],
        place=running_sum(F.lit(1)),
    )


def customer_order_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order frequency, recency, total spend and favourite restaurant.

    Customers without orders are included with zero totals. ``amount`` uses current menu prices. The favourite
    is the restaurant with the most orders, with ties going to the lower id.
    """
    tables = open_source(spark, source)
    customer_restaurant_stats = (
        _get_priced_orders(tables)
        .groupBy("customer_id", "restaurant_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("amount"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    favourite_sort_key = F.when(
        F.col("restaurant_id").isNotNull(), F.struct(-F.col("orders"), "restaurant_id")
    )
    profiles = customer_restaurant_stats.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        F.count("restaurant_id").alias("restaurants"),
        F.sum("amount").alias("amount"),
        F.min("first").alias("first_order_at"),
        F.max("last").alias("last_order_at"),
        F.min(favourite_sort_key)["restaurant_id"].alias("favourite_restaurant_id"),
    )
    return (
        tables.read("customers")
        .selectExpr("id AS customer_id", "name AS customer")
        .join(profiles, "customer_id", "left")
        .fillna(0, ["total_orders", "restaurants"])
        .withColumn("amount", _to_money_total(F.col("amount")))
    )


def restaurant_cancellation_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's edited and cancelled (deleted) order counts and its cancellation rate.

    An order is attributed to the restaurant in its latest upsert. Orders that were deleted and then recreated
    do not count as cancelled, and orders with only delete events are excluded.
    """
    tables = open_source(spark, source)
    upsert_position = F.when(~F.col("is_deleted"), F.col("position"))
    orders = (
        read_order_changes(spark, source, ["restaurant_id"])
        .groupBy("order_id")
        .agg(
            F.max_by("restaurant_id", upsert_position).alias("restaurant_id"),
            F.bool_or(~F.col("is_deleted")).alias("written"),
            F.bool_or(F.col("op") == "u").alias("edited"),
            F.max_by("is_deleted", "position").alias("cancelled"),
        )
    )
    counts = {
        "total_orders": F.count("*"),
        "edited_orders": F.count_if("edited"),
        "cancelled_orders": F.count_if("cancelled"),
    }
    stats = (
        orders.filter("written")
        .groupBy("restaurant_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return RESTAURANTS.attach(stats, tables).selectExpr(
        "restaurant_id",
        "restaurant",
        *counts,
        "cancelled_orders / total_orders AS cancel_rate",
    )


def menu_items_ordered_together(
    spark: SparkSession, source: str, *, min_meals: int = 2
) -> DataFrame:
    """Find frequent item pairs. A basket (meal) is one customer's orders at one restaurant on one day.

    A pair must appear in at least ``min_meals`` baskets. ``lift`` is the ratio of its observed co-occurrence
    to that expected if the items were independent.
    """
    required_cols = ["customer_id", "restaurant_id", "menu_item_id", "created_at"]
    orders = read_table(spark, source, ORDERS).dropna(subset=required_cols)
    basket = F.struct(
        "customer_id", "restaurant_id", F.col("created_at").cast("date").alias("day")
    )
    basket_items = materialize(
        orders.select(
            basket.alias("basket"), F.col("menu_item_id").alias("item")
        ).distinct()
    )
    total_baskets = basket_items.select(F.count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items, min_meals).toDF(
        "item_a", "item_b", "meals", "meals_a", "meals_b"
    )
    return pairs.withColumn(
        "lift",
        F.expr("double(meals)") * total_baskets / F.expr("double(meals_a) * meals_b"),
    )


def approx_distinct_customers(
    spark: SparkSession, source: str, out: str | None = None, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct customers per category and week, per category, and overall using mergeable sketches.

    Stores one HyperLogLog sketch of ``2 ** precision`` registers per category and week. Longer periods
    are computed by merging these sketches, without rescanning the orders.
    """
    tables = open_source(spark, source)
    orders = tables.read(ORDERS).dropna(subset=["customer_id", "created_at"])
    day = F.col("created_at").cast("date")
    sketches = (
        RESTAURANTS.attach(orders, tables)
        .groupBy("category", F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )
    weekly_sketches = publish(
        sketches, f"{resolve_output_dir(spark, out)}/weekly_customer_sketches"
    )

    def merge_sketches(level: str, *group_cols: str) -> DataFrame:
        return weekly_sketches.groupBy(*group_cols).agg(
            F.lit(level).alias("level"),
            F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )

    estimates = union_all(
        [
            merge_sketches("week", "category", "week"),
            merge_sketches("category", "category"),
            merge_sketches("all"),
        ]
    )
    return estimates.select("level", "category", "week", "total_orders", "customers")


def _get_priced_orders(tables: TableSource) -> DataFrame:
    """Return orders with their ``amount`` at the current menu price, which is null for unknown items."""
    prices = tables.read("menu_items").selectExpr("id AS menu_item_id", "price")
    return (
        tables.read(ORDERS)
        .join(prices, "menu_item_id", "left")
        .withColumn("amount", F.expr("quantity * price"))
    )


def _to_money_total(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")
