"""Graph analytics on customers and restaurants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.inputs import read_dimension_changes
from ticketrail.operators.changes import filter_upserts
from ticketrail.operators.graphs import connected_components, page_rank
from ticketrail.operators.joins import join_aggregate
from ticketrail.operators.ordered import previous, with_window_measures
from ticketrail.sources.tables import ORDERS, open_source
from ticketrail.storage.workspace import materialize


def linked_customer_accounts(
    spark: SparkSession,
    source: str,
    *,
    fillers: Sequence[str] = ("nobody@post.example",)
) -> DataFrame:
    """Group customer accounts into connected components by shared current or historical email addresses.

    ``fillers`` lists placeholder addresses, which are excluded from matching.
    """
    tables = open_source(spark, source)
    email_history = filter_upserts(
        read_dimension_changes(spark, source, ["email"], ["customers"])
    )
    emails = (
        tables.read("customers")
        .select("id", "email")
        .unionByName(email_history.select("id", "email"))
    )
    accounts = materialize(
        emails.select("id", F.trim(F.lower("email")).alias("address")).distinct()
    )

    # Link each account to the lowest id with the same address, which connects them without generating all pairs.
    matchable = accounts.filter(
        ~F.col("address").isin(
            "", *(placeholder.strip().lower() for placeholder in fillers)
        )
    )
    min_ids = matchable.groupBy("address").agg(F.min("id").alias("b"))
    components = connected_components(
        join_aggregate(matchable.withColumnRenamed("id", "a"), min_ids, "address")
    )

    grouped = (
        accounts.selectExpr("id AS node").distinct().join(components, "node", "left")
    )
    sizes = components.groupBy(F.col("root").alias("group_id")).count()
    grouped = grouped.withColumn("group_id", F.coalesce("root", "node"))
    return join_aggregate(grouped, sizes, "group_id", "left").selectExpr(
        "node AS customer_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )


def restaurant_flow_rank(
    spark: SparkSession, source: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank restaurants with PageRank over the transitions between each customer's consecutive orders.

    Each switch from one restaurant to another adds 1 to that edge's weight. Every restaurant gets a ``score``,
    and the scores sum to 1.
    """
    tables = open_source(spark, source)
    restaurants = tables.read("restaurants").selectExpr(
        "id AS node", "name AS restaurant"
    )
    orders = tables.read(ORDERS).join(
        restaurants, F.col("restaurant_id") == F.col("node"), "left_semi"
    )
    edges = materialize(
        find_restaurant_switches(orders)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(restaurants, edges, iterations, damping).withColumnRenamed(
        "node", "restaurant_id"
    )


def find_restaurant_switches(orders: DataFrame) -> DataFrame:
    """Return one row per switch from restaurant ``source`` to ``target`` between a customer's consecutive orders."""
    visits = orders.dropna(subset=["customer_id", "created_at"])
    visits = visits.selectExpr(
        "customer_id", "created_at", "id", "restaurant_id AS target"
    )
    transitions = with_window_measures(
        visits, ["customer_id"], ["created_at", "id"], source=previous(F.col("target"))
    )
    return transitions.filter("source != target").select(
        "customer_id", "source", "target"
    )
