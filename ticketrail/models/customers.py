"""Customer segmentation by order time, and restaurant recommendations."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import instant
from ticketrail.operators.enrich import CUSTOMERS, RESTAURANTS
from ticketrail.operators.facets import top_k_per_group
from ticketrail.operators.joins import join_aggregate, union_all
from ticketrail.operators.ordered import (
    with_row_number,
    running_sum,
    with_window_measures,
)
from ticketrail.parallel import run_concurrently
from ticketrail.plans.networks import find_restaurant_switches
from ticketrail.sources.tables import ORDERS, TableSource, open_source, read_table
from ticketrail.storage.workspace import materialize

# The hours covered by each day part.
DAY_PARTS = {
    "morning": range(5, 11),
    "midday": range(11, 16),
    "evening": range(16, 22),
    "night": (22, 23, *range(5)),
}

_CUSTOMER_RESTAURANT_KEY = ["customer_id", "restaurant_id"]
_DEPTH_GROWTH_FACTOR = 16
# Scores that agree to this many decimals are ties, so summation order cannot change a rank.
_SCORE_DECIMALS = 12
_SCORE_TOLERANCE = 10**-_SCORE_DECIMALS


def customer_segments(
    spark: SparkSession, source: str, *, segments: int = 4, restarts: int = 4
) -> DataFrame:
    """Cluster customers by their share of orders in each day part, using the best of several k-means runs.

    Each row has a customer's four shares, which sum to 1, and a ``segment`` ID. Segment numbering is arbitrary.
    """
    orders = read_table(spark, source, ORDERS).dropna(
        subset=["customer_id", "created_at"]
    )
    shares = [
        F.avg(F.hour("created_at").isin(*hours).cast("int")).alias(part)
        for part, hours in DAY_PARTS.items()
    ]
    customers = materialize(orders.groupBy("customer_id").agg(*shares))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(DAY_PARTS), outputCol="features")
    # Most customers have only a few orders, so many share a feature vector. Fit on distinct vectors, weighted by count.
    train_df = assembler.transform(materialize(customers.groupBy(*DAY_PARTS).count()))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=segments, maxIter=50, solver="row", weightCol="count", predictionCol="segment"
    )
    models = run_concurrently(
        spark,
        *(
            partial(k_means.fit, train_df, {k_means.seed: seed})
            for seed in range(restarts)
        ),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(customers)).drop("features")


def restaurant_recommendations(
    spark: SparkSession,
    source: str,
    *,
    train_before: str = "2025-03-10",
    size: int = 5,
    first_depth: int = 16,
) -> DataFrame:
    """Recommend the top ``size`` restaurants that each customer has not ordered from.

    Each restaurant in a customer's history splits one vote among the restaurants that customers switch to or from
    it, and popularity counts as one more vote. The top k is exact without scoring every customer-restaurant pair:
    the ranked vote lists are scanned to ``first_depth``, and deeper only for customers whose top k could still
    change (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
    """
    tables = open_source(spark, source)
    orders = tables.read(ORDERS).filter(F.col("created_at") < instant(train_before))
    history = materialize(
        _filter_valid_references(
            orders.select(*_CUSTOMER_RESTAURANT_KEY).distinct(), tables
        ).select(*_CUSTOMER_RESTAURANT_KEY)
    )
    popularity = F.count("*") / F.lit(max(history.count(), 1))
    popularity_df = history.groupBy("restaurant_id").agg(popularity.alias("popularity"))
    popularity_df, links = run_concurrently(
        spark,
        lambda: with_row_number(
            popularity_df, [F.desc("popularity"), "restaurant_id"], "rank"
        ),
        lambda: _build_restaurant_links(_filter_valid_references(orders, tables)),
    )

    score_dfs, depth = [], max(first_depth, 1)
    while not score_dfs or not history.isEmpty():
        candidates = materialize(
            _generate_candidates(history, links, popularity_df, depth, size)
        )
        score_dfs.append(
            _add_remaining_votes(
                candidates.filter("settled"),
                history,
                links.filter(F.col("depth") > depth),
            )
        )
        pending_customers = (
            candidates.filter("NOT settled").select("customer_id").distinct()
        )
        history = materialize(
            join_aggregate(history, pending_customers, "customer_id", "left_semi")
        )
        depth = depth * _DEPTH_GROWTH_FACTOR
    recommendations = top_k_per_group(
        union_all(score_dfs), ["customer_id"], [F.desc("score"), "restaurant_id"], size
    )
    return recommendations.select("customer_id", "place", "restaurant_id", "score")


def _filter_valid_references(orders: DataFrame, tables: TableSource) -> DataFrame:
    """Keep the ``orders`` whose customer and restaurant both exist."""
    return RESTAURANTS.attach(
        CUSTOMERS.attach(orders, tables, "left_semi"), tables, "left_semi"
    )


def _build_restaurant_links(orders: DataFrame) -> DataFrame:
    """Link each restaurant (``voter``) to its neighbours, with a normalized weight (``vote``) and rank (``depth``)."""
    switches = find_restaurant_switches(orders).selectExpr(
        "customer_id",
        "stack(2, source, target, target, source) AS (voter, restaurant_id)",
    )
    link_counts = materialize(
        switches.groupBy("voter", "restaurant_id").agg(
            F.count_distinct("customer_id").alias("customers")
        )
    )
    totals = link_counts.groupBy("voter").agg(F.sum("customers").alias("total"))
    ranked_links = with_window_measures(
        link_counts,
        ["voter"],
        [F.desc("customers"), "restaurant_id"],
        depth=running_sum(F.lit(1)),
    )
    links_with_totals = join_aggregate(ranked_links, totals, "voter")
    return materialize(
        links_with_totals.selectExpr(
            "voter", "restaurant_id", "depth", "customers / total AS vote"
        )
    )


def _generate_candidates(
    history: DataFrame, links: DataFrame, popularity_df: DataFrame, depth: int, k: int
) -> DataFrame:
    """Scan links to ``depth`` for untried restaurants that may be in a customer's top ``k``, with a partial ``score``.

    A customer is ``settled`` if no unseen restaurant can outscore those candidates.
    """
    customer_links = history.toDF("customer_id", "voter").join(
        links.filter(F.col("depth") <= depth + 1), "voter"
    )
    # A list's first unread vote is an upper bound on what any restaurant can still gain from that list.
    unread_bounds = (
        customer_links.filter(F.col("depth") > depth)
        .groupBy("customer_id")
        .agg(F.sum("vote").alias("unread"))
    )
    votes = customer_links.filter(F.col("depth") <= depth).select(
        *_CUSTOMER_RESTAURANT_KEY, "vote"
    )
    combined_df = union_all(
        [
            votes,
            _get_popular_candidates(history, popularity_df, k),
            history.withColumn("tried", F.lit(True)),
        ]
    )
    vote_totals = combined_df.groupBy(*_CUSTOMER_RESTAURANT_KEY).agg(
        F.sum("vote").alias("votes"), F.max("tried").alias("tried")
    )
    untried_df = vote_totals.filter("tried IS NULL")
    scored_df = materialize(
        untried_df.join(popularity_df, "restaurant_id").withColumn(
            "score", F.expr("coalesce(votes, 0) + popularity")
        )
    )

    def get_top_k_threshold(measure: str) -> DataFrame:
        top_k_df = top_k_per_group(scored_df, ["customer_id"], [F.desc(measure)], k)
        return top_k_df.groupBy("customer_id").agg(
            F.min(measure).alias(f"{measure}_bar")
        )

    # The k most popular untried restaurants are always scored, so they bound the popularity of any unseen one.
    thresholds = (
        get_top_k_threshold("score")
        .join(get_top_k_threshold("popularity"), "customer_id")
        .join(unread_bounds, "customer_id", "left")
    )
    candidates = join_aggregate(scored_df, thresholds, "customer_id").filter(
        f"score + coalesce(unread, 0) + {_SCORE_TOLERANCE} >= score_bar"
    )
    settled_expr = f"unread IS NULL OR popularity_bar + unread + {_SCORE_TOLERANCE} < score_bar AS settled"
    return candidates.selectExpr(*_CUSTOMER_RESTAURANT_KEY, "score", settled_expr)


def _add_remaining_votes(
    candidates: DataFrame, history: DataFrame, unread_links: DataFrame
) -> DataFrame:
    """Compute each candidate's final ``score`` by adding its votes from ``unread_links``."""
    voters = join_aggregate(
        history.toDF("customer_id", "voter"),
        unread_links.select("voter").distinct(),
        "voter",
    )
    votes = (
        candidates.select(*_CUSTOMER_RESTAURANT_KEY)
        .join(voters, "customer_id")
        .join(unread_links, ["voter", "restaurant_id"])
    )
    partial_scores = candidates.select(*_CUSTOMER_RESTAURANT_KEY, "score").union(
        votes.select(*_CUSTOMER_RESTAURANT_KEY, "vote")
    )
    return partial_scores.groupBy(*_CUSTOMER_RESTAURANT_KEY).agg(
        F.round(F.sum("score"), _SCORE_DECIMALS).alias("score")
    )


def _get_popular_candidates(
    history: DataFrame, popularity_df: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each customer's ``k`` most popular untried restaurants.

    Each of those is in the overall top ``k`` or at most ``k`` ranks below a restaurant in the customer's history.
    """
    start_ranks = history.join(popularity_df, "restaurant_id").select(
        "customer_id", "rank"
    )
    start_ranks = start_ranks.union(history.selectExpr("customer_id", "0L").distinct())
    candidate_ranks = start_ranks.selectExpr(
        "customer_id", f"explode(sequence(rank + 1, rank + {k})) AS rank"
    )
    return candidate_ranks.join(popularity_df, "rank").select(
        "customer_id", "restaurant_id"
    )
