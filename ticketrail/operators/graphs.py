"""Iterative graph algorithms on DataFrames. Intermediate results are materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_aggregate,
    union_all,
)
from ticketrail.storage.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the minimum node in its component.

    ``input_edges`` has the columns ``a`` and ``b``. This alternates large-star and small-star steps (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014), which flattens a chain in a
    logarithmic number of iterations and never increases the number of edges.
    """
    endpoints = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    edges = materialize(input_edges.filter("a != b").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Add ``last_value``, the final value in each node's chain, and ``hops``, the chain length from that node.

    ``nodes`` has ``node``, ``value`` and ``successor``, which is null at the end of a chain. Chains may
    merge but must be acyclic. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    paths = materialize(
        nodes.selectExpr(
            "node", "value", "successor", "value AS last_value", "1L AS hops"
        )
    )
    while not (unresolved_paths := paths.filter("successor IS NOT NULL")).isEmpty():
        successors = paths.selectExpr(
            "node AS successor", "struct(successor, last_value, hops) AS ahead"
        )
        extended_paths = unresolved_paths.join(successors, "successor").selectExpr(
            "node",
            "value",
            "ahead.successor",
            "ahead.last_value",
            "hops + ahead.hops AS hops",
        )
        paths = materialize(
            paths.filter("successor IS NULL").unionByName(extended_paths)
        )
    return paths.drop("successor")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a weighted PageRank ``score`` to ``nodes``, which is keyed by ``node``.

    ``edges`` has ``source``, ``target`` and ``weight``. Dangling nodes (no outgoing edges) distribute their
    score over all nodes. As long as the ranks are small enough to broadcast, no iteration shuffles the edges.

    Rank mass that does not follow an edge goes to a virtual teleport node and is shared equally by all
    nodes. Modelling it as an extra node with a null key makes each iteration a single join and sum.
    """
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(nodes, edges, num_nodes, damping))
    ranks = _create_teleport_node(nodes).withColumn("mass", F.lit(1.0))
    for remaining in reversed(range(iterations)):
        contributions = join_null_safe(
            transitions, broadcast_if_small(ranks, num_nodes + 1), ["node"], "inner"
        )
        ranks = contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(share * mass) AS mass")
        )
        if remaining % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    teleport_mass = ranks.filter("node IS NULL").select(F.sum("mass")).scalar()
    score = F.coalesce("mass", F.lit(0.0)) + teleport_mass / num_nodes
    return nodes.join(ranks, "node", "left").withColumn("score", score).drop("mass")


def _create_teleport_node(nodes: DataFrame) -> DataFrame:
    null_key = F.lit(None).cast(nodes.schema["node"].dataType)
    return nodes.sparkSession.range(1, numPartitions=1).select(null_key.alias("node"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from ``node`` to ``target``, including the teleport node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = (damping * F.col("weight") / F.col("total")).alias("share")
    from_nodes = materialize(
        join_aggregate(edges, out_weights, "source").select(
            F.col("source").alias("node"), "target", probability
        )
    )
    from_teleport = from_nodes.groupBy("target").agg(
        (F.sum("share") / num_nodes).alias("share")
    )
    edge_transitions = union_all([from_nodes, from_teleport])
    all_sources = union_all(
        [edge_transitions, nodes.select("node"), _create_teleport_node(nodes)]
    )
    to_teleport = all_sources.groupBy("node").agg(
        F.expr("1 - coalesce(sum(share), 0) AS share")
    )
    return union_all([edge_transitions, to_teleport])


def _get_min_neighbours(edges: DataFrame, alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = join_aggregate(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined_df = join_aggregate(edges, _get_min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violation_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
