"""Test generic operators against brute-force reference implementations on skewed keys."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, query_duckdb, collect_sorted_rows
from ticketrail.operators import joins, ordered
from ticketrail.operators.baskets import find_frequent_pairs
from ticketrail.operators.graphs import connected_components, resolve_chains, page_rank
from ticketrail.operators.ordered import (
    join_as_of,
    preceding_max,
    lead,
    with_row_number,
    previous,
    running_sum,
    with_window_measures,
)
from ticketrail.parallel import run_concurrently
from ticketrail.plans.networks import restaurant_flow_rank


@pytest.fixture
def readings(cluster_like):
    rng = Random(3)
    rows = [
        (rng.choice([5] * 9 + [None, 1, 9]), ts, rng.choice([None, *range(50)]))
        for ts in range(400)
    ]
    return make_dataframe(
        cluster_like, [*rows, (7, None, 1)], "key int, at int, value int"
    )


@pytest.mark.parametrize(
    "key, hot_above", [(["key"], 0), (["key"], 100), (["key"], 400), ([], 0), ([], 400)]
)
def test_window_measures_match_native_window_functions(
    readings, monkeypatch, key, hot_above
):
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", hot_above)
    value = F.col("value")
    amount = F.coalesce("value", F.lit(0))
    result_df = with_window_measures(
        readings,
        key,
        ["at"],
        a=previous(value),
        b=lead(value),
        c=running_sum(amount),
        d=preceding_max(value),
    )
    window = Window.partitionBy(*key).orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    native_columns = [
        F.lag(value).over(window),
        F.lead(value).over(window),
        F.sum(amount).over(window),
    ]
    assert_same_rows(
        result_df,
        readings.select("*", *native_columns, F.max(value).over(preceding_window)),
    )


def test_window_measures_split_hot_key_across_tasks(readings, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 100)
    result_df = with_window_measures(
        readings, ["key"], ["at"], before=previous(F.col("value"))
    )
    rows = result_df.select(F.spark_partition_id().alias("task"), "before").collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_window_measures_shuffle_once_without_hot_keys(readings, capsys):
    with_window_measures(
        readings, ["key"], ["at"], before=previous(F.col("value"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_rows_are_numbered_across_partitions(readings):
    order_by = [F.desc_nulls_first("value"), "at"]
    expected_df = readings.select(F.row_number().over(Window.orderBy(*order_by)), "*")
    assert_same_rows(with_row_number(readings, order_by), expected_df)


def test_as_of_join_returns_max_value_up_to_probe_time(cluster_like, readings):
    probes = [
        (n, key, ts)
        for n, (key, ts) in enumerate(
            [(5, 17)] * 90 + [(5, None), (2, 9), (9, 399), (1, -1)]
        )
    ]
    facts = readings.dropna().collect()

    def get_max_as_of(key, ts):
        return max(
            (
                row.value
                for row in facts
                if row.key == key and ts is not None and row.at <= ts
            ),
            default=None,
        )

    joined_df = join_as_of(
        make_dataframe(cluster_like, probes, "n int, key int, at int"),
        readings,
        ["key"],
        "at",
        "value",
    )
    assert_same_rows(
        joined_df, [(n, key, ts, get_max_as_of(key, ts)) for n, key, ts in probes]
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(5)
    chain = rng.sample(range(1000, 2000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(800, 900)),
        (7777, 7777),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    components: list[set] = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    expected = [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, "a long, b long")), expected
    )


def test_merging_chains_resolve_to_terminal_node(spark):
    rows = [(n, -n, n + 1) for n in range(40)] + [
        (40, -40, None),
        (100, 0, 38),
        (200, 5, None),
    ]
    resolved_df = resolve_chains(
        make_dataframe(spark, rows, "node int, value int, successor int")
    )
    assert collect_sorted_rows(resolved_df) == [
        (n, -n, -40, 41 - n) for n in range(41)
    ] + [(100, 0, -40, 4), (200, 5, 5, 1)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank_matches_power_iteration(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (3, 2, 1), (2, 4, 5)]
    nodes_df = make_dataframe(spark, [(node,) for node in range(6)], "node long")
    ranks_df = page_rank(
        nodes_df,
        make_dataframe(spark, edges, "source long, target long, weight long"),
        4,
        0.85,
    )
    assert_same_rows(ranks_df, power_iteration(range(6), edges, 4).items())


def power_iteration(nodes, edges, iterations: int) -> dict[int, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(len(node_index), 1 / len(node_index))
    for _ in range(iterations):
        scores = 0.15 / len(node_index) + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    return dict(zip(node_index, scores.tolist()))


def test_restaurants_are_ranked_by_consecutive_orders(spark, odd_source):
    transitions_sql = """
        SELECT lag(restaurant_id) OVER (PARTITION BY customer_id ORDER BY created_at, id) AS origin, restaurant_id, 1
        FROM food_orders
        WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND restaurant_id IN (SELECT id FROM restaurants)
        QUALIFY origin != restaurant_id
    """
    names = dict(query_duckdb(odd_source, "SELECT id, name FROM restaurants"))
    scores = power_iteration(names, query_duckdb(odd_source, transitions_sql), 20)
    assert_same_rows(
        restaurant_flow_rank(spark, odd_source),
        [(key, names[key], scores[key]) for key in names],
    )


@pytest.mark.parametrize("min_support", [1, 2, 4])
def test_frequent_pairs_are_exact_for_large_baskets(spark, min_support):
    rng = Random(min_support)
    baskets = [
        range(60),
        range(30, 80),
        *(rng.sample(range(90), rng.randint(1, 9)) for _ in range(120)),
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    support = Counter(item for basket in baskets for item in basket)
    items_df = make_dataframe(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_support
    ]
    assert_same_rows(
        find_frequent_pairs(items_df, min_support, items_per_block=8), expected
    )


def test_basket_with_all_items_avoids_pair_explosion(spark):
    full_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    items_df = full_basket_df.union(
        make_dataframe(spark, [(1, 3), (1, 4)], "basket long, item long")
    )
    items_df = items_df.union(spark.range(200_000).selectExpr("id + 2", "id"))
    assert collect_sorted_rows(find_frequent_pairs(items_df, 2)) == [(3, 4, 2, 3, 3)]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
