"""Test that models beat naive baselines on held-out orders and satisfy their invariants on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, pairwise, product
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from tests.builders import NOON, write_tables
from tests.compare import assert_same_rows, query_duckdb, collect_sorted_rows
from ticketrail.definitions import get_sql_definition
from ticketrail.models.bayes import NaiveBayes
from ticketrail.models.cancellation import cancellation_risk
from ticketrail.models.customers import customer_segments, restaurant_recommendations
from ticketrail.models.demand import daily_demand_forecast
from ticketrail.models.descriptions import category_from_description, description_topics

AFTER_CUTOFF = datetime(2025, 3, 12)
ORDERS_WITH_CATEGORY_SQL = (
    "food_orders o LEFT JOIN restaurants r ON r.id = o.restaurant_id"
)
IS_TRAINING_EXAMPLE_SQL = (
    "coalesce(category IS NOT NULL AND created_at < '2025-03-10', false)"
)
VISITS_SQL = """
    SELECT DISTINCT customer_id, restaurant_id FROM food_orders
    WHERE customer_id IN (SELECT id FROM customers) AND restaurant_id IN (SELECT id FROM restaurants)
"""


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_predictions_beat_majority_class_baseline(spark, data_dir, scale):
    sample = str(data_dir / scale)
    ((majority_class,),) = query_duckdb(
        sample,
        f"SELECT mode(category) FROM {ORDERS_WITH_CATEGORY_SQL} WHERE {IS_TRAINING_EXAMPLE_SQL}",
    )
    labeled_rows = (
        category_from_description(spark, sample).where("category IS NOT NULL").collect()
    )
    accuracy_gain = np.mean(
        [
            (row.category == row.predicted_category) - (row.category == majority_class)
            for row in labeled_rows
        ]
    )
    assert accuracy_gain >= 0.15


def test_every_held_out_order_gets_category_seen_in_training(spark, odd_source):
    predictions = category_from_description(spark, odd_source).collect()
    training_categories = query_duckdb(
        odd_source,
        f"SELECT category FROM {ORDERS_WITH_CATEGORY_SQL} WHERE {IS_TRAINING_EXAMPLE_SQL}",
    )
    held_out_orders = query_duckdb(
        odd_source,
        f"SELECT o.id, category FROM {ORDERS_WITH_CATEGORY_SQL} WHERE NOT {IS_TRAINING_EXAMPLE_SQL}",
    )
    assert_same_rows([row[:2] for row in predictions], held_out_orders)
    assert {row[2:] for row in predictions} <= set(training_categories)


def test_category_is_predicted_from_description_only(spark, tmp_path):
    training_rows = [(1, "extra broth", NOON), (2, "thin crust", NOON)]
    held_out_rows = [
        (2, "BROTH", AFTER_CUTOFF),
        (3, "Broth", AFTER_CUTOFF),
        (None, "crust", NOON),
    ]
    orders = [
        (key, None, restaurant, None, 1, text, created_at)
        for key, (restaurant, text, created_at) in enumerate(
            training_rows + held_out_rows
        )
    ]
    restaurants = [(1, "a", "Soup"), (2, "b", "Pizza"), (3, "c", "Never trained")]
    source = write_tables(tmp_path / "in", food_orders=orders, restaurants=restaurants)
    predictions_df = category_from_description(spark, source, tmp_path / "out")
    assert collect_sorted_rows(predictions_df) == [
        (2, "Pizza", "Soup"),
        (3, "Never trained", "Soup"),
        (4, None, "Pizza"),
    ]
    assert ("broth", "Soup", 1) in collect_sorted_rows(
        NaiveBayes(spark, f"{tmp_path}/out/category_model").counts.read()
    )


def test_classifier_handles_high_cardinality_categories(spark, tmp_path):
    restaurants = [(key, "a", f"kitchen {key}") for key in range(520)]
    timestamps = [NOON] * 1500 + [AFTER_CUTOFF] * 520
    orders = [
        (key, None, key % 520, None, 1, f"hot dish{key % 520}", created_at)
        for key, created_at in enumerate(timestamps)
    ]
    predictions_df = category_from_description(
        spark, write_tables(tmp_path, food_orders=orders, restaurants=restaurants)
    )
    assert predictions_df.where("category = predicted_category").count() == 520


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = pd.DataFrame(
        cancellation_risk(spark, sample).collect(),
        columns=["order_id", "cancelled", "risk"],
    )
    n_positive = predictions.cancelled.sum()
    n_negative = (~predictions.cancelled).sum()
    auc = (
        predictions.risk.rank()[predictions.cancelled].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= 0.6
    assert predictions.risk.mean() == pytest.approx(
        predictions.cancelled.mean(), abs=0.02
    )


def test_orders_first_created_after_cutoff_get_label_and_probability(spark, odd_source):
    labels_sql = f"""
        WITH dated AS (FROM ({get_sql_definition("distinct_order_changes")}) WHERE committed_at IS NOT NULL),
        firsts AS (
            FROM dated WHERE op = 'c' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn NULLS FIRST) = 1
        )
        SELECT order_id, EXISTS (
            FROM dated d WHERE d.op = 'd' AND d.order_id = f.order_id
            AND d.committed_at BETWEEN f.committed_at AND f.committed_at + INTERVAL 24 HOURS
        )
        FROM firsts f WHERE committed_at >= '2025-03-10'
    """
    predictions = cancellation_risk(spark, odd_source).collect()
    assert_same_rows(
        [row[:2] for row in predictions], query_duckdb(odd_source, labels_sql)
    )
    assert predictions and all(0 <= row.risk <= 1 for row in predictions)


def get_visited_restaurants(source: str) -> dict[int, set[int]]:
    visits = defaultdict(set)
    for customer, restaurant in query_duckdb(
        source, f"{VISITS_SQL} AND created_at < '2025-03-10'"
    ):
        visits[customer].add(restaurant)
    return visits


def test_recommendations_beat_popularity_baseline(spark, sample):
    visits = get_visited_restaurants(sample)
    customer_counts = Counter(
        restaurant for visited in visits.values() for restaurant in visited
    )
    by_popularity = sorted(
        customer_counts,
        key=lambda restaurant: (-customer_counts[restaurant], restaurant),
    )
    baseline = {
        (customer, restaurant)
        for customer, visited in visits.items()
        for restaurant in [
            candidate
            for candidate in by_popularity[: len(visited) + 5]
            if candidate not in visited
        ][:5]
    }
    held_out_visits = set(
        query_duckdb(sample, f"{VISITS_SQL} AND created_at >= '2025-03-10'")
    )
    recommended = {
        (row.customer_id, row.restaurant_id)
        for row in restaurant_recommendations(spark, sample).collect()
    }
    assert len(recommended & held_out_visits) > len(baseline & held_out_visits)


def test_recommendations_match_brute_force_scores(spark, tmp_path):
    rng = Random(0)
    visits = {
        customer: [rng.choice([0, rng.randrange(40)]) for _ in range(rng.randint(1, 9))]
        for customer in range(60)
    }
    edge_customers = defaultdict(lambda: defaultdict(set))
    for customer, visited in visits.items():
        for source, target in [*pairwise(visited), *pairwise(visited[::-1])]:
            edge_customers[source][target] |= {customer} if source != target else set()
    customer_counts = Counter(
        restaurant for visited in visits.values() for restaurant in set(visited)
    )
    expected = []
    for customer, visited in visits.items():
        scores = {
            candidate: count / customer_counts.total()
            for candidate, count in customer_counts.items()
            if candidate not in visited
        }
        for restaurant, candidate in product(set(visited), scores):
            scores[candidate] += len(edge_customers[restaurant][candidate]) / max(
                sum(map(len, edge_customers[restaurant].values())), 1
            )
        top_candidates = sorted(
            scores, key=lambda candidate: (-round(scores[candidate], 12), candidate)
        )[:5]
        expected += [
            (customer, rank, candidate, scores[candidate])
            for rank, candidate in enumerate(top_candidates, 1)
        ]

    pairs = [
        (customer, restaurant) for customer in visits for restaurant in visits[customer]
    ]
    orders = [
        (key, customer, restaurant, None, 1, None, NOON)
        for key, (customer, restaurant) in enumerate(pairs)
    ]
    dimension_rows = [(key, "x") for key in range(60)]
    source = write_tables(
        tmp_path,
        food_orders=orders,
        customers=dimension_rows,
        restaurants=dimension_rows,
    )
    assert_same_rows(restaurant_recommendations(spark, source, first_depth=3), expected)


def test_recommends_up_to_five_unvisited_restaurants_per_customer(
    spark, odd_source, many_partitions
):
    visits = get_visited_restaurants(odd_source)
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        restaurant_recommendations(spark, odd_source)
    ):
        recommendations[customer].append(entry)
    assert recommendations.keys() <= visits.keys()
    for customer, visited in visits.items():
        unvisited = set().union(*visits.values()) - visited
        ranks, restaurants, scores = (
            zip(*recommendations[customer]) if unvisited else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(5, len(unvisited)) + 1))
        assert len(set(restaurants) & unvisited) == len(ranks)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, data_dir, scale):
    result = np.array(customer_segments(spark, str(data_dir / scale)).collect())
    features = result[:, 1:5]
    segments = result[:, 5].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    customer_hours = [(1, 4), (1, 5), (1, 11), (1, 21), (2, 22), (3, 0), (None, 12)]
    orders = [
        (key, customer, None, None, 1, None, NOON.replace(hour=hour))
        for key, (customer, hour) in enumerate(customer_hours)
    ]
    all_day_row, night_row, other_night_row = collect_sorted_rows(
        customer_segments(spark, write_tables(tmp_path, food_orders=orders))
    )
    assert all_day_row[:5] == (1, 0.25, 0.25, 0.25, 0.25)
    assert night_row[:5] == (2, 0, 0, 0, 1)
    assert night_row[5] == other_night_row[5] != all_day_row[5]


def compute_forecast_baseline(source: str) -> list[tuple]:
    """Return (category, day, actual orders, baseline) rows, using the last four training weeks' daily mean."""
    query = f"""
        SELECT category, day::DATE, count(*) FILTER (created_at::DATE = day),
               count(*) FILTER (created_at::DATE BETWEEN '2025-02-17' AND '2025-03-16') / 28
        FROM {ORDERS_WITH_CATEGORY_SQL}, generate_series(DATE '2025-03-17', DATE '2025-03-23', INTERVAL 1 DAY) days(day)
        WHERE category IS NOT NULL
        GROUP BY category, day
        HAVING bool_or(created_at::DATE BETWEEN '2025-01-06' AND '2025-03-16')
    """
    return collect_sorted_rows(query_duckdb(source, query))


def test_forecast_beats_recent_mean_baseline(spark, sample):
    def total_absolute_error(forecasts) -> float:
        return sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)

    assert total_absolute_error(
        daily_demand_forecast(spark, sample).collect()
    ) <= 0.85 * total_absolute_error(compute_forecast_baseline(sample))


def test_forecast_covers_every_day_for_each_training_category(spark, odd_source):
    forecasts = collect_sorted_rows(daily_demand_forecast(spark, odd_source))
    assert [row[:3] for row in forecasts] == [
        row[:3] for row in compute_forecast_baseline(odd_source)
    ]
    assert forecasts and all(0 <= row[3] < math.inf for row in forecasts)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    expected_topics = [
        ["ring", "doorbell", "gate", "porch"],
        ["chili", "spicy", "hot", "pepper"],
    ]
    texts = [
        f"please {' '.join(set(topic) - {omitted_word})}"
        for topic in expected_topics
        for omitted_word in [*topic, None]
    ]
    orders = [
        {"id": key, "quantity": 1, "description": text}
        for key, text in enumerate([*texts, None, "少 the 2x"])
    ]
    assignments = collect_sorted_rows(
        description_topics(spark, write_tables(tmp_path, food_orders=orders), topics=2)
    )
    assert [words and set(words.split()) for _, _, words in assignments] == [
        *[set(expected_topics[0])] * 5,
        *[set(expected_topics[1])] * 5,
        None,
        None,
    ]


def test_rare_words_determine_topics_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 66_000)
    )
    texts = [
        f"{filler} soup",
        f"{filler} rice",
        "doorbell porch gateway",
        "chili pepper spicy",
    ]
    orders = [
        {"id": key, "quantity": 1, "description": text}
        for key, text in enumerate(texts)
    ]
    assignments = collect_sorted_rows(
        description_topics(spark, write_tables(tmp_path, food_orders=orders), topics=3)
    )
    assert [words for _, _, words in assignments[2:]] == [
        "doorbell gateway porch",
        "chili pepper spicy",
    ]


def test_no_single_topic_dominates(spark, sample):
    topic_sizes = dict(
        description_topics(spark, sample).groupBy("topic_words").count().collect()
    )
    assert [(sum(topic_sizes.values()),)] == query_duckdb(
        sample, "SELECT count(*) FROM food_orders"
    )
    assert max(topic_sizes.values()) < sum(topic_sizes.values()) / 4


def test_topic_model_handles_word_present_in_every_order(spark, tmp_path):
    orders = [{"id": key, "quantity": 1, "description": "spicy"} for key in range(3)]
    assert collect_sorted_rows(
        description_topics(spark, write_tables(tmp_path, food_orders=orders))
    ) == [(key, 0, "spicy") for key in range(3)]
