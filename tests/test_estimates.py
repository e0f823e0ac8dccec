"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import product
from string import ascii_lowercase

import pytest

from tests.builders import NOON, event, messages, to_epoch_millis, write_tables
from tests.compare import (
    assert_same_rows,
    query_duckdb,
    read_event,
    collect_sorted_rows,
)
from ticketrail.definitions import get_sql_definition
from ticketrail.plans.dashboard import order_sample
from ticketrail.plans.messages import approx_replication_lag
from ticketrail.plans.sales import approx_distinct_customers
from ticketrail.plans.words import approx_frequent_words


@pytest.fixture(params=["odd", "sample"])
def source(request, odd_source, data_dir) -> str:
    return odd_source if request.param == "odd" else str(data_dir / "sf0.1")


def test_approx_distinct_customers_within_tolerance_at_every_rollup_level(
    spark, source
):
    exact_rows = query_duckdb(
        source,
        """
        SELECT ['week', 'category', NULL, 'all'][grouping(category, week) + 1], category, week,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('week', created_at)::DATE AS week FROM food_orders) o
        LEFT JOIN restaurants r ON r.id = o.restaurant_id
        WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY ROLLUP (category, week)
        """,
    )
    approx_rows = collect_sorted_rows(approx_distinct_customers(spark, source))
    assert [row[:4] for row in approx_rows] == [
        row[:4] for row in collect_sorted_rows(exact_rows)
    ]
    assert [row[4] for row in approx_rows] == pytest.approx(
        [row[4] for row in collect_sorted_rows(exact_rows)], rel=0.05, abs=3
    )


def assert_frequent_words_are_found(spark, source):
    exact_counts = {
        word: count
        for word, count, *_ in query_duckdb(
            source, get_sql_definition("word_frequencies")
        )
    }
    total = sum(exact_counts.values())
    approx_rows = approx_frequent_words(spark, source).collect()
    assert {row.word for row in approx_rows} >= {
        word for word, count in exact_counts.items() if count >= 0.005 * total
    }
    for word, estimate, total_words in approx_rows:
        assert total_words == total
        assert exact_counts[word] >= 0.004 * total
        assert abs(estimate - exact_counts[word]) <= 0.001 * total


def test_frequent_words_are_found(spark, source):
    assert_frequent_words_are_found(spark, source)


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_size(spark, tmp_path):
    rare_words = [
        "".join(letters) for letters in product("qwxyz", *[ascii_lowercase] * 3)
    ]
    texts = [
        " ".join(rare_words[i::500]) + " just" + " below" * (i < 340) + " hot" * 9
        for i in range(500)
    ]
    orders = [
        {"id": key, "quantity": 1, "description": text}
        for key, text in enumerate(texts)
    ]
    assert_frequent_words_are_found(spark, write_tables(tmp_path, food_orders=orders))


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    lags_by_topic_day = defaultdict(list)
    messages_sql = "FROM order_messages UNION ALL FROM dimension_messages"
    for value, topic, received_at in query_duckdb(
        source, f"SELECT msg_value, topic, received_at FROM ({messages_sql})"
    ):
        source_metadata = (read_event(value) or {}).get("source")
        if (
            isinstance(source_metadata, dict)
            and type(source_metadata.get("ts_ms")) is int
        ):
            lags_by_topic_day[topic, received_at.date()].append(
                to_epoch_millis(received_at) - source_metadata["ts_ms"]
            )

    approx_rows = approx_replication_lag(spark, source).collect()
    assert sorted((row.topic, row.day) for row in approx_rows) == sorted(
        lags_by_topic_day
    )
    for row in approx_rows:
        sorted_lags = sorted(lags_by_topic_day[row.topic, row.day])
        assert (row.messages, row.max_ms) == (len(sorted_lags), sorted_lags[-1])
        for quantile, lag in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            assert lag in sorted_lags
            assert bisect_right(sorted_lags, lag) >= (quantile - 0.005) * len(
                sorted_lags
            )
            assert bisect_left(sorted_lags, lag) <= (quantile + 0.005) * len(
                sorted_lags
            )


def test_lag_can_be_negative_and_uses_whole_milliseconds(spark, tmp_path):
    early_messages = messages(
        [event("t", 1, 1, NOON)], received_at=NOON - timedelta(microseconds=1)
    )
    (row,) = approx_replication_lag(
        spark, write_tables(tmp_path, order_messages=early_messages)
    ).collect()
    assert row[2:] == (1, -1, -1, -1, -1)


def test_sample_is_subset_of_input_and_independent_of_row_order(spark, tmp_path):
    orders = [
        (key, None, key % 7 or None, None, -key, None if key % 3 else f"text {key}")
        for key in range(1500)
    ]
    forward_sample = collect_sorted_rows(
        order_sample(spark, write_tables(tmp_path / "forward", food_orders=orders))
    )
    backward_sample = collect_sorted_rows(
        order_sample(
            spark, write_tables(tmp_path / "backward", food_orders=orders[::-1])
        )
    )
    assert forward_sample == backward_sample
    assert len(set(forward_sample)) == 1000
    assert set(forward_sample) <= {(row[0], row[2], row[4], row[5]) for row in orders}


def test_sample_of_small_table_includes_all_rows(spark, odd_source):
    all_orders = query_duckdb(
        odd_source, "SELECT id, restaurant_id, quantity, description FROM food_orders"
    )
    assert_same_rows(order_sample(spark, odd_source), all_orders)
