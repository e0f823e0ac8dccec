"""Small synthetic test cases with hand-computed expected results, and tests of job parameters."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import NOON, event, messages, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows
from ticketrail.catalog import jobs
from ticketrail.plans.audits import late_and_repeated_changes
from ticketrail.plans.dashboard import (
    analytics_summary,
    dashboard_cards,
    order_listing,
    restaurant_listing,
)
from ticketrail.plans.history import (
    live_orders_by_day,
    order_version_history,
    orders_as_of,
    orders_priced_as_of,
)
from ticketrail.plans.intake import double_submitted_requests
from ticketrail.plans.messages import offset_gap_audit
from ticketrail.plans.search import indexed_order_search, order_search
from ticketrail.plans.truncates import truncate_event_replay
from ticketrail.plans.words import word_cloud

SEARCH_QUERIES = [
    "CHEESE",
    "cheese cheese",
    "Noodle Hall",
    "noodle hall",
    "ada broth",
    "Soup",
    " ",
]


@pytest.fixture(scope="module")
def diner(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("diner"),
        customers=[(1, "Ada Lane"), (2, "Bo")],
        restaurants=[
            (1, "Noodle Hall", "Soup"),
            (2, "ember", None),
            (3, "Noodle Hall", "Soup"),
        ],
        menu_items=[
            (1, 1, "Broth", Decimal("4.50")),
            (2, 2, "Skewer", Decimal("2.00")),
        ],
        food_orders=[
            (1, 1, 1, 1, 2, "Extra cheese, extra hot", NOON),
            (2, 2, 3, 1, 1, "Cheese please", NOON + timedelta(hours=1)),
            (3, 2, 2, 2, 1, None, None),
            (4, None, 99, 2, 3, "no broth and no salt either", NOON),
        ],
        search_requests=list(enumerate(SEARCH_QUERIES)),
    )


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def test_dashboard_groups_restaurants_by_name_and_excludes_unknown_ones(spark, diner):
    assert collect_sorted_rows(analytics_summary(spark, diner)) == [
        ("category", 1, "Soup", 2, 100),
        ("restaurant", 1, "Noodle Hall", 2, 100),
        ("restaurant", 2, "ember", 1, 50),
        ("total", 1, None, 4, None),
    ]
    assert collect_sorted_rows(dashboard_cards(spark, diner, size=1)) == [
        (4, 2, 1, 1, 1)
    ]


def test_order_listing_sorts_null_timestamps_first_and_excludes_orphans(spark, diner):
    assert collect_sorted_rows(order_listing(spark, diner).select("place", "id")) == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_restaurant_listing_sorts_by_code_point_or_collation(spark, diner):
    assert [
        row[1] for row in collect_sorted_rows(restaurant_listing(spark, diner))
    ] == [1, 3, 2]
    assert [
        row[1]
        for row in collect_sorted_rows(
            restaurant_listing(spark, diner, collation="UNICODE")
        )
    ] == [2, 1, 3]


def test_word_cloud_counts_repeats_and_breaks_ties_alphabetically(spark, diner):
    assert collect_sorted_rows(word_cloud(spark, diner, size=3)) == [
        (1, "cheese", 2, 44),
        (2, "extra", 2, 44),
        (3, "broth", 1, 29),
    ]


@pytest.mark.parametrize("job", [order_search, indexed_order_search])
def test_search_scores(spark, diner, job):
    # Three orders have a description, with 4, 2 and 6 terms; two of them contain "cheese".
    cheese_idf = math.log(1 + 1.5 / 2.5)
    short_doc_weight = 2.2 / 1.75
    assert_same_rows(
        job(spark, diner).select("search_id", "place", "order_id", "score"),
        [
            (0, 1, 2, cheese_idf * short_doc_weight),
            (0, 2, 1, cheese_idf),
            (1, 1, 2, 2 * cheese_idf * short_doc_weight),
            (1, 2, 1, 2 * cheese_idf),
            (2, 1, 1, math.log(1 + 1.5 / 2.5)),
            (2, 2, 2, math.log(1 + 1.5 / 2.5)),
            # Order 1 matches on both customer and menu item; only the higher score counts.
            (4, 1, 1, math.log(1 + 2.5 / 1.5) * 2.2 / 2.65),
            (4, 2, 4, math.log(1 + 2.5 / 1.5) * 2.2 / 2.65),
            (4, 3, 2, math.log(2)),
        ],
    )


def test_search_breaks_name_score_ties_by_order_id(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customers=[(key, "Ada") for key in range(30)],
        food_orders=[(key, (key * 7) % 30, None, None, 1) for key in range(100, 190)],
        search_requests=[(1, "ada")],
    )
    assert collect_sorted_rows(
        order_search(spark, source, size=3).select("place", "order_id")
    ) == [(1, 100), (2, 101), (3, 102)]


def test_orders_use_latest_price_committed_as_of_order_time(spark, tmp_path):
    menu_events = [
        event("c", 1, 1, at(0), price="AcI="),
        event("u", 1, 2, at(60), price="AfQ="),
        event("d", 1, 3, at(120)),
    ]
    orders = [
        (key, None, None, 1, 2, None, at(seconds))
        for key, seconds in enumerate([-1, 0, 59.999, 60, 120])
    ]
    source = write_tables(
        tmp_path,
        food_orders=orders,
        dimension_messages=messages(menu_events[::-1], "menu_items"),
    )
    assert [
        row[-1] for row in collect_sorted_rows(orders_priced_as_of(spark, source))
    ] == [None, 9, 9, 10, None]


def test_history_tracks_deleted_and_recreated_order(spark, tmp_path):
    day_seconds = 86_400
    events = [
        event("c", 1, 10, quantity=1),
        event("d", 1, 20, at(day_seconds)),
        event("c", 1, 30, at(3 * day_seconds), quantity=2),
    ]
    source = write_tables(tmp_path, order_messages=messages([*events[::-1], events[0]]))
    assert collect_sorted_rows(
        order_version_history(spark, source).select(
            "version", "valid_from", "valid_to", "ended_by"
        )
    ) == [
        (1, NOON, at(day_seconds), "delete"),
        (2, at(3 * day_seconds), None, None),
    ]
    snapshots_df = orders_as_of(
        spark, source, instants=[str(at(days * day_seconds)) for days in range(5)]
    )
    assert collect_sorted_rows(snapshots_df.select("as_of", "quantity")) == [
        (at(day_seconds), 1),
        (at(4 * day_seconds), 2),
    ]
    assert collect_sorted_rows(live_orders_by_day(spark, source)) == [
        (date(2025, 2, 1), None, 1),
        (date(2025, 2, 4), None, 1),
    ]
    assert collect_sorted_rows(
        late_and_repeated_changes(spark, source).select("msg_offset", "kind")
    ) == [
        (1, "late"),
        (2, "late"),
        (3, "repeated"),
    ]


def test_duplicate_requests_are_sessionized_by_gap_threshold(spark, tmp_path):
    requests = [
        (key, at(seconds), "same") for key, seconds in enumerate([0, 10, 20, 30.5, 31])
    ]
    source = write_tables(tmp_path, order_requests=requests + requests[:1])
    assert collect_sorted_rows(double_submitted_requests(spark, source)) == [
        (1, 0, 10**7),
        (2, 0, 2 * 10**7),
        (4, 3, 500_000),
    ]
    assert collect_sorted_rows(
        double_submitted_requests(spark, source, gap_seconds=1)
    ) == [(4, 3, 500_000)]


def test_detects_offset_gaps_on_and_across_block_boundaries(spark, tmp_path):
    order_messages = [
        messages([None], first_offset=offset)[0]
        for offset in (4094, 4095, 4096, 4098, 2**40)
    ]
    gaps_df = offset_gap_audit(
        spark, write_tables(tmp_path, order_messages=order_messages)
    )
    assert collect_sorted_rows(gaps_df.select("first_missing", "last_missing")) == [
        (4097, 4097),
        (4099, 2**40 - 1),
    ]


def test_stale_index_is_refreshed_before_search(spark, tmp_path):
    def write_source(descriptions: dict[int, str]) -> str:
        orders = [
            {"id": key, "description": text} for key, text in descriptions.items()
        ]
        return write_tables(
            tmp_path / "in", food_orders=orders, search_requests=[(1, "cheese")]
        )

    indexed_order_search(
        spark, write_source({1: "cheese", 2: "cheese", 3: "no cheese"}), tmp_path
    )
    updated_source = write_source({2: "salad", 3: "no cheese", 4: "extra blue cheese"})
    hits_df = indexed_order_search(spark, updated_source, tmp_path)
    assert collect_sorted_rows(hits_df.select("place", "order_id")) == [(1, 3), (2, 4)]
    assert_same_rows(hits_df, order_search(spark, updated_source))


def test_truncate_removes_live_rows_and_stale_changes_do_not_restore_them(
    spark, tmp_path
):
    truncates = [{"op": "t", "source": {"lsn": 10}}, event("t", 3, 20)]
    events = [
        *(
            event("c", key, lsn, quantity=key)
            for key, lsn in [(1, 1), (2, 2), (3, 3), (4, 15)]
        ),
        event("d", 2, 4),
    ]
    truncate_event_replay(
        spark,
        write_tables(tmp_path / "in", order_messages=messages(truncates + events)),
        tmp_path,
    )
    next_batch = messages(
        [event("u", 3, 21, quantity=9), event("c", 5, 5, quantity=1)], first_offset=50
    )
    replayed_df = truncate_event_replay(
        spark, write_tables(tmp_path / "in", order_messages=next_batch), tmp_path
    )
    assert collect_sorted_rows(
        replayed_df.select("order_id", "status", "lsn", "truncate_lsn", "quantity")
    ) == [
        (1, "truncated", 1, 10, None),
        (2, "deleted", 4, None, None),
        (3, "live", 21, None, 9),
        (4, "truncated", 15, 20, None),
        (5, "truncated", 5, 10, None),
    ]


def with_transaction_id(change: dict, transaction_id: int) -> dict:
    return change | {"source": change["source"] | {"txId": transaction_id}}


@pytest.fixture(scope="module")
def bistro(tmp_path_factory) -> str:
    """Write tables whose CDC log leaves orders 1 (Ember) and 3 (Noodle Hall) current and order 2 deleted."""
    order_events = [
        with_transaction_id(
            event("c", 1, 1, restaurant_id=1, customer_id=1, description="hot broth"), 7
        ),
        with_transaction_id(
            event("c", 2, 2, at(1), restaurant_id=1, description="salad"), 7
        ),
        event("u", 1, 3, restaurant_id=2, description="hot hot rice")
        | {"before": {"id": 1, "customer_id": 1}},
        event("c", 3, 4, restaurant_id=1, quantity=2, description="the rice"),
        event("delete", 3, 6),
        event("C", 1, 0),
    ]
    delete_messages = messages(
        [with_transaction_id(event("d", 2, 5, at(2)), 7)],
        first_offset=6,
        received_at=at(10),
    )
    customer_events = [
        event("c", 1, 1, name="Ada"),
        event("u", 1, 2, at(1), name="Ada"),
        event("u", 1, 3, at(2), name="Ida"),
    ]
    body = '{"customer_id":%d,"restaurant_id":2,"menu_item_id":1,"quantity":1,"description":""}'
    return write_tables(
        tmp_path_factory.mktemp("bistro"),
        customers=[(1, "Ada"), (2, "Bo")],
        restaurants=[(1, "Noodle Hall", "Soup"), (2, "Ember", None)],
        menu_items=[
            (1, 1, "Broth", Decimal("4.50")),
            (2, 1, "Rice", Decimal(2)),
            (3, 2, "Skewer", Decimal(3)),
        ],
        food_orders=[
            (1, 1, 1, 2, 2, None, NOON),
            (2, 1, 2, 2, 1, "hot", at(5)),
            (3, 1, 2, 3, -1, "no rice", None),
        ],
        order_messages=messages(order_events) + delete_messages,
        dimension_messages=messages(
            [*customer_events, event("d", 1, 4, at(3))], "customers"
        ),
        order_requests=[(1, NOON, body % 1), (1, NOON, body % 1), (2, NOON, body % 99)],
        search_requests=[(1, " rice "), (2, "salad"), (3, " ")],
    )


EXPECTED_RESULTS = {
    "request_to_dashboard": [
        ("restaurant", "Noodle Hall", 1, 0, 1),
        ("restaurant", "Ember", 2, 1, 3),
        ("category", "Soup", 1, 0, 1),
        ("category", None, 2, 1, 3),
    ],
    "live_analytics_summary": [
        ("total", 1, None, 2, None),
        ("restaurant", 1, "Ember", 1, 100.0),
        ("restaurant", 2, "Noodle Hall", 1, 100.0),
        ("category", 1, "Soup", 1, 100.0),
    ],
    "live_word_cloud": [(1, "hot", 2, 44.0), (2, "rice", 2, 44.0)],
    "live_order_search": [
        (
            1,
            1,
            3,
            math.log(1.2) * 2.2 / 2.02,
            None,
            None,
            1,
            "Noodle Hall",
            "Soup",
            None,
            None,
            2,
            "the rice",
            None,
        ),
        (
            1,
            2,
            1,
            math.log(1.2) * 2.2 / 2.38,
            1,
            "Ada",
            2,
            "Ember",
            None,
            None,
            None,
            None,
            "hot hot rice",
            None,
        ),
    ],
    "lake_consistency_audit": [
        ("bronze", 7, 0),
        ("silver", 3, 0),
        ("serving", 2, 0),
        ("gold_restaurant", 2, 0),
        ("gold_category", 2, 0),
    ],
    "cleared_field_audit": [(1, 3, "customer_id", "1")],
    "quarantine_replay_impact": [(3, 0, 4, "delete", "removed")],
    "source_transaction_summary": [(7, 0, 2, 0, 1, 2, 1, 5, at(2), 2)],
    "dimension_version_history": [
        ("customers", 1, 1, "Ada", None, None, None, None, NOON, at(2), False),
        ("customers", 1, 2, "Ida", None, None, None, None, at(2), at(3), False),
    ],
    "wrong_menu_orders": [(2, 2, 2, "Ember", 1, "Noodle Hall")],
    "menu_item_ranking": [
        (1, 1, "Broth", 0, 0, 2),
        (2, 1, "Rice", 2, 3, 1),
        (3, 2, "Skewer", 1, -1, 1),
    ],
    "customer_order_profiles": [
        (1, "Ada", 3, 2, Decimal(3), NOON, at(5), 2),
        (2, "Bo", 0, 0, Decimal(0), None, None, None),
    ],
    "restaurant_cancellation_rates": [
        (1, "Noodle Hall", 2, 0, 1, 0.5),
        (2, "Ember", 1, 1, 0, 0.0),
    ],
    "search_facets": [
        (1, "total", 1, None, 3),
        (1, "restaurant", 1, "Ember", 2),
        (1, "restaurant", 2, "Noodle Hall", 1),
        (1, "category", 1, "Soup", 1),
        (2, "total", 1, None, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(request, run_ahead, spark, bistro, name):
    run_ahead(
        request,
        lambda name: assert_same_rows(
            jobs()[name](spark, bistro), EXPECTED_RESULTS[name]
        ),
    )


def test_message_preview_sorts_by_arrival_and_keeps_tombstones(spark, tmp_path):
    valid_payload = '{"op":"c","after":{"id":4}}'
    order_messages = messages([valid_payload], received_at=at(1)) + messages(
        [None], first_offset=1
    )
    assert collect_sorted_rows(
        jobs()["message_preview"](
            spark, write_tables(tmp_path, order_messages=order_messages)
        )
    ) == [
        ("parsed", 1, 0, 1, None, None, None),
        ("parsed", 2, 0, 0, None, "c", 4),
        ("raw", 1, 0, 1, None, None, None),
        ("raw", 2, 0, 0, valid_payload, None, None),
    ]
