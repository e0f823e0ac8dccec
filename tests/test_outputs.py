"""Test the output tables and rerun behavior of batch jobs."""

import json
import shutil
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    EPOCH,
    NOON,
    get_data_file_mtimes,
    event,
    messages,
    to_epoch_micros,
    write_tables,
)
from tests.compare import assert_same_rows, query_duckdb, collect_sorted_rows
from ticketrail.catalog import jobs
from ticketrail.definitions import get_sql_definition
from ticketrail.inputs import read_order_changes
from ticketrail.operators.changes import order_changes, order_state
from ticketrail.plans.archive import (
    compact_messages,
    customer_erasure,
    message_archive,
    message_archive_by_day,
    message_archive_compaction,
)
from ticketrail.plans.dashboard import analytics_summary
from ticketrail.plans.intake import (
    OrderRequestProcessor,
    order_form_validation,
    order_intake,
)
from ticketrail.plans.loading import (
    staged_database_load,
    staged_dimension_load,
    staged_order_load,
)
from ticketrail.plans.messages import rejected_message_quarantine
from ticketrail.plans.search import search_index_build
from ticketrail.plans.serving import (
    dimension_extract,
    serving_document_export,
    serving_merge,
    stale_name_refresh,
)
from ticketrail.schemas import (
    DIMENSION_TABLES,
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    SOURCE_TABLES,
)
from ticketrail.sources.tables import open_source
from ticketrail.storage.tables import AppendTable, SnapshotTable


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads a snapshot table published under ``tmp_path``."""
    return lambda name: SnapshotTable(spark, f"{tmp_path}/{name}").read()


def lines(table_dir) -> list[dict]:
    return [
        json.loads(line)
        for file in table_dir.glob("*/*/part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_summary_is_written_as_single_document(spark, odd_source, tmp_path):
    summary = collect_sorted_rows(analytics_summary(spark, odd_source, tmp_path))

    def get_buckets(facet: str) -> list[dict]:
        return [
            {"name": name, "count": count}
            for section, _, name, count, _ in summary
            if section == facet
        ]

    facets = {
        "orders_by_restaurant": get_buckets("restaurant"),
        "orders_by_category": get_buckets("category"),
    }
    assert lines(tmp_path / "analytics_summary") == [{"total_orders": 263, **facets}]


def test_exported_documents_keep_null_fields_except_created_at(
    spark, odd_source, tmp_path
):
    expected = {}
    for values in query_duckdb(
        odd_source,
        f"SELECT {', '.join(DOCUMENT_SCHEMA.names)} FROM ({get_sql_definition('named_orders')})",
    ):
        document = expected[values[0]] = dict(zip(DOCUMENT_SCHEMA.names, values))
        if created_at := document.pop("created_at"):
            document["created_at"] = (
                EPOCH + timedelta(seconds=int(to_epoch_micros(created_at) / 10**6))
            ).isoformat()

    exported = serving_document_export(spark, odd_source, tmp_path).collect()
    assert {row.order_id: json.loads(row.document) for row in exported} == expected
    assert_same_rows(
        [row[:3] for row in exported],
        [(k, d.get("created_at"), len(d)) for k, d in expected.items()],
    )
    assert {
        document["order_id"]: document
        for document in lines(tmp_path / "order_documents")
    } == expected


def test_lookup_columns_are_named_after_dimension(spark, odd_source, tmp_path, stored):
    dimension_extract(spark, odd_source, tmp_path)
    assert stored("customer_lookup").columns == ["customer_id", "customer"]
    assert stored("restaurant_lookup").columns == [
        "restaurant_id",
        "restaurant",
        "category",
    ]
    assert stored("menu_item_lookup").columns == ["menu_item_id", "menu_item"]


def test_every_message_is_parsed_or_quarantined(spark, odd_source, tmp_path, stored):
    rejected_message_quarantine(spark, odd_source, tmp_path)
    offsets_df = (
        stored("order_changes")
        .select("msg_offset")
        .union(stored("rejected_messages").select("msg_offset"))
    )
    assert_same_rows(
        offsets_df, query_duckdb(odd_source, "SELECT msg_offset FROM order_messages")
    )
    reasons = {
        path.name.removeprefix("reason=")
        for path in tmp_path.glob("rejected_messages/*/*/reason=*")
    }
    assert reasons == {"tombstone", "malformed", "no_id", "unknown_op"}


def test_every_staged_row_is_loaded_or_quarantined(spark, odd_source, tmp_path, stored):
    reports = [
        job(spark, odd_source, tmp_path)
        for job in (staged_order_load, staged_dimension_load)
    ]
    for report_df, kind, targets in zip(
        reports, ["order", "dimension"], [["orders"], DIMENSION_TABLES]
    ):
        assert [stored(f"loaded_{name}").schema for name in targets] == [
            SOURCE_TABLES[name] for name in targets
        ]
        assert (
            sum(stored(f"loaded_{name}").count() for name in targets)
            == report_df.filter("status = 'ok'").count()
        )
        rejected_df = report_df.filter("status != 'ok'").select("row_id", "status")
        assert_same_rows(
            stored(f"rejected_{kind}_rows").select("row_id", "status"), rejected_df
        )


def test_valid_requests_are_stored_typed_and_trimmed(spark, tmp_path, stored):
    body = {
        "customer_id": "1",
        "restaurant_id": 2,
        "menu_item_id": 3,
        "quantity": -1,
        "description": "\u00a0hot\n",
    }
    requests = [
        (1, NOON, json.dumps(body)),
        (2, NOON, json.dumps(body | {"quantity": 0, "description": " "})),
    ]
    errors_df = order_form_validation(
        spark, write_tables(tmp_path / "in", order_requests=requests), tmp_path
    )
    assert collect_sorted_rows(errors_df) == [
        (2, "description", "blank"),
        (2, "quantity", "zero"),
    ]
    assert collect_sorted_rows(stored("passing_requests")) == [
        (1, NOON, 1, 2, 3, -1, "hot")
    ]
    assert (
        collect_sorted_rows(stored("failing_requests").drop("problems")) == requests[1:]
    )


def test_interrupted_intake_recovers_from_ledger(spark, tmp_path, monkeypatch):
    def write_source(*request_ids: int, customers) -> str:
        body = '{"customer_id":1,"restaurant_id":1,"menu_item_id":1,"quantity":1,"description":""}'
        return write_tables(
            tmp_path / "in",
            order_requests=[(request_id, NOON, body) for request_id in request_ids],
            food_orders=[{"id": 40, "quantity": 1}],
            customers=customers,
            restaurants=[(1, "Ember")],
            menu_items=[(1, 1, "Skewer", Decimal(4))],
        )

    output_dir = str(tmp_path / "out")
    processor = OrderRequestProcessor(
        spark,
        output_dir,
        open_source(spark, write_source(7, 8, customers=[(1, "Ada")])),
    )
    monkeypatch.setattr(processor.orders, "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        processor.take_all(processor.tables.read("order_requests"))

    decisions_df = order_intake(
        spark, write_source(5, 7, 8, customers=[]), output_dir
    ).select("request_id", "status", "order_id")
    assert collect_sorted_rows(decisions_df) == [
        (5, "unknown_customer", None),
        (7, "accepted", 41),
        (8, "accepted", 42),
    ]
    order_intake(spark, write_source(4, 5, 7, 8, customers=[(1, "Ada")]), output_dir)
    assert collect_sorted_rows(processor.orders.read().select("id", "request_id")) == [
        (40, None),
        (41, 7),
        (42, 8),
        (43, 4),
    ]


def test_serving_merge_is_idempotent(spark, odd_source, tmp_path):
    first_run_rows = collect_sorted_rows(
        serving_merge(spark, odd_source, tmp_path).drop("action")
    )
    assert (
        collect_sorted_rows(serving_merge(spark, odd_source, tmp_path).drop("action"))
        == first_run_rows
    )


def test_refresh_rewrites_only_stale_documents_and_is_idempotent(
    spark, odd_source, tmp_path
):
    stale_df = (
        stale_name_refresh(spark, odd_source, tmp_path).select("order_id").distinct()
    )
    rewritten_df = AppendTable(spark, f"{tmp_path}/refreshed_orders").read_last_append()
    assert_same_rows(rewritten_df.select("order_id"), stale_df)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert stale_name_refresh(spark, odd_source, tmp_path).isEmpty()
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_erasure_redacts_full_history_of_affected_orders_only(spark, tmp_path, stored):
    order_events = [
        event("c", 1, 1, customer_id=5, quantity=1, description="gate code"),
        event("u", 1, 2, customer_id=6, quantity=2),
        event("c", 2, 3, customer_id=6, quantity=3, description="no salt"),
    ]
    customer_messages = messages(
        [event("d", 5, 9), event("d", 6, 9), event("c", 6, 10)], "customers"
    )
    source = write_tables(
        tmp_path / "in",
        order_messages=messages(order_events),
        dimension_messages=customer_messages,
    )
    assert collect_sorted_rows(customer_erasure(spark, source, tmp_path)) == [
        (5, NOON, 1, 2, 1)
    ]
    cleaned_df = stored("cleaned_order_changes").select(
        "lsn", "order_id", "customer_id", "quantity", "description"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (1, 1, None, 1, None),
        (2, 1, None, 2, None),
        (3, 2, 6, 3, "no salt"),
    ]


def test_archive_compaction_preserves_state_and_is_idempotent(
    spark, odd_source, tmp_path, stored
):
    message_archive_compaction(spark, odd_source, tmp_path)
    compacted_df = stored("compacted_order_messages")
    assert compacted_df.schema == MESSAGE_SCHEMA
    assert_same_rows(
        order_state(order_changes(compacted_df)),
        order_state(read_order_changes(spark, odd_source)),
    )
    assert_same_rows(compact_messages(compacted_df, "2025-03-17"), compacted_df)


def test_overwriting_one_archive_day_preserves_other_partitions(spark, tmp_path):
    def write_source(value: str) -> str:
        order_messages = messages([value]) + messages(
            [value], first_offset=1, received_at=NOON.replace(day=2)
        )
        return write_tables(tmp_path / "in", order_messages=order_messages)

    message_archive_by_day(spark, write_source("old"), tmp_path)
    message_archive_by_day(spark, write_source("new"), tmp_path, day="2025-02-02")
    assert collect_sorted_rows(
        message_archive(spark, tmp_path).read().select("msg_offset", "msg_value")
    ) == [(0, b"old"), (1, b"new")]


def test_search_index_stores_statistics_per_field(spark, tmp_path, stored):
    orders = [
        (order_id, None, 1, None, 1, text)
        for order_id, text in enumerate(["a a b", "c", "?", None])
    ]
    source = write_tables(
        tmp_path / "in", food_orders=orders, restaurants=[(1, "Noodle Hall", "")]
    )
    search_index_build(spark, source, tmp_path)
    statistics_df = stored("search_statistics").select(
        "field", "documents", "mean_length"
    )
    assert collect_sorted_rows(statistics_df) == [
        ("category", 4, 1),
        ("description", 2, 2),
        ("restaurant", 4, 1),
    ]


def test_native_spark_reader_sees_only_latest_export_and_lookups(spark, tmp_path):
    for order_ids, customers in [
        ([1, 2], [(1, "Ada"), (2, "Bo")]),
        ([2, 3], [(1, "Ida")]),
    ]:
        source = write_tables(
            tmp_path / "in",
            food_orders=[{"id": key} for key in order_ids],
            customers=customers,
        )
        serving_document_export(spark, source, tmp_path)
        dimension_extract(spark, source, tmp_path)
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/order_documents").select("order_id")
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/customer_lookup").select("customer")
    ) == [("Ida",)]


def test_erasure_fails_while_old_version_contains_customer_data(spark, tmp_path):
    order_messages = messages(
        [event("c", 1, 1, customer_id=5, description="gate code")]
    )
    customer_erasure(
        spark, write_tables(tmp_path / "in", order_messages=order_messages), tmp_path
    )
    (old_version_dir,) = tmp_path.glob("cleaned_order_changes/*/*")
    customer_messages = messages([event("d", 5, 9)], "customers")
    source = write_tables(
        tmp_path / "in",
        order_messages=order_messages,
        dimension_messages=customer_messages,
    )
    with pytest.raises(FileExistsError, match=old_version_dir.name):
        customer_erasure(spark, source, tmp_path)
    shutil.rmtree(old_version_dir)
    assert collect_sorted_rows(customer_erasure(spark, source, tmp_path)) == [
        (5, NOON, 1, 1, 1)
    ]


def test_generated_ids_do_not_collide_with_new_source_ids(spark, tmp_path):
    body = '{"customer_id":1,"restaurant_id":1,"menu_item_id":1,"quantity":1,"description":""}'
    dimensions = {
        "customers": [(1, "Ada")],
        "restaurants": [(1, "Ember")],
        "menu_items": [(1, 1, "Skewer", Decimal(4))],
    }
    processor = OrderRequestProcessor(
        spark, f"{tmp_path}/out", open_source(spark, tmp_path / "in")
    )
    for version, source_ids in [(1, [40]), (2, [40, 42, 50]), (3, [])]:
        orders = [{"id": order_id} for order_id in source_ids]
        write_tables(
            tmp_path / "in",
            order_requests=[(version, NOON, body)],
            food_orders=orders,
            **dimensions,
        )
        processor.take(processor.tables.read("order_requests"), version)
    assert collect_sorted_rows(processor.orders.read().select("id")) == [
        (41,),
        (51,),
        (52,),
    ]


def test_database_load_respects_row_order_and_skips_duplicates(spark, tmp_path):
    cases = [
        ("orders", {"id": 7, "menu_item_id": 4}, "missing_parent"),
        ("orders", {"id": 7, "menu_item_id": 3}, "loaded"),
        ("orders", {"id": 7, "customer_id": 99}, "duplicate_key"),
        ("orders", {"id": 8, "quantity": None}, "invalid"),
        (
            "menu_items",
            {"id": 3, "restaurant_id": 2, "name": "Broth", "price": "4.5"},
            "loaded",
        ),
        (
            "menu_items",
            {"id": 4, "restaurant_id": 9, "name": "Skewer", "price": 2},
            "missing_parent",
        ),
        ("restaurants", {"id": 1, "name": "Second Ember"}, "duplicate_key"),
        ("restaurants", {"id": 2, "name": "Noodle Hall"}, "loaded"),
        ("restaurants", {"id": 2, "name": "Staged later"}, "duplicate_key"),
    ]
    staged_rows = [
        (row_id, target, NOON, json.dumps(row))
        for row_id, (target, row, _) in enumerate(cases)
    ]
    for batch in (staged_rows[:-1], staged_rows * 2):
        source = write_tables(
            tmp_path / "in", staged_rows=batch, restaurants=[(1, "Ember")]
        )
        report_df = staged_database_load(spark, source, tmp_path)
    assert collect_sorted_rows(report_df.select("row_id", "status")) == [
        (row_id, status) for row_id, (*_, status) in enumerate(cases)
    ]
    assert collect_sorted_rows(AppendTable(spark, f"{tmp_path}/orders").read()) == [
        (7, None, None, 3, 1, None, NOON)
    ]
    assert collect_sorted_rows(
        AppendTable(spark, f"{tmp_path}/restaurants").read()
    ) == [(1, "Ember", None), (2, "Noodle Hall", None)]
    assert collect_sorted_rows(
        AppendTable(spark, f"{tmp_path}/menu_items_quarantine").read()
    ) == [(*staged_rows[5], "missing_parent")]
