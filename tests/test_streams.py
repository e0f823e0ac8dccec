"""Tests of streaming jobs across micro-batches, using small synthetic change logs with hand-computed results."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NOON,
    FakeTopic,
    event,
    make_dataframe,
    messages,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from ticketrail.schemas import MESSAGE_SCHEMA, SEARCH_REQUEST_SCHEMA
from ticketrail.sources.streams import read_parquet_stream
from ticketrail.sources.tables import open_source
from ticketrail.streaming.activity import (
    CustomerSessionsJob,
    OrderVolumeJob,
    CancellationAlertJob,
)
from ticketrail.streaming.evolution import EvolvingOrders
from ticketrail.streaming.lakehouse import BronzeIngest, OrderLakehouse, sync_lake
from ticketrail.streaming.live import Dashboard
from ticketrail.streaming.recovery import CrashingLakehouseJob
from ticketrail.streaming.replicas import FreshNamesServing
from ticketrail.streaming.upkeep import audit_layers, search_store_feed

DIMENSION_ROWS = {
    "customers": [(1, "Ada", None)],
    "restaurants": [(1, "Noodle Hall", "Soup"), (2, "Ember", "Grill")],
    "menu_items": [(1, 2, "Skewer", Decimal("4.50"))],
}
BATCHES = [
    [event("r", key, key, restaurant_id=1) for key in (1, 2, 3)],
    [
        event("c", 6, 10, restaurant_id=2, quantity=1),
        event("u", 6, 11, restaurant_id=2, quantity=3),
        event("c", 7, 12, restaurant_id=1),
        event("d", 7, 13),
        None,
        event("c", 8, 14, customer_id=99),
        '{"payload":{"op":"c"',
    ],
    [event("d", 2, 20), None, event("d", 999, 21)],
    [None],
    [event("u", 2, 15, restaurant_id=2)],
]


@pytest.fixture
def topic(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path / "topic")


@pytest.fixture
def tables(spark, tmp_path):
    return open_source(spark, write_tables(tmp_path / "tables", **DIMENSION_ROWS))


@pytest.fixture
def feed(spark, topic):
    """Return a helper that publishes one batch of messages and runs a job to completion."""

    def run_batch(job, *values):
        topic.send(*values)
        return job.run_to_end(read_parquet_stream(spark, topic.path))

    return run_batch


def get_serving_order_ids(job) -> list[int]:
    return [
        order_id
        for (order_id,) in collect_sorted_rows(
            job.lake.serving.read().select("order_id")
        )
    ]


def after(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_lakehouse_applies_changes_in_log_order(spark, tmp_path, tables, feed):
    job = OrderLakehouse(spark, tmp_path / "lake", tables)
    states = []
    for batch in BATCHES:
        feed(job, *batch)
        states.append(
            (
                job.lake.bronze.read().count(),
                job.lake.silver.read().count(),
                get_serving_order_ids(job),
            )
        )
    assert states == [
        (3, 3, [1, 2, 3]),
        (10, 6, [1, 2, 3, 6, 8]),
        (13, 6, [1, 3, 6, 8]),
        (14, 6, [1, 3, 6, 8]),
        (15, 7, [1, 3, 6, 8]),
    ]
    assert collect_sorted_rows(job.lake.gold["restaurant"].ranked()) == [
        (1, "Noodle Hall", 2),
        (2, "Ember", 1),
        (3, None, 1),
    ]
    assert collect_sorted_rows(job.lake.progress.read()) == [
        (1, 3, 3),
        (2, 3, 5),
        (3, 0, 4),
        (5, 1, 4),
    ]


def test_by_arrival_restores_deleted_orders_and_gold_per_batch_counts_latest_batch(
    spark, tmp_path, tables, feed
):
    job = OrderLakehouse(
        spark, tmp_path / "lake", tables, by_arrival=True, gold_per_batch=True
    )
    states = [
        (
            get_serving_order_ids(feed(job, *batch)),
            collect_sorted_rows(job.lake.gold["category"].read()),
        )
        for batch in BATCHES
    ]
    assert states == [
        ([1, 2, 3], [("Soup", 3)]),
        ([1, 2, 3, 6, 7, 8], [(None, 1), ("Grill", 1), ("Soup", 1)]),
        ([1, 3, 6, 7, 8], []),
        ([1, 3, 6, 7, 8], []),
        ([1, 2, 3, 6, 7, 8], [("Grill", 1)]),
    ]


def test_empty_batch_writes_no_tables_and_unparseable_batch_writes_only_bronze(
    spark, tmp_path, tables, feed
):
    root = tmp_path / "lake"
    job = feed(OrderLakehouse(spark, root, tables))
    assert {folder.name for folder in root.iterdir()} == {"checkpoint"}
    feed(job, None, "ping")
    assert {folder.name for folder in root.iterdir()} == {"checkpoint", "bronze"}


def test_dimensions_reload_each_batch_and_unchanged_orders_keep_stored_names(
    spark, tmp_path, tables, feed
):
    job = feed(OrderLakehouse(spark, tmp_path / "lake", tables), *BATCHES[0])
    write_tables(tmp_path / "tables", restaurants=[(1, "Broth House", "Soup")])
    feed(job, event("u", 1, 30, restaurant_id=1), event("d", 2, 31))
    assert collect_sorted_rows(
        job.lake.serving.read().select("order_id", "restaurant")
    ) == [(1, "Broth House"), (3, "Noodle Hall")]
    assert collect_sorted_rows(job.lake.gold["restaurant"].read()) == [
        ("Broth House", 1),
        ("Noodle Hall", 1),
    ]


def test_running_stream_processes_new_messages(spark, tmp_path, tables, topic):
    job = OrderLakehouse(spark, tmp_path / "lake", tables)
    query = job.start(read_parquet_stream(spark, topic.path), "100 milliseconds")
    try:
        for batch in BATCHES[:2]:
            topic.send(*batch)
            query.processAllAvailable()
        assert collect_sorted_rows(Dashboard.of_lake(spark, job.root).cards()) == [
            (5, 2, 2, 2, 2)
        ]
    finally:
        query.stop()


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path, topic):
    job = BronzeIngest(spark, tmp_path / "lake")
    job.on_batch(make_dataframe(spark, messages(["ping"]), MESSAGE_SCHEMA), 0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.run_to_end(read_parquet_stream(spark, topic.path))


def test_recovery_drill_crashes_between_serving_and_gold_writes(
    spark, tmp_path, tables, feed
):
    job = feed(CrashingLakehouseJob(spark, tmp_path / "lake", tables), *BATCHES[0])
    with pytest.raises(Exception, match="Recovery drill"):
        feed(job, *BATCHES[1])
    assert (
        job.lake.silver.version(),
        job.lake.serving.version(),
        job.lake.gold["category"].version(),
    ) == (2, 2, 1)


def test_audit_detects_corrupted_layers(spark, tmp_path, tables, feed):
    job = feed(
        OrderLakehouse(spark, tmp_path / "lake", tables), *BATCHES[0], *BATCHES[1]
    )
    job.lake.bronze.append(job.lake.bronze.read().filter("msg_offset = 0"))
    job.lake.serving.put(
        make_dataframe(spark, [(6, True)], "order_id long, is_deleted boolean")
    )
    mismatches = {row.layer: row.mismatches for row in audit_layers(job.lake).collect()}
    assert mismatches == {
        "bronze": 1,
        "silver": 0,
        "serving": 1,
        "gold_restaurant": 1,
        "gold_category": 1,
    }


def test_search_feed_exports_only_changes_since_last_run(spark, tmp_path):
    source = write_tables(tmp_path / "in", order_messages=None, **DIMENSION_ROWS)
    topic = FakeTopic(tmp_path / "in" / "order_messages.parquet")
    topic.send(*BATCHES[0])
    assert collect_sorted_rows(search_store_feed(spark, source, tmp_path / "lake")) == [
        (1, "index"),
        (2, "index"),
        (3, "index"),
    ]
    topic.send(event("u", 1, 30, quantity=1), event("u", 2, 31))
    sync_lake(spark, source, tmp_path / "lake")
    topic.send(
        event("u", 1, 32, description="two\nlines"), event("d", 2, 33), event("u", 3, 0)
    )
    assert collect_sorted_rows(search_store_feed(spark, source, tmp_path / "lake")) == [
        (1, "index"),
        (2, "delete"),
    ]
    assert (
        collect_sorted_rows(search_store_feed(spark, source, tmp_path / "lake")) == []
    )

    _, second_export = sorted(tmp_path.glob("lake/search_feed/*/*"))
    records = [
        json.loads(line)
        for file in second_export.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    records.remove({"delete": {"_id": "2"}})
    header, document = records
    assert (header, document["description"]) == ({"index": {"_id": "1"}}, "two\nlines")


def test_late_order_merges_sessions_and_retraction_splits_them(spark, tmp_path, feed):
    job = CustomerSessionsJob(spark, tmp_path / "out")
    split_sessions = [
        (1, after(-90), after(-90), 1, 0),
        (1, NOON, NOON, 1, 0),
        (1, after(60), after(60), 1, 0),
    ]
    feed(
        job,
        *(
            event("c", key, key, start, customer_id=1)
            for key, (_, start, *_) in enumerate(split_sessions)
        ),
    )
    assert collect_sorted_rows(job.sessions.read()) == split_sessions
    feed(job, event("c", 9, 9, after(30), customer_id=1, quantity=4))
    assert collect_sorted_rows(job.sessions.read()) == [
        split_sessions[0],
        (1, NOON, after(60), 3, 4),
    ]
    feed(job, event("u", 9, 9, after(30), customer_id=1))
    assert collect_sorted_rows(job.sessions.read()) == split_sessions


def test_detects_cancellation_when_delete_arrives_before_insert(spark, tmp_path, feed):
    job = feed(
        CancellationAlertJob(spark, tmp_path / "out"),
        event("d", 1, 5, after(10)),
        event("d", 2, 6, after(11)),
    )
    assert collect_sorted_rows(job.alerts.read()) == []
    feed(
        job,
        event("c", 1, 1, customer_id=3),
        event("c", 2, 2),
        event("d", 1, 5, after(10)),
    )
    assert collect_sorted_rows(job.alerts.read()) == [(1, 1, 5, 3, None, 600_000)]


def test_windowed_stream_ignores_out_of_range_commit_time(
    spark, tmp_path, tables, feed
):
    bad_event = event("c", 1, 1) | {"source": {"lsn": 1, "ts_ms": -(2**63 // 1000)}}
    job = feed(
        OrderVolumeJob(spark, tmp_path / "out", tables),
        bad_event,
        event("c", 2, 2, restaurant_id=2, quantity=3),
    )
    assert collect_sorted_rows(job.windows.read()) == [
        (after(minutes), "Grill", 1, 3) for minutes in (-45, -30, -15, 0)
    ]


def test_dimension_name_change_rewrites_only_affected_orders(spark, tmp_path, topic):
    dim_topic = FakeTopic(tmp_path / "names")
    job = FreshNamesServing(spark, tmp_path / "out")
    combined_stream = job.combine(
        read_parquet_stream(spark, topic.path),
        read_parquet_stream(spark, dim_topic.path),
    )
    topic.send(event("c", 1, 1, customer_id=1), event("c", 2, 2, customer_id=2))
    dim_topic.send(event("c", 2, 1, name="Bo"), table="customers")
    job.run_to_end(combined_stream)
    dim_topic.send(
        event("c", 1, 2, name="Ada"),
        event("u", 2, 3, name="Bo", email="bo@post.example"),
        table="customers",
    )
    job.run_to_end(combined_stream)
    assert collect_sorted_rows(job.serving.read().select("order_id", "customer")) == [
        (1, "Ada"),
        (2, "Bo"),
    ]
    assert (
        spark.read.parquet(job.serving.folder(job.serving.segments()[-1])).count() == 1
    )


def test_search_index_reflects_inserts_updates_and_deletes(
    spark, tmp_path, tables, feed
):
    def make_event(
        op: str, key: int, lsn: int, text: str, restaurant_id: int = 1
    ) -> dict:
        return event(
            op,
            key,
            lsn,
            description=text,
            restaurant_id=restaurant_id,
            customer_id=key % 3,
            menu_item_id=key % 2,
        )

    job = OrderLakehouse(spark, tmp_path / "lake", tables, indexed=True)
    feed(
        job,
        *(make_event("c", key, key, "cheese " + "extra " * key) for key in range(20)),
    )
    feed(
        job,
        *(event("d", key, 30) for key in range(5)),
        make_event("u", 5, 31, "salad", 2),
    )
    feed(
        job,
        make_event("u", 1, 25, "cheese, too late"),
        make_event("c", 2, 40, "salad salad"),
        make_event("u", 6, 41, "", 2),
    )
    requests_df = make_dataframe(
        spark,
        list(enumerate(["cheese", "salad extra", "Ember", "ada", "skewer"])),
        SEARCH_REQUEST_SCHEMA,
    )
    dashboard = Dashboard.of_lake(spark, job.root)
    hits = collect_sorted_rows(dashboard.search(requests_df))
    assert dashboard.index and [hit[1:3] for hit in hits if hit[0] == 0] == list(
        enumerate(range(7, 17), 1)
    )
    assert_same_rows(hits, Dashboard(job.lake.serving.read()).search(requests_df))
    assert collect_sorted_rows(
        spark.read.parquet(job.lake.gold["category"].location())
    ) == [("Grill", 2), ("Soup", 14)]


def test_added_fields_are_backfilled_before_readers_see_them(spark, tmp_path, feed):
    root = tmp_path / "lake"
    added_fields = "channel string, pickup struct<counter: bigint>"
    events = [
        event("c", 1, 1, channel="app", pickup={"counter": 4}),
        event("c", 2, 2, channel="app"),
        event("d", 3, 9),
    ]
    feed(
        EvolvingOrders(spark, root), *events, event("u", 2, 3, channel=7, pickup="door")
    )
    assert "channel" not in EvolvingOrders.in_use(spark, root).orders.read().columns
    evolved_job = EvolvingOrders(spark, root, added_fields).widen()
    feed(evolved_job, event("c", 3, 4), event("c", 4, 5, pickup={"counter": "x"}))
    orders_df = (
        EvolvingOrders.in_use(spark, root)
        .orders.read()
        .select("order_id", "channel", "pickup_counter")
    )
    assert collect_sorted_rows(orders_df) == [
        (1, "app", 4),
        (2, "7", None),
        (4, None, None),
    ]
    assert evolved_job.lake.bronze.read().count() == 6
