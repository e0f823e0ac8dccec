"""Tests for parsing and publishing CDC messages. All messages, including the corrupted ones, are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, event, make_dataframe, messages, write_tables
from tests.compare import (
    assert_same_rows,
    query_duckdb,
    read_event,
    collect_sorted_rows,
)
from tests.odd_tables import generate_edge_case_tables
from ticketrail.functions.times import from_micros
from ticketrail.operators.capture import diff_snapshots, encode_messages, rows_to_events
from ticketrail.operators.changes import (
    get_current_rows,
    deletes,
    order_changes,
    filter_upserts,
)
from ticketrail.operators.envelope import (
    flatten_change,
    parse_order_events,
    parse_envelope,
)
from ticketrail.operators.merge import apply_deletes, apply_upserts
from ticketrail.plans.audits import reconciliation_repair, source_reconciliation
from ticketrail.plans.capture import initial_snapshot_publish, snapshot_diff_capture
from ticketrail.plans.serving import current_orders_rebuild
from ticketrail.schemas import (
    DIMENSION_TABLES,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    SOURCE_TABLES,
    full_event_schema,
)
from ticketrail.sources.streams import read_parquet_stream
from ticketrail.sources.tables import LAKE_NAMES, read_table
from ticketrail.storage.topics import TopicFolder
from ticketrail.streaming.replicas import DimensionMirror
from ticketrail.streaming.replication import SourceReplicationJob

VALID_PAYLOAD = '{"op":"c","after":{"id":1,"quantity":2}}'


def parse(spark, values, *columns, **options) -> list[tuple]:
    events_df = parse_order_events(
        make_dataframe(spark, messages(values), MESSAGE_SCHEMA), **options
    )
    return [
        tuple(row) for row in events_df.orderBy("msg_offset").select(*columns).collect()
    ]


def test_parses_events_with_or_without_payload_wrapper(spark):
    values = [
        VALID_PAYLOAD,
        f'{{"schema":{{"a":[1]}},"payload":{VALID_PAYLOAD}}}',
        VALID_PAYLOAD[:-1] + ',"payload":[]}',
        f"\n {VALID_PAYLOAD}\t",
    ]
    assert set(
        parse(
            spark, [*values, VALID_PAYLOAD.replace("op", "\\u006fp")], "op", "order_id"
        )
    ) == {("c", 1)}


def test_event_is_null_unless_message_is_single_valid_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "x",
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"null,{VALID_PAYLOAD}",
    ]
    nonstandard = [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("2", "02"),
        VALID_PAYLOAD.replace("2", "NaN"),
        VALID_PAYLOAD[:-1] + ",}",
    ]
    injections = [
        VALID_PAYLOAD + '],"ended":true}',
        VALID_PAYLOAD + '],"other":[',
        f'],"values":[{VALID_PAYLOAD}',
    ]
    assert set(parse(spark, [*malformed, *nonstandard, *injections], "event")) == {
        (None,)
    }


def test_fuzzed_messages_match_python_parser(spark):
    rng = Random(7)
    update = event("u", 12, 345, quantity=-6, description='a "b" é') | {
        "before": {"id": 7, "tags": [1.5, {}, None]}
    }
    payloads = []
    for _ in range(20_000):
        chars = list(
            json.dumps(
                rng.choice([update, {"schema": {"x": [True]}, "payload": update}])
            )
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.choice([0, 1, 1, 9])] = rng.choice(
                ["", "null", *'{}[]",:\\ \t0.e-']
            )
        payloads.append("".join(chars))

    def get_int_field(parsed_event, parent: str, name: str) -> int | None:
        fields = (parsed_event or {}).get(parent)
        return (
            fields[name]
            if isinstance(fields, dict) and type(fields.get(name)) is int
            else None
        )

    paths = [
        ("after", "id"),
        ("before", "id"),
        ("after", "quantity"),
        ("source", "lsn"),
    ]
    expected = [
        (parsed_event is None, *(get_int_field(parsed_event, *path) for path in paths))
        for parsed_event in map(read_event, payloads)
    ]
    actual = parse(
        spark,
        payloads,
        F.isnull("event"),
        *(f"event.{parent}.{name}" for parent, name in paths),
    )
    assert [
        (payload, row)
        for payload, row, expected_row in zip(payloads, actual, expected)
        if row != expected_row
    ] == []


@pytest.mark.parametrize("quantity", ["two", "2", 2.5, 2**31, [2], {"id": 9}, True])
def test_type_mismatch_nulls_only_affected_field(spark, quantity):
    value = event("c", 1, 10, quantity=quantity, description="kept")
    assert parse(spark, [value], "order_id", "quantity", "description", "lsn") == [
        (1, None, "kept", 10)
    ]


def test_null_falls_back_to_before_image_except_in_whole_image_mode(spark):
    null_update = event("u", 1, 10, description=None) | {
        "before": {"id": 1, "description": "old"}
    }
    values = [null_update, event("d", 2, 11, description="last")]
    assert parse(spark, values, "description") == [("old",), ("last",)]
    assert parse(spark, values, "description", image="whole") == [(None,), ("last",)]


def test_unknown_operation_does_not_supersede_valid_change(spark):
    events = [
        event("create", 1, 1, quantity=5),
        *(event(op, 1, 9) for op in ("delete", "C", "t", None)),
    ]
    changes_df = order_changes(make_dataframe(spark, messages(events), MESSAGE_SCHEMA))
    assert collect_sorted_rows(
        get_current_rows(changes_df, ["order_id"], "quantity")
    ) == [(1, 5)]


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_published_snapshot_round_trips(spark, odd_source, tmp_path, table):
    schema = SOURCE_TABLES[table]
    initial_snapshot_publish(spark, odd_source, tmp_path, include=[table])
    published_df = spark.read.parquet(f"{tmp_path}/snapshot_messages")
    events_df = flatten_change(
        parse_envelope(published_df, full_event_schema(schema)), schema
    )
    if table == "orders":
        events_df = events_df.withColumn("created_at", from_micros(F.col("created_at")))
    assert_same_rows(
        events_df.select(*schema.names),
        query_duckdb(odd_source, f"FROM {LAKE_NAMES[table]}"),
    )
    assert [folder.name for folder in tmp_path.glob("*/*/*/for_topic=*")] == [
        f"for_topic=dining.public.{table}"
    ]


def test_snapshot_message_serializes_explicit_nulls(spark, tmp_path):
    source = write_tables(tmp_path, customers=[(2**40, 'a "b"\n少', None)])
    ((topic, row_id, key, value),) = initial_snapshot_publish(
        spark, source, lsn=7
    ).collect()
    assert (topic, row_id, key) == (
        "dining.public.customers",
        2**40,
        '{"id":1099511627776}',
    )
    assert json.loads(value) == {
        "schema": None,
        "payload": {
            "op": "r",
            "before": None,
            "after": {"id": 2**40, "name": 'a "b"\n少', "email": None},
            "source": {
                "name": "dining",
                "schema": "public",
                "table": "customers",
                "snapshot": "true",
                "lsn": 7,
            },
        },
    }


def test_only_source_tables_can_be_captured(spark, odd_source):
    with pytest.raises(ValueError, match="include must name"):
        initial_snapshot_publish(spark, odd_source, include=["order_requests"])


def test_repair_messages_resolve_drift_and_preserve_later_changes(spark, tmp_path):
    later_update = event("u", 100, -5, NOON.replace(month=4), quantity=77)
    tables = generate_edge_case_tables()
    tables["order_messages"] += messages([later_update], first_offset=10**8)
    source = write_tables(tmp_path / "in", **tables)
    repairs = reconciliation_repair(spark, source, tmp_path).collect()
    assert {row.op for row in repairs} == {"c", "u", "d"}

    tables["order_messages"] += [
        row.asDict()
        for row in spark.read.parquet(f"{tmp_path}/repair_messages").collect()
    ]
    repaired_source = write_tables(tmp_path / "repaired", **tables)
    assert collect_sorted_rows(
        source_reconciliation(spark, repaired_source).select("order_id")
    ) == collect_sorted_rows(r[:1] for r in repairs if r.withheld)
    assert collect_sorted_rows(
        current_orders_rebuild(spark, repaired_source)
        .filter("order_id = 100")
        .select("quantity")
    ) == [(77,)]


def test_repair_is_withheld_if_it_would_supersede_later_change(spark, tmp_path):
    events = [
        event("u", key, lsn, NOON.replace(month=4), quantity=77)
        for key, lsn in [(1, None), (2, 50)]
    ]
    orders = [{"id": key, "quantity": 2} for key in (1, 2)]
    source = write_tables(
        tmp_path / "in", order_messages=messages(events), food_orders=orders
    )
    repairs_df = reconciliation_repair(spark, source, tmp_path)
    assert collect_sorted_rows(repairs_df.select("order_id", "withheld")) == [
        (1, True),
        (2, False),
    ]
    replica = SourceReplicationJob(spark, tmp_path / "copy").run_to_end(
        read_parquet_stream(spark, f"{tmp_path}/repair_messages")
    )
    assert collect_sorted_rows(
        replica.copies["orders"].read().select("id", "quantity")
    ) == [(2, 2)]


def test_replication_jobs_stream_published_snapshot_directly(
    spark, odd_source, tmp_path
):
    initial_snapshot_publish(spark, odd_source, tmp_path)
    stream_df = read_parquet_stream(spark, f"{tmp_path}/snapshot_messages")
    dimension_replica = DimensionMirror(spark, tmp_path / "mirror").run_to_end(
        stream_df
    )
    for name in DIMENSION_TABLES:
        assert_same_rows(
            dimension_replica.read(name).drop("lsn"),
            query_duckdb(odd_source, f"FROM {name}"),
        )
    orders_df = (
        SourceReplicationJob(spark, tmp_path / "replica")
        .run_to_end(stream_df)
        .copies["orders"]
        .read()
    )
    assert_same_rows(
        orders_df.select("id", "description"),
        query_duckdb(odd_source, "SELECT id, description FROM food_orders"),
    )


def test_messages_are_partitioned_by_key_with_increasing_offsets(spark, tmp_path):
    topics = TopicFolder(spark, str(tmp_path))
    orders_df = spark.range(40)
    empty_df = orders_df.limit(0)
    for lsn, events_df in enumerate(
        [
            rows_to_events(orders_df, "r"),
            rows_to_events(empty_df, "c"),
            diff_snapshots(orders_df, empty_df),
        ]
    ):
        topics.send(encode_messages(events_df, "orders", lsn))
    sent_messages = topics.read().orderBy("msg_offset").collect()
    assert len({row.msg_offset for row in sent_messages}) == 120 and {
        row.msg_partition for row in sent_messages
    } == {0, 1, 2}
    for key in range(40):
        key_messages = [row for row in sent_messages if row.row_id == key]
        assert [
            row.msg_value and read_event(row.msg_value)["op"] for row in key_messages
        ] == ["r", "d", None]
        assert len({row.msg_partition for row in key_messages}) == 1


@pytest.mark.parametrize("job", [DimensionMirror, SourceReplicationJob])
def test_message_without_topic_raises(spark, tmp_path, job):
    with pytest.raises(Exception, match="A message has no topic"):
        job(spark, tmp_path).on_batch(
            make_dataframe(
                spark, [messages([VALID_PAYLOAD])[0] | {"topic": None}], MESSAGE_SCHEMA
            ),
            0,
        )


def test_applying_captured_diff_to_prior_snapshot_yields_current_snapshot(
    spark, odd_source, tmp_path
):
    snapshot_diff_capture(spark, odd_source, tmp_path, lsn=42)
    captured_df = spark.read.parquet(f"{tmp_path}/captured_messages")
    changes_df = order_changes(captured_df, image="whole")
    normalized_df = changes_df.withColumn(
        "created_at", from_micros(F.col("created_at"))
    ).withColumnRenamed("order_id", "id")

    remaining_df = apply_deletes(
        read_table(spark, odd_source, "food_orders_prior"),
        deletes(normalized_df).select("id"),
    )
    merged_df = apply_upserts(
        remaining_df, filter_upserts(normalized_df).select(*ORDER_SCHEMA.names), ["id"]
    )
    assert_same_rows(merged_df, query_duckdb(odd_source, "FROM food_orders"))
    assert collect_sorted_rows(changes_df.select("lsn").distinct()) == [(42,)]
    assert (
        collect_sorted_rows(captured_df.filter("msg_value IS NULL").select("row_id"))
        == collect_sorted_rows(deletes(normalized_df).select("id"))
        != []
    )
