"""Test the JDBC, Kafka and JSON Lines sources."""

import json
from datetime import UTC

import duckdb
import pytest

from tests.builders import NOON, make_dataframe
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
)
from ticketrail.plans.serving import dimension_extract
from ticketrail.schemas import DIMENSION_TABLES, MESSAGE_SCHEMA
from ticketrail.sources.streams import (
    from_kafka_records,
    read_json_lines_stream,
    kafka_options,
)
from ticketrail.sources.tables import build_id_range_predicates, open_source, read_table
from ticketrail.streaming.lakehouse import BronzeIngest
from ticketrail.streaming.replication import SourceReplicationJob

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


@pytest.fixture(scope="module")
def database_url(spark, odd_source) -> str:
    """Load the edge-case dimensions into Spark's bundled Derby (in-memory, same JVM) and return its JDBC URL."""
    url = "jdbc:derby:memory:dimensions;create=true"
    for name, schema in DIMENSION_TABLES.items():
        df = read_table(spark, odd_source, name).toDF(*map(str.upper, schema.names))
        df.write.jdbc(url, name)
    return url


@pytest.mark.parametrize("name", DIMENSION_TABLES)
def test_partitioned_jdbc_read_returns_all_rows(spark, odd_source, database_url, name):
    df = read_table(spark, database_url, name)
    assert df.rdd.getNumPartitions() > 1
    assert df.dtypes == read_table(spark, odd_source, name).dtypes
    assert_same_rows(df, query_duckdb(odd_source, f"FROM {name}"))


def test_dimension_extract_reads_from_jdbc(spark, odd_source, database_url):
    assert_matches_definition(
        dimension_extract(spark, database_url), "dimension_extract", odd_source
    )


def test_jdbc_properties_come_from_session_and_are_hidden_from_repr(spark):
    session = spark.newSession()
    # Dummy password for testing only.
    session.conf.set("spark.ticketrail.jdbc.password", "made-up")
    source = open_source(session, "jdbc:derby:memory:none")
    assert source.properties == {"password": "made-up"}
    assert "made-up" not in repr(source)


def test_kafka_options_start_from_earliest_and_tolerate_data_loss():
    options = kafka_options("broker:9092", ["a", "b"])
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["failOnDataLoss"],
    ) == ("a,b", "earliest", "false")


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = make_dataframe(
        spark,
        [(b'{"id":1}', None, "t", 2, 30, NOON.replace(tzinfo=UTC))],
        KAFKA_RECORD_SCHEMA,
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages_df) == [('{"id":1}', None, "t", 2, 30, NOON)]


def test_empty_line_is_read_as_tombstone(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "0.jsonl").write_text('{"op":"d"}\n\n少\n', encoding="utf-8")
    job = BronzeIngest(spark, tmp_path / "out").run_to_end(
        read_json_lines_stream(spark, str(tmp_path / "lines"))
    )
    assert collect_sorted_rows(job.lake.bronze.read().select("json")) == [
        (None,),
        ('{"op":"d"}',),
        ("少",),
    ]


def test_file_split_across_tasks_preserves_line_order(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    values = [""] * 130 + [f"少\r{number}" * (number % 15) for number in range(30)]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "0.jsonl").write_bytes(
        ("\n" * 130 + "\r\n".join(values[130:])).encode()
    )
    rows, partition_counts = [], []

    def collect_batch(batch_df, _):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        rows.extend(batch_df.select("msg_offset", "msg_value").collect())

    writer = read_json_lines_stream(
        spark, str(tmp_path / "lines")
    ).writeStream.foreachBatch(collect_batch)
    writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert partition_counts[0] > 10
    assert len(dict(rows)) == len(values)
    assert [(value or b"").decode() for _, value in sorted(rows)] == values


def test_replication_without_log_positions_is_independent_of_batching(spark, tmp_path):
    def make_json_line(op: str, order_id: int, quantity: int) -> str:
        return (
            json.dumps({"op": op, "after": {"id": order_id, "quantity": quantity}})
            + "\n"
        )

    (tmp_path / "lines").mkdir()
    stream_df = read_json_lines_stream(spark, str(tmp_path / "lines"))
    incremental_job, single_run_job = (
        SourceReplicationJob(spark, tmp_path / name) for name in ("stepwise", "at_once")
    )
    files = {
        "b": make_json_line("c", 1, 5) + make_json_line("c", 2, 5),
        "a": make_json_line("d", 1, 5)
        + make_json_line("u", 2, 9)
        + make_json_line("u", 2, 1),
    }
    for name, text in files.items():
        (tmp_path / "lines" / name).write_text(text)
        incremental_job.run_to_end(stream_df)
    for job in (incremental_job, single_run_job.run_to_end(stream_df)):
        assert collect_sorted_rows(
            job.copies["orders"].read().select("id", "quantity")
        ) == [(2, 1)]


@pytest.mark.parametrize("cuts", [[], [0], [2**40, -7, -7, 2**63 - 1], [-(2**63)]])
def test_id_ranges_cover_every_id_exactly_once(cuts):
    ids = [-(2**63), -8, -7, 0, 1, 2**40 - 1, 2**40, 2**63 - 1]
    partitions = [
        duckdb.sql(f"FROM (SELECT unnest({ids}) AS id) WHERE {predicate}").fetchall()
        for predicate in build_id_range_predicates(cuts)
    ]
    assert [key for partition in partitions for (key,) in partition] == ids
