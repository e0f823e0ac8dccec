"""Every stream must produce the same result across multiple batches, restarts and crashes as in a single run."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FakeTopic, get_data_file_mtimes, write_tables
from tests.compare import assert_same_rows, query_duckdb
from tests.odd_tables import BIG_ID, generate_edge_case_tables
from ticketrail.catalog import jobs
from ticketrail.definitions import get_sql_definition
from ticketrail.sources.tables import TABLE_SCHEMAS
from ticketrail.storage.keyed import CounterTable, KeyedTable
from ticketrail.storage.tables import AppendTable, Table

STREAMED_TABLES = ("order_messages", "dimension_messages", "order_requests")

# (stream, table) pairs: the last table each stream writes in a batch, plus every table the main stream writes.
CRASH_POINTS = [
    ("change_dedup_stream", "order_changes"),
    ("customer_sessions_stream", "customer_sessions"),
    ("dimension_tables_stream", "menu_items"),
    ("fresh_names_serving_stream", "serving/orders"),
    ("gold_orders_by_category", "restaurant_tallies"),
    ("gold_orders_by_restaurant", "gold/orders_by_restaurant"),
    ("order_lakehouse_stream", "bronze/orders"),
    ("order_lakehouse_stream", "silver/orders"),
    ("order_lakehouse_stream", "serving/orders"),
    ("order_lakehouse_stream", "gold/orders_by_category"),
    ("order_lakehouse_stream", "progress"),
    ("order_volume_stream", "order_volume"),
    ("quick_cancellations_stream", "quick_cancellations"),
    ("search_index_stream", "description_postings"),
    ("stream_to_search", "search_statistics"),
    ("word_counts_stream", "word_counts"),
]


@pytest.fixture(scope="module")
def unwritable():
    """Yield the set of table paths whose writes fail. Also lower keyed table compaction and pruning thresholds."""
    failing_paths = set()
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.path in failing_paths:
            raise OSError("storage is away")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_or_fail)
        for table_cls in (KeyedTable, CounterTable):
            patch.setattr(table_cls, "max_segments", 2)
            patch.setattr(table_cls, "min_bytes_to_prune", 0)
        yield failing_paths


@pytest.fixture(scope="module")
def bumpy_run(spark, tmp_path_factory, unwritable):
    """Return a runner that feeds a job three batches of edge-case data, fails and retries the last, then reruns."""
    root = tmp_path_factory.mktemp("restarts")
    tables = generate_edge_case_tables(seed=2)

    def run_with_failure(job_name: str, failing_table: str):
        source = root / f"{job_name}-{failing_table.replace('/', '-')}"
        output_dir = source / "out"
        write_tables(source, **tables | dict.fromkeys(STREAMED_TABLES))
        topics = {
            table: FakeTopic(source / f"{table}.parquet", TABLE_SCHEMAS[table])
            for table in STREAMED_TABLES
        }
        for batch_index in range(3):
            for table, topic in topics.items():
                topic.deliver(tables[table][batch_index::3])
            if batch_index == 2:
                unwritable.add(f"{output_dir}/{failing_table}")
                with pytest.raises(StreamingQueryException, match="storage is away"):
                    jobs()[job_name](spark, source, output_dir)
                unwritable.remove(f"{output_dir}/{failing_table}")
            jobs()[job_name](spark, source, output_dir)

        mtimes_before = get_data_file_mtimes(output_dir)
        result_df = jobs()[job_name](spark, source, output_dir)
        assert get_data_file_mtimes(output_dir) == mtimes_before
        return result_df, source, output_dir

    return run_with_failure


def test_bronze_ingests_exactly_once_with_one_timestamp_per_batch(bumpy_run):
    bronze_df, source, _ = bumpy_run("bronze_ingest_stream", "bronze/orders")
    assert_same_rows(
        bronze_df.select("json"),
        query_duckdb(source, "SELECT decode(msg_value) FROM order_messages"),
    )
    assert bronze_df.dtypes == [("json", "string"), ("processed_at", "timestamp_ntz")]
    assert bronze_df.select("processed_at").dropna().distinct().count() == 3


@pytest.mark.parametrize("failing_table", ["orders", "refused_requests"])
def test_intake_inserts_requests_exactly_once_with_unique_ids(
    request, run_ahead, spark, bumpy_run, failing_table
):
    def check_recovery(failing_table):
        inserted_df, source, output_dir = bumpy_run(
            "order_intake_stream", failing_table
        )
        decisions_sql = f"FROM ({get_sql_definition('order_intake')}) WHERE status"
        accepted = query_duckdb(
            source, f"SELECT * EXCLUDE (status, order_id) {decisions_sql} = 'accepted'"
        )
        assert_same_rows(inserted_df.drop("order_id"), accepted)
        assert (
            len(
                {row.order_id for row in inserted_df.collect() if row.order_id > BIG_ID}
            )
            == len(accepted)
            > 0
        )
        rejected_df = (
            AppendTable(spark, f"{output_dir}/refused_requests")
            .read()
            .select("request_id", "status")
        )
        assert_same_rows(
            rejected_df,
            query_duckdb(
                source, f"SELECT request_id, status {decisions_sql} != 'accepted'"
            ),
        )

    run_ahead(request, check_recovery)
