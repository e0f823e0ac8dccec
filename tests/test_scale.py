"""Test query plan properties that determine whether jobs scale to much larger inputs."""

import re

import pyarrow.parquet as pq
import pytest

from tests.builders import make_dataframe, write_tables
from tests.compare import assert_same_rows
from ticketrail.catalog import jobs
from ticketrail.operators import joins
from ticketrail.operators.enrich import (
    DIMENSIONS,
    enrich,
    enrich_batch,
    order_documents,
)
from ticketrail.operators.joins import (
    join_small_lookup,
    join_aggregate,
    build_key_range_filter,
)
from ticketrail.parallel import repartition_if_needed
from ticketrail.plans.dashboard import dashboard_cards
from ticketrail.plans.search import search_index_build
from ticketrail.plans.words import word_cloud, word_cloud_by_restaurant
from ticketrail.schemas import DIMENSION_TABLES, DOCUMENT_SCHEMA, LONG, record
from ticketrail.sources.tables import ORDERS, open_source, read_table
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.search_index import PostingsTable, SearchIndex


@pytest.fixture
def plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def skew_splitting(cluster_like):
    """Return a session with the AQE skewed partition threshold lowered to a few kilobytes."""
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


@pytest.fixture
def hot_source(spark, tmp_path) -> str:
    """Write skewed orders: a third share one customer, a third one restaurant, and a third one menu item."""
    key_exprs = [
        f"if(id % 3 = {n}, 1, id % 997) AS {dimension.key}"
        for n, dimension in enumerate(DIMENSIONS)
    ]
    dimension_rows = dict.fromkeys(
        DIMENSION_TABLES, [{"id": key, "name": "x"} for key in range(997)]
    )
    source = write_tables(tmp_path, food_orders=None, **dimension_rows)
    spark.range(30_000, numPartitions=6).selectExpr("id", *key_exprs).write.parquet(
        f"{source}/food_orders.parquet"
    )
    return source


def test_dimension_joins_split_skewed_partitions(skew_splitting, hot_source, plan):
    assert (
        plan(order_documents(open_source(skew_splitting, hot_source))).count(
            "skew=true"
        )
        == 3
    )


def test_join_aggregate_splits_skewed_partitions(skew_splitting, hot_source, plan):
    orders_df = read_table(skew_splitting, hot_source, ORDERS)
    assert "skew=true" in plan(
        join_aggregate(
            orders_df, orders_df.groupBy("customer_id").count(), "customer_id"
        )
    )


@pytest.mark.parametrize(
    "limit, strategy", [(9, "SortMergeJoin"), (10, "BroadcastHashJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    cluster_like, monkeypatch, plan, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    assert strategy in plan(
        join_small_lookup(cluster_like.range(100), cluster_like.range(10), "id")
    )


@pytest.mark.parametrize(
    "name", ["deleted_order_keys", "gold_counts_per_batch", "orders_as_of"]
)
def test_messages_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, odd_source, plan, name
):
    executed_plan = plan(jobs()[name](spark, odd_source))
    assert executed_plan.count("cast(msg_value") == 1
    assert re.search(
        r"Exchange hashpartitioning\(.*order_id.*\n.*Aggregate\(.*partial_",
        executed_plan,
    )
    assert not re.search("Python|Cartesian|NestedLoop", executed_plan)


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_needed(partitioned_df) is partitioned_df
    assert (
        repartition_if_needed(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_dashboard_prunes_orders_scan_to_one_column(spark, odd_source, plan):
    assert "ReadSchema: struct<restaurant_id:bigint>" in plan(
        dashboard_cards(spark, odd_source)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_source, plan):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        plan(word_cloud_by_restaurant(spark, odd_source)),
    )
    assert "TakeOrderedAndProject(limit=20" in plan(word_cloud(spark, odd_source))


@pytest.fixture
def unadaptive(spark):
    """Return a session with AQE disabled, so plans are fixed before execution and scan metrics can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_index_lookup_scans_only_blocks_with_requested_terms(unadaptive, tmp_path):
    postings = PostingsTable(unadaptive, str(tmp_path))
    postings.block_bytes, postings.max_blocks = 1, 1200
    term_expr = "if(id % 3 = 0, 'common', 'rare' || (id div 30)) AS term"
    postings.put(
        unadaptive.range(180_000).selectExpr(
            "'description' AS field", term_expr, "id AS order_id"
        )
    )
    for num_terms, max_scanned_rows in [(1, 400), (600, 180_000 / 2)]:
        matched_df = postings.lookup(
            make_dataframe(
                unadaptive, [(f"rare{i}",) for i in range(num_terms)], "term string"
            )
        )
        assert (
            matched_df.count()
            == 20 * num_terms
            <= count_scanned_rows(matched_df)
            < max_scanned_rows
        )


def test_index_files_are_sorted_by_term(spark, odd_source, tmp_path):
    search_index_build(spark, odd_source, tmp_path)
    terms_per_file = [
        pq.read_table(file)["term"].to_pylist()
        for file in tmp_path.glob("search_postings/**/*.parquet")
    ]
    assert terms_per_file and all(terms == sorted(terms) for terms in terms_per_file)


def test_sparse_key_lookup_cost_is_independent_of_table_size(unadaptive, tmp_path):
    def measure_lookup_cost(num_rows: int) -> int:
        table = KeyedTable(
            unadaptive, f"{tmp_path}/{num_rows}", record(key=LONG, value=LONG), ["key"]
        )
        table.min_bytes_to_prune, table.block_bytes = 0, 2**16
        table.put(
            unadaptive.range(num_rows).selectExpr(
                "id * 1000 AS key", "xxhash64(id) AS value"
            )
        )
        matched_df = table.lookup(
            make_dataframe(
                unadaptive,
                [(key * 1000,) for key in range(0, num_rows, num_rows // 5)],
                "key long",
            )
        )
        assert matched_df.count() == 5
        return count_scanned_rows(matched_df)

    assert measure_lookup_cost(1_500_000) < 1.5 * measure_lookup_cost(150_000) < 50_000


def test_lookup_reads_only_requested_columns(spark, tmp_path, plan):
    table = KeyedTable(
        spark, str(tmp_path), record(key=LONG, wanted=LONG, bulky=LONG), ["key"]
    )
    for version in (1, 2):
        table.put(
            make_dataframe(
                spark, [(1, version, 0)], "key long, wanted long, bulky long"
            )
        )
    assert "bulky" not in plan(
        table.stored(make_dataframe(spark, [(1,)], "key long"), fetch=["wanted"])
    )


def test_small_batch_enrichment_avoids_shuffling_full_dimensions(
    cluster_like, odd_source, plan
):
    tables = open_source(cluster_like, odd_source)
    batch_df = tables.read(ORDERS).filter("id < 20")
    executed_plan = plan(enrich_batch(batch_df, tables))
    assert len(re.findall(r"BroadcastHashJoin .*LeftSemi", executed_plan)) == 3
    assert_same_rows(enrich_batch(batch_df, tables), enrich(batch_df, tables))


def test_small_lookup_pushes_down_key_filter_without_shuffle(
    cluster_like, tmp_path, plan
):
    table = KeyedTable(
        cluster_like, str(tmp_path), record(key=LONG, value=LONG), ["key"]
    )
    table.min_bytes_to_prune = 0
    table.put(cluster_like.range(1000).selectExpr("id AS key", "id AS value"))
    executed_plan = plan(
        table.lookup(make_dataframe(cluster_like, [(990,), (995,)], "key long"))
    )
    assert "GreaterThanOrEqual(key,990)" in executed_plan
    assert "Exchange hashpartitioning" not in executed_plan


@pytest.mark.parametrize("key", ["id * 5000", "'term' || id"])
def test_key_range_filter_stays_within_jit_method_size_limit(
    unadaptive, tmp_path, capsys, key
):
    unadaptive.range(1200).selectExpr("id", f"{key} AS key").write.parquet(
        path := str(tmp_path / "keys")
    )
    df = unadaptive.read.parquet(path)
    filtered_df = df.filter(build_key_range_filter(df.filter("id % 10 = 0"), "key"))
    assert (
        set(range(0, 1200, 10))
        <= {row.id for row in filtered_df.collect()}
        < set(range(1200))
    )
    filtered_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_updated_documents_are_reindexed_without_joining_postings(
    spark, tmp_path, monkeypatch, plan
):
    index = SearchIndex(spark, str(tmp_path))
    plans = []
    index.match(
        make_dataframe(
            spark,
            [
                {
                    "order_id": 1,
                    "restaurant": "Ember Hall",
                    "description": "no no cheese",
                }
            ],
            DOCUMENT_SCHEMA,
        )
    )

    def capture_plan_and_put(df, *args, **kwargs):
        plans.append(plan(df))
        return PostingsTable.put(index.postings, df, *args, **kwargs)

    monkeypatch.setattr(index.postings, "put", capture_plan_and_put)
    index.match(
        make_dataframe(
            spark,
            [{"order_id": 1, "category": "Grill", "description": "cheese Cheese"}],
            DOCUMENT_SCHEMA,
        )
    )
    assert_same_rows(
        index.entries(),
        [("category", "Grill", 1, 1, 1), ("description", "cheese", 1, 2, 2)],
    )
    assert len(plans) == 1 and "Join" not in plans[0]
