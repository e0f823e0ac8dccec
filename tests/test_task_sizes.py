"""Tests that the number of rows each task sorts or aggregates stays bounded as the input grows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, messages, write_tables
from tests.compare import assert_matches_definition, collect_sorted_rows
from ticketrail import parallel
from ticketrail.models.bayes import NaiveBayes
from ticketrail.operators import joins
from ticketrail.operators.search import score_texts
from ticketrail.plans.search import indexed_order_search
from ticketrail.schemas import FIELD_STATISTICS_SCHEMA
from ticketrail.storage.search_index import PostingsTable, SearchIndex
from ticketrail.streaming.live import live_order_search

TASK_ROW_LIMIT = 200
SEARCH_QUERIES = [(1, "extra cheese"), (2, "dish7")]


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(parallel, "SORTED_ROWS_PER_TASK", TASK_ROW_LIMIT, raising=False)
    monkeypatch.setattr(
        parallel, "GROUPED_ROWS_PER_TASK", TASK_ROW_LIMIT, raising=False
    )


def get_max_partition_rows(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_frequent_term_postings_are_sorted_in_bounded_partitions(spark, tmp_path):
    orders = [
        {"id": key, "description": f"extra cheese dish{key % 50}"}
        for key in range(2000)
    ]
    source = write_tables(
        tmp_path / "in", food_orders=orders, search_requests=SEARCH_QUERIES
    )
    assert (
        assert_matches_definition(
            indexed_order_search(spark, source, tmp_path), "order_search", source
        )
        == 20
    )
    paths = SearchIndex(spark, str(tmp_path)).entries().inputFiles()
    terms_per_file = [
        pq.ParquetFile(path.removeprefix("file://")).read()["term"].to_pylist()
        for path in paths
    ]
    assert sum(map(len, terms_per_file)) == 6000
    assert all(
        terms == sorted(terms) and len(terms) < 2 * TASK_ROW_LIMIT
        for terms in terms_per_file
    )


def test_frequent_term_hits_are_scored_in_bounded_partitions(spark):
    posting_exprs = [
        "'description' AS field",
        "'cheese' AS term",
        "1 AS tf",
        "1 AS dl",
        "1L AS holders",
    ]
    matched_df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS text_id", "id AS order_id", *posting_exprs
    )
    field_stats_df = make_dataframe(
        spark, [("description", 3000, 3000, 1.0)], FIELD_STATISTICS_SCHEMA
    )
    query_terms_df = spark.range(2).selectExpr(
        "id AS search_id", *posting_exprs[:2], "1 AS repeats"
    )
    scores_df = score_texts(matched_df, field_stats_df, query_terms_df)
    assert scores_df.count() == 6000
    assert get_max_partition_rows(scores_df) < 2 * TASK_ROW_LIMIT


def test_frequent_term_posting_versions_are_merged_in_bounded_partitions(
    spark, tmp_path
):
    postings = PostingsTable(spark, str(tmp_path))
    postings.block_bytes = 2**12
    entries_df = spark.range(3000).selectExpr(
        "'description' AS field", "'cheese' AS term", "id AS order_id"
    )
    for term_frequency in (1, 2):
        postings.put(entries_df.withColumn("tf", F.lit(term_frequency)))
    result_df = postings.lookup(make_dataframe(spark, [("cheese",)], "term string"))
    assert sorted((row.order_id, row.tf) for row in result_df.collect()) == [
        (key, 2) for key in range(3000)
    ]
    assert get_max_partition_rows(result_df) < TASK_ROW_LIMIT


@pytest.mark.parametrize("broadcast_rows", [0, 30, 1000])
def test_label_scoring_is_split_across_tasks_at_any_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    model = NaiveBayes(spark, str(tmp_path))
    sc = spark.sparkContext
    model.fit(
        spark.range(41).selectExpr(
            "'kitchen' || id % 20 AS label", "array('hot', 'dish' || id % 20) AS terms"
        )
    )
    terms_expr = (
        "if(id < 300, array('hot', 'dish' || id % 20, 'table' || id), NULL) AS terms"
    )
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        predictions = collect_sorted_rows(
            model.predict(
                spark.range(301, numPartitions=1).selectExpr("id", terms_expr)
            )
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert predictions == [(key, f"kitchen{key % 20}") for key in range(301)]
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(str(tmp_path))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 300 * 20 / TASK_ROW_LIMIT
    )
