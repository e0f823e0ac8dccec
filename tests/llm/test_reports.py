"""Tests that reports with a SQL definition match its result in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from ticketrail.llm import __main__ as command_line
from ticketrail.llm import queries
from ticketrail.llm.definitions import DEFINITIONS


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_report_matches_sql_definition_on_sample_tables(spark, data_dir, name):
    source = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        expected = connection.sql(DEFINITIONS[name])
        result_df = getattr(queries, name)(spark, source)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_repartitions_only_tables_with_few_splits(spark, tmp_path):
    for name, num_files in (
        ("few", 1),
        ("many", spark.sparkContext.defaultParallelism),
    ):
        spark.range(100, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        df = queries.read_corpus_table(spark, tmp_path, name)
        assert df.count() == 100
        assert df.sameSemantics(spark.read.parquet(f"{tmp_path}/{name}.parquet")) == (
            name == "many"
        )


def test_report_runs_from_cli(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        [
            "document_shards",
            f"--source={data_dir}/sf0.001",
            "--set=shards=2",
            f"--save={tmp_path}",
        ]
    )
    assert {row.shard for row in spark.read.parquet(str(tmp_path)).collect()} == {0, 1}
