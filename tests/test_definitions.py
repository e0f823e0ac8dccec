"""Tests that jobs without a SQL definition handle empty input tables."""

import pytest
from ticketrail.catalog import jobs
from ticketrail.definitions import has_definition

JOBS_WITH_DEFINITION = sorted(filter(has_definition, jobs()))
JOBS_WITHOUT_DEFINITION = sorted(jobs().keys() - JOBS_WITH_DEFINITION)


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_jobs_without_sql_definition_handle_empty_tables(spark, empty_source, name):
    expected = (
        [("all", None, None, 0, 0)] if name == "approx_distinct_customers" else []
    )
    assert jobs()[name](spark, empty_source).collect() == expected
