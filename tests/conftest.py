import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from ticketrail.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny queries, so the JVM's optimising compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={temp_dir / 'derby.log'}"
            ),
            # Results must not depend on the time zone. This one has a DST gap from 02:00 to 03:00 on 2025-03-09.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as data does on a cluster."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that plans small inputs like large ones, with no partition coalescing or auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run ``check`` concurrently for all selected cases of a parametrised test and wait for the current case.

    Small jobs are dominated by single-threaded query planning, so running several at once is much faster.
    """
    futures = {}

    def run_check(test_request: pytest.FixtureRequest, check) -> None:
        for case in request.session.items:
            if case.function is test_request.function and case not in futures:
                futures[case] = pool.submit(check, **case.callspec.params)
        futures[test_request.node].result()

    with ThreadPoolExecutor(4) as pool:
        yield run_check
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
