"""Tests for the command-line interface."""

import pytest

from tests.builders import FakeTopic, event
from ticketrail import cli
from ticketrail.catalog import jobs
from ticketrail.plans.history import orders_as_of
from ticketrail.plans.networks import restaurant_flow_rank
from ticketrail.storage.tables import SnapshotTable


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_lists_all_jobs_with_descriptions(run):
    output = run("list")
    assert all(f"{name}(" in output for name in jobs())
    assert "word_cloud(size=20)\n    The commonest words" in output


def test_job_applies_settings_and_saves_result(spark, run, odd_source, tmp_path):
    assert "rice" in run(
        "run",
        "word_cloud",
        "--source",
        odd_source,
        "--set",
        "size=2",
        "--save",
        tmp_path / "words",
    )
    assert SnapshotTable(spark, f"{tmp_path}/words").read().count() == 2


def test_settings_are_cast_to_types_of_their_defaults():
    assert cli.parse_settings(orders_as_of, ["instants=2025-01-01,2025-01-02"]) == {
        "instants": ("2025-01-01", "2025-01-02")
    }
    assert cli.parse_settings(restaurant_flow_rank, ["iterations=3", "damping=.5"]) == {
        "iterations": 3,
        "damping": 0.5,
    }


def test_dashboard_search_and_preview_read_lakehouse_stream_output(
    run, odd_source, tmp_path
):
    topic = FakeTopic(tmp_path / "topic")
    topic.send(
        event("c", 1, 1, restaurant_id=4, description="extra broth"),
        event("c", 2, 2, description="mild"),
    )
    run(
        "stream",
        "lakehouse",
        "--orders",
        topic.path,
        "--tables",
        odd_source,
        "--out",
        tmp_path / "lake",
        "--once",
    )
    assert "Noodle Hall" in run("dashboard", "--lake", tmp_path / "lake")
    search_output = run("dashboard", "--lake", tmp_path / "lake", "--search", "BROTH")
    assert "extra broth" in search_output and "mild" not in search_output
    assert run("preview", "--lake", tmp_path / "lake").count("extra broth") == 2


@pytest.mark.parametrize("name", cli.STREAMS)
def test_every_stream_can_be_started(run, empty_source, tmp_path, name):
    inputs = {
        "orders": "order_messages",
        "dimensions": "dimension_messages",
        "requests": "order_requests",
    }
    options = [
        f"--{option}={empty_source}/{table}.parquet" for option, table in inputs.items()
    ]
    run("stream", name, *options, "--tables", empty_source, "--out", tmp_path, "--once")
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("run nothing --source {folder}", "there is no job 'nothing'"),
        (
            "run word_cloud --source {folder} --set colour=red",
            "the settings of word_cloud are: size",
        ),
        (
            "run word_cloud --source {folder} --set size=many",
            "size takes a value like 20",
        ),
        ("run word_cloud --source {folder}", "there is nothing at file:"),
        ("run word_cloud --source {folder} --out {folder}", "use --save"),
        (
            "run orders_as_of --source {tables} --set instants=tuesday",
            "'tuesday' is no time",
        ),
        ("stream lakehouse --out {folder} --orders {folder}", "needs --tables"),
        (
            "stream dimensions --out {folder} --dimensions jsonl:{folder}",
            "cannot be JSON lines",
        ),
        ("preview --lake {folder}", "No batch has been landed"),
        ("dashboard --lake {folder}", "No serving table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, capsys, tmp_path, empty_source, arguments, complaint
):
    with pytest.raises(SystemExit):
        run(
            *(
                arg.format(folder=tmp_path, tables=empty_source)
                for arg in arguments.split()
            )
        )
    assert complaint in capsys.readouterr().err
