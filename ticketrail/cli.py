"""Change-data-capture analytics for restaurant orders."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ticketrail.catalog import jobs
from ticketrail.errors import SettingError
from ticketrail.operators.envelope import TOPIC_PREFIX, topic_name
from ticketrail.schemas import DIMENSION_TABLES, ORDER_REQUEST_SCHEMA
from ticketrail.session import build_session
from ticketrail.sources.streams import (
    read_json_lines_stream,
    read_kafka_stream,
    read_parquet_stream,
)
from ticketrail.sources.tables import TableSource, open_source
from ticketrail.storage.lake import Lake
from ticketrail.storage.tables import SnapshotTable, publish
from ticketrail.streaming.activity import (
    CustomerSessionsJob,
    OrderVolumeJob,
    CancellationAlertJob,
)
from ticketrail.streaming.evolution import EvolvingOrders
from ticketrail.streaming.gold import GoldCountsJob
from ticketrail.streaming.intake import OrderIntakeJob
from ticketrail.streaming.job import TRIGGER_INTERVAL, StreamJob
from ticketrail.streaming.lakehouse import BronzeIngest, OrderLakehouse
from ticketrail.streaming.live import Dashboard
from ticketrail.streaming.replicas import (
    ChangeDeduplicator,
    DimensionMirror,
    FreshNamesServing,
)
from ticketrail.streaming.text import OrderSearchJob, DescriptionIndexJob, WordCountJob
from ticketrail.streaming.upkeep import preview_layers


class StreamInputs:
    """Input sources given on the command line, opened lazily when the selected job needs them."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.home = (spark, options.out)

    def orders(self) -> DataFrame:
        return self._topics(self._required("orders"), ["orders"])

    def dimensions(self) -> DataFrame:
        location = self._required("dimensions")
        if location.startswith("jsonl:"):
            raise SettingError(
                "--dimensions cannot be JSON lines, which do not say what topic they are from"
            )
        return self._topics(location, list(DIMENSION_TABLES))

    def requests(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._required("requests"), ORDER_REQUEST_SCHEMA
        )

    def tables(self) -> TableSource:
        return open_source(self.spark, self._required("tables"))

    def _topics(self, location: str, tables: Sequence[str]) -> DataFrame:
        scheme, _, address = location.partition(":")
        if scheme == "kafka":
            return read_kafka_stream(
                self.spark,
                address,
                [topic_name(t, self.options.prefix) for t in tables],
            )
        if scheme == "jsonl":
            return read_json_lines_stream(
                self.spark, address, topic_name(*tables, self.options.prefix)
            )
        return read_parquet_stream(self.spark, location)

    def _required(self, name: str) -> str:
        if value := getattr(self.options, name):
            return value
        raise SettingError(f"the {self.options.job} stream needs --{name}")


def _build_lakehouse(inputs: StreamInputs) -> OrderLakehouse:
    options = inputs.options
    return OrderLakehouse(
        *inputs.home,
        inputs.tables(),
        image="whole" if options.whole_images else "field",
        by_arrival=options.by_arrival,
        gold_per_batch=options.gold_per_batch,
        indexed=options.indexed,
    )


STREAMS: dict[str, Callable[[StreamInputs], tuple[StreamJob, DataFrame]]] = {
    "lakehouse": lambda i: (_build_lakehouse(i), i.orders()),
    "bronze": lambda i: (BronzeIngest(*i.home), i.orders()),
    "gold-restaurants": lambda i: (
        GoldCountsJob(*i.home, i.tables(), "restaurant"),
        i.orders(),
    ),
    "gold-categories": lambda i: (
        GoldCountsJob(*i.home, i.tables(), "category"),
        i.orders(),
    ),
    "changes": lambda i: (ChangeDeduplicator(*i.home), i.orders()),
    "volume": lambda i: (OrderVolumeJob(*i.home, i.tables()), i.orders()),
    "sessions": lambda i: (CustomerSessionsJob(*i.home), i.orders()),
    "cancellations": lambda i: (CancellationAlertJob(*i.home), i.orders()),
    "words": lambda i: (WordCountJob(*i.home), i.orders()),
    "index": lambda i: (DescriptionIndexJob(*i.home), i.orders()),
    "search": lambda i: (OrderSearchJob(*i.home, i.tables()), i.orders()),
    "orders": lambda i: (
        EvolvingOrders(*i.home, i.options.added_fields).widen(),
        i.orders(),
    ),
    "dimensions": lambda i: (
        DimensionMirror(*i.home, prefix=i.options.prefix),
        i.dimensions(),
    ),
    "fresh-names": lambda i: (
        FreshNamesServing(*i.home, prefix=i.options.prefix),
        FreshNamesServing.combine(i.orders(), i.dimensions()),
    ),
    "intake": lambda i: (OrderIntakeJob(*i.home, i.tables()), i.requests()),
}


def get_job_settings(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's keyword-only parameters mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def parse_settings(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs for ``job``, typed like its defaults. Tuples are comma-separated."""
    defaults = get_job_settings(job)
    converters = {int: int, float: float, tuple: lambda text: tuple(text.split(","))}
    settings = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if name not in defaults or not separator:
            valid_names = ", ".join(defaults) or "none"
            raise SettingError(
                f"cannot set {assignment!r}; the settings of {job.__name__} are: {valid_names}"
            )
        try:
            settings[name] = converters.get(type(defaults[name]), str)(raw_value)
        except ValueError as error:
            raise SettingError(
                f"{name} takes a value like {defaults[name]!r}, not {raw_value!r}"
            ) from error
    return settings


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        settings = ", ".join(
            f"{key}={value!r}" for key, value in get_job_settings(job).items()
        )
        print(f"{name}({settings})\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    if options.job not in jobs():
        raise SettingError(
            f"there is no job {options.job!r}; the list command shows them all"
        )
    job = jobs()[options.job]
    job_kwargs = parse_settings(job, options.set)
    if "out" in inspect.signature(job).parameters:
        job_kwargs["out"] = options.out
    elif options.out:
        raise SettingError(
            f"{options.job} writes no tables of its own; use --save to keep its result"
        )
    result_df = job(build_session(options.job), options.source, **job_kwargs)
    if options.save:
        result_df = publish(result_df, options.save)
    result_df.show(options.show)


def _stream(options: argparse.Namespace) -> None:
    job, stream = STREAMS[options.job](
        StreamInputs(build_session(options.job), options)
    )
    job.start(stream, None if options.once else options.interval).awaitTermination()


def _dashboard(options: argparse.Namespace) -> None:
    dashboard = Dashboard.of_lake(build_session("dashboard"), options.lake)
    if options.search is not None:
        panels = [dashboard.search(options.search).drop("search_id").orderBy("place")]
    else:
        panels = [
            dashboard.cards(),
            dashboard.summary().orderBy("section", "place"),
            dashboard.word_cloud(),
        ]
    for panel in panels:
        panel.show(50, truncate=60)


def _preview(options: argparse.Namespace) -> None:
    for title, df in preview_layers(
        Lake(build_session("preview"), options.lake)
    ).items():
        print(title)
        df.show(options.show, truncate=60)


def _locate(options: argparse.Namespace) -> None:
    print(SnapshotTable(build_session("locate"), options.table).location())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_command("list", _list, "show every job with its settings")

    add_arg = add_command("run", _run, "run one job over stored tables")
    add_arg("job")
    add_arg("--source", required=True, help="folder of tables, or a JDBC URL")
    add_arg("--out", help="folder for the tables that the job writes")
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of the job's settings",
    )
    add_arg("--save", metavar="FOLDER", help="also publish the result as a table")
    add_arg(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )

    topic_help = "kafka:SERVERS, jsonl:FOLDER or a folder of Parquet messages"
    add_arg = add_command(
        "stream", _stream, "follow a topic, resuming from the checkpoint under --out"
    )
    add_arg("job", choices=STREAMS)
    add_arg(
        "--out", required=True, help="folder for the job's tables and its checkpoint"
    )
    add_arg("--orders", metavar="TOPIC", help=f"the order messages: {topic_help}")
    add_arg(
        "--dimensions",
        metavar="TOPIC",
        help="the dimension messages: kafka:SERVERS or a Parquet folder",
    )
    add_arg("--requests", metavar="FOLDER", help="the posted orders, as Parquet")
    add_arg(
        "--tables",
        metavar="SOURCE",
        help="folder of tables, or a JDBC URL, to look ids up in",
    )
    add_arg("--prefix", default=TOPIC_PREFIX, help="first part of the topic names")
    add_arg("--interval", default=TRIGGER_INTERVAL, help="time between micro-batches")
    add_arg(
        "--once",
        action="store_true",
        help="stop when the input that there is now has been processed",
    )
    add_arg(
        "--whole-images",
        action="store_true",
        help="lakehouse: let an update set a field to null",
    )
    add_arg(
        "--by-arrival",
        action="store_true",
        help="lakehouse: ignore log order between batches",
    )
    add_arg(
        "--gold-per-batch",
        action="store_true",
        help="lakehouse: count only the latest batch in gold",
    )
    add_arg(
        "--indexed",
        action="store_true",
        help="lakehouse: also keep a search index, for the dashboard to use",
    )
    add_arg(
        "--added-fields",
        default="",
        metavar="DDL",
        help="orders: source columns beyond the declared ones",
    )

    add_arg = add_command(
        "dashboard", _dashboard, "print the dashboard of a lake, or search it"
    )
    add_arg("--lake", required=True, help="the --out folder of a lakehouse stream")
    add_arg(
        "--search",
        metavar="TEXT",
        help="show the orders that best match this text instead",
    )

    add_arg = add_command(
        "preview",
        _preview,
        "print the first rows of a lake's latest batch, layer by layer",
    )
    add_arg("--lake", required=True, help="the --out folder of a lakehouse stream")
    add_arg(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of each layer to print",
    )

    add_arg = add_command(
        "locate",
        _locate,
        "print the folder of plain files that holds a replaced table's newest content",
    )
    add_arg(
        "table",
        help="the folder of a table that each write replaces whole, such as a gold table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Usage errors print a one-line message and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ticketrail").setLevel(logging.INFO)
    try:
        options.action(options)
    except (SettingError, FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"there is nothing at {error.getMessageParameters()['path']}")
