"""Run one corpus report over a folder of tables."""

import argparse
from collections.abc import Sequence

from ticketrail.cli import parse_settings
from ticketrail.errors import SettingError
from ticketrail.llm import queries
from ticketrail.session import build_session
from ticketrail.storage.tables import export

REPORTS = {
    name: report
    for name, report in vars(queries).items()
    if name.startswith(("document_", "page_"))
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticketrail.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--source",
        required=True,
        help="folder with the tables documents, pages and benchmark",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="also write the report as a Parquet table"
    )
    options = parser.parse_args(argv)
    report = REPORTS[options.report]
    try:
        settings = parse_settings(report, options.set)
        result_df = report(build_session(options.report), options.source, **settings)
    except SettingError as error:
        parser.error(str(error))
    (export(result_df, options.save) if options.save else result_df).show()


if __name__ == "__main__":
    main()
