"""Command-line interface for running a corpus operator on a directory of tables and writing a Parquet report."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from fleetscope.llm import queries
from fleetscope.session import build_session

REPORTS = (
    queries.secret_findings,
    queries.formatted_chats,
    queries.repeated_passages,
    queries.archived_pages,
    queries.document_shards,
    queries.piece_encodings,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.quality_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report to the output directory, which must not already exist."""
    parser = argparse.ArgumentParser(
        prog="fleetscope.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=inspect.getdoc(report).replace("``", "")
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of corpus tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the report",
        )
        subparser.add_argument(
            "--master",
            help="a Spark master such as local[8]; leave out under spark-submit",
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    options.report(build_session(options.master), options.input).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
