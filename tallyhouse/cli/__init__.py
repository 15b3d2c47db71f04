"""Command-line interface with one subcommand per job, plus ``query`` for the built-in queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.catalogue import QUERIES
from tallyhouse.cli.commands import COMMANDS
from tallyhouse.errors import JobError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On ``JobError``, log the reason and return 1."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tallyhouse {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        args.job(spark, args)
    except JobError as error:
        log.error("%s refused: %s", args.command, error)
        return 1
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhouse", description="Jobs for coded household questionnaires."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, parents) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    return parser
