"""Shared CLI argument definitions and helpers that build option objects from parsed arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace

from tallyhouse.sinks.database import (
    BATCH_SIZE,
    CONNECTIONS,
    PASSWORD_ENV_VAR,
    Database,
)
from tallyhouse.sinks.loading import MODES, UNITS, LoadOptions
from tallyhouse.sources.csv import CsvOptions, parse_position_map
from tallyhouse.streaming.runner import StreamOptions

_PATH_HELP = {
    "csv_tree": "the folder above the raw CSV files",
    "tree": "the curated Parquet tree",
    "data_dir": "the folder that holds the tables",
    "target": "the folder to write to",
    "ledger": "the folder that records finished deliveries",
    "quarantine": "the folder for faulty rows",
    "rejected": "the folder for corrections that cannot be applied",
}


def path_arguments(*names: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for name in names:
        parser.add_argument(name, help=_PATH_HELP[name])
    return parser


def argument(name: str, description: str, **kwargs) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, help=description, **kwargs)
    return parser


def positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"not a positive whole number: {text!r}")
    return int(text)


CSV_ARGS = (
    argument("--delimiter", "used as given; a comma by default"),
    argument("--no-header", "pick fields by --positions", action="store_true"),
    argument("--positions", '1-based, as JSON: {"UF": 2, ...}', default="{}"),
    argument("--strict", "fail if a wanted field is absent", action="store_true"),
    argument("--multiline", "allow line breaks in quoted fields", action="store_true"),
)
DATABASE_ARGS = (
    argument("--url", "JDBC address of the database", required=True),
    argument("--table", "created if it does not exist", required=True),
    argument("--user", f"the password is read from {PASSWORD_ENV_VAR}"),
    argument("--batch-size", "rows in each insert", type=positive, default=BATCH_SIZE),
    argument(
        "--writers", "most connections at once", type=positive, default=CONNECTIONS
    ),
    argument(
        "--mode", "how a full load commits its rows", choices=MODES, default=UNITS
    ),
)
STREAM_ARGS = (
    argument("--checkpoint", "shared folder to resume from", required=True),
    argument(
        "--interval", "such as '5 minutes'; by default, take what has landed and stop"
    ),
)
SET_ASIDE_ARG = argument("--set-aside", "folder for rows too wide for the table")
BATCH_ARG = argument(
    "--batch", "a rerun under this name replaces its own side output", default="all"
)


def csv_options(args: Namespace) -> CsvOptions:
    return CsvOptions(
        delimiter=args.delimiter or ",",
        header=not args.no_header,
        strict=args.strict,
        positions=parse_position_map(args.positions),
        multiline=args.multiline,
    )


def database(args: Namespace) -> Database:
    return Database(args.url, args.user, os.environ.get(PASSWORD_ENV_VAR))


def load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(args.batch_size, args.writers, args.mode)


def stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.interval)
