"""CLI subcommands. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalogue import QUERIES
from tallyhouse.cli.arguments import (
    BATCH_ARG,
    CSV_ARGS,
    DATABASE_ARGS,
    SET_ASIDE_ARG,
    STREAM_ARGS,
    argument,
    csv_options,
    database,
    load_options,
    path_arguments,
    positive,
    stream_options,
)
from tallyhouse.plans import (
    corrections,
    curate,
    deliveries,
    end_to_end,
    maintenance,
    publish,
    star,
)
from tallyhouse.plans.history import build_history
from tallyhouse.questionnaire import HOUSEHOLD, PARTITION
from tallyhouse.sinks.catalog import register_external_table
from tallyhouse.sinks.loading import DIRECT
from tallyhouse.sinks.tree import write_batch
from tallyhouse.sources.deliveries import read_lines_and_deliveries
from tallyhouse.sources.discovery import discover_schemas
from tallyhouse.sources.tables import LINES, RAW, REVISIONS, read_table
from tallyhouse.sources.tree import read_validated
from tallyhouse.streaming.corrections import start_revision_log, start_upserts
from tallyhouse.streaming.curation import start_curation
from tallyhouse.streaming.figures import start_arrival_monitor, start_symptom_metrics
from tallyhouse.streaming.runner import drain, stream_table

MAX_DISPLAY_ROWS = 50

Job = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Job, tuple[ArgumentParser, ...]]] = {}


def _command(name: str, *arguments: ArgumentParser) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = job, arguments
        return job

    return register


@_command(
    "curate",
    path_arguments("csv_tree", "tree"),
    *CSV_ARGS,
    argument(
        "--hold-back", "leave out files whose path has no period", action="store_true"
    ),
)
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of coded CSV files into a labelled, partitioned Parquet dataset."""
    curate.curate_csv(
        spark, args.csv_tree, args.tree, csv_options(args), args.hold_back
    )


@_command(
    "publish",
    path_arguments("tree"),
    *DATABASE_ARGS,
    SET_ASIDE_ARG,
    argument("--overwrite", "replace the table's rows", action="store_true"),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Validate a curated dataset, count its rows and load them into the database."""
    db, options = database(args), load_options(args)
    common_args = spark, args.tree, db, args.table
    if args.mode == DIRECT and not args.overwrite:
        _show(publish.publish_directly(*common_args, options, args.set_aside))
    else:
        publish.publish(*common_args, args.overwrite, options, args.set_aside)


@_command("run", path_arguments("csv_tree", "tree"), *CSV_ARGS, *DATABASE_ARGS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Curate the CSV files, reload the database and reconcile row counts across layers."""
    options = csv_options(args), load_options(args)
    counts = end_to_end.curate_and_publish(
        spark, args.csv_tree, args.tree, database(args), args.table, *options
    )
    _show(counts.orderBy(*PARTITION))


@_command("repair", path_arguments("tree"), *DATABASE_ARGS, SET_ASIDE_ARG)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reload only the database table partitions that differ from the curated dataset."""
    curated = read_validated(spark, args.tree, HOUSEHOLD.serving_schema)
    actions = publish.repair(
        curated, database(args), args.table, load_options(args), args.set_aside
    )
    _show(actions.filter("action != 'kept'").orderBy(*PARTITION))


@_command("star", path_arguments("tree", "target"))
def _star(spark: SparkSession, args: Namespace) -> None:
    """Write a profile dimension and a fact table of counts for the dashboards."""
    star.publish_star_schema(
        read_validated(spark, args.tree, HOUSEHOLD.curated_schema), args.target
    )


@_command("curate-rows", path_arguments("data_dir", "tree"))
def _curate_rows(spark: SparkSession, args: Namespace) -> None:
    """Curate raw rows, preserving row ids so that corrections can be merged later."""
    corrections.curate_revisable(read_table(spark, args.data_dir, RAW), args.tree)


@_command("triage", path_arguments("data_dir", "tree", "quarantine"), BATCH_ARG)
def _triage(spark: SparkSession, args: Namespace) -> None:
    """Curate valid raw rows with their ids, and quarantine invalid rows with rejection reasons."""
    raw = read_table(spark, args.data_dir, RAW)
    curate.curate_with_quarantine(raw, args.tree, args.quarantine, args.batch)


@_command("deliveries", path_arguments("data_dir", "target"))
def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """Curate each delivery into a separate dataset using that delivery's options."""
    deliveries.curate_deliveries(
        *read_lines_and_deliveries(spark, args.data_dir), args.target
    )


@_command("backfill", path_arguments("data_dir", "tree", "ledger"))
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay all deliveries in order into one dataset, skipping those already in the ledger."""
    deliveries.backfill(
        *read_lines_and_deliveries(spark, args.data_dir), args.tree, args.ledger
    )


@_command("merge", path_arguments("data_dir", "tree", "rejected"), BATCH_ARG)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the corrections feed into a curated dataset that includes row ids."""
    revisions = read_table(spark, args.data_dir, REVISIONS)
    corrections.merge_into_tree(revisions, args.tree, args.rejected, args.batch)


@_command("history", path_arguments("data_dir", "target", "rejected"), BATCH_ARG)
def _history(spark: SparkSession, args: Namespace) -> None:
    """Write every version of each record with its validity interval (SCD Type 2)."""
    raw, revisions = (
        read_table(spark, args.data_dir, name) for name in (RAW, REVISIONS)
    )
    build_history(raw, revisions, args.target, args.rejected, args.batch)


@_command("discover", path_arguments("data_dir", "target"), BATCH_ARG)
def _discover(spark: SparkSession, args: Namespace) -> None:
    """Infer and store each landed file's delimiter, header, field names and field types."""
    write_batch(
        discover_schemas(read_table(spark, args.data_dir, LINES)),
        args.target,
        args.batch,
    )


@_command("upsert", path_arguments("data_dir", "rejected"), *DATABASE_ARGS, BATCH_ARG)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the corrections feed into a database table keyed by row id."""
    revisions = read_table(spark, args.data_dir, REVISIONS)
    corrections.merge_into_database(
        revisions,
        database(args),
        args.table,
        args.rejected,
        args.batch,
        load_options(args),
    )


@_command(
    "compact",
    path_arguments("tree"),
    argument(
        "--rows-per-file", "at most", type=positive, default=maintenance.ROWS_PER_FILE
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fragmented partitions of a curated dataset into as few files as possible."""
    maintenance.compact_partitions(spark, args.tree, args.rows_per_file)


@_command("relabel", path_arguments("tree"))
def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Correct misspelled labels in a curated dataset, rewriting only the affected partitions."""
    maintenance.repair_labels(spark, args.tree)


@_command("upgrade", path_arguments("tree", "target"))
def _upgrade(spark: SparkSession, args: Namespace) -> None:
    """Copy a dataset whose schema varies by month to a new dataset with a unified schema."""
    _show(maintenance.upgrade_schema(spark, args.tree, args.target).report)


@_command(
    "register",
    path_arguments("tree"),
    argument("name", "the table's name in the catalog"),
)
def _register(spark: SparkSession, args: Namespace) -> None:
    """Register a curated dataset as an external table, or refresh its partition metadata."""
    register_external_table(
        spark, args.name, args.tree, HOUSEHOLD.curated_schema, PARTITION
    )


@_command(
    "stream-curate", path_arguments("data_dir", "tree", "quarantine"), *STREAM_ARGS
)
def _stream_curate(spark: SparkSession, args: Namespace) -> None:
    """Curate a stream of raw rows, quarantining those without a period."""
    raw = stream_table(spark, args.data_dir, RAW)
    drain(*start_curation(raw, args.tree, args.quarantine, stream_options(args)))


@_command("stream-symptoms", path_arguments("data_dir", "target"), *STREAM_ARGS)
def _stream_symptoms(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update symptom prevalence by month and state as raw rows arrive."""
    raw = stream_table(spark, args.data_dir, RAW)
    drain(start_symptom_metrics(raw, args.target, stream_options(args)))


@_command("stream-arrivals", path_arguments("data_dir", "target"), *STREAM_ARGS)
def _stream_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Monitor the volume and quality of incoming rows over sliding seven-day windows."""
    raw = stream_table(spark, args.data_dir, RAW)
    drain(start_arrival_monitor(raw, args.target, stream_options(args)))


@_command("stream-log", path_arguments("data_dir", "target"), *STREAM_ARGS)
def _stream_log(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the corrections feed and append each correction to a log exactly once."""
    revisions = stream_table(spark, args.data_dir, REVISIONS)
    drain(start_revision_log(revisions, args.target, stream_options(args)))


@_command(
    "stream-upsert",
    path_arguments("data_dir", "rejected"),
    *STREAM_ARGS,
    *DATABASE_ARGS,
)
def _stream_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert corrections as they arrive. Older revisions never overwrite newer ones."""
    revisions = stream_table(spark, args.data_dir, REVISIONS)
    options = stream_options(args), load_options(args)
    drain(start_upserts(revisions, database(args), args.table, args.rejected, *options))


@_command(
    "query",
    argument("query", "a name from 'list'", choices=QUERIES, metavar="query"),
    path_arguments("data_dir"),
    argument("--output", "new folder for the whole result, as Parquet"),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against the tables in a data directory."""
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
