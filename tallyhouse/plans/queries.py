"""Entry points that run the write jobs on the tables in a data directory.

The input directory is never modified. Jobs that update a dataset or database table operate on a
working copy, and results are read back from the job's output location.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.decoding import decode_rows
from tallyhouse.operators.packing import pack
from tallyhouse.plans import deliveries, history, maintenance, star
from tallyhouse.questionnaire import HOUSEHOLD, PARTITION
from tallyhouse.sinks.database import Database, session_database
from tallyhouse.sinks.tree import replace_partitions, write_batch
from tallyhouse.sources.deliveries import read_lines_and_deliveries
from tallyhouse.sources.discovery import discover_schemas
from tallyhouse.sources.tables import (
    CURATED,
    LINES,
    RAW,
    REVISIONS,
    SERVING,
    read_table,
    table_path,
)
from tallyhouse.sources.tree import read_dataset
from tallyhouse.workspace import make_temp_path, make_temp_name


def curate_header_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate deliveries with headers, parsing each file using its own header."""
    lines, manifest = read_lines_and_deliveries(spark, data_dir, header=True)
    return deliveries.curate_deliveries(
        lines, manifest, make_temp_path(spark, "curated")
    )


def curate_headerless_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate headerless deliveries, parsing each using its position map."""
    lines, manifest = read_lines_and_deliveries(spark, data_dir, header=False)
    return deliveries.curate_deliveries(
        lines, manifest, make_temp_path(spark, "curated")
    )


def delivery_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries in order into one dataset, checkpointing progress in a ledger."""
    (lines, manifest), folder = read_lines_and_deliveries(
        spark, data_dir
    ), make_temp_path(spark, "backfill")
    return deliveries.backfill(lines, manifest, f"{folder}/curated", f"{folder}/ledger")


def curated_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled labels in the curated dataset, rewriting only the affected partitions."""
    path = _copy_curated_dataset(spark, data_dir)
    maintenance.repair_labels(spark, path)
    return read_dataset(spark, path, HOUSEHOLD.curated_schema)


def curated_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each record with its validity interval."""
    raw, revisions = (read_table(spark, data_dir, name) for name in (RAW, REVISIONS))
    folder = make_temp_path(spark, "history")
    return history.build_history(
        raw, revisions, f"{folder}/versions", f"{folder}/rejected"
    )


def raw_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalogue of each landed file's delimiter, header, field names and field types."""
    catalogue = discover_schemas(read_table(spark, data_dir, LINES))
    path = write_batch(catalogue, make_temp_path(spark, "schemas"), "all")
    return read_dataset(spark, path, catalogue.schema)


def serving_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a profile dimension and a fact table of counts."""
    curated = read_table(spark, data_dir, CURATED)
    return star.publish_star_schema(curated, make_temp_path(spark, "star")).joined()


def _copy_curated_dataset(spark: SparkSession, data_dir: str) -> str:
    path = make_temp_path(spark, "curated")
    replace_partitions(pack(read_table(spark, data_dir, CURATED)), path, PARTITION)
    return path
