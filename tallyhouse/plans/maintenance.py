"""Maintenance jobs for a curated dataset: file compaction, label repair and schema upgrades."""

from __future__ import annotations

import logging
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse import folders
from tallyhouse.errors import ConfigurationError
from tallyhouse.functions.codes import is_stray, normalize_label
from tallyhouse.functions.shapes import any_of
from tallyhouse.operators.counts import count_by, find_mismatched_rows
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.packing import pack
from tallyhouse.operators.schema import conform_to_schema, add_missing_columns
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sinks.tree import (
    FILE_NO_COLUMN,
    prepare_dataset,
    replace_partitions,
    rewrite_partitions,
)
from tallyhouse.sources.lineage import with_source_file
from tallyhouse.sources.tables import create_control_df
from tallyhouse.sources.tree import (
    Partition,
    read_file_schema,
    in_partitions,
    collect_partitions,
    read_dataset,
)
from tallyhouse.spec import Spec
from tallyhouse.sql_text import spark_literal
from tallyhouse.workspace import materialise

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

_MISSING_COLUMN_SENTINEL = "<no such column>"
_FILE_COLUMN = "_file"
_SCHEMA_READER_THREADS = 8


@dataclass(frozen=True)
class SchemaUpgradeResult:
    """The upgraded dataset (``tree``) and a ``report`` of missing and extra columns per period."""

    tree: DataFrame
    report: DataFrame


def compact_partitions(
    spark: SparkSession,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    spec: Spec = HOUSEHOLD,
) -> set[Partition]:
    """Rewrite partitions into the fewest files of at most ``rows_per_file`` rows.

    Returns the rewritten partitions; already compact partitions are skipped.
    Each row's output file is derived from its source row index and the row counts of preceding
    files. A partition can therefore span tasks, while each file is written by a single task.
    """
    df = _read_for_rewrite(spark, path, spec)
    partition_by = spec.partition_by
    rows = with_source_file(df, _FILE_COLUMN).withColumn(
        "_row", F.col("_metadata.row_index")
    )
    files = materialise(count_by(rows, [*partition_by, _FILE_COLUMN]))

    min_files = F.ceil(F.sum("n") / rows_per_file)
    is_compact = (F.count("*") == min_files) & (F.max("n") <= rows_per_file)
    layout = files.groupBy(*partition_by).agg(is_compact.alias("is_compact"))
    fragmented = collect_partitions(layout.filter(~F.col("is_compact")), partition_by)
    log.info("compacting %d partitions of %s", len(fragmented), path)
    if fragmented:
        is_fragmented = in_partitions(partition_by, fragmented)
        running_total = F.sum("n").over(
            Window.partitionBy(*partition_by).orderBy(_FILE_COLUMN)
        )
        offsets = files.filter(is_fragmented).select(
            _FILE_COLUMN, (running_total - F.col("n")).alias("_offset")
        )
        with_offsets = join_lookup(
            rows.filter(is_fragmented), offsets, [_FILE_COLUMN], spread_by=["_row"]
        )
        file_no = F.floor((F.col("_offset") + F.col("_row")) / rows_per_file).alias(
            FILE_NO_COLUMN
        )
        packed = pack(with_offsets.select(*df.columns, file_no), spec.file_fields)
        rewrite_partitions(packed, path, partition_by, fragmented, rows_per_file)
    return fragmented


def repair_labels(
    spark: SparkSession, path: str, spec: Spec = HOUSEHOLD
) -> set[Partition]:
    """Correct misspelled labels, which reports would otherwise count as distinct answers.

    Returns the rewritten partitions: those containing a corrected row, and those a row moves to
    when its state is corrected. No rows are dropped, and unrecognised values are left unchanged.
    """
    df = _read_for_rewrite(spark, path, spec)
    partition_by = spec.partition_by
    fields = [field for field in spec.fields if field.target in df.columns]
    has_invalid_label = any_of(map(is_stray, fields))
    invalid_df = materialise(df.filter(has_invalid_label))
    corrected_df = materialise(
        invalid_df.withColumns(
            {field.target: normalize_label(field) for field in fields}
        )
    )
    affected = collect_partitions(
        find_mismatched_rows(invalid_df, corrected_df), partition_by
    )
    log.info("relabelling %d partitions of %s", len(affected), path)
    if affected:
        rows = (
            df.filter(~has_invalid_label)
            .union(corrected_df)
            .filter(in_partitions(partition_by, affected))
        )
        rewrite_partitions(pack(rows, spec.file_fields), path, partition_by, affected)
    return affected


def upgrade_schema(
    spark: SparkSession, source: str, target: str, spec: Spec = HOUSEHOLD
) -> SchemaUpgradeResult:
    """Copy a dataset with schema drift between months, conforming it to the serving schema.

    Columns are read from the Parquet footers and matched by name. Missing columns become typed
    nulls. Extra columns are dropped, which is why the source dataset is left unchanged.
    """
    if folders.qualify_path(spark, source) == folders.qualify_path(spark, target):
        raise ConfigurationError(
            "an upgrade drops columns, so it must write to a new tree"
        )
    schema = spec.serving_schema
    report_rows = []
    paths_by_schema = defaultdict(list)
    for folder, (source_schema, missing) in _read_period_schemas(
        spark, source, spec
    ).items():
        extra = [name for name in source_schema.names if name not in schema.names]
        period = "/".join(folder.split("/")[-len(spec.period) :])
        level = logging.WARNING if missing or extra else logging.INFO
        log.log(
            level, "%s: missing columns %s, extra columns %s", period, missing, extra
        )
        report_rows.append((period, missing, extra))
        paths_by_schema[source_schema].append(folder)

    source_dfs = [
        spark.read.schema(source_schema).option("basePath", source).parquet(*paths)
        for source_schema, paths in paths_by_schema.items()
    ]
    conformed = [
        conform_to_schema(add_missing_columns(df, schema), schema) for df in source_dfs
    ]
    rows = reduce(DataFrame.union, conformed, create_control_df(spark, [], schema))
    replace_partitions(pack(rows, spec.file_fields), target, spec.partition_by)
    report = create_control_df(
        spark,
        report_rows,
        "period string, missing_columns array<string>, extra_columns array<string>",
    )
    return SchemaUpgradeResult(read_dataset(spark, target, schema), report)


def _read_for_rewrite(spark: SparkSession, path: str, spec: Spec) -> DataFrame:
    """Read the dataset with the merged schema of all its files, so a rewrite loses no columns."""
    prepare_dataset(spark, path)
    return read_dataset(
        spark,
        path,
        _with_partition_columns(read_file_schema(spark, path, spec.partition_by), spec),
    )


def _with_partition_columns(file_schema: StructType, spec: Spec) -> StructType:
    return StructType([*file_schema, *spec.schema_of(spec.partition_by)])


def _read_period_schemas(
    spark: SparkSession, path: str, spec: Spec
) -> dict[str, tuple[StructType, list[str]]]:
    """Map each non-empty period folder to its merged schema and columns missing from any file."""
    if not folders.exists(spark, path):
        raise ConfigurationError(f"there is no tree at {path}")
    paths = [path]
    for period_col in spec.period:
        children = [
            child for folder in paths for child in folders.children(spark, folder)
        ]
        paths = [
            child
            for child in children
            if child.rpartition("/")[2].startswith(f"{period_col}=")
        ]

    def inspect_schema(folder: str) -> tuple[StructType, list[str]]:
        return read_file_schema(
            spark, folder, spec.partition_by
        ), _find_missing_columns(spark, folder, spec)

    with ThreadPoolExecutor(_SCHEMA_READER_THREADS) as pool:
        results = zip(paths, pool.map(inspect_schema, paths))
    return {
        folder: (_with_partition_columns(schema, spec), missing)
        for folder, (schema, missing) in results
        if schema.fields
    }


def _find_missing_columns(spark: SparkSession, folder: str, spec: Spec) -> list[str]:
    """Return the serving columns missing from at least one file in ``folder``.

    Spark fills a missing column with its default, so a sentinel distinguishes it from stored nulls.
    """
    names = [
        name for name in spec.serving_schema.names if name not in spec.partition_by
    ]
    metadata = {"EXISTS_DEFAULT": spark_literal(_MISSING_COLUMN_SENTINEL)}
    schema = StructType(
        [StructField(name, StringType(), metadata=metadata) for name in names]
    )
    df = spark.read.schema(schema).parquet(folder)
    missing_flags = df.select(
        *[F.bool_or(F.col(name) == _MISSING_COLUMN_SENTINEL) for name in names]
    ).first()
    return [name for name, is_missing in zip(names, missing_flags) if is_missing]
