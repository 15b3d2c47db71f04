"""Partition-level writes to Parquet datasets. Each dataset supports only one writer at a time.

Packed input stays packed to keep the shuffle and sort narrow, and is unpacked on write.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import folders
from tallyhouse.errors import ConfigurationError
from tallyhouse.operators.packing import get_packed_columns, unpack
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.sources.tree import (
    APPLIED_MARKER,
    JOURNAL_DIR,
    READY_MARKER,
    Partition,
    collect_partitions,
    list_pending_rewrites,
)
from tallyhouse.sql_text import spark_literal
from tallyhouse.workspace import session_settings, make_temp_name

log = logging.getLogger(__name__)

FILE_NO_COLUMN = "_file_no"

TARGET_ROWS_PER_FILE_SETTING = "spark.tallyhouse.targetRowsPerFile"
TARGET_ROWS_PER_FILE = 50_000_000
# Approximate compressed shuffle size of a packed row. Spark sizes write tasks by shuffle bytes.
_SHUFFLED_ROW_BYTES = 6
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# About 700,000 packed rows with their IDs, or roughly 300 MB once unpacked.
STREAM_TASK_BYTES = 8 * 1024 * 1024

_WRITE_DEFAULTS = {
    # File creation has a fixed overhead, so avoid coalescing small partitions into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Decoding a long questionnaire would otherwise generate a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_STREAM_METADATA_DIR = "_spark_metadata"


def get_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return write settings for :func:`rebalance_for_write` output, preferring session values."""
    task_bytes = _SHUFFLED_ROW_BYTES * int(
        spark.conf.get(TARGET_ROWS_PER_FILE_SETTING, str(TARGET_ROWS_PER_FILE))
    )
    defaults = _WRITE_DEFAULTS | {_TASK_BYTES_SETTING: str(task_bytes)}
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}


def get_stream_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return :func:`get_write_settings` with the task size capped at ``STREAM_TASK_BYTES``.

    A streaming query cannot sort rows while they are packed. The sink sorts them by partition after
    unpacking, when they are about thirty times their shuffle size.
    """
    settings = get_write_settings(spark)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = min(parse_bytes(settings[_TASK_BYTES_SETTING]), STREAM_TASK_BYTES)
    return settings | {_TASK_BYTES_SETTING: str(task_bytes)}


def nullify_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Convert empty partition values to null, since partition paths cannot distinguish the two."""
    string_cols = [
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ]
    return df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in string_cols}
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by its partition columns to avoid writing many small files.

    Unlike a plain repartition, a rebalance splits skewed partitions across tasks based on their
    size at runtime.
    """
    return nullify_empty_partition_values(df, partition_by).hint(
        "rebalance", *partition_by
    )


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, leaving all others untouched.

    ``df`` must not be read from the target dataset; use :func:`rewrite_partitions` for that.
    """
    prepare_dataset(df.sparkSession, path)
    _write(rebalance_for_write(df, partition_by), path, partition_by, "overwrite")


def append_to_dataset(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append ``df`` to the dataset as new files, keeping each partition's existing files."""
    prepare_dataset(df.sparkSession, path)
    _write(rebalance_for_write(df, partition_by), path, partition_by, "append")


def write_batch(df: DataFrame, path: str, batch: str | int) -> str:
    """Write ``df`` to the ``batch`` partition of an auxiliary table and return the partition path.

    Rerunning a batch overwrites its partition, even if ``df`` is empty, without affecting others.
    """
    batch_path = f"{path}/batch={quote(str(batch), safe='')}"
    df.write.mode("overwrite").parquet(batch_path)
    return batch_path


def rewrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
    rows_per_file: int = 0,
) -> None:
    """Overwrite ``partitions`` with ``df``, which may be read from the same dataset.

    Swapping directories is not atomic, so a failure midway could lose data. Rows are first staged
    in a write-ahead journal, inside the dataset but hidden from readers, so that
    :func:`prepare_dataset` can complete the swap. Listed partitions with no new rows are dropped.
    If ``rows_per_file`` is set, ``FILE_NO_COLUMN`` assigns rows to files.
    """
    spark = df.sparkSession
    partitions_df = create_control_df(
        spark, partitions, df.select(*partition_by).schema
    )
    with folders.kept_until_success(spark, f"{path}/{JOURNAL_DIR}") as entry:
        df.write.parquet(f"{entry}/rows")
        manifest_df = partitions_df.withColumn("rows_per_file", F.lit(rows_per_file))
        manifest_df.write.parquet(f"{entry}/partitions")
        folders.touch(spark, f"{entry}/{READY_MARKER}")
        _apply_journal_entry(spark, entry, path)


def prepare_dataset(spark: SparkSession, path: str) -> None:
    """Prepare the dataset at ``path`` for an update. Call this before reading the data to update.

    Interrupted rewrites are replayed from the journal, and their entries are retained. Streaming
    sink output is rejected, since readers only see files listed in the sink's metadata log.
    """
    if folders.exists(spark, f"{path}/{_STREAM_METADATA_DIR}"):
        raise ConfigurationError(
            f"{path} belongs to a stream, so batch jobs must not change it"
        )
    for entry in list_pending_rewrites(spark, path):
        log.warning("finishing an interrupted rewrite from %s", entry)
        _apply_journal_entry(spark, entry, path)


def _apply_journal_entry(spark: SparkSession, entry: str, path: str) -> None:
    staged_df = spark.read.parquet(f"{entry}/rows")
    manifest_df = spark.read.parquet(f"{entry}/partitions")
    partition_by = manifest_df.columns[:-1]
    manifest_rows = collect_control_rows(manifest_df, "partitions")
    rows_per_file = max((row.rows_per_file for row in manifest_rows), default=0)
    if rows_per_file:
        repartitioned_df = staged_df.repartition(*partition_by, FILE_NO_COLUMN).drop(
            FILE_NO_COLUMN
        )
    else:
        repartitioned_df = rebalance_for_write(staged_df, partition_by)
    _write(repartitioned_df, path, partition_by, "overwrite", rows_per_file)
    stale_partitions = {tuple(row[:-1]) for row in manifest_rows} - collect_partitions(
        staged_df, partition_by
    )
    if stale_partitions:
        _truncate_partitions(
            spark, path, unpack(repartitioned_df).schema, partition_by, stale_partitions
        )
    folders.touch(spark, f"{entry}/{APPLIED_MARKER}")


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    rows_per_file: int = 0,
) -> None:
    # Sorting improves Parquet run-length encoding, which makes files several times smaller.
    sorted_df = unpack(df.sortWithinPartitions(*partition_by, *get_packed_columns(df)))
    writer = sorted_df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    )
    with session_settings(df.sparkSession, get_write_settings(df.sparkSession)):
        writer.partitionBy(*partition_by).mode(mode).parquet(path)


def _truncate_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Truncate ``partitions`` by static overwrite, since dynamic mode skips those with no rows."""
    view_name = make_temp_name("tree")
    target_df = (
        spark.read.schema(schema)
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )
    target_df.createTempView(view_name)
    nulls = ", ".join(["NULL"] * (len(schema) - len(partition_by)))
    try:
        for partition in partitions:
            partition_values = zip(partition_by, map(spark_literal, partition))
            partition_spec = ", ".join(
                f"`{column}` = {value}" for column, value in partition_values
            )
            spark.sql(
                f"INSERT OVERWRITE {view_name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
            )
    finally:
        spark.catalog.dropTempView(view_name)
