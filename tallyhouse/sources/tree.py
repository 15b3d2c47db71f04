"""Read and inspect partitioned Parquet datasets, which have one directory per partition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import folders
from tallyhouse.errors import UnfinishedRewriteError
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.schema import conform_to_schema, require_columns
from tallyhouse.sources.lineage import with_source_file
from tallyhouse.sources.tables import create_control_df, collect_control_rows

Partition = tuple

# In-place rewrites are journalled in a hidden directory. Two marker files track an entry's state.
JOURNAL_DIR = "_journal"
READY_MARKER = "_READY"
APPLIED_MARKER = "_APPLIED"

_NAME_SEPARATOR = "\x1f"


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with a known schema, taking partition columns from the directory names.

    Column order and types follow the schema, even if the dataset is empty or a partition value
    looks numeric. Columns missing from the files are null.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_dataset_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_dataset`, but return an empty DataFrame if ``path`` does not exist yet."""
    if not folders.exists(spark, path):
        return create_control_df(spark, [], schema)
    return read_dataset(spark, path, schema)


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its stored schema and conform it to ``schema``.

    Fails if a column is missing, or if an interrupted job may have left the table incomplete.
    """
    if list_pending_rewrites(spark, path):
        raise UnfinishedRewriteError(
            f"a job stopped while rewriting {path}; run it again first"
        )
    df = spark.read.parquet(path)
    require_columns(df, schema.names)
    declared_fields = {field.name: field for field in schema}
    mistyped = [
        f.name
        for f in df.schema
        if f.dataType != declared_fields.get(f.name, f).dataType
    ]
    mistyped_partition_columns = [
        name for name in mistyped if f"/{name}=" in df.inputFiles()[0]
    ]
    if mistyped_partition_columns:
        # Spark infers partition column types from directory names, which would turn 035 into 35.
        corrected_fields = [
            declared_fields[f.name] if f.name in mistyped_partition_columns else f
            for f in df.schema
        ]
        df = spark.read.schema(StructType(corrected_fields)).parquet(path)
    return conform_to_schema(df, schema)


def list_pending_rewrites(spark: SparkSession, path: str) -> list[str]:
    """List the dataset's journal entries that are marked ready but not marked applied."""
    entries = folders.children(spark, f"{path}/{JOURNAL_DIR}")
    ready = [
        entry for entry in entries if folders.exists(spark, f"{entry}/{READY_MARKER}")
    ]
    return [
        entry
        for entry in ready
        if not folders.exists(spark, f"{entry}/{APPLIED_MARKER}")
    ]


def read_file_schema(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    merge_schema: bool = True,
) -> StructType:
    """Return the merged or single-file schema under ``path``; empty if there are no files."""
    try:
        return (
            spark.read.parquet(path, mergeSchema=merge_schema)
            .drop(*partition_by)
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()


def compute_partition_sizes(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Count rows and data files per partition. ``df`` must be a freshly read dataset."""
    file_counts_df = count_by(with_source_file(df, "_file"), [*partition_by, "_file"])
    return file_counts_df.groupBy(*partition_by).agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_files")
    )


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    return {
        tuple(row)
        for row in collect_control_rows(
            df.select(*partition_by).distinct(), "partitions"
        )
    }


def in_partitions(
    partition_by: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a null-safe predicate that matches rows in any of ``partitions``.

    It is a single set lookup regardless of the partition count, and supports partition pruning.
    """

    def encode_key(partition: Partition) -> str:
        return _NAME_SEPARATOR.join(
            "" if value is None else f"={value}" for value in partition
        )

    parts = [
        F.concat(F.lit("="), F.col(column).cast("string")) for column in partition_by
    ]
    partition_key = F.concat_ws(
        _NAME_SEPARATOR, *[F.coalesce(part, F.lit("")) for part in parts]
    )
    return partition_key.isin(sorted(map(encode_key, partitions)))
