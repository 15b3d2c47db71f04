"""Round-trip queries that write a data directory's tables with each strategy and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import decode_rows
from tallyhouse.operators.packing import pack
from tallyhouse.questionnaire import HOUSEHOLD, PARTITION, PERIOD
from tallyhouse.sinks.database import Table, session_database
from tallyhouse.sinks.tree import replace_partitions
from tallyhouse.sources.tables import CURATED, RAW, SERVING, read_table
from tallyhouse.sources.tree import compute_partition_sizes, read_dataset
from tallyhouse.workspace import make_temp_path, make_temp_name


def parquet_write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table as Parquet partitioned by year, month and state, and read it back."""
    dataset_path = make_temp_path(spark, "curated")
    replace_partitions(
        pack(read_table(spark, data_dir, CURATED)), dataset_path, PARTITION
    )
    return read_dataset(spark, dataset_path, HOUSEHOLD.curated_schema)


def cluster_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and file counts per partition after a rebalanced write of the curated table."""
    return compute_partition_sizes(
        parquet_write_partitioned(spark, data_dir), PARTITION
    )


def partition_overwrite_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving dataset after a dynamic partition overwrite with the curated table."""
    dataset_path = make_temp_path(spark, "curated")
    for table_name in (SERVING, CURATED):
        replace_partitions(
            pack(read_table(spark, data_dir, table_name)), dataset_path, PARTITION
        )
    return read_dataset(spark, dataset_path, HOUSEHOLD.curated_schema)
