"""Catalog registration for partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import folders
from tallyhouse.errors import ConfigurationError
from tallyhouse.sql_text import validate_table_name, spark_literal


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> DataFrame:
    """Register the dataset at ``path`` as an external table and sync its partition metadata.

    No data is copied. Repeated calls are idempotent and pick up any partitions added or removed
    since the last call. Returns the table as read from the catalog.
    """
    name = validate_table_name(name)
    location = folders.qualify_path(spark, path)
    partition_cols_sql = ", ".join(f"`{column}`" for column in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_cols_sql}) LOCATION {spark_literal(location)}"
    )
    metadata_df = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    location_row = metadata_df.filter(F.col("col_name") == "Location").first()
    if (
        location_row is None
        or folders.qualify_path(spark, location_row.data_type) != location
    ):
        raise ConfigurationError(
            f"{name} already names something other than {location}"
        )
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    return spark.table(name)
