"""Streaming consumers of the corrections feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.deduplication import thinned
from tallyhouse.operators.packing import unpack
from tallyhouse.operators.revisions import rejected_revisions, winning_revisions
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sinks.database import Database, Table
from tallyhouse.sinks.loading import LoadOptions, upsert
from tallyhouse.sinks.tree import write_batch
from tallyhouse.spec import Spec
from tallyhouse.streaming.runner import StreamOptions, start
from tallyhouse.workspace import materialise

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_VERSION_COLUMNS = ("revised_micros", "revision_id")
_MIN_TIMESTAMP_MICROS = -(2**63)


def start_revision_log(
    revisions_df: DataFrame, target_path: str, options: StreamOptions
) -> StreamingQuery:
    """Append revisions to the Parquet log at ``target_path``, dropping duplicates however late.

    This keeps every id in state, so the state is stored in RocksDB rather than on the heap.
    A stateless pass first deduplicates within each task's record batches, so that a heavily
    repeated revision id (a hot key) does not overload the task that handles it.
    """
    deduplicated_df = thinned(revisions_df, "revision_id").dropDuplicates(
        ["revision_id"]
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", target_path)
    return start(
        revisions_df.sparkSession, writer, options, "log", _ROCKSDB_STATE_SETTINGS
    )


def define_versioned_table(name: str, spec: Spec = HOUSEHOLD) -> Table:
    """Define the serving table, keyed by ``row_id`` and including version columns.

    The revision time is stored as epoch microseconds, so comparisons are time zone independent.
    """
    metadata_fields = [
        StructField(column, LongType()) for column in ("row_id", *_VERSION_COLUMNS)
    ]
    return Table(
        name,
        StructType([*metadata_fields, *spec.serving_schema]),
        spec.widths,
        key=("row_id",),
    )


def start_upserts(
    revisions_df: DataFrame,
    database: Database,
    table_name: str,
    rejected_path: str,
    options: StreamOptions,
    load_options: LoadOptions = LoadOptions(),
    spec: Spec = HOUSEHOLD,
) -> StreamingQuery:
    """Upsert each batch's latest revisions into the table from :func:`define_versioned_table`.

    The database compares versions, so late-arriving older revisions and replayed batches are
    no-ops. Invalid revisions are written to ``rejected_path`` with the rejection reason.
    """
    table = define_versioned_table(table_name, spec)
    database.ensure_table(revisions_df.sparkSession, table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(rejected_revisions(batch_df, spec), rejected_path, batch_id)
        micros = F.coalesce(F.unix_micros("revised_at"), F.lit(_MIN_TIMESTAMP_MICROS))
        latest_df = winning_revisions(batch_df, spec).withColumn(
            "revised_micros", micros
        )
        upsert(
            unpack(materialise(latest_df)),
            database,
            table,
            load_options,
            _VERSION_COLUMNS,
        )

    writer = revisions_df.writeStream.foreachBatch(upsert_batch)
    return start(revisions_df.sparkSession, writer, options, "upsert")


def read_versioned(
    spark: SparkSession, database: Database, table_name: str, spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Read a :func:`define_versioned_table` table, restoring ``revised_at`` as a timestamp."""
    micros = F.col("revised_micros")
    revised_at = F.timestamp_micros(
        F.when(micros != _MIN_TIMESTAMP_MICROS, micros)
    ).alias("revised_at")
    stored_df = database.read(spark, define_versioned_table(table_name, spec))
    return stored_df.select(
        "row_id", "revision_id", revised_at, *spec.serving_schema.names
    )
