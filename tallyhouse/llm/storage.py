"""Materialize intermediate results as Parquet in the shared folder to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import folders
from tallyhouse.workspace import session_settings, shared_folder, make_temp_path

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that is retained because an operator's result reads from it.

    Spark has size statistics for a table, so it only broadcasts small ones. It can also split
    skewed keys when joining to a table, which it cannot do with an unmaterialized aggregate.
    """
    return _write(df, make_temp_path(df.sparkSession, "corpus"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`store` whose tables are deleted when the block succeeds."""
    with folders.kept_until_success(spark, shared_folder(spark)) as folder:
        yield lambda df: _write(df, f"{folder}/{uuid.uuid4().hex}")


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_settings(spark, _RELEASE_SHUFFLES):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
