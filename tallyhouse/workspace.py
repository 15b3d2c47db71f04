"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import folders
from tallyhouse.errors import ConfigurationError


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-process session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_name(prefix: str) -> str:
    """Return a unique name for a temporary table or view."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def work_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, for data too large to leave in storage. Yields a temporary
    Parquet table that is deleted when the block succeeds."""
    spark = df.sparkSession
    with folders.kept_until_success(spark, shared_folder(spark)) as temp_dir:
        df.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings that Spark has no per-query option for."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
