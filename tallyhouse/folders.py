"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths directly under ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().toString() for child in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that equivalent paths can be compared."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def kept_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent``, deleted on success and kept on failure."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    yield temp_dir
    file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
