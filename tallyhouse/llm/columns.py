"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(*values: str | Column) -> Column:
    """Return a 128-bit hash of ``values``; 64 bits would collide across billions of rows."""
    return F.struct(
        F.xxhash64(*values).alias("low"), F.xxhash64(F.lit(1), *values).alias("high")
    )


def row_key(id_column: str, *content: str | Column) -> Column:
    """Build a row key that tolerates null or duplicate ids. Keys sort by id, nulls first."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(*content).alias("content"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def join_findings(
    df: DataFrame,
    join_key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``df`` and add or replace the columns ``build_columns(finding)``.

    ``df`` may have any other columns. ``findings`` has a unique ``key`` column and a ``finding``
    column; unmatched rows get a null finding. Findings grow with the corpus, so they are never
    broadcast. A shuffle hash join avoids sorting the texts.
    """
    existing_names = {name.lower() for name in df.columns}
    temp_name = "_found"
    while existing_names & {temp_name, f"{temp_name}_key"}:
        temp_name += "_"
    findings = findings.select(
        F.col("key").alias(f"{temp_name}_key"), F.col("finding").alias(temp_name)
    )
    joined = df.join(
        findings.hint("shuffle_hash"), join_key == F.col(f"{temp_name}_key"), "left"
    )
    return joined.withColumns(build_columns(F.col(temp_name))).drop(
        temp_name, f"{temp_name}_key"
    )


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``.

    Return an empty string if there is no ``://``.
    """
    return ascii_lower(F.regexp_extract(text_or_empty(url), r"://([^/?#]*)", 1))


def url_path(url: str | Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(text_or_empty(url), r"://[^/?#]*([^?#]*)", 1)
