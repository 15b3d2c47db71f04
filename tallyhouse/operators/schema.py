"""Column selection, validation and schema alignment. Nothing here triggers a Spark job."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingColumnsError, PositionMapError
from tallyhouse.functions.shapes import column_named

INVALID_POSITION = 0


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` missing from ``df``. Unlike Spark, this is case-sensitive."""
    existing = set(df.columns)
    return [name for name in columns if name not in existing]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise an error listing those missing."""
    missing = missing_columns(df, columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def select_available(
    df: DataFrame,
    columns: Sequence[str],
    strict: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select whichever of ``carry`` and ``columns`` exist. Rows are preserved even if none do."""
    if strict:
        require_columns(df, columns)
    existing = set(df.columns)
    return df.select(
        *[column_named(name) for name in (*carry, *columns) if name in existing]
    )


def parse_position(value: object) -> int:
    """Parse a position from an integer or digit string; otherwise return ``INVALID_POSITION``."""
    match = (
        re.fullmatch("0*([0-9]{1,9})", str(value))
        if isinstance(value, (int, str))
        else None
    )
    return int(match[1]) if match else INVALID_POSITION


def select_by_position(
    df: DataFrame,
    positions: Mapping[str, object],
    columns: Sequence[str],
    strict: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select and rename fields by their 1-based positions among the columns not in ``carry``.

    Keys of ``positions`` that are not in ``columns`` are ignored. If none of ``columns`` is mapped,
    no rows are returned, since there is no evidence that the files contain answers at all.
    """
    unmapped = [name for name in columns if name not in positions]
    if strict and unmapped:
        raise MissingColumnsError(unmapped)
    fields = [name for name in df.columns if name not in carry]
    parsed_positions = {
        name: parse_position(positions[name]) for name in columns if name in positions
    }
    out_of_range = [
        name for name, pos in parsed_positions.items() if not 1 <= pos <= len(fields)
    ]
    if out_of_range:
        raise PositionMapError(
            f"no position from 1 to {len(fields)} for {', '.join(out_of_range)}"
        )
    selected = [
        column_named(fields[pos - 1]).alias(name)
        for name, pos in parsed_positions.items()
    ]
    return df.select(*carry, *selected).filter(F.lit(bool(parsed_positions)))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of ``schema`` that are missing from ``df`` as typed nulls."""
    missing = missing_columns(df, schema.names)
    return df.withColumns(
        {name: F.lit(None).cast(schema[name].dataType) for name in missing}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema`` by name, reordering and casting them to match."""
    ordered_df = select_available(df, schema.names, strict=True)
    return ordered_df.withColumns(
        {
            expected.name: column_named(expected.name).cast(expected.dataType)
            for expected, actual in zip(schema, ordered_df.schema)
            if expected.dataType != actual.dataType
        }
    )
