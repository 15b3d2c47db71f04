"""Declarative specification of a coded table, from which the jobs derive their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class Codebook:
    """A mapping from codes to labels. Codes are looked up by exact string match."""

    entries: Mapping[str, str]

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.entries.values()))


@dataclass(frozen=True)
class Bands:
    """Labelled integer ranges. Each edge starts a band; the first and last are unbounded."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.edges or list(self.edges) != sorted(set(self.edges)):
            raise ValueError("bands need strictly ascending edges")
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need one label more than they have edges")


@dataclass(frozen=True)
class Field:
    """A mapping from a raw field to a curated column, with the column's width in the database."""

    source: str
    target: str
    rule: Codebook | Bands
    width: int

    @property
    def header(self) -> str:
        """The field's name in CSV headers and position maps."""
        return self.source.upper()


@dataclass(frozen=True)
class Spec:
    """The specification of a coded table.

    ``period_patterns`` maps each period column to a regex whose first group captures its value
    from a file path. ``partition_by`` lists the partition columns of the curated dataset.
    """

    fields: tuple[Field, ...]
    period_patterns: Mapping[str, str]
    partition_by: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(set(self.columns)) != len(self.columns):
            raise ValueError("curated column names must be unique")
        if not set(self.partition_by) < set(self.columns):
            raise ValueError(
                "partition columns must be some, but not all, of the curated columns"
            )

    @property
    def period(self) -> list[str]:
        return list(self.period_patterns)

    @property
    def sources(self) -> list[str]:
        """The distinct names of the expected raw fields."""
        return list(dict.fromkeys(field.source for field in self.fields))

    @property
    def headers(self) -> list[str]:
        return list(dict.fromkeys(field.header for field in self.fields))

    @property
    def targets(self) -> list[str]:
        return [field.target for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The curated column names: period columns followed by label columns."""
        return [*self.period, *self.targets]

    @property
    def folder_fields(self) -> tuple[Field, ...]:
        """The fields used as partition columns of the curated dataset."""
        return tuple(
            field for field in self.fields if field.target in self.partition_by
        )

    @property
    def file_fields(self) -> tuple[Field, ...]:
        """The non-partition fields, which are stored in the curated dataset's data files."""
        return tuple(
            field for field in self.fields if field.target not in self.partition_by
        )

    @property
    def widths(self) -> dict[str, int]:
        return {field.target: field.width for field in self.fields}

    @property
    def curated_schema(self) -> StructType:
        return self.schema_of(self.columns)

    @property
    def serving_schema(self) -> StructType:
        """The curated schema in database column order, with the partition columns last."""
        data_columns = [name for name in self.columns if name not in self.partition_by]
        return self.schema_of([*data_columns, *self.partition_by])

    def schema_of(self, columns: Iterable[str]) -> StructType:
        types = dict.fromkeys(self.period, IntegerType())
        return StructType(
            [StructField(name, types.get(name, StringType())) for name in columns]
        )

    def field(self, target: str) -> Field:
        return self.fields[self.targets.index(target)]
