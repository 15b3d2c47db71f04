"""Bit-packing of label columns to reduce shuffle size.

Spark shuffles at least 16 bytes per label, although a label holds only a few bits of information.
Jobs that shuffle every row therefore pack the label indices into one integer and decode them after
the shuffle. A packed column stores its labels in its metadata, so it can be unpacked without the
spec, even after being written to storage.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import label_number
from tallyhouse.functions.shapes import column_named, constant_array, position_in
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.spec import Field

_METADATA_KEY = "packed_labels"
_UNKNOWN_VALUES_COLUMN = "_strays"
# The sign bit is reserved to flag rows containing an unknown value.
_USABLE_BITS = 63


def pack_raw_codes(fields: Iterable[Field]) -> list[Column]:
    """Encode raw ``fields`` as packed label columns. A short questionnaire needs only one."""
    return [
        _with_label_metadata(_pack_bits(group, map(label_number, group)), name, group)
        for name, group in _group_fields(fields).items()
    ]


def pack(
    curated_df: DataFrame, fields: Iterable[Field] = HOUSEHOLD.file_fields
) -> DataFrame:
    """Losslessly pack the label columns of ``fields`` that are present in ``curated_df``.

    Rows with an unknown value keep their original strings in a fallback column. The encoding is
    one-to-one, so packed rows can be grouped and compared.
    """
    dtypes = dict(curated_df.dtypes)
    packable_fields = [
        field for field in fields if dtypes.get(field.target) == "string"
    ]
    columns = []
    for name, group in _group_fields(packable_fields).items():
        values = [column_named(field.target) for field in group]
        packed = _pack_bits(
            group,
            (
                position_in(value, field.rule.labels).cast("long") - 1
                for field, value in zip(group, values)
            ),
        )
        fallback_values = F.when(packed < 0, F.array(*values))
        columns += [
            _with_label_metadata(packed, name, group),
            fallback_values.alias(name + _UNKNOWN_VALUES_COLUMN),
        ]
    return curated_df.select("*", *columns).drop(
        *[field.target for field in packable_fields]
    )


def unpack(df: DataFrame) -> DataFrame:
    """Replace each packed column with its label columns, leaving other columns unchanged."""
    columns, fallback_names = [], set()
    for column in df.schema:
        if _METADATA_KEY in column.metadata:
            fallback_name = column.name + _UNKNOWN_VALUES_COLUMN
            fallback_names.add(fallback_name)
            labels_by_column = json.loads(column.metadata[_METADATA_KEY])
            fallback_values = (
                column_named(fallback_name) if fallback_name in df.columns else None
            )
            columns += _unpack_labels(
                column_named(column.name), labels_by_column, fallback_values
            )
        elif column.name not in fallback_names:
            columns.append(column_named(column.name))
    return df.select(*columns) if fallback_names else df


def get_packed_columns(df: DataFrame) -> list[str]:
    return [column.name for column in df.schema if _METADATA_KEY in column.metadata]


def _bit_width(labels: Sequence[str]) -> int:
    """Return the bits needed for a label index, reserving index ``len(labels)`` for null."""
    return len(labels).bit_length()


def _group_fields(fields: Iterable[Field]) -> dict[str, list[Field]]:
    """Split fields into groups that each fit one packed column, keyed by that column's name."""
    groups, free_bits = [], 0
    for field in fields:
        if _bit_width(field.rule.labels) > free_bits:
            groups.append([])
            free_bits = _USABLE_BITS
        groups[-1].append(field)
        free_bits -= _bit_width(field.rule.labels)
    return {f"_packed_{group[0].target}": group for group in groups}


def _pack_bits(fields: Sequence[Field], label_indices: Iterable[Column]) -> Column:
    offsets = accumulate((_bit_width(field.rule.labels) for field in fields), initial=0)
    parts = [
        F.shiftleft(F.coalesce(label_index, F.lit(len(field.rule.labels))), offset)
        for field, label_index, offset in zip(fields, label_indices, offsets)
    ]
    return reduce(lambda packed, part: packed.bitwiseOR(part), parts)


def _with_label_metadata(packed: Column, name: str, fields: Sequence[Field]) -> Column:
    labels_by_column = {field.target: field.rule.labels for field in fields}
    return packed.alias(name, metadata={_METADATA_KEY: json.dumps(labels_by_column)})


def _unpack_labels(
    packed: Column,
    labels_by_column: dict[str, list[str]],
    fallback_values: Column | None,
) -> list[Column]:
    columns, offset = [], 0
    for i, (name, labels) in enumerate(labels_by_column.items()):
        label_index = F.shiftright(packed, offset).bitwiseAND(
            (1 << _bit_width(labels)) - 1
        )
        value = F.get(constant_array(labels), label_index)
        if fallback_values is not None:
            value = F.when(F.isnull(fallback_values), value).otherwise(
                F.get(fallback_values, i)
            )
        columns.append(value.alias(name))
        offset += _bit_width(labels)
    return columns
