"""Column expressions that decode raw codes into labels."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import band, band_index, lenient_int
from tallyhouse.functions.shapes import constant_array, position_in
from tallyhouse.spec import Bands, Codebook, Field

_NUMERIC_CODE_PATTERN = r"\A0*([1-9][0-9]*)(?:\.0+)?\z"


def look_up(
    key: Column, entries: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Return the value for ``key``, or null. Meant for small mappings, as the search is linear."""
    return F.get(
        constant_array([None, *entries.values()], value_type), position_in(key, entries)
    )


def decode(code: Column, codebook: Codebook) -> Column:
    """Decode ``code`` by exact string match, so ``01``, ``1.0`` and padded codes return null."""
    return look_up(code, codebook.entries)


def recover_label(code: Column, codebook: Codebook) -> Column:
    """Decode a code that was padded, formatted as a decimal or entered as its label."""
    trimmed = F.trim(code)
    labels_by_lowercase = {label.lower(): label for label in codebook.labels}
    return F.coalesce(
        decode(F.regexp_extract(trimmed, _NUMERIC_CODE_PATTERN, 1), codebook),
        look_up(F.lower(trimmed), labels_by_lowercase),
    )


def label(field: Field, value: Column | None = None) -> Column:
    """Return the curated label for ``value``, which defaults to the raw column of ``field``."""
    value = F.col(field.source) if value is None else value
    if isinstance(field.rule, Bands):
        return band(lenient_int(value), field.rule)
    return decode(value, field.rule)


def labels(fields: Iterable[Field]) -> list[Column]:
    """Return the decoded columns for ``fields``, aliased to their curated names."""
    return [label(field).alias(field.target) for field in fields]


def label_number(field: Field) -> Column:
    """Return the zero-based index of the raw value's label in the field's labels, or null."""
    value, rule = F.col(field.source), field.rule
    if isinstance(rule, Bands):
        return band_index(lenient_int(value), rule)
    index_by_code = {
        code: rule.labels.index(text) for code, text in rule.entries.items()
    }
    return look_up(value, index_by_code, "bigint")


def is_lost(field: Field) -> Column:
    """Check whether a raw value is non-empty but cannot be decoded. Never returns null."""
    value = F.col(field.source)
    if isinstance(field.rule, Bands):
        return value.isNotNull() & (value != "") & lenient_int(value).isNull()
    return position_in(value, [*field.rule.entries, ""]).eqNullSafe(0)


def is_stray(field: Field) -> Column:
    """Check whether a curated value is non-null but not a valid label. Never returns null."""
    return position_in(F.col(field.target), field.rule.labels).eqNullSafe(0)


def normalize_label(field: Field) -> Column:
    """Map a curated value to its canonical label, leaving unmatched values unchanged.

    Handles padding, case differences, decomposed accents and codes that were never decoded.
    """
    label_by_variant = (
        dict(field.rule.entries) if isinstance(field.rule, Codebook) else {}
    )
    for text in field.rule.labels:
        label_by_variant |= {
            unicodedata.normalize(form, text.lower()): text for form in ("NFC", "NFD")
        }
    return F.coalesce(
        look_up(F.lower(F.trim(field.target)), label_by_variant), field.target
    )
