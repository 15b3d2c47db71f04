"""Decode raw rows into curated rows: parse the period from the path and map codes to labels.

Each function here is a projection, so decoding never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import is_lost, label, labels, recover_label
from tallyhouse.functions.periods import SOURCE_PATH, has_period, extract_path_number
from tallyhouse.functions.shapes import (
    any_bit,
    any_of,
    bit_masks,
    with_codegen_barrier,
    names_in_masks,
    sum_of,
    with_computed,
)
from tallyhouse.operators.packing import pack_raw_codes
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.spec import Codebook, Spec


def with_period(raw_df: DataFrame, spec: Spec = HOUSEHOLD) -> DataFrame:
    """Add the period columns from ``source_path``. Each is null if its own pattern does not match.

    Filters on these columns are pushed down as path filters, so the scan can skip whole files.
    """
    path = F.col(SOURCE_PATH)
    period_columns = {
        name: extract_path_number(path, pattern)
        for name, pattern in spec.period_patterns.items()
    }
    return with_codegen_barrier(raw_df.withColumns(period_columns))


def is_period_missing(spec: Spec = HOUSEHOLD) -> Column:
    """Check whether any of the columns added by :func:`with_period` is null."""
    return any_of(F.col(name).isNull() for name in spec.period)


def filter_with_period(raw_df: DataFrame, spec: Spec = HOUSEHOLD) -> DataFrame:
    """Keep the rows whose path identifies a period, and add the period columns."""
    return with_period(raw_df.filter(has_period(spec)), spec)


def with_labels(
    raw_df: DataFrame, targets: Iterable[str], spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Append the curated columns named in ``targets`` to the raw columns."""
    return raw_df.select("*", *labels(spec.field(target) for target in targets))


def to_curated(
    df: DataFrame, keep_columns: Sequence[str | Column] = (), spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Select ``keep_columns`` and the curated columns from raw rows that have period columns."""
    return df.select(*keep_columns, *spec.period, *labels(spec.fields))


def to_packed(
    df: DataFrame, keep_columns: Sequence[str | Column] = (), spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Like :func:`to_curated`, but bit-pack the non-partition labels to reduce shuffle size."""
    label_columns = [*labels(spec.folder_fields), *pack_raw_codes(spec.file_fields)]
    return df.select(*keep_columns, *spec.period, *label_columns)


def decode_rows(
    raw_df: DataFrame, keep_columns: Sequence[str | Column] = (), spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Return ``keep_columns`` and the curated columns for rows whose path identifies a period."""
    return to_curated(filter_with_period(raw_df, spec), keep_columns, spec)


def decode_with_repairs(
    raw_df: DataFrame, keep_columns: Sequence[str] = (), spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Like :func:`decode_rows`, but repair malformed codes and count them in ``n_repaired``.

    Exact matches are never changed, and the repair is only evaluated for the remaining values.
    """
    exact_labels = {field.target: label(field) for field in spec.fields}
    repaired_labels = {
        field.target: F.coalesce(
            exact_labels[field.target], recover_label(F.col(field.source), field.rule)
        )
        for field in spec.fields
        if isinstance(field.rule, Codebook)
    }
    # Within a single projection, subexpression elimination evaluates each label once for both
    # uses, in a separate generated method.
    n_repaired = sum_of(
        (value.isNotNull() & exact_labels[name].isNull()).cast("int")
        for name, value in repaired_labels.items()
    )
    columns = [
        value.alias(name) for name, value in (exact_labels | repaired_labels).items()
    ]
    return filter_with_period(raw_df, spec).select(
        *keep_columns, n_repaired.alias("n_repaired"), *spec.period, *columns
    )


def split_valid_invalid(
    raw_df: DataFrame, spec: Spec = HOUSEHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with period columns, and the original invalid rows with ``reasons``.

    ``reasons`` holds the sorted names of the columns that failed validation: the path if it
    identifies no period, and any populated field that does not decode to a label.
    """
    error_conditions = {SOURCE_PATH: is_period_missing(spec)}
    for source in spec.sources:
        error_conditions[source] = any_of(
            is_lost(field) for field in spec.fields if field.source == source
        )
    names = sorted(error_conditions)
    error_masks = F.col("_faults")
    checked_df = with_computed(
        with_period(raw_df, spec),
        {"_faults": bit_masks(map(error_conditions.get, names))},
    )
    reasons = names_in_masks(error_masks, names).alias("reasons")
    invalid_df = checked_df.filter(any_bit(error_masks)).select(
        *raw_df.columns, reasons
    )
    return checked_df.filter(~any_bit(error_masks)).drop("_faults"), invalid_df
