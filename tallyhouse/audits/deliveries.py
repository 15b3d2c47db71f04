"""Audits of delivered files. ``files`` is always the result of ``describe_files``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.answers import count_where
from tallyhouse.functions.codes import label
from tallyhouse.functions.numbers import lenient_int
from tallyhouse.functions.shapes import (
    any_of,
    constant_array,
    first_matching_case,
    with_computed,
)
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import is_period_missing
from tallyhouse.questionnaire import HOUSEHOLD, STATED_YEAR
from tallyhouse.sources.deliveries import (
    FILE_KEYS,
    Delivery,
    build_arguments_df,
    parse_data_lines,
    describe_files,
    field_at,
)
from tallyhouse.spec import Spec

ACCEPTED = "accepted"
EMPTY = "empty"

_TOTAL_COLUMNS = ("n_files", "n_data", "n_no_period")
_NULL_CAUSES = ("n_absent", "n_cut", "n_empty", "n_unknown", "n_labelled")


def validate_deliveries(
    files: DataFrame, deliveries: Sequence[Delivery], spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Validate each delivery and return its ``verdict`` with supporting counts and field names."""
    arguments = build_arguments_df(files.sparkSession, deliveries, spec)
    delivery_stats = arguments.join(
        _delivery_totals(files, spec), "delivery_id", "left"
    )
    delivery_stats = delivery_stats.fillna(0, [*_TOTAL_COLUMNS, "width"])

    unmapped = _filter_field_names("mapped_at", F.isnull, spec)
    missing = F.when(F.col("has_header"), F.coalesce("lacking", F.array())).otherwise(
        unmapped
    )
    out_of_range = _filter_field_names(
        "mapped_at", lambda pos: ~pos.between(1, F.col("width")), spec
    )
    checked = delivery_stats.withColumns(
        {"missing_fields": missing, "bad_positions": out_of_range}
    )
    n_missing = F.array_size("missing_fields")
    all_unmapped = ~F.col("has_header") & (n_missing == len(spec.headers))
    rejection_rules = {
        "missing_fields": F.col("strict") & (n_missing > 0),
        "bad_positions": F.array_size("bad_positions") > 0,
        EMPTY: (F.col("n_data") == 0) | all_unmapped,
        "no_period": F.col("n_no_period") > 0,
    }
    verdict = first_matching_case(rejection_rules, ACCEPTED).alias("verdict")
    return checked.select(
        "delivery_id", *_TOTAL_COLUMNS, "missing_fields", "bad_positions", verdict
    )


def header_drift(files: DataFrame, spec: Spec = HOUSEHOLD) -> DataFrame:
    """Find expected fields that are missing from a header or not in their most common position."""
    headers = files.filter(F.col("header_line_no").isNotNull())
    exploded = headers.select(
        *FILE_KEYS, F.posexplode("positions").alias("at", "found_at")
    )
    field_positions = exploded.select(*FILE_KEYS, _field_name(spec), "found_at")
    position_counts = count_by(
        field_positions.dropna(subset="found_at"), ["field_name", "found_at"]
    )
    modal_positions = position_counts.groupBy("field_name").agg(
        F.min_by("found_at", F.struct(-F.col("n"), "found_at")).alias("usual_at")
    )
    # One row per expected field, so the broadcast size is bounded by the spec.
    joined = field_positions.join(F.broadcast(modal_positions), "field_name", "left")
    drifted = joined.filter(
        F.col("found_at").isNull() | (F.col("found_at") != F.col("usual_at"))
    )
    return drifted.select(*FILE_KEYS, "field_name", "found_at", "usual_at")


def malformed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count the lines in each file that a permissive read would skip, pad or truncate."""
    field_count_diff = F.array_size("fields") - F.col("n_fields")
    malformed = (
        parse_data_lines(lines, files)
        .filter(field_count_diff != 0)
        .groupBy(*FILE_KEYS)
        .agg(
            count_where(field_count_diff < 0).alias("n_short"),
            count_where(field_count_diff > 0).alias("n_long"),
            F.min("line_no").alias("first_bad_line"),
        )
    )
    file_stats = files.select(*FILE_KEYS, "n_fields", "n_blank", "n_data")
    return file_stats.join(malformed, list(FILE_KEYS), "left").fillna(
        0, ["n_short", "n_long"]
    )


def count_null_causes(
    lines: DataFrame, files: DataFrame, spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Count labelled values and nulls by cause for each delivery and expected field."""
    exploded = parse_data_lines(lines, files).select(
        "delivery_id", "fields", F.posexplode("positions").alias("at", "position")
    )
    field_index = F.col("at")
    position = F.col("position")
    value = F.col("value")
    has_label = any_of(
        (field_index == spec.headers.index(field.header))
        & label(field, value).isNotNull()
        for field in spec.fields
    )
    null_conditions = [position.isNull(), value.isNull(), value == "", ~has_label]
    cause = first_matching_case(dict(enumerate(null_conditions)), len(null_conditions))
    classified = with_computed(
        exploded.withColumn("value", field_at(position)), {"cause": cause}
    )
    counts = classified.groupBy("delivery_id", "at").agg(
        *[
            count_where(F.col("cause") == code).alias(name)
            for code, name in enumerate(_NULL_CAUSES)
        ]
    )
    return counts.select("delivery_id", _field_name(spec), *_NULL_CAUSES)


def audit_year_mismatches(
    lines: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Count lines per file and stated year, flagging years that differ from the file path.

    Only files with a period in the path and a year field in the header are checked. Curation
    derives the period from the path alone, so a misplaced file would silently overwrite that
    directory's month. An unparseable year becomes null and is not flagged as a mismatch.
    """
    with_headers = [delivery for delivery in deliveries if delivery.options.header]
    files = describe_files(lines, with_headers, names=[STATED_YEAR])
    position = F.get("positions", 0)
    parsed_lines = parse_data_lines(
        lines, files.filter(position.isNotNull() & ~is_period_missing())
    )
    with_year = parsed_lines.withColumn("stated_year", lenient_int(field_at(position)))
    counts = count_by(with_year, [*FILE_KEYS, "ano", "stated_year"], "n_lines")
    is_mismatch = F.coalesce(F.col("stated_year") != F.col("ano"), F.lit(False))
    return counts.withColumn("contradicts_path", is_mismatch)


def _field_name(spec: Spec) -> Column:
    return F.get(constant_array(spec.headers), "at").alias("field_name")


def _delivery_totals(files: DataFrame, spec: Spec) -> DataFrame:
    """Aggregate counts, maximum ``width`` and missing header fields (``lacking``) per delivery."""
    missing = F.when(
        F.col("header_line_no").isNotNull(),
        _filter_field_names("positions", F.isnull, spec),
    )
    by_layout = files.groupBy("delivery_id", missing.alias("lacking")).agg(
        F.count("*").alias("n_files"),
        F.sum("n_data").alias("n_data"),
        F.sum(F.when(is_period_missing(spec), F.col("n_data"))).alias("n_no_period"),
        F.max("n_fields").alias("width"),
    )
    missing_aggs = [
        F.max(F.when(F.array_contains("lacking", name), name)) for name in spec.headers
    ]
    return by_layout.groupBy("delivery_id").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        F.max("width").alias("width"),
        F.sort_array(F.array_compact(F.array(*missing_aggs))).alias("lacking"),
    )


def _filter_field_names(
    positions_col: str, predicate: Callable[[Column], Column], spec: Spec
) -> Column:
    """Return the sorted field names whose entry in ``positions_col`` satisfies ``predicate``."""
    expected = constant_array(spec.headers)
    names = F.zip_with(
        expected, positions_col, lambda name, pos: F.when(predicate(pos), name)
    )
    return F.sort_array(F.array_compact(names))
