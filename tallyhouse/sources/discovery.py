"""Infer the delimiter, header, field names and types of CSV files delivered without arguments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.answers import count_where
from tallyhouse.functions.codes import look_up
from tallyhouse.functions.delimited import (
    FIRST_LINE_SETTINGS,
    delimiter_pattern,
    first_line,
    is_blank,
    split_fields,
)
from tallyhouse.functions.shapes import first_matching_case, with_computed
from tallyhouse.sources.deliveries import FILE_KEYS, parse_data_lines
from tallyhouse.workspace import materialise, session_settings

DELIMITERS = (",", ";", "\t", "|")
FIELD_TYPES = ("integer", "decimal", "text")


def discover_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer schemas from all non-blank lines, returning one row per file and first-line field.

    The delimiter is the one found in the most lines. The first line is a header if all its fields
    are text. Data values are counted by inferred type for each field, and ``data_type`` is the
    most frequent type, with ties going to the most general.
    """
    files_df = _infer_layouts(lines_df)
    parsed_df = parse_data_lines(lines_df, files_df.drop("first_fields"))
    values_df = parsed_df.select(
        *FILE_KEYS, F.posexplode("fields").alias("at", "value")
    )
    types_df = with_computed(
        values_df.filter(F.col("value") != ""),
        {"kind": _infer_field_type(F.col("value"))},
    )
    counts = {dtype: F.col(f"n_{dtype}") for dtype in FIELD_TYPES}
    counts_df = types_df.groupBy(*FILE_KEYS, "at").agg(
        *[
            count_where(F.col("kind") == dtype).alias(f"n_{dtype}")
            for dtype in FIELD_TYPES
        ]
    )
    fields_df = files_df.select("*", F.posexplode("first_fields").alias("at", "first"))
    stats_df = fields_df.join(counts_df, [*FILE_KEYS, "at"], "left").fillna(
        0, [f"n_{t}" for t in FIELD_TYPES]
    )

    field_no = F.col("at") + 1
    max_count = F.greatest(*counts.values(), F.lit(1))
    return stats_df.select(
        *FILE_KEYS,
        field_no.alias("field_no"),
        F.col("delimiter").alias("field_sep"),
        "has_header",
        F.when(F.col("has_header"), F.col("first"))
        .otherwise(F.format_string("c%d", field_no))
        .alias("field_name"),
        first_matching_case(
            {dtype: counts[dtype] == max_count for dtype in FIELD_TYPES[::-1]}
        ).alias("data_type"),
        *counts.values(),
        (F.col("n_data") - sum(counts.values())).alias("n_missing"),
    )


def _infer_field_type(field: Column) -> Column:
    numeric_cases = {
        "integer": field.rlike(r"\A[+-]?[0-9]+\z"),
        "decimal": field.rlike(r"\A[+-]?[0-9]*\.[0-9]+\z"),
    }
    return first_matching_case(numeric_cases, "text")


def _infer_layouts(lines_df: DataFrame) -> DataFrame:
    line = F.col("line_text")
    line_counts = {
        delimiter: count_where(line.contains(delimiter)) for delimiter in DELIMITERS
    }
    is_most_frequent = {
        delimiter: n == F.greatest(*line_counts.values())
        for delimiter, n in line_counts.items()
    }
    files_df = (
        lines_df.filter(~is_blank(line))
        .groupBy(*FILE_KEYS)
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            first_line(line, F.col("line_no")).alias("first_line"),
            first_matching_case(is_most_frequent).alias("delimiter"),
        )
    )
    pattern = look_up(
        F.col("delimiter"), {sep: delimiter_pattern(sep) for sep in DELIMITERS}
    )
    has_header = F.forall(
        "first_fields",
        lambda field: (field != "") & (_infer_field_type(field) == "text"),
    )
    layouts_df = files_df.withColumn(
        "first_fields", split_fields(F.col("first_line"), F.col("delimiter"), pattern)
    ).select(
        *FILE_KEYS,
        "delimiter",
        "first_fields",
        pattern.alias("delimiter_pattern"),
        has_header.alias("has_header"),
        F.when(has_header, F.col("first_line_no")).alias("header_line_no"),
        (F.col("n_lines") - has_header.cast("long")).alias("n_data"),
    )
    with session_settings(lines_df.sparkSession, FIRST_LINE_SETTINGS):
        return materialise(layouts_df)
