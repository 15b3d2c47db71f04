"""Parse delivered CSV files from a table of raw lines, using each delivery's read arguments.

Columns are resolved from each file's header or its delivery's position map, so layouts may vary
between files. One scan collects file metadata; a second joins it to the lines. Lines are never
partitioned or sorted by file, so even a very large file is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import PositionMapError
from tallyhouse.functions.answers import count_where
from tallyhouse.functions.delimited import (
    FIRST_LINE_SETTINGS,
    delimiter_pattern,
    first_line,
    is_blank,
    split_fields,
)
from tallyhouse.functions.periods import SOURCE_PATH
from tallyhouse.functions.shapes import (
    with_codegen_barrier,
    constant_array,
    with_computed,
)
from tallyhouse.operators.decoding import to_packed, with_period
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.schema import parse_position
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sources.csv import CsvOptions, parse_position_map
from tallyhouse.sources.tables import (
    DELIVERIES,
    LINES,
    create_control_df,
    collect_control_rows,
    read_table,
)
from tallyhouse.spec import Spec
from tallyhouse.workspace import materialise, session_settings

FILE_KEYS = ("delivery_id", SOURCE_PATH)

_ARGUMENTS_SCHEMA = (
    "delivery_id bigint, delimiter string, delimiter_pattern string, "
    "has_header boolean, strict boolean, mapped_at array<int>"
)


@dataclass(frozen=True)
class Delivery:
    """A delivered directory of files. ``delivered_at`` is in microseconds since the Unix epoch."""

    delivery_id: int
    delivered_at: int
    options: CsvOptions

    @property
    def turn(self) -> tuple[int, int]:
        """The sort key that determines the order in which deliveries are applied."""
        return self.delivered_at, self.delivery_id


def parse_csv_options(
    field_sep: str | None,
    has_header: str | None,
    fail_on_missing: str | None,
    index_map: str | None,
) -> CsvOptions:
    """Parse a run's raw string arguments. An invalid position map is treated as empty."""
    try:
        positions = parse_position_map(index_map or "{}")
    except PositionMapError:
        positions = {}
    return CsvOptions(
        delimiter=field_sep or ",",
        header=not has_header or _is_true(has_header),
        strict=_is_true(fail_on_missing or ""),
        positions=positions,
    )


def list_deliveries(
    deliveries: DataFrame, header: bool | None = None
) -> list[Delivery]:
    """Return deliveries in processing order, optionally filtered by their ``header`` option."""
    argument_columns = ("field_sep", "has_header", "fail_on_missing", "index_map")
    selected_df = deliveries.select(
        "delivery_id", F.unix_micros("delivered_at"), *argument_columns
    )
    parsed = [
        Delivery(delivery_id, delivered_at, parse_csv_options(*raw_args))
        for delivery_id, delivered_at, *raw_args in collect_control_rows(
            selected_df, "deliveries"
        )
    ]
    matching = [
        delivery
        for delivery in parsed
        if header is None or delivery.options.header == header
    ]
    return sorted(matching, key=lambda delivery: delivery.turn)


def read_lines_and_deliveries(
    spark: SparkSession, data_dir: str, header: bool | None = None
) -> tuple[DataFrame, list[Delivery]]:
    """Return a data directory's lines table and its deliveries (see :func:`list_deliveries`)."""
    deliveries = list_deliveries(read_table(spark, data_dir, DELIVERIES), header)
    return read_table(spark, data_dir, LINES), deliveries


def build_arguments_df(
    spark: SparkSession, deliveries: Sequence[Delivery], spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Build one row per delivery. ``mapped_at`` holds each expected field's mapped position."""

    def to_row(delivery: Delivery) -> tuple:
        options = delivery.options
        position_map = {} if options.header else options.positions
        positions = [
            parse_position(position_map[n]) if n in position_map else None
            for n in spec.headers
        ]
        pattern = delimiter_pattern(options.delimiter)
        flags = options.header, options.strict
        return delivery.delivery_id, options.delimiter, pattern, *flags, positions

    return create_control_df(spark, map(to_row, deliveries), _ARGUMENTS_SCHEMA)


def describe_files(
    lines_df: DataFrame,
    deliveries: Sequence[Delivery],
    spec: Spec = HOUSEHOLD,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return a materialised DataFrame with one metadata row per file in ``deliveries``.

    Each row has the delivery's arguments, the file's period, the line counts ``n_blank`` and
    ``n_data``, the ``n_fields`` of the first non-blank line, and ``header_line_no`` if there is a
    header. ``positions`` holds each expected field's position, or null if it is missing. If
    ``names`` is given, headers are searched for those names instead.
    """
    line = F.col("line_text")
    line_no = F.col("line_no")
    non_blank_line_no = F.when(~is_blank(line), line_no)
    delivery_ids = [delivery.delivery_id for delivery in deliveries]
    files_df = (
        lines_df.filter(F.col("delivery_id").isin(delivery_ids))
        .groupBy(*FILE_KEYS)
        .agg(
            F.min(non_blank_line_no).alias("first_line_no"),
            first_line(line, non_blank_line_no).alias("line_text"),
            F.count(non_blank_line_no).alias("n_filled"),
            count_where(is_blank(line)).alias("n_blank"),
        )
    )
    # Deliveries come from a control table, so its row limit bounds the broadcast size.
    arguments_df = build_arguments_df(lines_df.sparkSession, deliveries, spec)
    first_lines_df = _with_fields(
        files_df.join(F.broadcast(arguments_df), "delivery_id")
    )
    header_line_no = F.when(F.col("has_header"), F.col("first_line_no"))
    header_positions = F.transform(
        constant_array(names or spec.headers), _find_unique_position
    )
    metadata_df = first_lines_df.select(
        *FILE_KEYS,
        "delimiter",
        "delimiter_pattern",
        "has_header",
        "n_blank",
        (F.col("n_filled") - header_line_no.isNotNull().cast("long")).alias("n_data"),
        F.array_size("fields").alias("n_fields"),
        header_line_no.alias("header_line_no"),
        F.when(F.col("has_header"), header_positions)
        .otherwise(F.col("mapped_at"))
        .alias("positions"),
    )
    with session_settings(lines_df.sparkSession, FIRST_LINE_SETTINGS):
        return materialise(with_period(metadata_df, spec))


def parse_data_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Split the given files' data lines into ``fields``, adding each file's layout and period."""
    non_blank_df = lines_df.filter(~is_blank(F.col("line_text"))).select(
        *FILE_KEYS, "line_no", "line_text"
    )
    layouts_df = files_df.drop("has_header", "n_blank", "n_data")
    joined_df = join_lookup(non_blank_df, layouts_df, FILE_KEYS, spread_by=["line_no"])
    return _with_fields(
        joined_df.filter(~F.col("line_no").eqNullSafe(F.col("header_line_no")))
    )


def field_at(position: Column) -> Column:
    """Get a :func:`parse_data_lines` field by 1-based position; null if unset or out of range."""
    return F.get("fields", position - 1)


def pack_data_lines(
    lines_df: DataFrame,
    files_df: DataFrame,
    delivery_ids: Sequence[int],
    spec: Spec = HOUSEHOLD,
) -> DataFrame:
    """Convert the given deliveries' data lines to ``delivery_id`` and packed curated columns."""
    delivery_filter = F.col("delivery_id").isin(list(delivery_ids))
    source_columns = [
        field_at(F.get("positions", i)).alias(name)
        for i, name in enumerate(spec.sources)
    ]
    parsed_df = parse_data_lines(
        lines_df.filter(delivery_filter), files_df.filter(delivery_filter)
    )
    raw_df = with_codegen_barrier(
        parsed_df.select("delivery_id", *spec.period, *source_columns)
    )
    return to_packed(raw_df, ["delivery_id"], spec)


def _is_true(flag: str) -> bool:
    return flag.strip().lower() == "true"


def _with_fields(lines_df: DataFrame) -> DataFrame:
    fields = split_fields(
        F.col("line_text"), F.col("delimiter"), F.col("delimiter_pattern")
    )
    return with_computed(lines_df, {"fields": fields}).drop("line_text")


def _find_unique_position(name: Column) -> Column:
    """Return the 1-based position of ``name`` in ``fields``, or null if missing or duplicated."""
    occurrences = F.array_size("fields") - F.array_size(F.array_remove("fields", name))
    return F.when(occurrences == 1, F.array_position("fields", name).cast("int"))
