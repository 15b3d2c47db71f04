"""Read directories of raw CSV files, resolving columns from each file's own header.

A text scan infers each file's layout. Files that share a layout are then parsed together.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import MissingColumnsError, PositionMapError
from tallyhouse.functions.delimited import (
    FIRST_LINE_SETTINGS,
    delimiter_pattern,
    first_line,
    is_blank,
    split_fields,
)
from tallyhouse.functions.periods import SOURCE_PATH
from tallyhouse.operators.schema import add_missing_columns, select_by_position
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sources.lineage import with_source_file
from tallyhouse.sources.lines import numbered_lines
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.spec import Spec
from tallyhouse.sql_text import spark_literal
from tallyhouse.workspace import session_settings

log = logging.getLogger(__name__)

_LINEAGE_COLUMN = "_source_file"


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading raw CSV files.

    ``strict`` raises an error if a file lacks an expected field, instead of reading it as null.
    ``positions`` maps header names to their 1-based positions in headerless files.
    ``multiline`` allows line breaks in quoted fields. A file that has any is read by a single task.
    """

    delimiter: str = ","
    header: bool = True
    strict: bool = False
    positions: Mapping[str, object] = field(default_factory=dict)
    multiline: bool = False


def parse_position_map(text: str) -> dict[str, object]:
    try:
        positions = json.loads(text)
    except (ValueError, RecursionError) as error:
        raise PositionMapError(f"the position map is no valid JSON: {error}") from error
    if not isinstance(positions, dict):
        raise PositionMapError("the position map must be a JSON object")
    return positions


def read_csv(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    lineage_column: str | None = None,
) -> DataFrame:
    """Read all files under ``path`` as strings. Empty and missing trailing fields are null.

    With headers, there is a column for each name that appears exactly once in some header. It is
    null for the other files, and fields beyond a file's header are dropped. Without headers, the
    columns are named ``c1``, ``c2`` and so on, up to the width of the widest line. If given,
    ``lineage_column`` names a leading column that holds each row's source file.
    """
    layouts = _infer_layouts(spark, path, options)
    names = list(
        dict.fromkeys(
            name for layout in layouts for name in _map_names_to_columns(layout)
        )
    )
    df = _read_with_layouts(spark, path, options, layouts, names)
    return (
        df.withColumnRenamed(_LINEAGE_COLUMN, lineage_column)
        if lineage_column
        else df.drop(_LINEAGE_COLUMN)
    )


def read_expected_fields(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    spec: Spec = HOUSEHOLD,
) -> DataFrame:
    """Read ``source_path`` and the expected raw fields from ``path``. Missing fields are null."""
    if options.header:
        layouts = _infer_layouts(spark, path, options)
        _report_missing_fields(
            {layout.files[0]: _map_names_to_columns(layout) for layout in layouts},
            options,
            spec,
        )
        selected_df = _read_with_layouts(spark, path, options, layouts, spec.headers)
    else:
        _report_missing_fields({path: options.positions}, options, spec)
        raw_df = read_csv(spark, path, options, _LINEAGE_COLUMN)
        selected_df = select_by_position(
            raw_df, options.positions, spec.headers, carry=[_LINEAGE_COLUMN]
        )
    padded_df = add_missing_columns(selected_df, spec.schema_of(spec.headers))
    return padded_df.select(_LINEAGE_COLUMN, *spec.headers).toDF(
        SOURCE_PATH, *spec.sources
    )


def _report_missing_fields(
    fields_by_path: Mapping[str, Mapping], options: CsvOptions, spec: Spec
) -> None:
    missing = [
        name
        for name in spec.headers
        if any(name not in fields for fields in fields_by_path.values())
    ]
    if missing and options.strict:
        raise MissingColumnsError(missing)
    for path, fields in fields_by_path.items():
        if missing_in_file := [name for name in missing if name not in fields]:
            log.warning(
                "read as null in %s and files like it: %s",
                path,
                ", ".join(missing_in_file),
            )


def _infer_layouts(spark: SparkSession, path: str, options: CsvOptions) -> list[Row]:
    """Group ``files`` by ``header`` (``width`` if headerless) and whether they need ``multiline``.

    The width is the field count of the widest line, preferring lines that are complete records.
    The collected paths use no more memory than the file listing Spark holds for any scan.
    """
    line = F.col("line_text")
    delimiter = options.delimiter
    fields = split_fields(line, F.lit(delimiter), F.lit(delimiter_pattern(delimiter)))
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    has_unbalanced_quotes = n_quotes % 2 == 1 if options.multiline else F.lit(False)
    files_df = (
        numbered_lines(spark, path)
        .filter(~is_blank(line))
        .groupBy(SOURCE_PATH)
        .agg(
            first_line(line, F.col("line_no")).alias("line_text"),
            F.max(F.struct(~has_unbalanced_quotes, F.array_size(fields).alias("n")))[
                "n"
            ].alias("width"),
            F.bool_or(has_unbalanced_quotes).alias("multiline"),
        )
    )
    layout_key = fields.alias("header") if options.header else F.col("width")
    file_paths = F.sort_array(F.collect_list(SOURCE_PATH)).alias("files")
    with session_settings(spark, FIRST_LINE_SETTINGS):
        layouts = collect_control_rows(
            files_df.groupBy(layout_key, "multiline").agg(file_paths), "layouts"
        )
    return sorted(layouts, key=lambda layout: layout.files)


def _get_field_names(layout: Row) -> list[str]:
    return (
        layout.header
        if "header" in layout
        else list(_generate_column_names(layout.width))
    )


def _generate_column_names(width: int) -> Iterator[str]:
    return (f"c{i + 1}" for i in range(width))


def _map_names_to_columns(layout: Row) -> dict[str, str]:
    """Map each name that appears exactly once in the layout to its positional column."""
    names = _get_field_names(layout)
    pairs = zip(names, _generate_column_names(len(names)))
    return {name: column for name, column in pairs if name and names.count(name) == 1}


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _read_with_layouts(
    spark: SparkSession,
    path: str,
    options: CsvOptions,
    layouts: list[Row],
    names: Sequence[str],
) -> DataFrame:
    """Read each row's source file and ``names``. A path filter prunes files of other layouts."""
    width = max((len(_get_field_names(layout)) for layout in layouts), default=0)
    reader = spark.read.schema(
        _build_string_schema(list(_generate_column_names(width)))
    ).options(
        sep=options.delimiter,
        header=options.header,
        escape='"',
        recursiveFileLookup=True,
    )
    scans = {
        multiline: with_source_file(
            reader.csv(path, multiLine=multiline), _LINEAGE_COLUMN
        )
        for multiline in {layout.multiline for layout in layouts}
    }
    layout_dfs = []
    for layout in layouts:
        df, column_by_name = scans[layout.multiline], _map_names_to_columns(layout)
        if len(layouts) > 1:
            df = df.filter(
                f"{_LINEAGE_COLUMN} IN ({', '.join(map(spark_literal, layout.files))})"
            )
        columns = [column_by_name.get(name, "CAST(NULL AS string)") for name in names]
        layout_dfs.append(
            df.selectExpr(_LINEAGE_COLUMN, *columns).toDF(_LINEAGE_COLUMN, *names)
        )
    if not layout_dfs:
        return create_control_df(
            spark, [], _build_string_schema([_LINEAGE_COLUMN, *names])
        )
    return reduce(DataFrame.union, layout_dfs)
