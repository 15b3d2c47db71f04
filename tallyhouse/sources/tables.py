"""Schemas and readers for a data directory's Parquet tables, plus control table helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.errors import ControlTableTooLargeError
from tallyhouse.questionnaire import AGE_BAND, AREA, HOUSEHOLD, SEX, STATE

RAW = "survey_raw"
REVISIONS = "survey_revisions"
DELIVERIES = "deliveries"
LINES = "raw_lines"
CURATED = "survey_curated"
SERVING = "survey_serving"
COLUMN_MAP = "column_map"
CODEBOOKS = "codebooks"
POPULATION = "population_totals"

CONTROL_ROWS_SETTING = "spark.tallyhouse.controlTableRows"
MAX_CONTROL_ROWS = 200_000

_INTEGER_COLUMNS = {
    "row_id",
    "revision_id",
    "delivery_id",
    "line_id",
    "line_no",
    "person_id",
    "household_id",
    "psu_id",
    "persons",
}
_TIMESTAMP_COLUMNS = {"landed_at", "revised_at", "received_at", "delivered_at"}


def _build_schema(*names: str) -> StructType:
    types = dict.fromkeys(_INTEGER_COLUMNS, LongType()) | dict.fromkeys(
        _TIMESTAMP_COLUMNS, TimestampType()
    )
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


SCHEMAS = {
    RAW: _build_schema(
        "row_id",
        "source_path",
        "landed_at",
        *HOUSEHOLD.sources,
        "person_id",
        "household_id",
        "psu_id",
        "weight_text",
        "c007",
        "remarks",
    ),
    REVISIONS: _build_schema(
        "revision_id",
        "row_id",
        "revised_at",
        "received_at",
        "source_path",
        *HOUSEHOLD.sources,
    ),
    DELIVERIES: _build_schema(
        "delivery_id",
        "delivered_at",
        "field_sep",
        "has_header",
        "fail_on_missing",
        "index_map",
    ),
    LINES: _build_schema(
        "line_id", "delivery_id", "source_path", "line_no", "line_text"
    ),
    CURATED: HOUSEHOLD.curated_schema,
    SERVING: HOUSEHOLD.serving_schema,
    COLUMN_MAP: _build_schema("target_column", "source_field", "codebook"),
    CODEBOOKS: _build_schema("codebook", "raw_code", "label_text"),
    POPULATION: _build_schema(STATE, AREA, SEX, AGE_BAND, "persons"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def collect_control_rows(
    df: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect a control table, such as a list of runs or partitions, to the driver.

    Control tables do not grow with the number of respondents. If one still exceeds ``limit``,
    which defaults to the session setting, an error is raised rather than truncating the result.
    """
    if limit is None:
        limit = int(
            df.sparkSession.conf.get(CONTROL_ROWS_SETTING, str(MAX_CONTROL_ROWS))
        )
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ControlTableTooLargeError(
            f"more than {limit} {description}; raise {CONTROL_ROWS_SETTING}"
        )
    return rows


def create_control_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of control rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
