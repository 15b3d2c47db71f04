"""Standalone queries that run each curation step on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidKeyError, MissingColumnsError
from tallyhouse.functions.codes import labels
from tallyhouse.functions.numbers import lenient_int
from tallyhouse.functions.periods import SOURCE_PATH, has_period
from tallyhouse.operators import counts, decoding, mapping, schema
from tallyhouse.questionnaire import (
    AGE_BAND,
    ANSWERS,
    AREA,
    BENEFITS,
    CARE,
    EDUCATION,
    HOUSEHOLD,
    PERIOD,
    SEX,
    STATE,
    SYMPTOMS,
)
from tallyhouse.sources.tables import (
    CODEBOOKS,
    COLUMN_MAP,
    CURATED,
    RAW,
    REVISIONS,
    SCHEMAS,
    SERVING,
    create_control_df,
    read_table,
    table_path,
)
from tallyhouse.sources.tree import read_validated

WORKBOOK_COLUMNS = (
    STATE,
    AREA,
    SEX,
    EDUCATION,
    *ANSWERS,
    "regiao",
    "ocupacao",
    "plano_saude",
)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated table with its stored schema and validate it against the expected one."""
    return read_validated(
        spark, table_path(data_dir, CURATED), HOUSEHOLD.curated_schema
    )


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of the corrections feed that are also in the raw schema."""
    return schema.select_available(
        read_table(spark, data_dir, REVISIONS), SCHEMAS[RAW].names
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each respondent table's row count and the curated columns missing from its files."""

    def validate_table(table_name: str) -> tuple:
        df = spark.read.parquet(table_path(data_dir, table_name))
        try:
            schema.require_columns(df, HOUSEHOLD.columns)
        except MissingColumnsError as exc:
            return table_name, df.count(), exc.columns
        return table_name, df.count(), []

    result_schema = "table_name string, n_rows bigint, missing_columns array<string>"
    return create_control_df(
        spark, map(validate_table, (RAW, CURATED, SERVING)), result_schema
    )


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw columns missing from the corrections feed as typed nulls."""
    return schema.add_missing_columns(
        read_table(spark, data_dir, REVISIONS), SCHEMAS[RAW]
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder and cast the curated table's columns to match the serving schema."""
    return schema.conform_to_schema(
        read_table(spark, data_dir, CURATED), HOUSEHOLD.serving_schema
    )


def path_period_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each raw row's source path."""
    df = decoding.with_period(read_table(spark, data_dir, RAW))
    return df.select("row_id", SOURCE_PATH, *PERIOD)


def lenient_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's age as both the original string and a parsed integer."""
    raw_age = F.col(HOUSEHOLD.field(AGE_BAND).source)
    return read_table(spark, data_dir, RAW).select(
        "row_id", raw_age, lenient_int(raw_age).alias("age")
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the age band for each raw row."""
    return _decode_raw_labels(spark, data_dir, [AGE_BAND])


def decode_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the state for each raw row."""
    return _decode_raw_labels(spark, data_dir, [STATE])


def decode_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the household's area type (urban or rural) for each raw row."""
    return _decode_raw_labels(spark, data_dir, [AREA])


def decode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the respondent's sex for each raw row."""
    return _decode_raw_labels(spark, data_dir, [SEX])


def decode_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the education level for each raw row."""
    return _decode_raw_labels(spark, data_dir, [EDUCATION])


def decode_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the answers about symptoms for each raw row."""
    return _decode_raw_labels(spark, data_dir, SYMPTOMS)


def decode_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the answers about care for each raw row."""
    return _decode_raw_labels(spark, data_dir, CARE)


def decode_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the answers about benefits for each raw row."""
    return _decode_raw_labels(spark, data_dir, BENEFITS)


def curate_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build curated rows, repairing padded, decimal and spelled-out codes."""
    return decoding.decode_with_repairs(read_table(spark, data_dir, RAW), ["row_id"])


def mapping_table_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, decode and enrich the raw columns using the mapping workbook's tables."""
    tables = [
        read_table(spark, data_dir, name) for name in (RAW, COLUMN_MAP, CODEBOOKS)
    ]
    return mapping.apply_mapping(*tables, targets=WORKBOOK_COLUMNS)


def count_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated rows by year and month."""
    return counts.count_by(read_table(spark, data_dir, CURATED), PERIOD)


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all curated rows, including duplicates."""
    return counts.count_by(read_table(spark, data_dir, CURATED), [])


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated row counts for the 50 earliest periods."""
    return counts.take_ordered(count_by_period(spark, data_dir), PERIOD)


def _decode_raw_labels(
    spark: SparkSession, data_dir: str, targets: Iterable[str]
) -> DataFrame:
    return read_table(spark, data_dir, RAW).select(
        "row_id", *labels(map(HOUSEHOLD.field, targets))
    )
