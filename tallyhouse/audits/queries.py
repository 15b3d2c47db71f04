"""Audit queries that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import curated, deliveries, impact
from tallyhouse.operators import mapping
from tallyhouse.operators.counts import (
    find_mismatched_rows,
    preview_period_counts,
    reconcile,
)
from tallyhouse.operators.packing import pack, unpack
from tallyhouse.questionnaire import PARTITION
from tallyhouse.sources.deliveries import describe_files, read_lines_and_deliveries
from tallyhouse.sources.tables import (
    CODEBOOKS,
    COLUMN_MAP,
    CURATED,
    RAW,
    REVISIONS,
    SERVING,
    read_table,
)


def delivery_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery and report the reason for any rejection."""
    lines, delivery_list = read_lines_and_deliveries(spark, data_dir)
    return deliveries.validate_deliveries(
        describe_files(lines, delivery_list), delivery_list
    )


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in which an expected field is missing or has changed position."""
    lines, delivery_list = read_lines_and_deliveries(spark, data_dir, header=True)
    return deliveries.header_drift(describe_files(lines, delivery_list))


def malformed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's blank lines and lines with too few or too many fields."""
    lines, delivery_list = read_lines_and_deliveries(spark, data_dir)
    return deliveries.malformed_lines(lines, describe_files(lines, delivery_list))


def null_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per delivery and field by cause: missing, truncated, empty or unknown code."""
    lines, delivery_list = read_lines_and_deliveries(spark, data_dir, header=True)
    return deliveries.count_null_causes(lines, describe_files(lines, delivery_list))


def misfiled_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the year in each file's records matches the year in its path."""
    return deliveries.audit_year_mismatches(*read_lines_and_deliveries(spark, data_dir))


def backfill_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which deliveries a backfill would overwrite in each partition, with row counts."""
    return impact.backfill_impact(*read_lines_and_deliveries(spark, data_dir))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mapped, unused, unmapped and conflicting codes for the mapping workbook."""
    tables = [
        read_table(spark, data_dir, name) for name in (RAW, COLUMN_MAP, CODEBOOKS)
    ]
    return mapping.compute_mapping_coverage(*tables)


def preload_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated row counts for the first 50 periods, along with the total."""
    return preview_period_counts(read_table(spark, data_dir, CURATED))


def curated_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid curated labels and flag those that exceed the database column width."""
    return curated.find_invalid_labels(read_table(spark, data_dir, CURATED))


def answer_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistent answers by month and state."""
    return curated.count_consistency_violations(read_table(spark, data_dir, CURATED))


def partition_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag month and state partitions that are missing or have unusually low row counts."""
    return curated.coverage_gaps(read_table(spark, data_dir, CURATED))


def answer_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each column."""
    return curated.distribution_drift(read_table(spark, data_dir, CURATED))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the curated and serving tables by month and state."""
    left, right = (read_table(spark, data_dir, name) for name in (CURATED, SERVING))
    return reconcile(left, right, PARTITION)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose occurrence counts differ between the curated and serving tables."""
    left, right = (read_table(spark, data_dir, name) for name in (CURATED, SERVING))
    return unpack(find_mismatched_rows(pack(left), pack(right)))


def refresh_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the partitions that a refresh would add, overwrite or leave stale."""
    return impact.refresh_impact(
        *[read_table(spark, data_dir, name) for name in (CURATED, RAW)]
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how pending corrections would change monthly rates."""
    return impact.revision_impact(
        *[read_table(spark, data_dir, name) for name in (RAW, REVISIONS)]
    )


def revision_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that pending corrections would change, fill or null out."""
    return impact.column_changes(
        *[read_table(spark, data_dir, name) for name in (RAW, REVISIONS)]
    )
