"""Build the version history of each record, with validity intervals (SCD Type 2).

Comparing and numbering a record's versions takes one shuffle and one sort. However, a single record
may account for a third of all revisions. Such skewed records are range-partitioned, with windows
evaluated per range and boundary values broadcast in a table of a few rows per range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import filter_with_period, to_packed
from tallyhouse.operators.packing import unpack
from tallyhouse.operators.revisions import VERSION, rejected_revisions
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sinks.tree import write_batch
from tallyhouse.sources.tree import read_dataset
from tallyhouse.spec import Spec
from tallyhouse.workspace import materialise

# Skew threshold: up to this many revisions (about 10 MB to sort), a record is not worth splitting.
BUSY_REVISIONS = 100_000

_VERSION_ORDER = ("is_revision", *VERSION)
_RANGE_KEYS = ["row_id", "range"]


def build_history(
    raw: DataFrame,
    revisions: DataFrame,
    target: str,
    rejected_path: str,
    batch: str = "all",
    spec: Spec = HOUSEHOLD,
) -> DataFrame:
    """Write :func:`compute_version_history` output as ``batch`` under ``target`` and return it.

    Invalid revisions go to ``rejected_path`` with the reason. A rerun overwrites both outputs.
    """
    write_batch(rejected_revisions(revisions, spec), rejected_path, batch)
    history = compute_version_history(raw, revisions, spec)
    return read_dataset(
        raw.sparkSession, write_batch(history, target, batch), history.schema
    )


def as_of(history: DataFrame, timestamp: datetime, spec: Spec = HOUSEHOLD) -> DataFrame:
    """Return a snapshot of ``row_id`` and the curated columns as of ``timestamp``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_expired = F.col("is_current") | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select("row_id", *spec.columns)


def compute_version_history(
    raw: DataFrame, revisions: DataFrame, spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Return each record's original row and its revisions, excluding no-op revisions.

    Revisions are ordered by ``revised_at`` (nulls first), then by id. A version is valid from the
    later of its ``revised_at`` and the record's ``landed_at`` until the next version starts.
    """
    landed = to_packed(filter_with_period(raw, spec), ["row_id", "landed_at"], spec)
    valid_revisions = filter_with_period(
        revisions.filter(F.col("row_id").isNotNull()), spec
    )
    revised = to_packed(valid_revisions, ["row_id", *VERSION], spec).distinct()
    value_cols = [
        name for name in landed.columns if name not in ("row_id", "landed_at")
    ]
    versions = landed.unionByName(revised, allowMissingColumns=True).withColumn(
        "is_revision", F.col("revision_id").isNotNull()
    )
    if skewed_ids := _find_skewed_ids(valid_revisions):
        is_skewed = F.col("row_id").isin(skewed_ids)
        unskewed = _build_versions_by_record(
            versions.filter(F.col("row_id").isNull() | ~is_skewed), value_cols
        )
        skewed = _build_versions_by_range(versions.filter(is_skewed), value_cols)
        numbered = unskewed.unionByName(skewed, allowMissingColumns=True)
    else:
        numbered = _build_versions_by_record(versions, value_cols)
    version_cols = "version_no", "revision_id", "valid_from", "valid_to", "is_current"
    return unpack(numbered).select("row_id", *version_cols, *spec.columns)


def _find_skewed_ids(revisions: DataFrame) -> list[int]:
    """Return the ids of skewed records to split across tasks, at most one per shuffle partition.

    With N shuffle partitions, a record outside the top N has at most 1/N of all revisions.
    """
    n_partitions = int(revisions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed = count_by(revisions, ["row_id"]).filter(F.col("n") > BUSY_REVISIONS)
    return [
        row.row_id for row in skewed.orderBy(F.desc("n"), "row_id").take(n_partitions)
    ]


def _build_versions_by_record(versions: DataFrame, value_cols: list[str]) -> DataFrame:
    """Detect and number changed versions, processing each record in a single task."""
    values = F.struct(*value_cols)
    record_window = Window.partitionBy("row_id").orderBy(*_VERSION_ORDER)
    compared = versions.withColumns(
        {
            "is_change": ~values.eqNullSafe(F.lag(values).over(record_window)),
            "valid_from": F.greatest(
                "revised_at", F.max("landed_at").over(record_window)
            ),
        }
    )
    return compared.filter("is_change").withColumns(
        {
            "version_no": F.row_number().over(record_window),
            "valid_to": F.lead("valid_from").over(record_window),
            "is_current": F.lead("is_change").over(record_window).isNull(),
        }
    )


def _build_versions_by_range(versions: DataFrame, value_cols: list[str]) -> DataFrame:
    """Like :func:`_build_versions_by_record`, but range-partition each record across tasks."""
    # Spark reads the input twice: once to sample range boundaries and once to shuffle.
    partitioned = materialise(versions).repartitionByRange("row_id", *_VERSION_ORDER)
    changes = _detect_changes(
        materialise(partitioned.withColumn("range", F.spark_partition_id())), value_cols
    )
    return _assign_version_numbers(materialise(changes))


def _detect_changes(versions: DataFrame, value_cols: list[str]) -> DataFrame:
    """Keep versions that differ from the previous version, and add ``valid_from``."""
    values = F.struct(*value_cols)
    record_window = Window.partitionBy("row_id").orderBy("range")
    boundaries = versions.groupBy(*_RANGE_KEYS).agg(
        F.lag(F.max_by(values, F.struct(*_VERSION_ORDER)))
        .over(record_window)
        .alias("before"),
        F.max(F.max("landed_at")).over(record_window).alias("landed_before"),
    )
    range_window = Window.partitionBy(*_RANGE_KEYS).orderBy(*_VERSION_ORDER)
    joined = versions.join(
        F.broadcast(boundaries.dropna(subset="before")), _RANGE_KEYS, "left"
    )
    compared = joined.withColumns(
        {
            "before": F.coalesce(F.lag(values).over(range_window), "before"),
            "valid_from": F.greatest(
                "revised_at", F.max("landed_at").over(range_window), "landed_before"
            ),
        }
    )
    return compared.filter(~values.eqNullSafe(F.col("before"))).drop(
        "before", "landed_before"
    )


def _assign_version_numbers(changes: DataFrame) -> DataFrame:
    start = F.struct("valid_from")
    record_window = Window.partitionBy("row_id").orderBy("range")
    boundaries = changes.groupBy(*_RANGE_KEYS).agg(
        (F.sum(F.count("*")).over(record_window) - F.count("*")).alias("n_before"),
        F.lead(
            F.struct(
                F.min_by("valid_from", F.struct(*_VERSION_ORDER)).alias("valid_from")
            )
        )
        .over(record_window)
        .alias("after"),
    )
    shared_boundaries = boundaries.filter("n_before > 0 OR after IS NOT NULL")
    range_window = Window.partitionBy(*_RANGE_KEYS).orderBy(*_VERSION_ORDER)
    next_start = F.coalesce(F.lead(start).over(range_window), "after")
    return changes.join(
        F.broadcast(shared_boundaries), _RANGE_KEYS, "left"
    ).withColumns(
        {
            "version_no": (
                F.coalesce("n_before", F.lit(0)) + F.row_number().over(range_window)
            ).cast("int"),
            "valid_to": next_start["valid_from"],
            "is_current": next_start.isNull(),
        }
    )
