"""Streaming metrics that update as raw rows arrive.

The state is a few counters per month and geographic state, or per day, so it stays small without
a watermark. Each batch overwrites the entire metrics table, which makes replaying a batch
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.answers import count_where
from tallyhouse.functions.codes import is_lost
from tallyhouse.functions.periods import has_period, utc_date
from tallyhouse.functions.shapes import any_of
from tallyhouse.operators.decoding import decode_rows
from tallyhouse.questionnaire import HOUSEHOLD, PARTITION, SYMPTOMS
from tallyhouse.reports.dashboards import compute_prevalence
from tallyhouse.sinks.tree import replace_partitions
from tallyhouse.streaming.runner import StreamOptions, start

WINDOW_DAYS = 7
# A window raises an alert if the fraction of rows with an unknown code exceeds 1 / UNKNOWN_ONE_IN.
UNKNOWN_ONE_IN = 5

_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def compute_symptom_metrics(raw_df: DataFrame) -> DataFrame:
    """Compute symptom prevalence by month and state from streaming or batch raw rows."""
    return compute_prevalence(decode_rows(raw_df), SYMPTOMS, PARTITION, "symptom")


def count_daily_arrivals(raw_df: DataFrame) -> DataFrame:
    """Count rows per UTC arrival day: in total, without a period, and with an unknown code."""
    return raw_df.groupBy(utc_date(F.col("landed_at")).alias("day")).agg(
        F.count("*").alias("n_rows"),
        count_where(~has_period()).alias("n_no_period"),
        count_where(any_of(map(is_lost, HOUSEHOLD.fields))).alias("n_unknown"),
    )


def arrival_windows(days: DataFrame) -> DataFrame:
    """Sum :func:`count_daily_arrivals` over sliding windows, exploding days instead of raw rows."""
    window_starts = F.transform(
        F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1)),
        lambda offset: F.date_sub("day", offset),
    )
    windows_df = (
        days.withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_no_period", "n_unknown")
            ]
        )
    )
    exceeds_unknown_threshold = F.col("n_unknown") * UNKNOWN_ONE_IN > F.col("n_rows")
    return windows_df.withColumn(
        "alert", (F.col("n_no_period") > 0) | exceeds_unknown_threshold
    )


def start_symptom_metrics(
    raw_df: DataFrame, target_path: str, options: StreamOptions
) -> StreamingQuery:
    """Stream :func:`compute_symptom_metrics` results to the Parquet table at ``target_path``."""
    return _start_metrics_sink(compute_symptom_metrics(raw_df), target_path, options)


def start_arrival_monitor(
    raw_df: DataFrame, target_path: str, options: StreamOptions
) -> StreamingQuery:
    """Stream :func:`arrival_windows` results to the Parquet table at ``target_path``."""
    return _start_metrics_sink(
        count_daily_arrivals(raw_df), target_path, options, arrival_windows
    )


def _start_metrics_sink(
    aggregated_df: DataFrame,
    target_path: str,
    options: StreamOptions,
    post_process: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    def write_metrics(batch_df: DataFrame, _batch_id: int) -> None:
        # Write as a partition so the new metrics are complete before they replace the old ones.
        metrics_df = post_process(batch_df).withColumn("edition", F.lit("latest"))
        replace_partitions(metrics_df, target_path, ["edition"])

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        write_metrics
    )
    return start(
        aggregated_df.sparkSession, writer, options, "figures", _SMALL_STATE_SETTINGS
    )
