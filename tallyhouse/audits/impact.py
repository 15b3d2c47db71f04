"""Dry-run impact analysis for refreshes, backfills and correction batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.audits.deliveries import ACCEPTED, validate_deliveries
from tallyhouse.functions.answers import count_where, is_valid, is_yes
from tallyhouse.functions.codes import labels
from tallyhouse.functions.periods import SOURCE_PATH
from tallyhouse.functions.shapes import (
    with_codegen_barrier,
    constant_array,
    first_matching_case,
)
from tallyhouse.operators.counts import count_by, merge_counts
from tallyhouse.operators.decoding import filter_with_period, to_packed
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.packing import pack_raw_codes, unpack
from tallyhouse.operators.revisions import winning_revisions
from tallyhouse.questionnaire import ANSWERS, HOUSEHOLD, PERIOD
from tallyhouse.sinks.tree import nullify_empty_partition_values
from tallyhouse.sources.deliveries import Delivery, describe_files, pack_data_lines
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.spec import Spec
from tallyhouse.workspace import materialise


def refresh_impact(
    curated: DataFrame, raw: DataFrame, spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Preview how curating ``raw`` would affect each partition of the curated dataset.

    A partition is ``stale`` if its month is refreshed but the batch has no rows for its state.
    Raw rows are pre-aggregated by file and code, so only the aggregates need decoding.
    """
    partition_by = spec.partition_by
    code_cols = {field.source for field in spec.folder_fields}
    file_counts = filter_with_period(
        count_by(raw, [SOURCE_PATH, *code_cols], "n_new"), spec
    )
    new_counts = file_counts.select("*", *labels(spec.folder_fields)).select(
        *partition_by, "n_new"
    )
    old_counts = nullify_empty_partition_values(
        count_by(curated, partition_by, "n_old"), partition_by
    )
    n_old, n_new = F.col("n_old"), F.col("n_new")
    effect_cases = {
        "added": n_old == 0,
        "replaced": n_new > 0,
        "stale": F.max(n_new).over(Window.partitionBy(*spec.period)) > 0,
    }
    return merge_counts([old_counts, new_counts], partition_by).withColumns(
        {
            "n_after": F.when(n_new > 0, n_new).otherwise(n_old),
            "effect": first_matching_case(effect_cases, "untouched"),
        }
    )


def backfill_impact(
    lines: DataFrame, deliveries: Sequence[Delivery], spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Preview the per-partition effect of replaying the accepted deliveries in order.

    A delivery overwrites entire partitions, so a few late-arriving rows can replace a full month.
    This shows up as ``n_rows`` far below ``n_replaced``. Only entries marked ``is_final`` would
    remain in the curated dataset.
    """
    files = describe_files(lines, deliveries, spec)
    accepted = validate_deliveries(files, deliveries, spec).filter(
        F.col("verdict") == ACCEPTED
    )
    accepted_ids = [
        row.delivery_id for row in collect_control_rows(accepted, "deliveries")
    ]
    packed_rows = pack_data_lines(lines, files, accepted_ids, spec)
    replay_order = create_control_df(
        lines.sparkSession,
        [delivery.turn for delivery in deliveries],
        "at bigint, delivery_id bigint",
    )
    counts = count_by(packed_rows, ["delivery_id", *spec.partition_by], "n_rows").join(
        replay_order, "delivery_id"
    )
    replay_window = Window.partitionBy(*spec.partition_by).orderBy("at", "delivery_id")
    return counts.withColumns(
        {
            "replaces": F.lag("delivery_id").over(replay_window),
            "n_replaced": F.lag("n_rows", default=0).over(replay_window),
            "is_final": F.lead("delivery_id").over(replay_window).isNull(),
        }
    ).drop("at")


def revision_impact(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare monthly yes and valid answer counts before and after applying the latest revisions.

    Rows stay packed through the join, and only distinct answer patterns are decoded.
    """
    answer_spec = Spec(
        tuple(map(HOUSEHOLD.field, ANSWERS)), HOUSEHOLD.period_patterns, PERIOD
    )
    latest_revisions = materialise(winning_revisions(revisions, answer_spec))
    packed_rows = filter_with_period(raw).select(
        "row_id", *PERIOD, *pack_raw_codes(answer_spec.fields)
    )
    revised_ids = broadcast_if_small(
        latest_revisions.select("row_id", F.lit(False).alias("after"))
    )
    old_rows = packed_rows.join(revised_ids, "row_id", "left").fillna(True, ["after"])
    new_rows = latest_revisions.select(
        *packed_rows.columns, F.lit(True).alias("after"), F.lit(False).alias("before")
    )
    combined = (
        old_rows.withColumn("before", F.lit(True)).unionByName(new_rows).drop("row_id")
    )
    patterns = unpack(count_by(combined, combined.columns))

    unpivoted = patterns.unpivot(
        [*PERIOD, "before", "after", "n"], list(ANSWERS), "question", "answer"
    )
    counts = unpivoted.groupBy(*PERIOD, "question").agg(
        *[
            F.sum(F.when(F.col(snapshot) & condition, F.col("n")).otherwise(0)).alias(
                f"{metric}_{snapshot}"
            )
            for snapshot in ("before", "after")
            for metric, condition in {
                "yes": is_yes("answer"),
                "valid": is_valid("answer"),
            }.items()
        ]
    )
    rate_change = F.try_divide("yes_after", "valid_after") - F.try_divide(
        "yes_before", "valid_before"
    )
    return counts.withColumn("rate_change", rate_change)


def column_changes(
    raw: DataFrame, revisions: DataFrame, spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Count the values per curated column that the latest revisions keep, change, fill or null out.

    A revision replaces the entire row, so a feed that omits a field overwrites valid answers with
    nulls. This shows up as a large ``n_blanked``, even when the rates barely change.

    Both sides stay packed through the join, and only matched rows are decoded.
    """

    def build_value_array(name: str) -> Column:
        return F.array(
            *[F.col(column).cast("string") for column in spec.columns]
        ).alias(name)

    latest_revisions = materialise(winning_revisions(revisions, spec))
    existing = to_packed(filter_with_period(raw, spec), ["row_id"], spec)
    revised = latest_revisions.select(
        "row_id", F.struct(*existing.drop("row_id").columns).alias("revised")
    )
    matched = existing.join(broadcast_if_small(revised), "row_id")
    with_old_values = unpack(with_codegen_barrier(matched)).select(
        build_value_array("old"), "revised.*"
    )
    pairs = unpack(with_codegen_barrier(with_old_values)).select(
        "old", build_value_array("new")
    )
    column_names = F.posexplode(constant_array(spec.columns)).alias("at", "column_name")
    old_value = F.get("old", "at")
    new_value = F.get("new", "at")
    change_conditions = {
        "n_unchanged": old_value.eqNullSafe(new_value),
        "n_changed": old_value != new_value,
        "n_filled": old_value.isNull() & new_value.isNotNull(),
        "n_blanked": old_value.isNotNull() & new_value.isNull(),
    }
    return (
        pairs.select("old", "new", column_names)
        .groupBy("column_name")
        .agg(
            *[
                count_where(condition).alias(name)
                for name, condition in change_conditions.items()
            ]
        )
    )
