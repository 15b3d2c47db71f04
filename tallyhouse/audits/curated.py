"""Data quality checks to run on the curated table before loading or reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.answers import any_yes, count_where, is_no, is_yes
from tallyhouse.functions.codes import is_stray, look_up
from tallyhouse.functions.periods import is_calendar_month, month_number, period_of
from tallyhouse.functions.shapes import all_of, explode_rows, first_matching_case
from tallyhouse.operators.counts import count_by, label_counts, unpivot_matching_values
from tallyhouse.questionnaire import (
    ADMITTED,
    HOUSEHOLD,
    PARTITION,
    PRIVATE_HOSPITAL,
    PUBLIC_HOSPITAL,
    SEDATED,
    SOUGHT_CARE,
    STATE,
    STATES,
    SYMPTOMS,
)
from tallyhouse.spec import Spec
from tallyhouse.workspace import materialise


def find_invalid_labels(curated: DataFrame, spec: Spec = HOUSEHOLD) -> DataFrame:
    """Count invalid labels per column and flag those that exceed the database column width."""
    predicates = {field.target: is_stray(field) for field in spec.fields}
    group_cols = ["column_name", "stray_value"]
    invalid_values = unpivot_matching_values(curated, predicates, spec.period).toDF(
        *spec.period, *group_cols
    )
    invalid_counts = (
        count_by(invalid_values, invalid_values.columns)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_periods"))
    )
    max_width = look_up(F.col("column_name"), spec.widths, "int")
    return invalid_counts.withColumn("too_wide", F.length("stray_value") > max_width)


def count_consistency_violations(curated: DataFrame) -> DataFrame:
    """Count checked and failing rows per month, state and consistency rule."""
    in_hospital = any_yes([PUBLIC_HOSPITAL, PRIVATE_HOSPITAL])
    rules = {
        "care_without_symptom": (is_yes(SOUGHT_CARE), all_of(map(is_no, SYMPTOMS))),
        "hospital_without_care": (in_hospital, ~is_yes(SOUGHT_CARE)),
        "admitted_without_care": (is_yes(ADMITTED), ~is_yes(SOUGHT_CARE)),
        "sedated_without_admission": (is_yes(SEDATED), ~is_yes(ADMITTED)),
    }
    return curated.groupBy(*PARTITION).agg(
        explode_rows(
            {
                "rule_name": name,
                "n_checked": count_where(precondition),
                "n_failed": count_where(precondition & violation),
            }
            for name, (precondition, violation) in rules.items()
        )
    )


def coverage_gaps(curated: DataFrame) -> DataFrame:
    """Classify each state and month in the observed range as ``missing``, ``thin`` or ``ok``."""
    has_valid_keys = (
        F.col("ano").between(1, 9999)
        & is_calendar_month()
        & F.col(STATE).isin(*STATES.labels)
    )
    valid_rows = curated.filter(has_valid_keys).withColumn("month", month_number())
    counts = materialise(count_by(valid_rows, ["month", STATE]))
    months = counts.agg(
        F.explode(F.sequence(F.min("month"), F.max("month"))).alias("month")
    )
    grid = months.withColumn(STATE, F.explode(F.lit(list(STATES.labels))))
    dense_counts = grid.join(counts, ["month", STATE], "left").fillna(0, ["n"])
    with_median = dense_counts.withColumn(
        "median_n", F.median("n").over(Window.partitionBy(STATE))
    )
    status_cases = {
        "missing": F.col("n") == 0,
        "thin": F.col("n") < F.col("median_n") / 2,
    }
    status = first_matching_case(status_cases, "ok").alias("status")
    return with_median.select(
        *period_of(F.col("month")), STATE, "n", "median_n", status
    )


def distribution_drift(curated: DataFrame) -> DataFrame:
    """Compute each string column's total variation distance from the previous calendar month."""
    valid_rows = curated.filter(is_calendar_month()).withColumn("month", month_number())
    current_and_lagged = explode_rows(
        [
            {
                "month": F.col("month"),
                "now": F.col("n"),
                "before": F.lit(0).cast("long"),
            },
            {
                "month": F.col("month") + 1,
                "now": F.lit(0).cast("long"),
                "before": F.col("n"),
            },
        ]
    )
    keys = ["column_name", "value"]
    n_current = F.col("now")
    n_previous = F.col("before")
    counts = label_counts(valid_rows, HOUSEHOLD.targets, ["month"]).select(
        *keys, current_and_lagged
    )
    value_counts = counts.groupBy("month", *keys).agg(
        F.sum(n_current).alias("now"), F.sum(n_previous).alias("before")
    )
    window = Window.partitionBy("month", "column_name")
    totals = {
        "rows_now": F.sum(n_current).over(window),
        "rows_before": F.sum(n_previous).over(window),
    }
    with_totals = value_counts.withColumns(totals).filter(
        "rows_now > 0 AND rows_before > 0"
    )
    proportion_diff = F.abs(
        n_current / F.col("rows_now") - n_previous / F.col("rows_before")
    )
    drift = with_totals.groupBy("month", "column_name").agg(
        F.least(F.sum(proportion_diff) / 2, F.lit(1.0)).alias("distance"),
        count_where(n_previous == 0).alias("n_new_values"),
        count_where(n_current == 0).alias("n_lost_values"),
    )
    return drift.select(*period_of(F.col("month")), *drift.columns[1:])
