"""Panel reports using columns found only in raw data: person IDs, household IDs and landing times.

Rows are aggregated in stages using functions that support map-side partial aggregation, so a skewed
person or household key never sends all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.answers import count_where, is_symptomatic, is_yes
from tallyhouse.functions.periods import (
    SOURCE_PATH,
    is_calendar_month,
    month_number,
    period_of,
    utc_date,
)
from tallyhouse.functions.shapes import explode_rows, first_matching_case, share_within
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import filter_with_period, decode_rows, with_labels
from tallyhouse.questionnaire import ADMITTED, PERIOD, SOUGHT_CARE, SYMPTOMS

MAX_HOUSEHOLD_SIZE_BUCKET = 6

_STATUSES = ["absent", "none", "symptomatic", "care", "admitted"]


def count_status_transitions(raw_df: DataFrame) -> DataFrame:
    """Count persons by their most severe status in consecutive months (``absent`` if unobserved)."""
    conditions_by_severity = {
        "admitted": is_yes(ADMITTED),
        "care": is_yes(SOUGHT_CARE),
        "symptomatic": is_symptomatic(),
    }
    severity_cases = {
        _STATUSES.index(name): condition
        for name, condition in conditions_by_severity.items()
    }
    severity_df = _prepare_interviews(raw_df).withColumn(
        "grade", first_matching_case(severity_cases, _STATUSES.index("none"))
    )
    # To avoid a self-join, each interview starts its month's transition and ends the previous one.
    endpoints_df = severity_df.select(
        "person_id",
        explode_rows(
            [
                {"month": F.col("month"), "start": F.col("grade"), "end": 0},
                {"month": F.col("month") - 1, "start": 0, "end": F.col("grade")},
            ]
        ),
    )
    transitions_df = endpoints_df.groupBy("person_id", "month").agg(
        F.get(F.lit(_STATUSES), F.max("start")).alias("from_status"),
        F.get(F.lit(_STATUSES), F.max("end")).alias("to_status"),
    )
    status_cols = ["from_status", "to_status"]
    counts_df = count_by(
        transitions_df.filter(F.col("from_status") != "absent"), ["month", *status_cols]
    )
    share = share_within("n", ["month", "from_status"]).alias("share")
    return counts_df.select(*period_of(F.col("month")), *status_cols, "n", share)


def compute_retention(raw_df: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, including counts of persons with no missed months."""
    # The collect_set is bounded by the number of months, regardless of a person's row count.
    persons_df = (
        _prepare_interviews(raw_df)
        .groupBy("person_id")
        .agg(F.sort_array(F.collect_set("month")).alias("months"))
    )
    visits_df = persons_df.select(
        F.get("months", 0).alias("cohort"),
        F.posexplode("months").alias("visits_before", "month"),
    )
    months_since = F.col("month") - F.col("cohort")
    counts_df = visits_df.groupBy(
        "cohort", months_since.cast("int").alias("months_since")
    ).agg(
        F.count("*").alias("n_seen"),
        count_where(F.col("visits_before") == months_since).alias("n_unbroken"),
    )
    retention_rate = F.col("n_seen") / F.max("n_seen").over(
        Window.partitionBy("cohort")
    )
    return counts_df.select(
        *period_of(F.col("cohort")),
        *counts_df.columns[1:],
        retention_rate.alias("retention"),
    )


def compute_household_spread(raw_df: DataFrame) -> DataFrame:
    """Measure within-household symptom clustering by month and household size.

    ``spread_rate`` is the share of other members who are symptomatic, given that one member is.
    """
    id_cols = ["household_id", "person_id"]
    members_df = (
        decode_rows(raw_df.dropna(subset=id_cols), id_cols)
        .groupBy(*id_cols, *PERIOD)
        .agg(F.max(is_symptomatic()).alias("is_ill"))
    )
    households_df = members_df.groupBy("household_id", *PERIOD).agg(
        F.count("*").alias("members"), count_where(F.col("is_ill")).alias("ill")
    )
    n_members, n_ill = F.col("members"), F.col("ill")
    size_bucket = (
        F.least(n_members, F.lit(MAX_HOUSEHOLD_SIZE_BUCKET))
        .cast("int")
        .alias("size_class")
    )
    n_ill_contacts = F.sum(F.when(n_ill > 0, n_ill - 1))
    n_contacts = F.sum(F.when(n_ill > 0, n_members - 1))
    return households_df.groupBy(*PERIOD, size_bucket).agg(
        F.count("*").alias("n_households"),
        count_where(n_ill > 0).alias("n_affected"),
        count_where(n_ill > 1).alias("n_multiple"),
        F.try_divide(n_ill_contacts, n_contacts).alias("spread_rate"),
    )


def compute_vintages(raw_df: DataFrame) -> DataFrame:
    """Compute each month's cumulative row count and symptomatic share as of each landing date."""
    labelled_df = with_labels(raw_df, SYMPTOMS).withColumn(
        "landed_on", utc_date(F.col("landed_at"))
    )
    file_counts_df = labelled_df.groupBy(SOURCE_PATH, "landed_on").agg(
        F.count("*").alias("n"), count_where(is_symptomatic()).alias("n_ill")
    )
    daily_df = (
        filter_with_period(file_counts_df)
        .groupBy(*PERIOD, "landed_on")
        .agg(F.sum("n").alias("n_new"), F.sum("n_ill").alias("n_ill"))
    )
    month_window = Window.partitionBy(*PERIOD)
    cumulative_window = month_window.orderBy("landed_on")
    n_known = F.sum("n_new").over(cumulative_window)
    return daily_df.select(
        *PERIOD,
        "landed_on",
        "n_new",
        n_known.alias("n_known"),
        (F.sum("n_ill").over(cumulative_window) / n_known).alias("share_known"),
        (n_known / F.sum("n_new").over(month_window)).alias("completeness"),
    )


def _prepare_interviews(raw_df: DataFrame) -> DataFrame:
    decoded_df = decode_rows(
        raw_df.filter(F.col("person_id").isNotNull()), ["person_id"]
    )
    return decoded_df.filter(is_calendar_month()).withColumn("month", month_number())
