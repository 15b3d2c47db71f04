"""State-level comparisons. Window functions run only over monthly aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import is_calendar_month, month_number
from tallyhouse.questionnaire import AGE_BAND, PARTITION, PERIOD, SEX, STATE, SYMPTOMS
from tallyhouse.reports.dashboards import compute_any_yes_share, compute_prevalence

Z_95 = 1.96


def compute_monthly_trend(curated_df: DataFrame) -> DataFrame:
    """Compute each state's symptomatic share, monthly change, rolling three-month rate and peak.

    Window frames are ranges of calendar months, so a month with no rows counts as a gap.
    """
    monthly_df = compute_any_yes_share(
        curated_df.filter(is_calendar_month()), SYMPTOMS, PARTITION, "n_ill"
    )
    state_window = Window.partitionBy(STATE).orderBy(month_number())
    prev_month_window = state_window.rangeBetween(-1, -1)
    rolling_window = state_window.rangeBetween(-2, 0)
    peak_window = Window.partitionBy(STATE).orderBy(F.desc("share"), *PERIOD)
    return monthly_df.select(
        STATE,
        *PERIOD,
        "n",
        "share",
        (F.col("share") - F.max("share").over(prev_month_window)).alias("share_change"),
        (F.sum("n_ill").over(rolling_window) / F.sum("n").over(rolling_window)).alias(
            "share_3m"
        ),
        (F.row_number().over(peak_window) == 1).alias("is_peak"),
    )


def wilson_lower_bound(n_yes: Column, n: Column, z: float = Z_95) -> Column:
    """Return the Wilson score interval's lower bound for ``n_yes`` successes in ``n`` trials."""
    n_yes = n_yes.cast("double")
    return (n_yes + z * z / 2 - z * F.sqrt(n_yes * (n - n_yes) / n + z * z / 4)) / (
        n + z * z
    )


def rank_states_by_prevalence(curated_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` states per month and symptom, ranked by the Wilson lower bound of their
    prevalence so that small samples do not rank highly by chance."""
    rates_df = compute_prevalence(
        curated_df.filter(F.col(STATE).isNotNull()), SYMPTOMS, PARTITION, "symptom"
    )
    scored_df = rates_df.filter(F.col("n_yes") > 0).withColumn(
        "lower_bound", wilson_lower_bound(F.col("n_yes"), F.col("n_valid"))
    )
    rank_window = Window.partitionBy(*PERIOD, "symptom").orderBy(
        F.desc("lower_bound"), STATE
    )
    top_df = scored_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_df.select(
        *PERIOD, "symptom", "place", STATE, "n_yes", "n_valid", "lower_bound"
    )


def compute_standardised_rates(
    curated_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Compute each state's symptomatic share, crude and standardised by national age and sex."""
    stratum_cols = [SEX, AGE_BAND]
    populated_df = population_df.filter(F.col("persons") > 0)
    weight = F.sum(F.col("persons").cast("double"))
    weights_df = populated_df.groupBy(*stratum_cols).agg(weight.alias("weight"))
    shares_df = compute_any_yes_share(
        curated_df, SYMPTOMS, [*PARTITION, *stratum_cols], "n_ill"
    )
    return (
        shares_df.join(weights_df, stratum_cols)
        .groupBy(*PARTITION)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_strata"),
            (F.sum("n_ill") / F.sum("n")).alias("crude_share"),
            (F.sum(F.col("weight") * F.col("share")) / F.sum("weight")).alias(
                "standard_share"
            ),
        )
    )
