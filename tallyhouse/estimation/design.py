"""Design-based survey estimates that account for clustering by area and by household."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.answers import (
    count_valid,
    count_where,
    is_no,
    is_symptomatic,
    is_yes,
)
from tallyhouse.functions.numbers import sampling_weight
from tallyhouse.functions.shapes import explode_rows, with_computed
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import decode_rows
from tallyhouse.questionnaire import PARTITION, PERIOD, SYMPTOMS

RESAMPLES = 200
MIN_HOUSEHOLDS = 100

_ROUNDING_TOLERANCE = 1e-14


def weighted_rates(raw_df: DataFrame) -> DataFrame:
    """Compute weighted monthly symptom rates with linearised standard errors over sampling areas.

    An area's residual is ``(1 - rate) * yes - rate * no``, where ``yes`` and ``no`` are summed
    weights. The sum of squared residuals is expanded into sums that do not depend on the rate,
    so a single pass is enough.
    """
    sampled_df = raw_df.where(F.col("psu_id").isNotNull())
    weighted_df = with_computed(
        sampled_df, {"weight": sampling_weight(F.col("weight_text"))}
    )
    decoded_df = decode_rows(weighted_df.dropna(subset="weight"), ["psu_id", "weight"])

    def sum_weights_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0.0))

    area_totals_df = decoded_df.groupBy("psu_id", *PERIOD).agg(
        explode_rows(
            {
                "symptom": name,
                "n_valid": count_valid(name),
                "yes": sum_weights_where(is_yes(name)),
                "no": sum_weights_where(is_no(name)),
            }
            for name in SYMPTOMS
        )
    )
    yes = F.col("yes")
    no = F.col("no")
    n_areas = F.count("*")
    total_weight = F.sum(yes) + F.sum(no)
    rate = F.sum(yes) / total_weight
    no_rate = F.sum(no) / total_weight
    squared_terms = no_rate * no_rate * F.sum(yes * yes) + rate * rate * F.sum(no * no)
    residual_ss = squared_terms - 2 * rate * no_rate * F.sum(yes * no)
    residual_ss = F.when(
        residual_ss > squared_terms * _ROUNDING_TOLERANCE, residual_ss
    ).otherwise(0.0)
    return (
        area_totals_df.where(F.col("n_valid") > 0)
        .groupBy(*PERIOD, "symptom")
        .agg(
            F.sum("n_valid").alias("n_valid"),
            n_areas.alias("n_areas"),
            F.sum(yes).alias("weighted_yes"),
            rate.alias("rate"),
            (
                F.sqrt(F.try_divide(n_areas, n_areas - 1) * residual_ss) / total_weight
            ).alias("std_error"),
        )
    )


def effective_sizes(raw_df: DataFrame) -> DataFrame:
    """Compute Kish's effective sample size for each month and state.

    ``design_effect`` is the factor by which unequal weights inflate the variance, and
    ``largest_share`` shows when a single mistyped weight is the cause.
    """
    decoded_df = decode_rows(
        raw_df, [sampling_weight(F.col("weight_text")).alias("weight")]
    )
    weight = F.col("weight")
    effective_n = F.sum(weight) ** 2 / F.sum(weight * weight)
    return decoded_df.groupBy(*PARTITION).agg(
        F.count("*").alias("n_rows"),
        F.count(weight).alias("n_weighted"),
        effective_n.alias("effective_n"),
        (F.count(weight) / effective_n).alias("design_effect"),
        (F.max(weight) / F.sum(weight)).alias("largest_share"),
    )


def bootstrap_shares(
    raw_df: DataFrame,
    n_resamples: int = RESAMPLES,
    min_households: int = MIN_HOUSEHOLDS,
) -> DataFrame:
    """Compute the monthly symptomatic share with a bootstrap standard error and 95% interval.

    In a Poisson bootstrap each household is drawn a Poisson(1) number of times. Households with
    equal size and symptomatic count are interchangeable, and a group of ``k`` is drawn Poisson(k)
    times in total. Only the groups are resampled, so the cost does not grow with the number of
    households.
    """
    decoded_df = decode_rows(
        raw_df.where(F.col("household_id").isNotNull()), ["household_id"]
    )
    households_df = decoded_df.groupBy("household_id", *PERIOD).agg(
        F.count("*").alias("size"), count_where(is_symptomatic()).alias("ill")
    )
    shares_df = _resampled_shares(households_df, n_resamples)

    def get_observed(name: str) -> Column:
        return F.max(F.when(F.col("sample") == 0, F.col(name)))

    resampled_share = F.when(F.col("sample") > 0, F.col("share"))
    error_stats = {
        "std_error": F.stddev(resampled_share),
        "low": F.percentile(resampled_share, 0.025),
        "high": F.percentile(resampled_share, 0.975),
    }
    has_min_households = get_observed("n_households") >= min_households
    # Sort so that floating-point sums are deterministic down to the last digit.
    sorted_df = shares_df.repartition(*PERIOD).sortWithinPartitions(*PERIOD, "sample")
    return sorted_df.groupBy(*PERIOD).agg(
        *[get_observed(name).alias(name) for name in ("n", "n_households", "share")],
        *[
            F.when(has_min_households, value).alias(name)
            for name, value in error_stats.items()
        ],
    )


def _resampled_shares(households_df: DataFrame, n_resamples: int) -> DataFrame:
    """Compute ``share`` per month and bootstrap ``sample``. Sample 0 is the observed data."""
    group_cols = [*PERIOD, "size", "ill"]

    @F.pandas_udf("array<bigint>")
    def resample_counts(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = [np.random.default_rng(int(seed) % 2**64) for seed in seeds]
        return pd.Series(
            [[k, *rng.poisson(k, n_resamples)] for k, rng in zip(counts, generators)]
        )

    draws = F.posexplode(resample_counts("n", F.xxhash64(*group_cols))).alias(
        "sample", "k"
    )
    samples_df = (
        count_by(households_df, group_cols)
        .select(*group_cols, draws)
        .groupBy(*PERIOD, "sample")
        .agg(
            F.sum(F.col("k") * F.col("size")).alias("n"),
            F.sum("k").alias("n_households"),
            F.sum(F.col("k") * F.col("ill")).alias("n_ill"),
        )
    )
    return samples_df.withColumn("share", F.try_divide("n_ill", "n"))
