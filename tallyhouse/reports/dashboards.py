"""Rates and counts for any grouping of the curated table. Each report needs a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.answers import (
    HEADLINE_COUNTS,
    any_yes,
    count_valid,
    count_where,
    count_yes,
    headline_counts,
)
from tallyhouse.functions.shapes import explode_rows, share_within
from tallyhouse.operators.counts import label_counts
from tallyhouse.questionnaire import ANSWERS, DIMENSIONS, PARTITION, PERIOD, PROFILE


def compute_prevalence(
    df: DataFrame, answers: Sequence[str], by: Sequence[str], question_col: str
) -> DataFrame:
    """Compute ``n``, ``n_yes``, ``n_valid`` and ``rate`` for each group and answer column.

    ``question_col`` identifies each row's answer column. Answers are exploded only after the
    aggregation, so respondent rows are not duplicated. Also supports streaming DataFrames.
    """
    counts = df.groupBy(*by).agg(
        explode_rows(
            {
                question_col: name,
                "n": F.count("*"),
                "n_yes": count_yes(name),
                "n_valid": count_valid(name),
            }
            for name in answers
        )
    )
    return counts.withColumn("rate", F.try_divide("n_yes", "n_valid"))


def compute_any_yes_share(
    df: DataFrame, answers: Sequence[str], by: Sequence[str], count_col: str
) -> DataFrame:
    """Count all rows and rows with any yes (``count_col``) per group, and compute the ``share``."""
    counts = df.groupBy(*by).agg(
        F.count("*").alias("n"), count_where(any_yes(answers)).alias(count_col)
    )
    return counts.withColumn("share", F.col(count_col) / F.col("n"))


def compute_outcome_rates(
    df: DataFrame,
    answers: Sequence[str],
    outcomes: Mapping[str, str],
    question_col: str,
) -> DataFrame:
    """Compute the count and rate of each outcome for each value of each column in ``answers``.

    ``outcomes`` maps the labels used in output column names to answer columns.
    """
    count_exprs = {"n": F.count("*")}
    for label, column in outcomes.items():
        count_exprs |= {
            f"n_{label}": count_yes(column),
            f"valid_{label}": count_valid(column),
        }
    joint_counts = df.groupBy(*answers).agg(
        *[expr.alias(alias) for alias, expr in count_exprs.items()]
    )

    agg_exprs = [F.sum("n").alias("n")]
    for label in outcomes:
        n_yes = F.sum(f"n_{label}")
        n_valid = F.sum(f"valid_{label}")
        agg_exprs += [
            n_yes.alias(f"n_{label}"),
            F.try_divide(n_yes, n_valid).alias(f"{label}_rate"),
        ]
    unpivoted = joint_counts.unpivot(
        list(count_exprs), list(answers), question_col, "answer"
    )
    return unpivoted.groupBy(question_col, "answer").agg(*agg_exprs)


def build_filter_cube(
    curated: DataFrame, filters: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute monthly headline counts for every subset of ``filters``.

    ``rolled_up`` is a bit mask of the rolled-up filters, with the last filter in the lowest bit.
    The data is pre-aggregated at the finest grain to avoid duplicating rows per grouping set.
    """
    base_counts = curated.groupBy(*PERIOD, *filters).agg(*headline_counts())
    subsets = [
        subset
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    cube = base_counts.groupingSets(
        [(*PERIOD, *subset) for subset in subsets], *PERIOD, *filters
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in HEADLINE_COUNTS],
    )
    return cube.select(*PERIOD, "rolled_up", *filters, *HEADLINE_COUNTS)


def compute_frequencies(
    curated: DataFrame,
    columns: Sequence[str] = (*PROFILE, *ANSWERS),
    by: Sequence[str] = PARTITION,
) -> DataFrame:
    """Compute value frequencies per group and column, including null and invalid values."""
    counts = label_counts(curated, columns, by).withColumnRenamed("value", "answer")
    return counts.withColumn("share", share_within("n", [*by, "column_name"]))
