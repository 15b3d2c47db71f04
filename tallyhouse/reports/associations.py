"""Measures of association between respondent attributes and answers.

Respondents are first aggregated into a contingency table in one scan. Column pairs and itemsets
are then exploded from that table's cells, never from respondent rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.answers import count_valid, count_yes, is_no, is_yes
from tallyhouse.functions.shapes import (
    explode_rows,
    bit_mask,
    constant_array,
    first_matching_case,
    names_in_masks,
)
from tallyhouse.operators.counts import count_by
from tallyhouse.questionnaire import (
    ADMITTED,
    AGE_BAND,
    ANSWERS,
    BENEFITS,
    DIMENSIONS,
    PRIVATE_HOSPITAL,
    PUBLIC_HOSPITAL,
    SEX,
    STATE,
)
from tallyhouse.sources.tables import create_control_df
from tallyhouse.workspace import materialise


def compute_chi_square(
    curated: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    answers: Sequence[str] = ANSWERS,
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each dimension and yes/no answer pair."""
    cells = curated.groupBy(*dimensions).agg(
        explode_rows(
            {"question": name, "yes": count_yes(name), "n": count_valid(name)}
            for name in answers
        )
    )
    unpivoted = cells.unpivot(
        ["question", "yes", "n"], list(dimensions), "dimension", "level"
    )
    valid_cells = unpivoted.filter(F.col("level").isNotNull() & (F.col("n") > 0))
    pair_cols = ["dimension", "question"]
    levels = valid_cells.groupBy(*pair_cols, "level").agg(
        F.sum("yes").alias("yes"), F.sum("n").alias("n")
    )

    pair_window = Window.partitionBy(*pair_cols)
    with_pooled_rate = levels.withColumn(
        "p", F.sum("yes").over(pair_window) / F.sum("n").over(pair_window)
    )
    expected = F.col("n") * F.col("p")
    term = F.try_divide((F.col("yes") - expected) ** 2, expected * (1 - F.col("p")))
    stats = with_pooled_rate.groupBy(*pair_cols).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_levels"),
        F.when(F.count("*") > 1, F.sum(term)).alias("chi_square"),
    )
    all_stats = _fill_missing_pairs(stats, dimensions, answers).fillna(
        0, ["n", "n_levels"]
    )
    return all_stats.withColumn("cramers_v", F.sqrt(F.try_divide("chi_square", "n")))


def compute_odds_ratios(
    curated: DataFrame,
    benefits: Sequence[str] = BENEFITS,
    outcomes: Sequence[str] = (PUBLIC_HOSPITAL, PRIVATE_HOSPITAL, ADMITTED),
    strata: Sequence[str] = (STATE, AGE_BAND, SEX),
) -> DataFrame:
    """Compute the crude and Mantel-Haenszel odds ratios for each benefit and outcome pair."""
    flags = {
        name: first_matching_case({False: is_no(name), True: is_yes(name)})
        for name in (*benefits, *outcomes)
    }
    cells = count_by(curated.withColumns(flags), [*strata, *flags])
    exploded = cells.select(
        *strata,
        "n",
        explode_rows(
            {
                "benefit": benefit,
                "outcome": outcome,
                "gets": F.col(benefit),
                "has": F.col(outcome),
            }
            for benefit, outcome in product(benefits, outcomes)
        ),
    )
    is_exposed, is_case = F.col("gets"), F.col("has")
    conditions = {
        "a": is_exposed & is_case,
        "b": is_exposed & ~is_case,
        "c": ~is_exposed & is_case,
        "d": ~is_exposed & ~is_case,
    }
    # Cast to double because products of counts overflow 64-bit integers at a few billion rows.
    tables = (
        exploded.dropna(subset=["gets", "has"])
        .groupBy("benefit", "outcome", *strata)
        .agg(
            F.sum("n").alias("n"),
            *[
                F.sum(F.col("n") * cond.cast("double")).alias(name)
                for name, cond in conditions.items()
            ],
        )
    )
    a, b, c, d, n = map(F.col, "abcdn")
    ratios = tables.groupBy("benefit", "outcome").agg(
        F.sum(n).alias("n"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
            "crude_odds_ratio"
        ),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_odds_ratio"),
    )
    return _fill_missing_pairs(ratios, benefits, outcomes).fillna(0, ["n"])


def mine_association_rules(
    curated: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine single-consequent association rules over yes answers, with confidence and lift.

    Itemsets are encoded as bit masks, so there are at most 2**13 of them. This bounds the data
    size after the first aggregation, including the broadcast tables.
    """
    items = sorted(ANSWERS)
    mask_counts = count_by(
        curated.select(bit_mask(map(is_yes, items)).alias("held")), ["held"]
    )
    itemsets = mask_counts.select(
        F.explode(_enumerate_submasks(F.col("held"), len(items))).alias("items"), "n"
    )
    support = materialise(itemsets.groupBy("items").agg(F.sum("n").alias("n")))
    n_rows = support.filter(F.col("items") == 0).select(F.max("n")).scalar()

    frequent = support.filter(_meets_min_ratio(F.col("n"), n_rows, min_support)).toDF(
        "both", "n_both"
    )
    splits = frequent.select(
        "both",
        "n_both",
        explode_rows(
            {"consequent": name, "added": 1 << bit} for bit, name in enumerate(items)
        ),
    )
    antecedent = F.col("both") - F.col("added")
    candidates = splits.filter(
        (F.col("both").bitwiseAND(F.col("added")) != 0) & (antecedent != 0)
    )
    rules = (
        candidates.withColumn("given", antecedent)
        .join(F.broadcast(support.toDF("given", "n_antecedent")), "given")
        .join(F.broadcast(support.toDF("added", "n_consequent")), "added")
        .filter(
            _meets_min_ratio(F.col("n_both"), F.col("n_antecedent"), min_confidence)
        )
    )
    confidence = F.col("n_both") / F.col("n_antecedent")
    return rules.select(
        F.concat_ws("+", names_in_masks(F.array("given"), items)).alias("antecedent"),
        "consequent",
        "n_antecedent",
        "n_both",
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / n_rows)).alias("lift"),
    )


def _enumerate_submasks(mask: Column, n_bits: int) -> Column:
    """Return all submasks of ``mask``, including the empty mask."""
    all_bits = constant_array([1 << bit for bit in range(n_bits)], "int")
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) > 0)
    return F.aggregate(
        set_bits,
        F.lit([0]),
        lambda acc, bit: F.concat(acc, F.transform(acc, lambda m: m + bit)),
    )


def _meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _fill_missing_pairs(
    df: DataFrame, first_keys: Sequence[str], second_keys: Sequence[str]
) -> DataFrame:
    """Add null-filled rows for key pairs missing from the first two columns of ``df``."""
    join_keys = df.columns[:2]
    all_pairs = create_control_df(
        df.sparkSession, product(first_keys, second_keys), df.select(*join_keys).schema
    )
    return all_pairs.join(df, join_keys, "left")
