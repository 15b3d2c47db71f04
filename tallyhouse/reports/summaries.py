"""Summary statistics whose size is independent of the input row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import lenient_int, sampling_weight
from tallyhouse.functions.shapes import explode_rows
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import decode_rows
from tallyhouse.operators.packing import pack, unpack
from tallyhouse.questionnaire import (
    AGE_BAND,
    ANSWERS,
    HOUSEHOLD,
    PARTITION,
    PERIOD,
    PROFILE,
    STATE,
)
from tallyhouse.workspace import materialise

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_cumulative_coverage(raw_df: DataFrame) -> DataFrame:
    """Estimate cumulative distinct person and household counts by state and month.

    Builds HyperLogLog sketches per month and merges them with a running union.
    """
    id_cols = {"persons_to_date": "person_id", "households_to_date": "household_id"}
    sketches_df = (
        decode_rows(raw_df, list(id_cols.values()))
        .groupBy(STATE, *PERIOD)
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in id_cols.items()
            ],
        )
    )
    cumulative_window = Window.partitionBy(STATE).orderBy(*PERIOD)
    return sketches_df.withColumns(
        {
            name: F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window))
            for name in id_cols
        }
    )


def estimate_age_and_weight_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate quantiles of age and sampling weight by month and state."""
    measures = {
        "age": lenient_int(F.col(HOUSEHOLD.field(AGE_BAND).source)).cast("double"),
        "weight": sampling_weight(F.col("weight_text")),
    }
    measures_df = decode_rows(
        raw_df, [expr.alias(name) for name, expr in measures.items()]
    )
    summary_df = measures_df.groupBy(*PARTITION).agg(
        explode_rows(
            {
                "measure": name,
                "n": F.count(name),
                "points": F.percentile_approx(
                    name, list(QUANTILES.values()), RANK_ACCURACY
                ),
            }
            for name in measures
        )
    )
    quantile_cols = [F.get("points", i).alias(name) for i, name in enumerate(QUANTILES)]
    return summary_df.filter(F.col("n") > 0).select(
        *PARTITION, "measure", "n", *quantile_cols
    )


def find_frequent_patterns(
    curated_df: DataFrame,
    columns: Sequence[str] = (*PROFILE, *ANSWERS),
    inverse_support: int = 500,
) -> DataFrame:
    """Return value combinations of ``columns`` with support of at least ``1 / inverse_support``.

    Each combination is packed into a single number, so exact counts cost no more than a sketch.
    """
    packed_df = pack(curated_df.select(*columns))
    counts_df = materialise(count_by(packed_df, packed_df.columns, "n_estimate"))
    total = counts_df.select(F.sum("n_estimate")).scalar()
    return unpack(counts_df.filter(F.col("n_estimate") * inverse_support >= total))
