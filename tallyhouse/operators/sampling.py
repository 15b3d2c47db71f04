"""Deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.counts import count_by
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialise


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    id_column: str,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, or all rows if it has fewer.

    ``expansion`` is the sampling weight: the number of rows each sampled row represents. The rows
    with the lowest hashes of ``id_column``, which must be unique, are selected. A first pass builds
    a log-scale histogram of the hashes to find each stratum's exact cutoff bucket. Only the few
    rows up to that cutoff are shuffled and ranked, regardless of stratum size.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 1)
    bucketed_df = df.withColumns(
        {"_stratum": F.struct(*strata), "_magnitude": F.floor(F.log1p(row_hash))}
    )
    cutoffs = materialise(_compute_stratum_cutoffs(bucketed_df, strata, sample_size))
    candidates = join_lookup(
        bucketed_df, cutoffs, ["_stratum"], spread_by=[id_column]
    ).filter(F.col("_magnitude") <= F.col("_cutoff"))
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy(row_hash, id_column))
    sampled_df = candidates.withColumn("_place", rank).filter(
        F.col("_place") <= sample_size
    )
    return sampled_df.select(*df.columns, "expansion")


def _compute_stratum_cutoffs(
    df: DataFrame, strata: Sequence[str], sample_size: int
) -> DataFrame:
    """Compute each stratum's highest sampled hash bucket and its ``expansion`` weight."""
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*strata).orderBy("_magnitude")
    )
    counts = count_by(df, [*strata, "_magnitude"]).withColumn(
        "n_lower", cumulative_count - F.col("n")
    )
    by_stratum = counts.groupBy(*strata).agg(
        F.max(F.when(F.col("n_lower") < sample_size, F.col("_magnitude"))).alias(
            "_cutoff"
        ),
        F.greatest(F.sum("n") / sample_size, F.lit(1.0)).alias("expansion"),
    )
    return by_stratum.select(
        F.struct(*strata).alias("_stratum"), "_cutoff", "expansion"
    )
