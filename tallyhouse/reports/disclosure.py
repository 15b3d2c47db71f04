"""Statistical disclosure control for the public admissions table.

Primary suppression of small cells is not enough, because they can be derived from the totals. The
hypercube method adds secondary suppression: each small cell is paired with another category or the
total on every axis, and all 8 corners of that hypercube are suppressed. One admission can then be
added to some corners and subtracted from the others without changing any published number, so every
suppressed cell has at least two feasible values. Hypercubes that would require a negative count
are excluded.

Suppression is computed independently per month, so later releases reproduce the same pattern.
All-month totals from two releases can be differenced to reveal the months added in between, so such
a total is suppressed whenever any of its months is.

Only the first aggregation scans respondent-level data. Later steps work on 812 cells per month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.answers import count_yes
from tallyhouse.functions.shapes import constant_array, position_in
from tallyhouse.questionnaire import ADMITTED, AGE_BAND, HOUSEHOLD, PERIOD, SEX, STATE
from tallyhouse.workspace import materialise, pickle_module_by_value

SUPPRESSION_THRESHOLD = 5
TOTAL = "Total"
UNKNOWN = "Unknown"

_DIMENSION_LABELS = {
    name: HOUSEHOLD.field(name).rule.labels for name in (STATE, AGE_BAND, SEX)
}
AXES = ("period", *_DIMENSION_LABELS)


def build_suppressed_admissions(
    curated_df: DataFrame, threshold: int = SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Count admissions by month, state, age band and sex, including all ``Total`` margins.

    Nonzero counts below ``threshold`` and their secondary suppressions are flagged ``hidden`` and
    have a null ``n_admitted``. The output does not distinguish primary from secondary suppression.
    ``n_at_least`` sums the published months, giving a lower bound for a suppressed total.
    Null and unrecognised dimension values are published as ``Unknown``, never verbatim.
    """
    cube_df = _build_dense_cube(materialise(_count_admissions(curated_df)))
    flagged_df = cube_df.withColumn("hidden", F.col("n").between(1, threshold - 1))
    pickle_module_by_value(__name__)
    monthly_df = flagged_df.groupBy("period").applyInPandas(
        _apply_hypercube_suppression, flagged_df.schema
    )

    is_suppressed = F.bool_or("hidden")
    published_sum = F.sum(F.when(F.col("hidden"), 0).otherwise(F.col("n")))
    with_totals_df = monthly_df.withColumn(
        "period", F.explode(F.array("period", F.lit(TOTAL)))
    )
    return with_totals_df.groupBy(*AXES).agg(
        F.when(~is_suppressed, published_sum).alias("n_admitted"),
        is_suppressed.alias("hidden"),
        published_sum.alias("n_at_least"),
    )


def _count_admissions(curated_df: DataFrame) -> DataFrame:
    dimension_cols = [
        F.when(position_in(F.col(name), labels) > 0, F.col(name))
        .otherwise(UNKNOWN)
        .alias(name)
        for name, labels in _DIMENSION_LABELS.items()
    ]
    counts_df = curated_df.groupBy(*PERIOD, *dimension_cols).agg(
        count_yes(ADMITTED).alias("n")
    )
    return counts_df.select(
        F.format_string("%04d-%02d", *PERIOD).alias("period"), *_DIMENSION_LABELS, "n"
    )


def _build_dense_cube(counts_df: DataFrame) -> DataFrame:
    # Zero-fill empty cells, since a missing row would disclose a zero count.
    zeros_df = counts_df.select("period").distinct().withColumn("n", F.lit(0))
    for name, labels in _DIMENSION_LABELS.items():
        zeros_df = zeros_df.withColumn(
            name, F.explode(constant_array([*labels, UNKNOWN]))
        )
    cube_df = counts_df.unionByName(zeros_df).cube(*AXES).agg(F.sum("n").alias("n"))
    return cube_df.dropna(subset="period").fillna(TOTAL, list(_DIMENSION_LABELS))


def _apply_hypercube_suppression(cells: pd.DataFrame) -> pd.DataFrame:
    """Suppress a hypercube around each small cell, totals first, reusing existing suppressions."""
    # Map the total to an empty string so that it sorts to index 0 on every axis.
    indices = tuple(
        pd.factorize(cells[axis].replace(TOTAL, ""), sort=True)[0]
        for axis in _DIMENSION_LABELS
    )
    counts = np.zeros([axis_indices.max() + 1 for axis_indices in indices])
    suppressed = np.zeros_like(counts, dtype=bool)
    counts[indices], suppressed[indices] = cells["n"], cells["hidden"]

    for cell in sorted(np.argwhere(suppressed).tolist(), key=np.count_nonzero):
        suppressed[
            np.ix_(*zip(cell, _find_opposite_corner(cell, counts, suppressed)))
        ] = True
    return cells.assign(hidden=suppressed[indices])


def _find_opposite_corner(
    cell: list[int], counts: np.ndarray, suppressed: np.ndarray
) -> tuple[int, ...]:
    """Return the corner opposite ``cell`` in the feasible hypercube with the least information loss.

    Scoring is vectorised over all candidates, extending them one axis at a time. The hypercube that
    includes the total on every axis requires no count to decrease, so a solution always exists.
    """
    # Totals are more useful to readers than single cells, so each totalled axis doubles the loss.
    loss = np.where(suppressed, 0, counts + 1) * 2 ** (
        np.indices(counts.shape) == 0
    ).sum(axis=0)
    # Suppressing the monthly total is a last resort, so it must cost more than a whole hypercube.
    loss.flat[0] *= 2 ** len(cell) + 1
    can_increase = np.ones_like(suppressed)
    can_decrease = counts > 0
    for axis, (cell_idx, corner_idx) in enumerate(
        zip(cell, np.indices(counts.shape, sparse=True))
    ):
        # Two categories change in opposite directions; a total changes along with its component.
        opposite_sign = (corner_idx != 0) & (cell_idx != 0)
        loss = np.where(
            corner_idx == cell_idx, np.inf, loss + loss.take([cell_idx], axis)
        )
        can_increase, can_decrease = (
            can_increase.take([cell_idx], axis)
            & np.where(opposite_sign, can_decrease, can_increase),
            can_decrease.take([cell_idx], axis)
            & np.where(opposite_sign, can_increase, can_decrease),
        )
    return np.unravel_index(
        np.where(can_increase | can_decrease, loss, np.inf).argmin(), counts.shape
    )
