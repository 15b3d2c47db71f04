"""Monthly raking weights that calibrate unweighted respondents to known population totals."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.counts import count_by
from tallyhouse.questionnaire import AGE_BAND, AREA, PERIOD, SEX, STATE
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.workspace import materialise, pickle_module_by_value

log = logging.getLogger(__name__)

CELL_COLUMNS = [STATE, AREA, SEX, AGE_BAND]
MARGINS = ([STATE], [AREA], [SEX, AGE_BAND])
TOLERANCE = 1e-6
MAX_ITERATIONS = 50

# For one margin: each cell's category index and that category's population total.
MarginTarget = tuple[np.ndarray, np.ndarray]


def rake(
    curated_df: DataFrame,
    population_df: DataFrame,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute the ``weight`` for the ``n`` rows in each month and population cell.

    Iterative proportional fitting scales the margins in turn. A month's targets include only the
    population whose state, area and sex-age group each appear in its sample. Months that do not
    reach ``tolerance`` keep their last weights, are logged, and have ``converged`` set to false.
    Each task fits one month's cell counts, so its input is no larger than the population table.
    """
    populated_df = population_df.where(F.col("persons") > 0).select(
        *CELL_COLUMNS, "persons"
    )
    population_rows = collect_control_rows(populated_df, "population cells")
    totals_pdf = pd.DataFrame(map(tuple, population_rows), columns=populated_df.columns)
    persons = totals_pdf["persons"].to_numpy(float)
    margins = [totals_pdf.groupby(columns).ngroup().to_numpy() for columns in MARGINS]
    cell_lookup_df = create_control_df(
        curated_df.sparkSession,
        [(*row[:-1], cell_idx) for cell_idx, row in enumerate(population_rows)],
        populated_df.withColumnRenamed("persons", "cell_no").schema,
    )
    counts_df = count_by(curated_df, [*PERIOD, *CELL_COLUMNS]).join(
        F.broadcast(cell_lookup_df), CELL_COLUMNS
    )

    def fit_month(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        cells_pdf = cells_pdf.sort_values("cell_no")
        targets = _build_margin_targets(
            cells_pdf["cell_no"].to_numpy(), margins, persons
        )
        weights, converged = _fit_weights(
            cells_pdf["n"].to_numpy(float), targets, tolerance, max_iterations
        )
        return cells_pdf.assign(weight=weights, converged=converged)

    pickle_module_by_value(__name__)
    schema = (
        StructType(list(counts_df.schema))
        .add("weight", "double")
        .add("converged", "boolean")
    )
    weights_df = materialise(
        counts_df.groupBy(*PERIOD).applyInPandas(fit_month, schema)
    )
    unconverged_df = weights_df.where(~F.col("converged")).select(*PERIOD).distinct()
    for year, month in sorted(collect_control_rows(unconverged_df, "periods")):
        log.warning(
            "the weights of %s-%s did not converge in %d sweeps",
            year,
            month,
            max_iterations,
        )
    return weights_df.select(*PERIOD, *CELL_COLUMNS, "n", "weight", "converged")


def _build_margin_targets(
    sampled_cells: np.ndarray, margins: list[np.ndarray], persons: np.ndarray
) -> list[MarginTarget]:
    """Build the margin targets for a month with respondents in ``sampled_cells``."""
    is_covered = np.all(
        [np.isin(margin, margin[sampled_cells]) for margin in margins], axis=0
    )
    return [
        (
            margin[sampled_cells],
            np.bincount(margin, persons * is_covered)[margin[sampled_cells]],
        )
        for margin in margins
    ]


def _fit_weights(
    cell_counts: np.ndarray,
    targets: list[MarginTarget],
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, bool]:
    """Run iterative proportional fitting and return the cell weights and a convergence flag."""
    weights = np.ones(len(cell_counts))

    def ratio_to_target(
        category_idx: np.ndarray, target_totals: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(category_idx, weights * cell_counts)[category_idx]
            / target_totals
        )

    for _ in range(max_iterations):
        for target in targets:
            weights /= ratio_to_target(*target)
        if all(
            np.abs(ratio_to_target(*target) - 1).max() <= tolerance
            for target in targets
        ):
            return weights, True
    return weights, False
