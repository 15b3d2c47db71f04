"""Tests that cell suppression resists reconstruction attacks using all published counts."""

from collections import Counter
from itertools import product
from operator import ne

import numpy as np

from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.reports.disclosure import (
    AXES,
    TOTAL,
    UNKNOWN,
    build_suppressed_admissions,
)
from tallyhouse.reports.queries import protected_public_table
from tallyhouse.sources.tables import CURATED
from tests.support import make_curated_df, read_rows


def expand_with_totals(cell):
    return product(*[(value, TOTAL) for value in cell])


def compute_true_counts(rows):
    counts = Counter()
    for row in rows:
        labels = [
            row[axis] if row[axis] in HOUSEHOLD.field(axis).rule.labels else UNKNOWN
            for axis in AXES[1:]
        ]
        if row["internacao"] == "Sim":
            counts.update(
                expand_with_totals([f"{row['ano']:04d}-{row['mes']:02d}", *labels])
            )
    return counts


def collect_published_counts(df):
    rows = df.collect()
    assert all(row.hidden == (row.n_admitted is None) for row in rows)
    return {row[: len(AXES)]: row.n_admitted for row in rows}


def build_aggregation_matrix(unknowns, cells):
    """Build the matrix that sums the suppressed interior cells into each of ``cells``."""
    index_by_cell = {cell: i for i, cell in enumerate(cells)}
    matrix = np.zeros((len(cells), len(unknowns)))
    for column, unknown in enumerate(unknowns):
        matrix[
            [
                index_by_cell[cell]
                for cell in expand_with_totals(unknown)
                if cell in index_by_cell
            ],
            column,
        ] = 1
    return matrix


def assert_undetermined(equations, targets):
    """Assert that no row of ``targets`` is a linear combination of the rows of ``equations``."""
    eigenvalues, eigenvectors = np.linalg.eigh(equations.T @ equations)
    null_space = eigenvectors[:, eigenvalues < 1e-8]
    assert np.abs(targets @ null_space).max(axis=1).min() > 1e-6


def test_suppressed_counts_cannot_be_derived_from_published_counts(spark, any_data):
    true_counts = compute_true_counts(read_rows(any_data, CURATED))
    result_df = protected_public_table(spark, any_data)
    published = collect_published_counts(result_df)
    unsuppressed = [cell for cell, n in published.items() if n is not None]
    suppressed = [cell for cell, n in published.items() if n is None]
    assert true_counts.keys() <= published.keys()
    assert all(
        published[cell] == true_counts[cell] and not 0 < true_counts[cell] < 5
        for cell in unsuppressed
    )
    grand_total = (TOTAL,) * len(AXES)
    [lower_bound] = (
        row.n_at_least for row in result_df.collect() if row[: len(AXES)] == grand_total
    )
    monthly_totals = [
        cell
        for cell in unsuppressed
        if cell[1:] == grand_total[1:] and cell != grand_total
    ]
    assert lower_bound == sum(true_counts[cell] for cell in monthly_totals)

    unknowns = [cell for cell in suppressed if TOTAL not in cell]
    assert_undetermined(
        build_aggregation_matrix(unknowns, unsuppressed),
        build_aggregation_matrix(unknowns, suppressed),
    )


def test_consecutive_releases_resist_differencing_attack(spark):
    rng = np.random.default_rng(13)
    cells = product(
        range(1, 14), ("PE", "SP", "RJ"), ("0-14", "60+"), ("Feminino", "Masculino")
    )
    rows = [
        dict(zip(("mes", *AXES[1:]), cell), ano=2020, internacao="Sim")
        for cell in cells
        for _ in range(rng.integers(25))
    ]
    first_release, second_release = (
        collect_published_counts(
            build_suppressed_admissions(
                make_curated_df(spark, rows).filter(f"mes <= {n_months}")
            )
        )
        for n_months in (12, 13)
    )
    assert all(
        second_release[cell] == n
        for cell, n in first_release.items()
        if cell[0] != TOTAL
    )
    assert second_release[(TOTAL,) * len(AXES)] == len(rows)

    suppressed = [cell for cell, n in second_release.items() if n is None]
    unknowns = [cell for cell in suppressed if TOTAL not in cell]
    equations = [
        build_aggregation_matrix(
            unknowns, [cell for cell, n in release.items() if n is not None]
        )
        * [unknown in release for unknown in unknowns]
        for release in (first_release, second_release)
    ]
    assert_undetermined(
        np.vstack(equations), build_aggregation_matrix(unknowns, suppressed)
    )


def test_every_small_cell_has_an_alternative_nonnegative_solution(spark, odd_data):
    true_counts = compute_true_counts(read_rows(odd_data, CURATED))
    published = collect_published_counts(protected_public_table(spark, odd_data))
    suppressed = {cell for cell, n in published.items() if n is None}

    def has_feasible_perturbation(cell, opposite):
        axis_values = [
            [value for value in pair if value != TOTAL] for pair in zip(cell, opposite)
        ]
        perturbation = Counter()
        for corner in product(*map(enumerate, axis_values)):
            indices, interior_cell = zip(*corner)
            perturbation.update(
                dict.fromkeys(expand_with_totals(interior_cell), (-1) ** sum(indices))
            )
        deltas = {other: delta for other, delta in perturbation.items() if delta}
        min_counts = [
            min(true_counts[other] + sign * deltas[other] for other in deltas)
            for sign in (1, -1)
        ]
        return max(min_counts) >= 0 and cell in deltas and deltas.keys() <= suppressed

    for cell in (cell for cell, n in true_counts.items() if n < 5):
        candidates = (other for other in suppressed if all(map(ne, cell, other)))
        opposite_corners = (
            other
            for other in candidates
            if suppressed.issuperset(product(*zip(cell, other)))
        )
        assert any(
            has_feasible_perturbation(cell, opposite) for opposite in opposite_corners
        ), cell


def test_single_small_cell_suppresses_one_hypercube_and_stays_undetermined(spark):
    cells = list(
        product(
            (7, 8, 9), ("PE", "SP", "RJ"), ("0-14", "60+"), ("Feminino", "Masculino")
        )
    )
    rows = [
        dict(zip(("mes", *AXES[1:]), cell), ano=2020, internacao="Sim")
        for cell in cells
        for _ in range(2 if cell == cells[0] else 9)
    ]
    true_counts = compute_true_counts(rows)
    published = collect_published_counts(
        build_suppressed_admissions(make_curated_df(spark, rows))
    )
    suppressed = [cell for cell, n in published.items() if n is None]
    assert len(suppressed) == 16
    assert {cell[0] for cell in suppressed} == {"2020-07", TOTAL}
    assert all(TOTAL not in cell[1:] for cell in suppressed)

    unknowns = [cell for cell in suppressed if TOTAL not in cell]
    perturbations = np.array(list(product((-1, 1), repeat=len(unknowns))))
    equations = build_aggregation_matrix(
        unknowns, [cell for cell in true_counts if cell not in suppressed]
    )
    null_space_vectors = perturbations[~(perturbations @ equations.T).any(axis=1)]
    assert (
        (null_space_vectors + [true_counts[cell] for cell in unknowns] >= 0)
        .all(axis=1)
        .any()
    )
