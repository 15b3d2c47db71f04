"""Latent class analysis of symptom answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.answers import is_valid, is_yes
from tallyhouse.functions.shapes import all_of
from tallyhouse.operators.counts import count_by
from tallyhouse.questionnaire import SYMPTOMS
from tallyhouse.sources.tables import create_control_df, collect_control_rows

_N_RANDOM_STARTS = 64
_MAX_ITERATIONS = 2000
_CONVERGENCE_TOLERANCE = 1e-9
_EPSILON = 1e-12


def fit_symptom_classes(
    curated_df: DataFrame, n_classes: int = 3, seed: int = 0
) -> DataFrame:
    """Fit a latent class model and return one row per class, fewest expected symptoms first.

    Symptoms are assumed independent within a class. Only rows with a valid answer for every
    symptom are used. The likelihood depends only on the counts of the 32 answer patterns, so the
    fit needs a single scan.
    """
    complete_df = curated_df.filter(all_of(map(is_valid, SYMPTOMS)))
    patterns_df = count_by(
        complete_df.withColumns({name: is_yes(name) for name in SYMPTOMS}), SYMPTOMS
    )
    pattern_counts = sorted(
        collect_control_rows(patterns_df, "symptom patterns", 2 ** len(SYMPTOMS))
    )

    rows = []
    if pattern_counts:
        table = np.array(pattern_counts, dtype=float)
        n_rows = sum(row.n for row in pattern_counts)
        shares, profiles = _fit_mixture(
            table[:, :-1], table[:, -1] / n_rows, n_classes, seed
        )
        ranked_classes = enumerate(np.argsort(profiles.sum(axis=1)), start=1)
        rows = [
            (rank, n_rows, shares[idx], *profiles[idx]) for rank, idx in ranked_classes
        ]
    symptoms_ddl = ", ".join(f"{name} double" for name in SYMPTOMS)
    schema = f"class_no int, n_rows bigint, class_share double, {symptoms_ddl}"
    return create_control_df(curated_df.sparkSession, rows, schema)


def _fit_mixture(
    patterns: np.ndarray, frequencies: np.ndarray, n_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation, vectorised over random starts, and return the best fit."""
    profiles = np.random.default_rng(seed).uniform(
        0.02, 0.98, (_N_RANDOM_STARTS, n_classes, len(SYMPTOMS))
    )
    shares = np.full((_N_RANDOM_STARTS, n_classes, 1), 1 / n_classes)
    log_likelihood = np.full(_N_RANDOM_STARTS, -np.inf)
    for _ in range(_MAX_ITERATIONS):
        log_probs = np.log(profiles) @ patterns.T + np.log1p(-profiles) @ (
            1 - patterns.T
        )
        joint = shares * np.exp(log_probs)
        mixture = joint.sum(axis=1, keepdims=True)
        weighted_posteriors = joint / mixture * frequencies
        shares = weighted_posteriors.sum(axis=2, keepdims=True)
        profiles = np.clip(
            weighted_posteriors @ patterns / np.maximum(shares, _EPSILON),
            _EPSILON,
            1 - _EPSILON,
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = np.log(mixture[:, 0]) @ frequencies
        if np.max(log_likelihood - prev_log_likelihood) < _CONVERGENCE_TOLERANCE:
            break
    best_idx = np.argmax(log_likelihood)
    return shares[best_idx, :, 0], profiles[best_idx]
