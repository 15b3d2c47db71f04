"""Match a delivery's columns to the expected fields using value shape counts.

An assignment's score, in log odds, has three components:

* the similarity between each column's shape distribution and that of its field;
* how well the columns reproduce dependencies between fields along a Chow-Liu tree (Chow and Liu,
  1968), for example that only people who sought care are asked where;
* how many adjacent fields preserve their usual offset. The probability of this is integrated out
  rather than fixed, so order weighs heavily in a shifted layout and not at all in a shuffled one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Columns below this similarity are not candidates for a field.
MIN_SIMILARITY = 0.7
# Answers drift between months, so lines beyond about this many add little evidence.
_DRIFT_LINES = 300
# A prior below 1 favours layouts that preserve nearly all offsets or nearly none.
_ORDER_PRIOR = 0.3
_FORBIDDEN_SCORE = -1e9


@dataclass(frozen=True)
class ReferenceProfile:
    """Reference statistics from deliveries with headers.

    ``counts`` holds co-occurrence counts indexed by (field, shape, field, shape). ``usual`` holds
    each field's most common zero-based column index, or -1 if no header contained the field.
    """

    counts: np.ndarray
    usual: np.ndarray


class ColumnMatcher:
    """Scores and searches field-to-column assignments for one delivery.

    ``counts`` is indexed by (column, shape, column, shape). An assignment holds one column index
    per field, with the sentinel ``absent`` meaning no column. ``given`` is the assignment from the
    delivery's position map, with ``absent`` for unmapped fields.
    """

    def __init__(
        self, reference: ReferenceProfile, counts: np.ndarray, given: np.ndarray
    ):
        self.usual = reference.usual
        self.given = given
        self.absent = len(counts)
        self.fields = np.arange(len(given))
        self.open = self.fields[given == self.absent]
        n_lines = np.einsum("isis->i", counts).max(initial=1)
        weight = 1 / (1 / n_lines + 1 / _DRIFT_LINES)

        expected = _normalize_counts(np.einsum("isis->is", reference.counts), 1)
        observed = _normalize_counts(np.einsum("isis->is", counts), 1)
        self.similarity = np.minimum(np.sqrt(expected) @ np.sqrt(observed).T, 1)
        # 4 * log(Bhattacharyya coefficient) approximates the log likelihood ratio of one line.
        shape_scores = (
            4 * weight * np.log(np.maximum(self.similarity / MIN_SIMILARITY, 1e-9))
        )
        is_candidate = (shape_scores >= 0) & ~np.isin(np.arange(self.absent), given)
        self.single = np.pad(
            np.where(is_candidate, shape_scores, _FORBIDDEN_SCORE), [(0, 0), (0, 1)]
        )
        self.single[given != self.absent] = 0

        joint = _normalize_counts(counts, (1, 3))
        self.pairs = [
            (a, b, np.pad(weight * np.einsum("isjt,st->ij", joint, log_lift), (0, 1)))
            for a, b, log_lift in _build_chow_liu_tree(reference.counts)
        ]
        self.in_order = np.argsort(self.usual, kind="stable")[np.sum(self.usual < 0) :]

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best assignment found and each field's margin over its best alternative."""
        starts = [
            self.given,
            *map(self._shifted, range(-self.usual.max(), self.absent)),
        ]
        best = max((self._climb(start) for start in starts), key=self._score)
        while True:
            alternatives = {field: self._rival(best, field) for field in self.open}
            best_alternative = max(alternatives.values(), key=self._score, default=best)
            if self._score(best_alternative) <= self._score(best):
                break
            best = self._climb(best_alternative)
        margins = np.full(len(best), np.nan)
        margins[self.open] = [
            self._score(best) - self._score(alternatives[field]) for field in self.open
        ]
        return best, margins

    def _scores(self, assignments: np.ndarray) -> np.ndarray:
        scores = self.single[self.fields, assignments].sum(1)
        for a, b, pair_scores in self.pairs:
            scores += pair_scores[assignments[:, a], assignments[:, b]]
        ordered = assignments[:, self.in_order]
        both_assigned = (ordered[:, 1:] != self.absent) & (
            ordered[:, :-1] != self.absent
        )
        n_preserved = (
            both_assigned & (np.diff(ordered) == np.diff(self.usual[self.in_order]))
        ).sum(1)
        n_pairs = both_assigned.shape[1]
        order_scores = [
            math.lgamma(k + _ORDER_PRIOR)
            + math.lgamma(n_pairs - k + _ORDER_PRIOR)
            + k * math.log(max(self.absent - 1, 1))
            for k in range(n_pairs + 1)
        ]
        return scores + np.array(order_scores)[n_preserved]

    def _score(self, assignment: np.ndarray) -> float:
        return float(self._scores(assignment[None])[0])

    def _shifted(self, shift: int) -> np.ndarray:
        assignment = self.given.copy()
        for field in self.open:
            column = self.usual[field] + shift
            if 0 <= column < self.absent and column not in assignment:
                assignment[field] = (
                    column if self.single[field, column] >= 0 else self.absent
                )
        return assignment

    def _moves(self, assignment: np.ndarray) -> np.ndarray:
        """Return every assignment reached by moving one unmapped field to a candidate column.

        A displaced field takes the vacated column if eligible, and is otherwise unassigned.
        """
        open_idx, column = np.nonzero(self.single[self.open] >= 0)
        field = self.open[open_idx]
        displaced = (assignment == column[:, None]) & (column[:, None] != self.absent)
        moves = np.where(displaced, assignment[field, None], assignment)
        moves[np.arange(len(field)), field] = column
        return np.where(self.single[self.fields, moves] >= 0, moves, self.absent)

    def _climb(
        self, assignment: np.ndarray, fixed_field: int | None = None
    ) -> np.ndarray:
        while True:
            moves = np.vstack([assignment, self._moves(assignment)])
            if fixed_field is not None:
                moves = moves[moves[:, fixed_field] == assignment[fixed_field]]
            if not (best_idx := self._scores(moves).round(9).argmax()):
                return assignment
            assignment = moves[best_idx]

    def _rival(self, best: np.ndarray, field: int) -> np.ndarray:
        moves = self._moves(best)
        alternatives = (
            self._climb(move, field) for move in moves[moves[:, field] != best[field]]
        )
        return max(alternatives, key=self._score, default=best)


def _normalize_counts(counts: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis, keepdims=True), 1)


def _build_chow_liu_tree(counts: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Build the maximum mutual information spanning tree, with log lift per edge and shape pair."""
    expected_counts = counts.sum(3, keepdims=True) * _normalize_counts(
        counts.sum(1, keepdims=True), 3
    )
    log_lift = np.log((counts + 1) / (expected_counts + 1))
    mutual_info = (_normalize_counts(counts, (1, 3)) * log_lift).sum((1, 3))
    in_tree, edges = np.arange(len(counts)) == 0, []
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        a, b = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        edges.append((a, b, log_lift[a, :, b]))
        in_tree[b] = True
    return edges
