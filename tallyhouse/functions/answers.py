"""Predicates and aggregates over labelled answers.

An answer is *valid* if it is exactly yes or no. Rates exclude all other answers, so that
"don't know" and unasked questions are not counted as no.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.shapes import any_of
from tallyhouse.questionnaire import ADMITTED, NO, SOUGHT_CARE, SYMPTOMS, YES

HEADLINE_COUNTS = ("n", "n_symptomatic", "n_care", "n_admitted")


def is_yes(answer: str) -> Column:
    return F.col(answer).eqNullSafe(YES)


def is_no(answer: str) -> Column:
    return F.col(answer).eqNullSafe(NO)


def is_valid(answer: str) -> Column:
    return is_no(answer) | is_yes(answer)


def any_yes(answers: Iterable[str]) -> Column:
    return any_of(is_yes(answer) for answer in answers)


def is_symptomatic() -> Column:
    return any_yes(SYMPTOMS)


def count_where(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def count_yes(answer: str) -> Column:
    return count_where(is_yes(answer))


def count_valid(answer: str) -> Column:
    return count_where(is_valid(answer))


def yes_rate(answer: str) -> Column:
    """Return the fraction of valid answers that are yes, or null if none are valid."""
    return F.try_divide(count_yes(answer), count_valid(answer))


def headline_counts() -> list[Column]:
    """Return aggregates counting total, symptomatic, care-seeking and admitted respondents."""
    n_symptomatic = count_where(is_symptomatic())
    counts = [F.count("*"), n_symptomatic, count_yes(SOUGHT_CARE), count_yes(ADMITTED)]
    return [count.alias(name) for count, name in zip(counts, HEADLINE_COUNTS)]
