"""Logistic regression on categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.shapes import (
    constant_array,
    position_in,
    sum_of,
    with_computed,
)
from tallyhouse.operators.counts import count_by
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sinks.tree import write_batch
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.workspace import materialise

_PRIOR_PRECISION = 1.0
_MAX_ITERATIONS = 60
_MODEL_SCHEMA = (
    "classes array<string>, class_counts array<bigint>, intercepts array<double>, "
    "features array<string>, levels array<array<string>>, effects array<array<array<double>>>"
)


def fit_logistic(
    counts_df: DataFrame, terms: Sequence[Column], **params
) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on unscaled binary ``terms``, weighted by ``n``.

    Fitting on these aggregated counts has the same optimum as fitting on individual respondents.
    """
    features = array_to_vector(F.array(*[term.cast("double") for term in terms]))
    training_df = counts_df.select(features.alias("features"), "label", "n")
    return LogisticRegression(weightCol="n", standardization=False, **params).fit(
        training_df
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model whose coefficients are indexed as ``effects[feature][class][level]``.

    Level 0 of every feature is reserved for null and unseen values; ``levels`` lists the others.
    """

    classes: list[str]
    class_counts: list[int]
    intercepts: list[float]
    features: list[str]
    levels: list[list[str]]
    effects: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        curated_df: DataFrame,
        target: str,
        classes: Sequence[str],
        features: Sequence[str],
    ) -> Classifier:
        """Train on rows whose ``target`` is in ``classes``, with weak L2 regularisation."""
        levels = [list(HOUSEHOLD.field(name).rule.labels) for name in features]
        training_df = _with_level_indices(
            curated_df.filter(F.col(target).isin(*classes)), features, levels
        )
        counts_df = materialise(
            count_by(training_df, [target, *map(_level_column, features)])
        )
        class_counts = dict(
            sorted(collect_control_rows(counts_df.groupBy(target).sum("n"), "classes"))
        )

        sizes = [len(labels) + 1 for labels in levels]
        weights = np.zeros((len(class_counts), sum(sizes)))
        intercepts = np.zeros(len(class_counts))
        if len(class_counts) > 1:
            model = fit_logistic(
                counts_df.withColumn(
                    "label",
                    F.array_position(F.lit(list(class_counts)), F.col(target)) - 1,
                ),
                [
                    F.col(_level_column(f)) == i
                    for f, n in zip(features, sizes)
                    for i in range(n)
                ],
                family="multinomial",
                regParam=_PRIOR_PRECISION / sum(class_counts.values()),
                maxIter=_MAX_ITERATIONS,
            )
            weights, intercepts = (
                model.coefficientMatrix.toArray(),
                model.interceptVector.toArray(),
            )
        effects = [
            part.tolist() for part in np.split(weights, np.cumsum(sizes)[:-1], axis=1)
        ]
        return cls(
            [*class_counts],
            [*class_counts.values()],
            intercepts.tolist(),
            [*features],
            levels,
            effects,
        )

    def save(self, spark: SparkSession, model_dir: str, version: str = "latest") -> str:
        """Write the model as one Parquet row and return the path to pass to :meth:`load`."""
        return write_batch(
            create_control_df(spark, [astuple(self)], _MODEL_SCHEMA), model_dir, version
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, the unnormalised log probability of each class.

        Scoring is a plain column expression, with no vectors, UDFs, joins or shuffles.
        """

        def score_class(class_idx: int) -> Column:
            effects = (
                F.get(
                    constant_array(effects_by_class[class_idx], "double"),
                    _level_column(feature),
                )
                for feature, effects_by_class in zip(self.features, self.effects)
            )
            return sum_of(effects) + self.intercepts[class_idx]

        scores = F.array(*map(score_class, range(len(self.classes)))).cast(
            "array<double>"
        )
        indexed_df = _with_level_indices(df, self.features, self.levels)
        return with_computed(indexed_df, {"scores": scores}).select(
            *df.columns, "scores"
        )


def _level_column(feature: str) -> str:
    return f"_level_{feature}"


def _with_level_indices(
    df: DataFrame, features: Sequence[str], levels: Sequence[list[str]]
) -> DataFrame:
    return with_computed(
        df,
        {
            _level_column(name): F.coalesce(position_in(F.col(name), labels), F.lit(0))
            for name, labels in zip(features, levels)
        },
    )
