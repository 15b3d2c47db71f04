"""Care-seeking, admission risk and education models trained on historical curated data."""

from __future__ import annotations

import logging
import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.estimation.classifier import Classifier, fit_logistic
from tallyhouse.functions.answers import is_symptomatic, is_valid, is_yes
from tallyhouse.functions.shapes import constant_array
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.decoding import with_labels
from tallyhouse.questionnaire import (
    ADMITTED,
    AGE_BAND,
    AREA,
    BENEFITS,
    EDUCATION,
    EDUCATION_LEVELS,
    HOUSEHOLD,
    NO,
    SEX,
    SOUGHT_CARE,
    STATE,
    SYMPTOMS,
    YES,
)
from tallyhouse.sources.tables import create_control_df
from tallyhouse.workspace import materialise

log = logging.getLogger(__name__)

ADMISSION_FEATURES = (*SYMPTOMS, AGE_BAND, SEX, AREA)
EDUCATION_FEATURES = (STATE, AREA, SEX, AGE_BAND, *BENEFITS)

# Clip log odds to this bound so that probabilities do not round to exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline metrics over ``n`` rows. Both are ``None`` if there were no rows."""

    n: int
    model: float | None
    baseline: float | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the metrics as a one-row Parquet table to ``path``, which must not exist."""
        schema = "n bigint, model double, baseline double"
        create_control_df(spark, [astuple(self)], schema).write.parquet(path)


def care_odds(curated_df: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Estimate adjusted odds ratios for seeking care among symptomatic respondents.

    The fit minimises mean log loss plus ``penalty`` times the squared coefficients. The result is
    empty unless both outcomes are present.
    """
    demographics = {
        "female": (SEX, "Feminino"),
        "rural": (AREA, "Rural"),
        "child": (AGE_BAND, "0-14"),
        "elderly": (AGE_BAND, "60+"),
    }
    terms = {name: is_yes(name) for name in SYMPTOMS}
    terms |= {
        name: F.col(column).eqNullSafe(value)
        for name, (column, value) in demographics.items()
    }
    eligible_df = curated_df.filter(is_symptomatic() & is_valid(SOUGHT_CARE))
    features_df = eligible_df.withColumns(
        {**terms, "label": is_yes(SOUGHT_CARE).cast("int")}
    )
    counts_df = materialise(count_by(features_df, [*terms, "label"]))
    n_total, n_sought, *n_with_term = counts_df.agg(
        F.sum("n"),
        *[F.sum(F.col("n") * F.col(name).cast("int")) for name in ("label", *terms)],
    ).first()

    rows = []
    if n_total and 0 < n_sought < n_total:
        # Spark's ridge term is half of regParam times the squared coefficients.
        params = {"regParam": 2 * penalty, "tol": 1e-10, "maxIter": 500}
        model = fit_logistic(counts_df, [F.col(name) for name in terms], **params)
        odds_ratios = map(math.exp, [*model.coefficients, model.intercept])
        rows = zip([*terms, "intercept"], [*n_with_term, n_total], odds_ratios)
    schema = "term string, n_rows bigint, odds_ratio double"
    return create_control_df(curated_df.sparkSession, rows, schema)


def fit_admission_risk(curated_df: DataFrame) -> Classifier:
    return Classifier.fit(
        curated_df.filter(is_symptomatic()), ADMITTED, (YES, NO), ADMISSION_FEATURES
    )


def score_admission_risk(raw_df: DataFrame, model: Classifier) -> DataFrame:
    """Return ``row_id``, the recorded admission and ``risk`` for each symptomatic raw row.

    The risk is null only if the training data did not contain both outcomes.
    """
    symptomatic_df = with_labels(raw_df, [ADMITTED, *ADMISSION_FEATURES]).filter(
        is_symptomatic()
    )
    risk = F.lit(None).cast("double")
    if len(model.classes) == 2:
        yes_score, no_score = (
            F.get("scores", model.classes.index(answer)) for answer in (YES, NO)
        )
        neg_log_odds = F.greatest(
            F.least(no_score - yes_score, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        risk = 1 / (1 + F.exp(neg_log_odds))
    return model.with_scores(symptomatic_df).select(
        "row_id", ADMITTED, risk.alias("risk")
    )


def evaluate_admission_risk(scored_df: DataFrame, model: Classifier) -> Evaluation:
    """Compute log loss on labelled rows, with the training admission rate as the baseline."""
    if len(model.classes) < 2:
        log.warning("admission risk: the training rows lack one of the outcomes")
        return Evaluation(0, None, None)

    def log_loss(risk: Column) -> Column:
        return F.avg(-F.log(F.when(is_yes(ADMITTED), risk).otherwise(1 - risk)))

    base_rate = model.class_counts[model.classes.index(YES)] / sum(model.class_counts)
    labelled_df = scored_df.filter(is_valid(ADMITTED))
    return _evaluate(
        "admission log loss",
        labelled_df,
        log_loss(F.col("risk")),
        log_loss(F.lit(base_rate)),
    )


def fit_education(curated_df: DataFrame) -> Classifier:
    return Classifier.fit(
        curated_df, EDUCATION, EDUCATION_LEVELS.labels, EDUCATION_FEATURES
    )


def impute_education(raw_df: DataFrame, model: Classifier) -> DataFrame:
    """Return the ``observed``, ``predicted`` and final education level for each raw row.

    Only null or empty answers are ``imputed``. An unknown code is invalid rather than missing.
    """
    scored_df = model.with_scores(with_labels(raw_df, [EDUCATION, *EDUCATION_FEATURES]))
    best_idx = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    predicted = F.get(constant_array(model.classes), best_idx)
    is_missing = F.coalesce(F.col(HOUSEHOLD.field(EDUCATION).source), F.lit("")) == ""
    return scored_df.select(
        "row_id",
        F.col(EDUCATION).alias("observed"),
        predicted.alias("predicted"),
        is_missing.alias("imputed"),
        F.when(is_missing, predicted).otherwise(F.col(EDUCATION)).alias(EDUCATION),
    )


def evaluate_education(imputed_df: DataFrame, model: Classifier) -> Evaluation:
    """Compute accuracy on rows with known education, against a majority-class baseline."""
    if not model.classes:
        log.warning("education: there were no training rows")
        return Evaluation(0, None, None)

    def accuracy(prediction: Column) -> Column:
        return F.avg((F.col("observed") == prediction).cast("int"))

    _, majority_class = max(zip(model.class_counts, model.classes))
    labelled_df = imputed_df.filter(F.col("observed").isNotNull())
    metrics = accuracy(F.col("predicted")), accuracy(F.lit(majority_class))
    return _evaluate("education accuracy", labelled_df, *metrics)


def _evaluate(
    metric_name: str, df: DataFrame, model_metric: Column, baseline_metric: Column
) -> Evaluation:
    result = Evaluation(*df.agg(F.count("*"), model_metric, baseline_metric).first())
    log.info(
        "%s on %d rows: %s, baseline %s",
        metric_name,
        result.n,
        result.model,
        result.baseline,
    )
    return result
