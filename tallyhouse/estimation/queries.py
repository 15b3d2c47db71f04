"""Queries that run the estimators and models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.estimation import design, latent_classes, models, position_maps, raking
from tallyhouse.estimation.classifier import Classifier
from tallyhouse.sources.deliveries import read_lines_and_deliveries
from tallyhouse.sources.tables import CURATED, POPULATION, RAW, read_table
from tallyhouse.workspace import make_temp_path


def weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symptom's monthly population prevalence and its standard error."""
    return design.weighted_rates(read_table(spark, data_dir, RAW))


def effective_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective sample size and design effect by month and state."""
    return design.effective_sizes(read_table(spark, data_dir, RAW))


def bootstrap_share_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each month's symptomatic share by resampling households."""
    return design.bootstrap_shares(read_table(spark, data_dir, RAW))


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly weights that calibrate the curated rows to population totals."""
    population_df = read_table(spark, data_dir, POPULATION)
    return raking.rake(read_table(spark, data_dir, CURATED), population_df).drop(
        "converged"
    )


def care_seeking_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate care-seeking odds ratios by symptom and demographic for symptomatic respondents."""
    return models.care_odds(read_table(spark, data_dir, CURATED))


def symptom_latent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three latent classes and return their shares and symptom profiles."""
    return latent_classes.fit_symptom_classes(read_table(spark, data_dir, CURATED))


def admission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the admission risk model, then score symptomatic raw rows."""
    fitted_model = models.fit_admission_risk(read_table(spark, data_dir, CURATED))
    output_dir = make_temp_path(spark, "admission-model")
    loaded_model = Classifier.load(
        spark, fitted_model.save(spark, f"{output_dir}/model")
    )
    scored_df = models.score_admission_risk(
        read_table(spark, data_dir, RAW), loaded_model
    )
    models.evaluate_admission_risk(scored_df, loaded_model).save(
        spark, f"{output_dir}/evaluation"
    )
    return scored_df.select("row_id", "risk")


def education_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing education in raw rows using a model trained on curated data."""
    model = models.fit_education(read_table(spark, data_dir, CURATED))
    imputed_df = models.impute_education(read_table(spark, data_dir, RAW), model)
    output_dir = make_temp_path(spark, "education-model")
    model.save(spark, f"{output_dir}/model")
    models.evaluate_education(imputed_df, model).save(spark, f"{output_dir}/evaluation")
    return imputed_df


def position_map_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose field positions for headerless deliveries with an invalid or incomplete map."""
    return position_maps.propose_position_maps(
        *read_lines_and_deliveries(spark, data_dir)
    )
