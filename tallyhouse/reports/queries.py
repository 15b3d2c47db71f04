"""Report queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.answers import is_symptomatic
from tallyhouse.operators.decoding import filter_with_period, to_curated, with_labels
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.questionnaire import (
    ADMITTED,
    AGE_BAND,
    BENEFITS,
    CARE,
    PARTITION,
    PERIOD,
    PRIVATE_HOSPITAL,
    PUBLIC_HOSPITAL,
    SEX,
    STATE,
    SYMPTOMS,
)
from tallyhouse.reports import (
    associations,
    care,
    dashboards,
    disclosure,
    panel,
    states,
    summaries,
)
from tallyhouse.sinks.tree import write_batch
from tallyhouse.sources.tables import CURATED, POPULATION, RAW, read_table
from tallyhouse.sources.tree import read_dataset
from tallyhouse.workspace import make_temp_path

EXTRACT_ROWS_PER_STRATUM = 100


def report_symptom_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents reporting each symptom, by month."""
    curated_df = read_table(spark, data_dir, CURATED)
    return dashboards.compute_prevalence(curated_df, SYMPTOMS, PERIOD, "symptom").drop(
        "n"
    )


def report_symptomatic_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents with at least one symptom, by age band and sex."""
    curated_df = read_table(spark, data_dir, CURATED)
    return dashboards.compute_any_yes_share(
        curated_df, SYMPTOMS, [AGE_BAND, SEX], "n_symptomatic"
    )


def report_care_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates of each care type sought or received by symptomatic people, by age band."""
    symptomatic_df = read_table(spark, data_dir, CURATED).filter(is_symptomatic())
    return dashboards.compute_prevalence(
        symptomatic_df, CARE, [AGE_BAND], "question"
    ).drop("n")


def report_benefits_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital use and admission rates by answer to each benefit question."""
    curated_df = read_table(spark, data_dir, CURATED)
    outcomes = {
        "public": PUBLIC_HOSPITAL,
        "private": PRIVATE_HOSPITAL,
        "admitted": ADMITTED,
    }
    return dashboards.compute_outcome_rates(curated_df, BENEFITS, outcomes, "benefit")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of monthly headline counts over the five dashboard filter dimensions."""
    return dashboards.build_filter_cube(read_table(spark, data_dir, CURATED))


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for every profile and answer column, by month and state."""
    return dashboards.compute_frequencies(read_table(spark, data_dir, CURATED))


def dashboard_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a weighted sample, stratified by month and state, for desktop tools."""
    labelled_df = with_labels(
        filter_with_period(read_table(spark, data_dir, RAW)), [STATE]
    )
    sample_df = stratified_sample(
        labelled_df, PARTITION, EXTRACT_ROWS_PER_STRATUM, "row_id"
    )
    extract_df = to_curated(sample_df, ["row_id", "expansion"])
    path = write_batch(extract_df, make_temp_path(spark, "extract"), "latest")
    return read_dataset(spark, path, extract_df.schema)


def care_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symptoms, care, admission and sedation funnel, by age band and sex."""
    return care.build_care_funnel(read_table(spark, data_dir, CURATED))


def hospital_sector_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare public and private hospital use, by state and urban or rural residence."""
    return care.summarize_by_hospital_sector(read_table(spark, data_dir, CURATED))


def symptom_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise symptom combinations with their care and admission rates."""
    return care.summarize_symptom_patterns(read_table(spark, data_dir, CURATED))


def benefit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of the three benefits, by month and education."""
    return care.count_benefit_combinations(read_table(spark, data_dir, CURATED))


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in each state's symptomatic share."""
    return states.compute_monthly_trend(read_table(spark, data_dir, CURATED))


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by prevalence for each month and symptom."""
    return states.rank_states_by_prevalence(read_table(spark, data_dir, CURATED))


def standardised_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each state's symptomatic share to the national age and sex distribution."""
    population_df = read_table(spark, data_dir, POPULATION)
    return states.compute_standardised_rates(
        read_table(spark, data_dir, CURATED), population_df
    )


def panel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month transitions between no symptoms, symptoms, care and admission."""
    return panel.count_status_transitions(read_table(spark, data_dir, RAW))


def panel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute respondent retention for each monthly cohort."""
    return panel.compute_retention(read_table(spark, data_dir, RAW))


def household_symptom_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure within-household symptom clustering by month and household size."""
    return panel.compute_household_spread(read_table(spark, data_dir, RAW))


def late_arrival_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track revisions to each month's metrics caused by late-arriving files."""
    return panel.compute_vintages(read_table(spark, data_dir, RAW))


def profile_answer_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each answer's association with state, area, sex, education and age."""
    return associations.compute_chi_square(read_table(spark, data_dir, CURATED))


def benefit_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and adjusted odds ratios of hospital use for benefit recipients vs. others."""
    return associations.compute_odds_ratios(read_table(spark, data_dir, CURATED))


def answer_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between yes answers."""
    return associations.mine_association_rules(read_table(spark, data_dir, CURATED))


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct person and household counts for each state."""
    return summaries.estimate_cumulative_coverage(read_table(spark, data_dir, RAW))


def approx_age_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of age and sampling weight by month and state."""
    return summaries.estimate_age_and_weight_quantiles(read_table(spark, data_dir, RAW))


def approx_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent value combinations across all profile and answer columns."""
    return summaries.find_frequent_patterns(read_table(spark, data_dir, CURATED))


def protected_public_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission counts and all totals, with primary and secondary cell suppression."""
    return disclosure.build_suppressed_admissions(read_table(spark, data_dir, CURATED))
