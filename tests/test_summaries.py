"""Test sketches, samples and the star schema against exact results computed row by row."""

import math
from collections import Counter

import pytest

from tallyhouse.errors import InvalidKeyError
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.plans.queries import serving_star_schema
from tallyhouse.plans.star import StarSchema, publish_star_schema
from tallyhouse.questionnaire import ANSWERS, HOUSEHOLD, PARTITION, PROFILE
from tallyhouse.reports import queries
from tallyhouse.sources.tables import CURATED
from tests.support import (
    collect_row_counts,
    make_curated_df,
    group_rows,
    read_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cumulative_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = group_rows(
        fetch_sql_rows(data_dir, "decoded_raw"), "uf_sigla", "ano", "mes"
    )
    actual = {
        row[:3]: row
        for row in queries.approx_distinct_respondents(spark, data_dir).collect()
    }
    assert {key: row.n_rows for key, row in actual.items()} == {
        k: len(g) for k, g in groups.items()
    }
    for key, row in actual.items():
        groups_to_date = [
            rows
            for other_key, rows in groups.items()
            if other_key[0] == key[0] and other_key <= key
        ]
        for estimate, column in zip(row[4:], ("person_id", "household_id")):
            exact = len(
                {record[column] for rows in groups_to_date for record in rows} - {None}
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = group_rows(
        fetch_sql_rows(data_dir, "ages_and_weights"), *PARTITION, "measure"
    )
    actual = {
        row[:4]: row
        for row in queries.approx_age_weight_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = [record["value"] for record in groups[key]]
        assert row.n == len(values)
        for probability, quantile in zip((0.05, 0.5, 0.95), row[5:]):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * row.n + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * row.n - 1
            )


def test_sample_extract_preserves_rows_and_is_representative(spark, data_dir):
    rows_by_id = {row["row_id"]: row for row in fetch_sql_rows(data_dir, "decoded_raw")}
    sampled_rows = [
        row.asDict()
        for row in queries.dashboard_sample_extract(spark, data_dir).collect()
    ]
    assert len({row["row_id"] for row in sampled_rows}) == len(sampled_rows)
    assert all(
        row[c] == rows_by_id[row["row_id"]][c]
        for row in sampled_rows
        for c in HOUSEHOLD.columns
    )

    samples = group_rows(sampled_rows, *PARTITION)
    for key, stratum in group_rows(rows_by_id.values(), *PARTITION).items():
        assert len(samples[key]) == min(len(stratum), 100)
        assert sum(row["expansion"] for row in samples[key]) == pytest.approx(
            len(stratum)
        )
    tolerance = 2.5 * math.sqrt(sum(row["expansion"] ** 2 for row in sampled_rows))
    for answer in ANSWERS:
        estimate = sum(row["expansion"] for row in sampled_rows if row[answer] == "Sim")
        exact = sum(row[answer] == "Sim" for row in rows_by_id.values())
        assert estimate == pytest.approx(exact, abs=tolerance)


def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "IF(id < 3, 'rare', NULL) AS kind",
        "shiftrightunsigned(xxhash64(id, 0), 1) AS ticket",
    )
    strata = group_rows(
        sorted(df.collect(), key=lambda row: row.ticket), "kind"
    ).values()
    expected = Counter((row.id,) for stratum in strata for row in stratum[:20])
    for input_df in (df, df.repartition(7)):
        assert (
            collect_row_counts(stratified_sample(input_df, ["kind"], 20, "id"), "id")
            == expected
        )


def test_star_schema_has_one_surrogate_key_per_profile(spark, any_data):
    facts_df = serving_star_schema(spark, any_data)
    expected = Counter(
        tuple(row.values()) for row in fetch_sql_rows(any_data, "counts_by_profile")
    )
    assert collect_row_counts(facts_df.drop("profile_id")) == expected
    n_profiles = len(group_rows(read_rows(any_data, CURATED), *PROFILE))
    assert (
        len(collect_row_counts(facts_df, "profile_id"))
        == len(collect_row_counts(facts_df, "profile_id", *PROFILE))
        == n_profiles
    )


def test_star_schema_check_rejects_missing_or_duplicate_profiles(spark, folder):
    star = publish_star_schema(
        make_curated_df(spark, [{"sexo": "Feminino"}, {}]), folder
    )
    for profiles_df in (star.profiles.limit(1), star.profiles.union(star.profiles)):
        with pytest.raises(InvalidKeyError):
            StarSchema(profiles_df, star.facts).check()
