"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.catalogue import QUERIES
from tallyhouse.operators.decoding import (
    filter_with_period,
    decode_rows,
    split_valid_invalid,
    to_packed,
)
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tallyhouse.plain_sql import load_statements
from tallyhouse.questionnaire import HOUSEHOLD, PARTITION, PERIOD, SYMPTOMS
from tallyhouse.sinks.tree import replace_partitions
from tallyhouse.sources import deliveries
from tallyhouse.sources.csv import read_expected_fields
from tallyhouse.sources.deliveries import (
    describe_files,
    pack_data_lines,
    read_lines_and_deliveries,
)
from tallyhouse.sources.tables import RAW, read_table
from tallyhouse.sources.tree import in_partitions, read_dataset
from tallyhouse.workspace import session_settings
from tests.support import (
    AUGUST_CSV_PATH,
    JULY_CSV_PATH,
    assert_matches_sql,
    make_curated_df,
    get_physical_plan,
    write_files,
)

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is much slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def plans_fixed_in_advance(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_max_method_size(df):
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert min(sizes) > 0, "a stage failed to compile"
    return max(sizes)


def test_decoding_is_single_pass_within_jit_limit(spark, small_data):
    raw_df = read_table(spark, small_data, RAW)
    valid_df, invalid_df = split_valid_invalid(raw_df)
    for df in (
        decode_rows(raw_df),
        to_packed(filter_with_period(raw_df)),
        to_packed(valid_df),
        invalid_df,
    ):
        assert not re.search("Exchange|Python|Join", get_physical_plan(df))
        assert get_max_method_size(df) < JIT_METHOD_SIZE_LIMIT


def test_lines_are_split_and_decoded_without_a_shuffle(spark, small_data):
    lines_df, all_deliveries = read_lines_and_deliveries(spark, small_data)
    packed_df = pack_data_lines(
        lines_df,
        describe_files(lines_df, all_deliveries),
        [d.delivery_id for d in all_deliveries],
    )
    assert "hashpartitioning" not in get_physical_plan(packed_df)
    assert get_max_method_size(packed_df) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name",
    [
        "null_cause_breakdown",
        "mapping_table_apply",
        "revision_impact",
        "revision_column_changes",
    ],
)
def test_wide_joins_stay_within_jit_limit(spark, small_data, name):
    assert get_max_method_size(QUERIES[name](spark, small_data)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("name", ["revision_impact", "revision_column_changes"])
def test_revisions_over_the_limit_are_never_broadcast(spark, odd_data, name):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result_df = QUERIES[name](spark, odd_data)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert get_max_method_size(result_df) < JIT_METHOD_SIZE_LIMIT
    assert_matches_sql(result_df, odd_data, load_statements()[name])


def test_revisions_within_the_limit_are_broadcast_once_and_packed(spark, odd_data):
    plan = get_physical_plan(QUERIES["revision_column_changes"](spark, odd_data))
    assert plan.count("BroadcastExchange") == 1
    assert "Sim" not in plan.partition("BroadcastExchange")[2]


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "curate_standardised": 0,
        "report_symptom_prevalence": 1,
        "report_symptomatic_cases": 1,
        "report_care_behaviour": 1,
        "care_funnel": 1,
        "answer_conflict_check": 1,
        "reconcile_counts": 1,
        "reconcile_rows": 1,
        "dashboard_cube": 2,
        "curated_domain_check": 2,
        "weighted_prevalence": 2,
        "household_symptom_spread": 3,
    }.items(),
)
def test_partial_aggregation_precedes_every_shuffle(spark, small_data, name, shuffles):
    result_df = QUERIES[name](spark, small_data)
    plan = get_physical_plan(result_df)
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*Aggregate", plan))
        == shuffles
    )
    assert not re.search("Python|Join|Window", plan)
    assert get_max_method_size(result_df) < JIT_METHOD_SIZE_LIMIT


def test_report_scan_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(QUERIES["report_symptom_prevalence"](spark, small_data))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == [*PERIOD, *SYMPTOMS]


def test_in_partitions_filter_enables_partition_pruning(spark, folder):
    replace_partitions(
        make_curated_df(spark, [{}, {"uf_sigla": None}]), folder, PARTITION
    )
    curated_df = read_dataset(spark, folder, HOUSEHOLD.curated_schema)
    filtered_df = curated_df.filter(in_partitions(PARTITION, [(2020, 7, None)]))
    assert "PartitionFilters: []" not in get_physical_plan(filtered_df)
    assert "DataFilters: []" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 1


def test_period_filter_skips_files(spark, folder):
    write_files(folder, {JULY_CSV_PATH: "UF\n26\n", AUGUST_CSV_PATH: "UF\n35\n"})
    july_df = decode_rows(read_expected_fields(spark, folder)).filter("mes = 7")
    assert len(july_df.collect()) == 1
    scan = july_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_describe_files_does_not_sort_lines(spark, small_data, monkeypatch):
    monkeypatch.setattr(deliveries, "materialise", lambda df: df)
    assert "Sort" not in get_physical_plan(
        describe_files(*read_lines_and_deliveries(spark, small_data))
    )


@pytest.mark.parametrize(
    "name",
    [
        "preload_period_counts",
        "symptom_combinations",
        "approx_frequent_patterns",
        "answer_frequencies",
        "answer_distribution_drift",
    ],
)
def test_totals_do_not_rescan_input(spark, small_data, name):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert plan.count("FileScan") == (0 if "ExistingRDD" in plan else 1)
