"""Test the version history of revised records, including revisions skewed towards one key."""

from collections import Counter
from datetime import timedelta

import pytest

from tallyhouse.plain_sql import load_statements
from tallyhouse.plans.history import as_of, build_history, compute_version_history
from tallyhouse.sources.tables import RAW, REVISIONS, read_table
from tallyhouse.workspace import session_settings
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    make_table_df,
    get_physical_plan,
    make_raw_df,
    make_revision_rows,
    utc_datetime,
)

BUSY_REVISIONS = "tallyhouse.plans.history.BUSY_REVISIONS"


@pytest.fixture(params=["by_record", "by_range"])
def either_way(request, monkeypatch):
    if request.param == "by_range":
        monkeypatch.setattr(BUSY_REVISIONS, 1)


def test_hot_key_versions_are_sequential_across_range_partitions(
    spark, folder, either_way
):
    timestamps = [utc_datetime(2020, 9, 1) + timedelta(minutes=i) for i in range(900)]
    codes = ["1" if i < 400 else "21"[i // 3 % 2] for i in range(900)]
    revisions = make_revision_rows(
        [
            {"row_id": 0, "revised_at": ts, "b0011": code}
            for ts, code in zip(timestamps, codes)
        ]
    )
    revisions_df = make_table_df(
        spark,
        REVISIONS,
        revisions[::-1] + revisions[:50] + [{**revisions[0], "row_id": None}],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for _ in range(2):
            output_paths = f"{folder}/versions", f"{folder}/rejected"
            history_df = build_history(
                make_raw_df(spark, [{"b0011": "1"}]), revisions_df, *output_paths
            )

    change_indices = [i for i in range(1, 900) if codes[i] != codes[i - 1]]
    versions = sorted(spark.read.parquet(f"{folder}/versions").collect())
    assert [row[1:3] for row in versions] == list(
        enumerate([None, *change_indices], start=1)
    )
    assert [row.valid_to for row in versions] == [
        *(row.valid_from for row in versions[1:]),
        None,
    ]
    assert [row.is_current for row in versions] == [False] * len(change_indices) + [
        True
    ]
    assert collect_row_counts(spark.read.parquet(f"{folder}/rejected"), "reason") == {
        ("null_key",): 1
    }

    assert as_of(history_df, utc_datetime(2020, 7, 1)).isEmpty()
    for i in (0, 402, 405, 899):
        label = {"1": "Sim", "2": "Não"}[codes[i]]
        assert collect_row_counts(as_of(history_df, timestamps[i]), "febre") == {
            (label,): 1
        }


def test_raw_rows_are_scanned_shuffled_and_sorted_once(spark, small_data):
    tables = (read_table(spark, small_data, name) for name in (RAW, REVISIONS))
    plan = get_physical_plan(compute_version_history(*tables))
    # The second scan and second shuffle involve only the revisions table.
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Sort [")
    ] == [2, 2, 1]


def test_hot_key_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(BUSY_REVISIONS, 100)
    revisions = make_revision_rows(
        [{"row_id": 0, "b0011": "12"[i % 2]} for i in range(800)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history_df = compute_version_history(
            make_raw_df(spark, [{}, {}]), make_table_df(spark, REVISIONS, revisions)
        )
        rows = history_df.selectExpr(
            "spark_partition_id() AS task", "version_no"
        ).collect()
    partition_sizes = Counter(row.task for row in rows)
    assert partition_sizes.total() == 802 and max(partition_sizes.values()) < 500


def test_history_matches_sql_on_dirty_data_with_either_strategy(
    spark, odd_data, either_way
):
    history_df = compute_version_history(
        *(read_table(spark, odd_data, name) for name in (RAW, REVISIONS))
    )
    assert_matches_sql(
        history_df, odd_data, load_statements()["curated_version_history"]
    )


def test_deduplicates_null_and_repeated_row_ids(spark, either_way):
    latest_landed_at = utc_datetime(2020, 8, 9)
    revised_at = utc_datetime(2020, 9, 1)
    raw_df = make_raw_df(
        spark,
        [{"row_id": None}] * 2 + [{}, {"row_id": 2, "landed_at": latest_landed_at}, {}],
    )
    revisions = make_revision_rows(
        [
            {"row_id": 2, "revised_at": revised_at, "b0011": "1"},
            {"row_id": 7},
            {"row_id": None},
        ]
    )
    history_df = compute_version_history(
        raw_df, make_table_df(spark, REVISIONS, revisions * 2)
    )
    actual = (
        history_df.select(history_df.columns[:6])
        .orderBy("row_id", "version_no")
        .toArrow()
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (None, 1, None, utc_datetime(2020, 8, 1), None, True),
        (2, 1, None, latest_landed_at, revised_at, False),
        (2, 2, 0, revised_at, None, True),
        (4, 1, None, utc_datetime(2020, 8, 1), None, True),
        (7, 1, 1, None, None, True),
    ]
