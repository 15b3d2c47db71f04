"""Tests for curating and backfilling deliveries. All CSV lines are synthetic."""

import pytest

from tallyhouse.plans import deliveries as jobs
from tallyhouse.plans.deliveries import backfill, curate_deliveries, read_ledger
from tallyhouse.sources.csv import CsvOptions
from tallyhouse.sources.deliveries import Delivery, parse_csv_options
from tallyhouse.sources.tables import CONTROL_ROWS_SETTING, LINES
from tallyhouse.workspace import session_settings
from tests.support import (
    JULY_CSV_PATH,
    SimulatedCrash,
    collect_row_counts,
    list_data_files,
    make_table_df,
    inject_crash,
)

FIRST_DELIVERY = Delivery(30, 100, CsvOptions())
REJECTED_DELIVERY = Delivery(10, 200, CsvOptions(strict=True))
LAST_DELIVERY = Delivery(
    20, 200, CsvOptions(";", header=False, positions={"UF": 2, "B0011": 1})
)
LINES_BY_DELIVERY_ID = {
    FIRST_DELIVERY.delivery_id: ["UF,B0011", "26,1", "35,1", "99,1"],
    REJECTED_DELIVERY.delivery_id: ["UF,B0011", "35,3"],
    LAST_DELIVERY.delivery_id: ["2;26", "2;26", "2;"],
}
EXPECTED_REPLAY_COUNTS = {("PE", "Não"): 2, ("SP", "Sim"): 1, (None, "Não"): 1}


@pytest.fixture
def lines(spark):
    return make_table_df(
        spark,
        LINES,
        [
            {
                "delivery_id": delivery_id,
                "source_path": JULY_CSV_PATH,
                "line_no": line_no,
                "line_text": text,
            }
            for delivery_id, texts in LINES_BY_DELIVERY_ID.items()
            for line_no, text in enumerate(texts)
        ],
    )


@pytest.fixture
def replay(lines, folder):
    def run_backfill(deliveries, **kwargs):
        curated_df = backfill(
            lines, deliveries, f"{folder}/curated", f"{folder}/ledger", **kwargs
        )
        return collect_row_counts(curated_df, "uf_sigla", "febre")

    return run_backfill


@pytest.mark.parametrize(
    "typed, options",
    [
        ((None, None, None, None), CsvOptions()),
        (("", "", "yes", "{"), CsvOptions()),
        (("\t", " TRUE ", " True", "[1]"), CsvOptions("\t", strict=True)),
        (
            (";", " ", "", '{"UF": "2"}'),
            CsvOptions(";", header=False, positions={"UF": "2"}),
        ),
    ],
)
def test_parses_csv_options_from_raw_arguments(typed, options):
    assert parse_csv_options(*typed) == options


def test_rejected_delivery_writes_nothing_and_logs_reason(lines, folder, caplog):
    curate_deliveries(lines, [FIRST_DELIVERY, REJECTED_DELIVERY, LAST_DELIVERY], folder)
    written_partitions = {path.split("/")[0] for path in list_data_files(folder)}
    assert written_partitions == {"delivery_id=30", "delivery_id=20"}
    assert (
        "delivery 10 refused as missing_fields: missing fields ['A002', 'A003'"
        in caplog.text
    )


def test_backfill_updates_ledger_and_is_idempotent(spark, replay, folder):
    assert (
        replay([LAST_DELIVERY, REJECTED_DELIVERY, FIRST_DELIVERY])
        == EXPECTED_REPLAY_COUNTS
    )
    verdicts = collect_row_counts(
        read_ledger(spark, f"{folder}/ledger"), "delivery_id", "verdict"
    )
    assert verdicts == {
        (30, "accepted"): 1,
        (10, "missing_fields"): 1,
        (20, "accepted"): 1,
    }
    files_before = list_data_files(folder)
    assert (
        replay([LAST_DELIVERY, REJECTED_DELIVERY, FIRST_DELIVERY])
        == EXPECTED_REPLAY_COUNTS
    )
    assert list_data_files(folder) == files_before


@pytest.mark.parametrize("step", ["replace_partitions", "_record"])
def test_backfill_resumes_without_reprocessing_completed_deliveries(
    replay, folder, monkeypatch, step
):
    inject_crash(monkeypatch, jobs, step, call=2)
    with pytest.raises(SimulatedCrash):
        replay([FIRST_DELIVERY, REJECTED_DELIVERY, LAST_DELIVERY], per_step=2)
    committed_files = {
        path for path in list_data_files(folder) if "uf_sigla=SP" in path
    }
    assert (
        replay([FIRST_DELIVERY, REJECTED_DELIVERY, LAST_DELIVERY], per_step=2)
        == EXPECTED_REPLAY_COUNTS
    )
    assert committed_files and committed_files < list_data_files(folder)


def test_late_arriving_delivery_does_not_overwrite_newer_data(replay):
    replay([LAST_DELIVERY])
    assert replay([FIRST_DELIVERY, LAST_DELIVERY]) == EXPECTED_REPLAY_COUNTS


def test_backfill_resumes_when_ledger_exceeds_control_row_limit(spark, replay):
    replay([LAST_DELIVERY, *(Delivery(100 + i, i, CsvOptions()) for i in range(20))])
    with session_settings(spark, {CONTROL_ROWS_SETTING: "5"}):
        assert replay([FIRST_DELIVERY, LAST_DELIVERY]) == EXPECTED_REPLAY_COUNTS
