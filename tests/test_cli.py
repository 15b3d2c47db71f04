"""CLI tests, run in the shared test Spark session."""

import pytest

from tallyhouse.catalogue import QUERIES
from tallyhouse.cli import main
from tests.support import JULY_CSV_PATH, list_data_files, write_files


@pytest.mark.parametrize(
    "command",
    [
        "triage {data} {out} {folder}/quarantine",
        "deliveries {data} {out}",
        "backfill {data} {out} {folder}/ledger",
        "history {data} {out} {folder}/rejected",
        "discover {data} {out}",
        "upsert {data} {out} --url {url} --table {table}",
        "stream-curate {data} {out} {folder}/quarantine --checkpoint {folder}/progress",
        "stream-symptoms {data} {out} --checkpoint {folder}/progress",
        "stream-arrivals {data} {out} --checkpoint {folder}/progress",
        "stream-log {data} {out} --checkpoint {folder}/progress",
        "stream-upsert {data} {out} --checkpoint {folder}/progress --url {url} --table {table}",
        "query care_funnel {data} --output {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_data_dir_commands_write_output(
    odd_data, database, table_name, folder, command
):
    placeholders = {
        "data": odd_data,
        "folder": folder,
        "url": database.url,
        "table": table_name,
    }
    assert (
        main(
            [arg.format(**placeholders, out=f"{folder}/out") for arg in command.split()]
        )
        == 0
    )
    assert list_data_files(f"{folder}/out")


def test_rejected_input_returns_exit_code_one_and_logs_reason(spark, folder, caplog):
    source_dir = write_files(f"{folder}/raw", {JULY_CSV_PATH: "UF\n26\n"})
    assert main(["curate", source_dir, f"{folder}/curated", "--strict"]) == 1
    assert "curate refused: missing columns: V1022" in caplog.text


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert "None" not in descriptions.values()
