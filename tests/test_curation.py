"""Tests for ingesting CSV files into the curated dataset. All files are synthetic."""

import pytest

from tallyhouse import errors
from tallyhouse.sources.csv import CsvOptions, parse_position_map, read_csv
from tallyhouse.workspace import session_settings
from tests.support import collect_row_counts, write_files


@pytest.fixture
def target(tmp_path):
    return tmp_path / "curated"


@pytest.mark.parametrize("text", ['{"UF": ', "[1]", "null"])
def test_position_map_must_be_a_json_object(text):
    with pytest.raises(errors.PositionMapError):
        parse_position_map(text)


class TestChangingLayouts:
    SMALL_TASKS = {
        "spark.sql.files.maxPartitionBytes": "256",
        "spark.sql.files.openCostInBytes": "0",
    }

    def test_splits_only_files_without_multiline_records(self, spark, tmp_path):
        files = {
            "a.csv": "N" + '\n"one\ntwo"' * 200,
            "b.csv": "N" + '\n"one two"' * 200,
        }
        with session_settings(spark, self.SMALL_TASKS):
            df = read_csv(
                spark, write_files(tmp_path, files), CsvOptions(multiline=True)
            )
            partition_values = [
                text
                for text, _ in collect_row_counts(
                    df.selectExpr("N", "spark_partition_id()")
                )
            ]
        assert collect_row_counts(df) == {("one\ntwo",): 200, ("one two",): 200}
        assert (
            partition_values.count("one\ntwo") == 1 < partition_values.count("one two")
        )
