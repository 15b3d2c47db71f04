"""Tests for temporary job storage and session settings."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tallyhouse import workspace
from tallyhouse.errors import ConfigurationError
from tallyhouse.sinks import database


def make_mock_spark_session(settings):
    context = MagicMock(master="yarn", **{"getCheckpointDir.return_value": None})
    return MagicMock(conf=settings, sparkContext=context)


def test_temp_path_uses_configured_checkpoint_dir():
    session = make_mock_spark_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.make_temp_path(session, "tree").startswith("hdfs:///shared/tree-")


def test_work_table_is_deleted_on_exit(spark):
    with workspace.work_table(spark.range(3)) as df:
        [table_dir] = {
            Path(uri.removeprefix("file:")).parent for uri in df.inputFiles()
        }
        assert table_dir.exists() and df.count() == 3
    assert not table_dir.exists()


def test_settings_are_restored_after_a_failure(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(ZeroDivisionError), workspace.session_settings(
        spark, {conf_key: "3"}
    ):
        raise ZeroDivisionError
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("locate", [workspace.shared_folder, database.session_database])
def test_cluster_session_does_not_fall_back_to_local_storage(locate):
    with pytest.raises(ConfigurationError):
        locate(make_mock_spark_session({}))
