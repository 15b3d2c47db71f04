"""Tests for merging into, compacting, upgrading and registering a curated dataset."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import (
    ConfigurationError,
    MissingColumnsError,
    UnfinishedRewriteError,
)
from tallyhouse.plans.maintenance import (
    compact_partitions,
    repair_labels,
    upgrade_schema,
)
from tallyhouse.questionnaire import HOUSEHOLD, PARTITION
from tallyhouse.sinks import tree as writing
from tallyhouse.sinks.catalog import register_external_table
from tallyhouse.sinks.queries import cluster_for_write
from tallyhouse.sinks.tree import append_to_dataset, replace_partitions
from tallyhouse.sources.tables import CURATED, REVISIONS
from tallyhouse.sources.tree import read_validated, read_dataset
from tallyhouse.workspace import session_settings
from tests import support
from tests.support import (
    SimulatedCrash,
    collect_row_counts,
    make_curated_df,
    list_data_files,
    inject_crash,
    utc_datetime,
)


@pytest.fixture
def tree(folder):
    return f"{folder}/curated"


def list_partition_files(dataset_path, state):
    return {
        name for name in list_data_files(dataset_path) if f"uf_sigla={state}/" in name
    }


def read_stored_row_counts(spark, dataset_path):
    return collect_row_counts(
        read_dataset(spark, dataset_path, HOUSEHOLD.curated_schema)
    )


class TestWriting:
    def test_small_partition_is_written_to_one_file(self, spark, odd_data):
        rows = support.read_rows(odd_data, CURATED)
        rows = [row | {"uf_sigla": row["uf_sigla"] or None} for row in rows]
        partitions = support.group_rows(rows, *PARTITION)
        expected = {(*key, len(group), 1): 1 for key, group in partitions.items()}
        assert collect_row_counts(cluster_for_write(spark, odd_data)) == expected

    def test_skewed_partition_is_split_across_tasks(self, spark, tree):
        state = F.when(F.col("id") == 0, "PE").otherwise("SP")
        skewed_df = spark.range(0, 50_000, numPartitions=8).withColumn(
            "uf_sigla", state
        )
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
        ):
            replace_partitions(skewed_df, tree, ["uf_sigla"])
        assert len(list_partition_files(tree, "SP")) >= 4
        assert spark.read.parquet(tree).count() == 50_000

    @pytest.mark.parametrize("state", [None, "035"])
    def test_partition_values_are_read_as_strings(self, spark, tree, state):
        replace_partitions(
            make_curated_df(spark, [{"uf_sigla": state}]), tree, PARTITION
        )
        df = read_validated(spark, tree, HOUSEHOLD.serving_schema)
        assert df.schema == HOUSEHOLD.serving_schema
        assert collect_row_counts(df, "uf_sigla") == {(state,): 1}


class TestRelabelling:
    def test_rewrites_only_known_label_variants_and_their_partitions(self, spark, tree):
        rows = [
            ("pe", "1"),
            ("PE", "Na\u0303o"),
            ("RJ", "SIM "),
            ("SP", "maybe"),
            ("SP", None),
        ]
        misspelled_df = make_curated_df(
            spark, [{"uf_sigla": state, "febre": label} for state, label in rows]
        )
        append_to_dataset(misspelled_df.withColumn("row_id", F.lit(5)), tree, PARTITION)
        sp_files_before = list_partition_files(tree, "SP")
        assert {state for _, _, state in repair_labels(spark, tree)} == {
            "pe",
            "PE",
            "RJ",
        }
        assert collect_row_counts(
            spark.read.parquet(tree).filter("row_id = 5"), "uf_sigla", "febre"
        ) == {
            ("PE", "Sim"): 1,
            ("PE", "Não"): 1,
            ("RJ", "Sim"): 1,
            rows[3]: 1,
            rows[4]: 1,
        }
        assert list_partition_files(tree, "SP") == sp_files_before
        assert repair_labels(spark, tree) == set()


class TestCompaction:
    @pytest.fixture
    def before(self, spark, tree):
        for answer in ("Sim", "stray", None, "Sim"):
            append_to_dataset(
                make_curated_df(spark, [{"febre": answer}] * 3), tree, PARTITION
            )
        append_to_dataset(make_curated_df(spark, [{"uf_sigla": "SP"}]), tree, PARTITION)
        return read_stored_row_counts(spark, tree)

    def test_compacts_partitions_to_minimum_file_count(self, spark, tree, before):
        sp_files_before = list_partition_files(tree, "SP")
        assert compact_partitions(spark, tree, rows_per_file=5) == {(2020, 7, "PE")}
        row_counts = [
            pq.read_metadata(f"{tree}/{name}").num_rows
            for name in list_partition_files(tree, "PE")
        ]
        assert sorted(row_counts) == [2, 5, 5]
        assert list_partition_files(tree, "SP") == sp_files_before
        assert read_stored_row_counts(spark, tree) == before
        assert compact_partitions(spark, tree, rows_per_file=5) == set()

    def test_recovers_all_rows_after_crash_during_file_swap(
        self, spark, tree, before, monkeypatch
    ):
        inject_crash(monkeypatch, writing, "_write")
        with pytest.raises(SimulatedCrash):
            compact_partitions(spark, tree)
        # Simulate the worst case: the old files are deleted but the new ones are not yet in place.
        for name in list_partition_files(tree, "PE"):
            Path(tree, name).unlink()
        with pytest.raises(UnfinishedRewriteError):
            read_validated(spark, tree, HOUSEHOLD.serving_schema)
        compact_partitions(spark, tree)
        assert read_stored_row_counts(spark, tree) == before
        assert len(list_partition_files(tree, "PE")) == 1


class TestUpgrade:
    def test_unifies_file_schemas_and_reports_schema_drift(self, spark, tree, folder):
        legacy_df = make_curated_df(spark, [{"mes": 6, "tosse": "Sim"}]).drop("febre")
        legacy_df = legacy_df.select(
            *reversed(legacy_df.columns), F.lit(1).alias("note")
        )
        for df in (legacy_df, make_curated_df(spark, [{"febre": "Não"}])):
            append_to_dataset(df, tree, PARTITION)
        upgrade = upgrade_schema(spark, tree, f"{folder}/new")
        assert collect_row_counts(upgrade.tree, "mes", "febre", "tosse") == {
            (6, None, "Sim"): 1,
            (7, "Não", None): 1,
        }
        assert sorted(map(tuple, upgrade.report.collect())) == [
            ("ano=2020/mes=6", ["febre"], ["note"]),
            ("ano=2020/mes=7", [], []),
        ]
        for name in list_data_files(f"{folder}/new"):
            assert pq.read_schema(f"{folder}/new/{name}").names == HOUSEHOLD.columns[3:]

    def test_reports_column_missing_from_some_files(self, spark, tree, folder):
        for df in (
            make_curated_df(spark, [{}]),
            make_curated_df(spark, [{"uf_sigla": "SP"}]).drop("tosse"),
        ):
            replace_partitions(df, tree, PARTITION)
        [report_row] = upgrade_schema(spark, tree, f"{folder}/new").report.collect()
        assert report_row.missing_columns == ["tosse"]

    def test_rejects_overwriting_source_dataset(self, spark, tree):
        with pytest.raises(ConfigurationError):
            upgrade_schema(spark, tree, f"file:{tree}/")


class TestCatalog:
    def test_reregistering_table_discovers_new_partitions(
        self, spark, tree, table_name
    ):
        def register(path):
            return register_external_table(
                spark, table_name, path, HOUSEHOLD.curated_schema, PARTITION
            )

        replace_partitions(make_curated_df(spark, [{"uf_sigla": ""}]), tree, PARTITION)
        assert collect_row_counts(register(tree), "mes", "uf_sigla") == {(7, None): 1}
        replace_partitions(make_curated_df(spark, [{"mes": 8}]), tree, PARTITION)
        files_before = list_data_files(tree)
        for _ in range(2):
            assert collect_row_counts(register(tree), "mes", "uf_sigla") == {
                (7, None): 1,
                (8, "PE"): 1,
            }
        assert list_data_files(tree) == files_before
        with pytest.raises(ConfigurationError, match="already names"):
            register(f"{tree}/elsewhere")
