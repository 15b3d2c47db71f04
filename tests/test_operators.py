"""Test the reusable DataFrame transformations used by the jobs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import errors
from tallyhouse.operators import counts, joins, schema
from tallyhouse.operators.decoding import filter_with_period, to_curated, to_packed
from tallyhouse.operators.mapping import apply_mapping
from tallyhouse.operators.packing import pack, unpack
from tallyhouse.questionnaire import HOUSEHOLD, ANSWER_CODES
from tallyhouse.sources import tables
from tallyhouse.sources.tables import (
    create_control_df,
    collect_control_rows,
    read_table,
)
from tallyhouse.spec import Bands, Field, Spec
from tallyhouse.workspace import session_settings
from tests.support import (
    collect_row_counts,
    make_curated_df,
    make_table_df,
    get_physical_plan,
    make_raw_df,
)


class TestSpec:
    @pytest.mark.parametrize(
        "edges, labels", [((2, 1), "abc"), ((1, 2), "ab"), ((), "a")]
    )
    def test_bands_must_be_well_formed(self, edges, labels):
        with pytest.raises(ValueError):
            Bands(edges, tuple(labels))

    def test_columns_must_be_unique_and_include_partition_columns(self):
        field = Field("q", "answer", ANSWER_CODES, 10)
        with pytest.raises(ValueError, match="unique"):
            Spec((field, field), {"year": "y=([0-9]+)"}, ("year",))
        with pytest.raises(ValueError, match="partition"):
            Spec((field,), {"year": "y=([0-9]+)"}, ("month",))


class TestSchema:
    @pytest.fixture
    def row(self, spark):
        return create_control_df(
            spark, [("1", "2", "3")], "a string, B string, `c.d` string"
        )

    def test_require_columns_is_case_sensitive_and_reports_all_missing(self, row):
        with pytest.raises(errors.MissingColumnsError) as exc_info:
            schema.require_columns(row, ["a", "b", "e"])
        assert exc_info.value.columns == ["b", "e"]

    def test_selects_available_columns_in_requested_order(self, row):
        assert schema.select_available(row, ["c.d", "b", "a"]).columns == ["c.d", "a"]
        assert schema.select_available(row, ["x"]).count() == 1

    def test_added_and_conformed_columns_match_target_schema(self, row):
        target_schema = StructType.fromDDL("x int, `c.d` int, a string")
        conformed_df = schema.conform_to_schema(
            schema.add_missing_columns(row, target_schema), target_schema
        )
        assert conformed_df.schema == target_schema
        assert collect_row_counts(conformed_df) == {(None, 3, "1"): 1}

    def test_accepts_digit_string_and_duplicate_positions(self, row):
        selected_df = schema.select_by_position(
            row, {"X": "03", "Y": 3, "other": -1}, ["X", "Y", "Z"]
        )
        assert selected_df.first().asDict() == {"X": "3", "Y": "3"}

    @pytest.mark.parametrize("position", [0, 4, -1, 1.0, True, "x", None, 10**30])
    def test_rejects_invalid_positions(self, row, position):
        with pytest.raises(errors.PositionMapError):
            schema.select_by_position(row, {"X": position}, ["X"])


class TestGuards:

    def test_oversized_control_table_raises_instead_of_truncating(self, spark):
        assert len(collect_control_rows(spark.range(3), "things", limit=3)) == 3
        with pytest.raises(errors.ControlTableTooLargeError):
            collect_control_rows(spark.range(4), "things", limit=3)


class TestCounts:
    def test_total_includes_periods_beyond_preview_limit(self, spark):
        curated_df = make_curated_df(
            spark, [{"ano": 2080 - offset, "mes": 10} for offset in range(60)] * 2
        )
        preview = collect_row_counts(
            counts.preview_period_counts(curated_df), "place", "ano", "n", "n_total"
        )
        assert preview == {(rank, 2020 + rank, 2, 120): 1 for rank in range(1, 51)}

    def test_null_matches_null_but_not_empty_string(self, spark):
        left_df = make_curated_df(spark, [{"febre": None}, {"febre": ""}])
        right_df = make_curated_df(spark, [{"febre": None}])
        mismatched_df = counts.find_mismatched_rows(left_df, right_df)
        assert collect_row_counts(mismatched_df, "febre", "left_n", "right_n") == {
            ("", 1, 0): 1
        }


class TestPacking:
    def test_round_trip_preserves_out_of_domain_and_null_values(
        self, spark, odd_data, folder
    ):
        curated_df = read_table(spark, odd_data, tables.CURATED)
        pack(curated_df).write.parquet(f"{folder}/packed")
        stored_df = spark.read.parquet(f"{folder}/packed")
        assert collect_row_counts(
            unpack(stored_df), *curated_df.columns
        ) == collect_row_counts(curated_df)
        assert stored_df.distinct().count() == len(collect_row_counts(curated_df))

    def test_packed_codes_unpack_to_curated_labels(self, spark, odd_data):
        raw_df = filter_with_period(read_table(spark, odd_data, tables.RAW))
        assert collect_row_counts(
            unpack(to_packed(raw_df)), *HOUSEHOLD.columns
        ) == collect_row_counts(to_curated(raw_df))

    def test_wide_schema_packs_into_multiple_bigint_columns(self, spark):
        fields = [Field(f"q{i}", f"a{i}", ANSWER_CODES, 15) for i in range(50)]
        values = [[label] * 50 for label in (*ANSWER_CODES.labels, None)] + [
            ["Sim"] * 49 + ["?"]
        ]
        df = create_control_df(
            spark, values, ", ".join(f"{f.target} string" for f in fields)
        )
        packed_df = pack(df, fields)
        assert [dtype for _, dtype in packed_df.dtypes].count("bigint") == 3
        assert collect_row_counts(unpack(packed_df)) == collect_row_counts(df)


class TestLookups:
    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_lookup_over_broadcast_limit_uses_salted_join(self, spark, how):
        skewed_df = spark.range(600).withColumn("key", F.least(F.col("id"), F.lit(5)))
        lookup_df = create_control_df(
            spark, [(1, "rare"), (5, "hot")], "key bigint, name string"
        )
        no_broadcast_conf = {
            joins.BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with session_settings(spark, no_broadcast_conf):
            joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], ["id"], how)
            assert "Broadcast" not in get_physical_plan(joined_df)
            assert "_salt" in get_physical_plan(joined_df)
            assert collect_row_counts(joined_df) == collect_row_counts(
                skewed_df.join(lookup_df, "key", how)
            )

    def test_logs_missing_source_fields_and_conflicting_codes(self, spark, caplog):
        column_map_df = make_table_df(
            spark,
            tables.COLUMN_MAP,
            [
                {"target_column": "state", "source_field": "uf", "codebook": "states"},
                {"target_column": "plan", "source_field": "b007", "codebook": "states"},
            ],
        )
        codebooks_df = make_table_df(
            spark,
            tables.CODEBOOKS,
            [
                {"codebook": "states", "raw_code": code, "label_text": label}
                for code, label in [
                    ("26", "PE"),
                    ("26", "PE"),
                    ("35", "SP"),
                    ("35", "RJ"),
                ]
            ],
        )
        mapped_df = apply_mapping(
            make_raw_df(spark, [{"uf": "26"}, {"uf": "35"}]),
            column_map_df,
            codebooks_df,
        )
        assert collect_row_counts(mapped_df, "row_id", "state", "plan") == {
            (0, "PE", None): 1,
            (1, None, None): 1,
        }
        assert "b007 does not exist" in caplog.text
        assert "code '35' rejected" in caplog.text

    def test_writes_all_rejected_codes(self, spark, folder):
        column_map_df = make_table_df(
            spark,
            tables.COLUMN_MAP,
            [{"target_column": "state", "source_field": "uf", "codebook": "states"}],
        )
        codebooks_df = make_table_df(
            spark,
            tables.CODEBOOKS,
            [
                {"codebook": "states", "raw_code": str(code), "label_text": label}
                for code in range(150)
                for label in "ab"
            ],
        )
        apply_mapping(
            make_raw_df(spark, []),
            column_map_df,
            codebooks_df,
            rejected=f"{folder}/codes",
        )
        assert (
            len(collect_row_counts(spark.read.parquet(f"{folder}/codes"), "raw_code"))
            == 150
        )
