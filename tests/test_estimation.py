"""Test weights, standard errors and models against row-level references or on held-out data."""

import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.estimation import design, models, queries, raking
from tallyhouse.estimation.classifier import Classifier
from tallyhouse.estimation.latent_classes import fit_symptom_classes
from tallyhouse.estimation.position_maps import propose_position_maps
from tallyhouse.questionnaire import EDUCATION_LEVELS, HOUSEHOLD, PERIOD, SYMPTOMS
from tallyhouse.sources.csv import CsvOptions
from tallyhouse.sources.deliveries import (
    Delivery,
    parse_data_lines,
    describe_files,
    read_lines_and_deliveries,
)
from tallyhouse.sources.tables import CURATED, LINES, POPULATION, RAW, read_table
from tests.support import (
    collect_row_counts,
    make_curated_df,
    make_table_df,
    group_rows,
    make_raw_df,
    read_rows,
    fetch_sql_rows,
)


def is_symptomatic(row):
    return any(row[name] == "Sim" for name in SYMPTOMS)


class TestRaking:
    @staticmethod
    def rake_one_month(rows, population):
        margins = [group_rows(rows, *columns) for columns in raking.MARGINS]
        for columns, groups in zip(raking.MARGINS, margins):
            population = [
                c for c in population if tuple(c[name] for name in columns) in groups
            ]
        targets = [
            (groups[value], sum(cell["persons"] for cell in cells))
            for columns, groups in zip(raking.MARGINS, margins)
            for value, cells in group_rows(population, *columns).items()
        ]
        for _ in range(50):
            for members, target in targets:
                factor = target / sum(row["weight"] for row in members)
                for row in members:
                    row["weight"] *= factor
            ratios = [
                sum(row["weight"] for row in members) / target
                for members, target in targets
            ]
            if all(abs(ratio - 1) <= 1e-6 for ratio in ratios):
                break

    def test_weights_match_row_level_raking(self, spark, any_data):
        population = [
            cell for cell in read_rows(any_data, POPULATION) if cell["persons"] > 0
        ]
        rows_by_cell = group_rows(read_rows(any_data, CURATED), *raking.CELL_COLUMNS)
        cells = group_rows(population, *raking.CELL_COLUMNS)
        rows = [row | {"weight": 1.0} for cell in cells for row in rows_by_cell[cell]]
        for month_rows in group_rows(rows, *PERIOD).values():
            self.rake_one_month(month_rows, population)

        actual = {
            row[:-2]: row[-2:]
            for row in queries.rake_weights(spark, any_data).collect()
        }
        assert actual == {
            key: (len(members), pytest.approx(members[0]["weight"], rel=1e-9))
            for key, members in group_rows(rows, *PERIOD, *raking.CELL_COLUMNS).items()
        }

    def test_reports_month_that_does_not_converge(self, spark, caplog):
        def make_cell(state, area, persons):
            return dict(
                zip(raking.CELL_COLUMNS, (state, area, "Feminino", "60+")),
                persons=persons,
            )

        cells = [
            make_cell("PE", "Urbano", 1),
            make_cell("SP", "Rural", 1),
            make_cell("PE", "Rural", 8),
        ]
        weights_df = raking.rake(
            make_curated_df(spark, cells[:2]), make_table_df(spark, POPULATION, cells)
        )
        assert collect_row_counts(weights_df, "converged") == {(False,): 2}
        assert "2020-7 did not converge" in caplog.text


class TestBootstrap:
    @pytest.mark.parametrize("data", ["odd_data", "medium_data"])
    def test_standard_errors_are_close_to_linearised_estimates(
        self, spark, request, data
    ):
        data_dir = request.getfixturevalue(data)
        rows = [
            row
            for row in fetch_sql_rows(data_dir, "decoded_raw")
            if row["household_id"] is not None
        ]
        rows_by_period = group_rows(rows, *PERIOD)
        actual = {
            row[:2]: row
            for row in queries.bootstrap_share_errors(spark, data_dir).collect()
        }
        assert actual.keys() == rows_by_period.keys()
        for period, members in rows_by_period.items():
            households, estimate = (
                group_rows(members, "household_id").values(),
                actual[period],
            )
            share = sum(map(is_symptomatic, members)) / len(members)
            assert estimate[2:5] == (
                len(members),
                len(households),
                pytest.approx(share),
            )
            squared_residuals = [
                (sum(map(is_symptomatic, hh)) - share * len(hh)) ** 2
                for hh in households
            ]
            std_error = math.sqrt(sum(squared_residuals)) / len(members)
            if len(households) < 100:
                assert estimate[5:] == (None, None, None)
            elif max(squared_residuals) <= sum(squared_residuals) / 5:
                assert estimate.std_error == pytest.approx(std_error, rel=0.3)
                assert estimate.low == pytest.approx(
                    share - 1.96 * std_error, abs=std_error
                )
                assert estimate.high == pytest.approx(
                    share + 1.96 * std_error, abs=std_error
                )

    def test_results_are_deterministic_regardless_of_row_order(
        self, spark, medium_data
    ):
        raw_df = read_table(spark, medium_data, RAW)
        first_run, second_run = (
            collect_row_counts(design.bootstrap_shares(df))
            for df in (raw_df, raw_df.repartition(5))
        )
        assert first_run == second_run


class TestCareOdds:
    def test_odds_match_row_level_newton_raphson_fit(self, spark, any_data):
        eligible_rows = [
            row
            for row in read_rows(any_data, CURATED)
            if is_symptomatic(row) and row["procurou_atendimento"] in ("Sim", "Não")
        ]
        terms = {name: (name, "Sim") for name in SYMPTOMS} | {
            "female": ("sexo", "Feminino"),
            "rural": ("situacao_domicilio", "Rural"),
            "child": ("faixa_idade", "0-14"),
            "elderly": ("faixa_idade", "60+"),
        }
        x = np.array(
            [
                [row[c] == value for c, value in terms.values()] + [1]
                for row in eligible_rows
            ]
        )
        y = np.array([row["procurou_atendimento"] == "Sim" for row in eligible_rows])
        beta, ridge = np.zeros(10), np.diag([2 * 0.0005] * 9 + [0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
            beta -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ beta)

        actual = {
            row[0]: row[1:]
            for row in queries.care_seeking_odds(spark, any_data).collect()
        }
        assert actual == {
            name: (n, pytest.approx(math.exp(b), rel=1e-7))
            for name, n, b in zip([*terms, "intercept"], x.sum(axis=0), beta)
        }

    def test_constant_feature_has_odds_ratio_of_one(self, spark):
        rows = [
            {"febre": "Sim", "procurou_atendimento": answer}
            for answer in ("Sim", "Sim", "Não")
        ]
        odds = dict(
            models.care_odds(make_curated_df(spark, rows)).drop("n_rows").collect()
        )
        assert odds == pytest.approx(dict.fromkeys(odds, 1.0) | {"intercept": 2.0})

    def test_single_class_input_returns_no_rows(self, spark):
        curated_df = make_curated_df(
            spark, [{"febre": "Sim", "procurou_atendimento": "Sim"}]
        )
        assert models.care_odds(curated_df).isEmpty()


class TestLatentClasses:
    def test_recovers_classes_from_synthetic_data(self, spark):
        shares = np.array([0.6, 0.25, 0.15])
        profiles = np.array(
            [[0.03] * 5, [0.8, 0.85, 0.1, 0.05, 0.2], [0.9, 0.9, 0.85, 0.9, 0.9]]
        )
        rng = np.random.default_rng(1)
        answers = rng.random((6000, 5)) < profiles[rng.choice(3, 6000, p=shares)]
        rows = [
            dict(zip(SYMPTOMS, labels))
            for labels in np.where(answers, "Sim", "Não").tolist()
        ]
        invalid_rows = [
            rows[0] | {"febre": value} for value in (None, "SIM", "Não sabe")
        ]
        actual = np.array(
            sorted(
                fit_symptom_classes(
                    make_curated_df(spark, rows + invalid_rows)
                ).collect()
            )
        )

        def mean_log_likelihood(shares, profiles):
            probabilities = np.where(answers[:, None], profiles, 1 - profiles).prod(
                axis=2
            )
            return np.log(probabilities @ shares).mean()

        assert actual[:, :2].tolist() == [[1, 6000], [2, 6000], [3, 6000]]
        assert actual[:, 2] == pytest.approx(shares, abs=0.03)
        assert actual[:, 3:] == pytest.approx(profiles, abs=0.05)
        assert mean_log_likelihood(actual[:, 2], actual[:, 3:]) >= mean_log_likelihood(
            shares, profiles
        )

    def test_single_response_pattern_still_yields_three_classes(self, spark):
        classes = fit_symptom_classes(
            make_curated_df(spark, [dict.fromkeys(SYMPTOMS, "Não")])
        ).collect()
        assert sum(row.class_share for row in classes) == pytest.approx(1)
        assert [row.febre for row in classes] == pytest.approx([0, 0, 0], abs=1e-9)


class TestAdmissionRisk:
    def test_saved_model_beats_baseline_on_held_out_rows(
        self, spark, large_data, folder
    ):
        model = models.fit_admission_risk(read_table(spark, large_data, CURATED))
        assert Classifier.load(spark, model.save(spark, folder)) == model
        scored_df = models.score_admission_risk(
            read_table(spark, large_data, RAW), model
        )
        log_loss = models.evaluate_admission_risk(scored_df, model)
        assert log_loss.model < 0.92 * log_loss.baseline
        log_loss.save(spark, f"{folder}/evaluation")
        assert (
            models.Evaluation(*spark.read.parquet(f"{folder}/evaluation").first())
            == log_loss
        )

    def test_scores_every_symptomatic_row_from_its_features(self, spark, odd_data):
        rows = [
            row
            for row in fetch_sql_rows(odd_data, "labelled_raw")
            if is_symptomatic(row)
        ]
        scored_rows = queries.admission_risk_model(spark, odd_data).collect()
        assert Counter(row.row_id for row in scored_rows) == Counter(
            row["row_id"] for row in rows
        )
        risk_by_id = dict(scored_rows)
        for feature_group in group_rows(rows, *models.ADMISSION_FEATURES).values():
            [risk] = {risk_by_id[row["row_id"]] for row in feature_group}
            assert 0 < risk < 1

    def test_risk_is_null_when_trained_on_single_class(self, spark):
        model = models.fit_admission_risk(
            make_curated_df(spark, [{"febre": "Sim", "internacao": "Não"}])
        )
        scored_df = models.score_admission_risk(
            make_raw_df(spark, [{"b0011": "1"}]), model
        )
        assert collect_row_counts(scored_df, "risk") == {(None,): 1}


class TestEducation:
    def test_model_beats_majority_class_baseline_on_held_out_rows(
        self, spark, large_data
    ):
        model = models.fit_education(read_table(spark, large_data, CURATED))
        imputed_df = models.impute_education(read_table(spark, large_data, RAW), model)
        accuracy = models.evaluate_education(imputed_df, model)
        assert accuracy.model > accuracy.baseline + 0.05

    def test_imputes_only_missing_answers(self, spark, odd_data):
        rows_by_id = {
            row["row_id"]: row for row in fetch_sql_rows(odd_data, "labelled_raw")
        }
        actual = queries.education_imputation(spark, odd_data).collect()
        assert len(actual) == len(rows_by_id)
        for row_id, observed, predicted, is_imputed, education in actual:
            assert observed == rows_by_id[row_id]["escolaridade"]
            assert predicted in EDUCATION_LEVELS.labels
            assert is_imputed == (rows_by_id[row_id]["a005"] in (None, ""))
            assert education == (predicted if is_imputed else observed)


class TestPositionMaps:
    def test_recovers_held_out_position_map(self, spark, large_data):
        lines_df, all_deliveries = read_lines_and_deliveries(spark, large_data)
        mapped = next(
            d
            for d in all_deliveries
            if set(d.options.positions) == set(HOUSEHOLD.headers)
        )
        unmapped = replace(mapped, options=replace(mapped.options, positions={}))
        proposed_df = propose_position_maps(
            lines_df, [unmapped, *[d for d in all_deliveries if d.options.header]]
        )
        [(status, index_map)] = collect_row_counts(proposed_df, "status", "index_map")
        assert (status, json.loads(index_map)) == ("inferred", mapped.options.positions)

    def test_unseen_layouts_produce_no_incorrect_mappings(self, spark, large_data):
        lines_df, all_deliveries = read_lines_and_deliveries(spark, large_data)
        mapped = next(
            d
            for d in all_deliveries
            if set(d.options.positions) == set(HOUSEHOLD.headers)
        )
        parsed_df = parse_data_lines(lines_df, describe_files(lines_df, [mapped]))
        n_fields = parsed_df.agg(F.max("n_fields")).first()[0]
        shifted_layout = [n_fields, *range(n_fields)]
        layouts = [
            shifted_layout,
            *(np.random.default_rng(seed).permutation(n_fields) for seed in range(8)),
        ]
        deliveries = [d for d in all_deliveries if d.options.header]
        expected = {}
        for delivery_id, layout in enumerate(map(list, layouts), start=1000):
            reordered_fields = F.array(*[F.get("fields", int(i)) for i in layout])
            text = F.array_join(reordered_fields, "\t", "").alias("line_text")
            delivery_df = parsed_df.select(
                F.lit(delivery_id).alias("delivery_id"), "source_path", "line_no", text
            )
            lines_df = lines_df.unionByName(delivery_df, allowMissingColumns=True)
            deliveries.append(Delivery(delivery_id, 0, CsvOptions("\t", header=False)))
            positions = mapped.options.positions.items()
            expected[delivery_id] = {
                name: layout.index(position - 1) + 1 for name, position in positions
            }

        proposals = collect_row_counts(
            propose_position_maps(lines_df, deliveries), "delivery_id", "index_map"
        )
        actual = {delivery_id: json.loads(text) for delivery_id, text in proposals}
        assert actual[1000] == expected[1000]
        assert all(
            actual[delivery_id].items() <= expected_map.items()
            for delivery_id, expected_map in expected.items()
        )
        assert min(map(len, actual.values())) >= 10, sorted(map(len, actual.values()))

    def test_infers_reordered_fields_from_their_values(self, spark):
        people = [(35 if i % 2 else 26, 60 + i, 1 + i % 7) for i in range(35)]
        lines_by_delivery = {
            1: [
                "UF,A002,A005",
                *[f"{state},{age},{level}" for state, age, level in people],
            ],
            2: [f"{level},name,{age},{state}" for state, age, level in people],
        }
        lines_df = make_table_df(
            spark,
            LINES,
            [
                {
                    "delivery_id": delivery_id,
                    "source_path": "a.csv",
                    "line_no": line_no,
                    "line_text": text,
                }
                for delivery_id, lines in lines_by_delivery.items()
                for line_no, text in enumerate(lines)
            ],
        )
        invalid_options = CsvOptions(header=False, positions={"A002": 3, "UF": 99})
        proposed_df = propose_position_maps(
            lines_df, [Delivery(1, 0, CsvOptions()), Delivery(2, 0, invalid_options)]
        )
        actual = {
            row.field_name: (row.position, row.status) for row in proposed_df.collect()
        }
        assert actual == dict.fromkeys(HOUSEHOLD.headers, (None, "not_found")) | {
            "A005": (1, "inferred"),
            "A002": (3, "given"),
            "UF": (4, "inferred"),
        }

    def test_excludes_ambiguous_field_from_map(self, spark):
        lines_by_delivery = {1: ["UF,A002", *["26,61"] * 30], 2: ["26,26,x,x,61"] * 30}
        lines_df = make_table_df(
            spark,
            LINES,
            [
                {
                    "delivery_id": delivery_id,
                    "source_path": "a.csv",
                    "line_no": line_no,
                    "line_text": text,
                }
                for delivery_id, lines in lines_by_delivery.items()
                for line_no, text in enumerate(lines)
            ],
        )
        deliveries = [
            Delivery(1, 0, CsvOptions()),
            Delivery(2, 0, CsvOptions(header=False)),
        ]
        state_row = (
            propose_position_maps(lines_df, deliveries)
            .filter("field_name = 'UF'")
            .first()
        )
        assert (state_row.status, json.loads(state_row.index_map)) == (
            "ambiguous",
            {"A002": 5},
        )
