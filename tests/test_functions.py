"""Test column expressions against expected values and plain Python implementations."""

import csv
import io
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.codes import decode, look_up, recover_label
from tallyhouse.functions.delimited import delimiter_pattern, is_blank, split_fields
from tallyhouse.functions.numbers import band, lenient_int, sampling_weight
from tallyhouse.functions.periods import extract_path_number, utc_date
from tallyhouse.functions.shapes import position_in
from tallyhouse.questionnaire import AGE_BANDS, HOUSEHOLD, ANSWER_CODES
from tallyhouse.workspace import session_settings
from tests.support import evaluate_expression

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def check(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def parse_age_reference(text):
    match = re.fullmatch(
        r"([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)", text.strip(" \t\n\v\f\r")
    )
    age = int(match[1] + (match[2] or "0")) if match else None
    return age if match and -(2**31) <= age < 2**31 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_truncates_decimals_and_nulls_invalid_input(spark, ansi):
    cases = {
        "34": 34,
        "034": 34,
        " 34\t": 34,
        "34.7": 34,
        "+5": 5,
        "-1": -1,
        ".5": 0,
        "-0.5": 0,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1e2": None,
        "24,5": None,
        "２５": None,
        "": None,
        None: None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, lenient_int, cases)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("0189.+- \t\n\v\x01e", max_size=12), min_size=100, max_size=200)
)
def test_lenient_int_matches_python_reference(spark, texts):
    assert evaluate_expression(spark, lenient_int, texts) == [
        parse_age_reference(text) for text in texts
    ]


def test_bands_include_lower_edge_and_outer_bands_are_unbounded(spark):
    cases = {
        "-1": "0-14",
        "14": "0-14",
        "15": "15-24",
        "24": "15-24",
        "25": "25-39",
        "39": "25-39",
        "40": "40-59",
        "59": "40-59",
        "60": "60+",
        "999": "60+",
        None: None,
    }
    check(spark, lambda text: band(text.cast("int"), AGE_BANDS), cases)


def test_decode_requires_exact_string_match(spark):
    cases = {"1": "Sim", "2": "Não", "3": "Não sabe", "9": "Ignorado"}
    cases |= dict.fromkeys(["4", "01", " 1", "1.0", "1,2", "Sim", "", None])
    check(spark, lambda code: decode(code, ANSWER_CODES), cases)


def test_recovers_labels_from_malformed_codes(spark):
    cases = {"01": "Sim", " 2.00 ": "Não", "NÃO SABE": "Não sabe"}
    cases |= dict.fromkeys(["1.", "1.5", "\t1", "1\n", "nao", "0", None])
    check(spark, lambda code: recover_label(code, ANSWER_CODES), cases)


@pytest.mark.parametrize("choices", [[], [""], ["a", "", "ã"], ["a,b", "a", ""]])
def test_position_in_returns_one_based_index_or_zero(spark, choices):
    texts = ["a", "b", "a,b", ",", "ã", ""]
    cases = {text: choices.index(text) + 1 if text in choices else 0 for text in texts}
    check(spark, lambda text: position_in(text, choices), cases | {None: None})


def test_lookup_entries_are_not_interpreted_as_sql(spark):
    entries = {"'": "it's", "\\": "\\n", "${a}": "${spark.app.name}"}
    check(spark, lambda key: look_up(key, entries), entries)


def test_sampling_weight_accepts_only_plain_positive_decimals(spark):
    cases = {"1": 1.0, "031.25": 31.25}
    cases |= dict.fromkeys(
        ["0", "0.0", "-5", "1e3", "5.", " 7", "7\n", "1234567890", "NaN", None]
    )
    check(spark, sampling_weight, cases)


def test_period_uses_first_path_match_without_range_check(spark):
    def extract_period(path):
        return F.array(
            *[
                extract_path_number(path, pattern)
                for pattern in HOUSEHOLD.period_patterns.values()
            ]
        )

    check(
        spark,
        extract_period,
        {
            "ano=2020/mes=07/a.csv": [2020, 7],
            "ano=2020/mes=13/a.csv": [2020, 13],
            "ano=2020/mes=123/a.csv": [2020, 12],
            "plano=2019/ano=2020/mes=7/a.csv": [2019, 7],
            "ano=20/mes=07/a.csv": [None, 7],
            "ANO=2020/MES=07/a.csv": [None, None],
        },
    )


def test_extracts_dates_in_utc(spark):
    check(
        spark,
        lambda text: utc_date(text.cast("timestamp")),
        {
            "2021-01-01T00:00:00Z": date(2021, 1, 1),
            "2020-12-31T23:59:59.999999Z": date(2020, 12, 31),
            "1969-12-31T23:59:59Z": date(1969, 12, 31),
        },
    )


def test_only_spaces_and_tabs_are_blank(spark):
    check(spark, is_blank, {"": True, " \t ": True, ",": False, "\r": False})


@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text("1ã ,|\t", max_size=3), min_size=1), min_size=40, max_size=80
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, delimiter, records):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(records)

    def split_line(line):
        return split_fields(line, F.lit(delimiter), F.lit(delimiter_pattern(delimiter)))

    assert (
        evaluate_expression(spark, split_line, buffer.getvalue().splitlines())
        == records * 2
    )
