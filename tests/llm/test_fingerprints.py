"""Test prefix hashes and fingerprints against direct string comparison."""

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.fingerprints import (
    PrefixHasher,
    common_extensions,
    equal_spans,
    fingerprint_similarity,
    with_fingerprints,
    with_fingerprint_similarity,
)
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples

TEXTS = st.text("ab\x00😀", max_size=40)


def alike(first, second):
    return fingerprint_similarity(
        PrefixHasher().fingerprint(first), PrefixHasher().fingerprint(second)
    )


@given(TEXTS, TEXTS, st.integers(0, 40), st.integers(0, 40))
def test_longest_common_extension(first, second, first_offset, second_offset):
    hasher = PrefixHasher()
    actual = hasher.extension(
        hasher.prefixes(first), hasher.prefixes(second), first_offset, second_offset
    )
    assert actual == len(
        os.path.commonprefix([first[first_offset:], second[second_offset:]])
    )


def test_longest_common_extension_on_long_text():
    hasher = PrefixHasher()
    common = "".join(random.Random(6).choices("ab😀", k=70_000))
    first = hasher.prefixes(f"{common}1")
    second = hasher.prefixes(f"{'x' * 20_001}{common}2")
    assert hasher.extension(first, second, 5, 20_006) == 69_995


@given(TEXTS, TEXTS)
def test_similarity_is_symmetric_and_one_only_for_equal_texts(first, second):
    assert 0 <= alike(first, second) == alike(second, first) <= 1
    assert (alike(first, second) == 1) == (first == second)


@pytest.mark.parametrize("n", [20, 333, 4096, 300_001])
def test_similarity_approximates_unedited_fraction(n):
    rng = random.Random(n)
    text, other = (
        "".join(rng.choices(alphabet, k=n)) for alphabet in ("abcdé", "vwxyz")
    )
    edits = {
        text[: n // 2] + other[n // 2 :]: 0.5,
        other[: n // 4] + text: 0.8,
        text[: n // 4] + text[n // 2 :]: 0.75,
        "!" + text[1:-1] + "!": 1 - 2 / n,
        other: 0,
    }
    for edited, expected in edits.items():
        assert expected - 0.13 <= alike(text, edited) <= expected + 0.01


def test_fingerprint_edge_cases(spark):
    def compute_similarities(*rows):
        pairs_df = create_control_df(
            spark, rows, "id long, a string, b string"
        ).selectExpr("*", "0 near")
        fingerprints_df = with_fingerprints(pairs_df, {"a": "fa", "b": "fb"})
        actual = with_fingerprint_similarity(
            fingerprints_df, "fa", {"fb": "near"}
        ).collect()
        assert all(len(row.fa) < 700 for row in actual)
        return to_sorted_tuples((row.id, round(row.near, 2)) for row in actual)

    long_text = "x" * 500_000
    assert compute_similarities((1, None, ""), (2, "a", None)) == [(1, 1), (2, 0)]
    assert compute_similarities((None, long_text, long_text)) == [(None, 1)]
    assert compute_similarities((3, long_text, long_text + "y"), (3, "ab", "ac")) == [
        (3, 0.5),
        (3, 0.98),
    ]
    assert compute_similarities() == []


def test_common_extensions_and_equal_spans(spark):
    schema = "a string, b string, asked array<array<long>>"
    offsets = [[2, 2], [0, 0], [9, 0], [-1, 0], [None, 0], None]
    extension_rows = [("banana", "a😀nanas", offsets), (None, "", None)]
    result_df = common_extensions(
        create_control_df(spark, extension_rows, schema), "a", "b", "asked"
    )
    assert [row.extensions for row in result_df.collect()] == [[4, 0, 0, 0, 0, 0], []]
    span_rows = [
        (
            "banana",
            "a😀nanas",
            [[2, 2, 4], [2, 4, 2], [2, 2, 5], [0, 0, 1], [0, 0, None]],
        )
    ]
    result_df = equal_spans(
        create_control_df(spark, span_rows, schema), "a", "b", "asked"
    )
    assert result_df.first().equal == [True, True, False, False, False]
