"""Test that line deduplication removes only repeat occurrences of each line window."""

import random

import pytest

from tallyhouse.llm.line_dedup import remove_repeated_lines
from tests.llm.support import to_sorted_tuples, make_documents_df, uses_python_workers


def brute_force_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(removed_indices)


def run_line_dedup(docs_df, **options):
    result_df = remove_repeated_lines(docs_df, **options)
    return to_sorted_tuples(
        result_df.select("doc_id", "text", "n_lines_removed").collect()
    )


@pytest.mark.parametrize("size", [1, 3])
def test_matches_brute_force(spark, size):
    rng = random.Random(size)
    choices = ["", " ", "a", " a\r", "b", "ab", "c", "é😀", "d", "e"]
    rows = [
        (doc_id, "\n".join(rng.choices(choices, k=rng.randrange(25))))
        for doc_id in range(200)
    ]
    rows.append((-1, "\n".join(f"line {i % 30000}" for i in range(60000))))
    assert run_line_dedup(
        make_documents_df(spark, rows), window=size
    ) == to_sorted_tuples(brute_force_dedup(rows, size))


def test_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x\ny"),
        (4, "x\ny"),
        (None, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "z\na\nb\nc"),
        (6, "d\ne\nf"),
        (6, "d\ne\nf"),
    ]
    assert run_line_dedup(make_documents_df(spark, rows)) == to_sorted_tuples(
        [
            (1, None, 0),
            (2, "", 0),
            (3, "x\ny", 0),
            (4, "x\ny", 0),
            (None, "a\nb\nc", 0),
            (5, "", 3),
            (5, "", 3),
            (5, "z", 3),
            (6, "d\ne\nf", 0),
            (6, "d\ne\nf", 0),
        ]
    )


def test_empty_table_preserves_columns_and_uses_no_python_workers(spark):
    docs_df = make_documents_df(spark, [])
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines_removed"]
    assert result_df.collect() == [] and not uses_python_workers(result_df)
