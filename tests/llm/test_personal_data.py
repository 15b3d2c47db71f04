"""Tests for rule-based PII detection, bootstrapped detection of missed spans, and redaction."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import (
    KINDS,
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tallyhouse.llm.tables import DOCUMENTS, read_corpus
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples, make_documents_df, uses_python_workers

# All addresses, numbers and keys in this file are synthetic test data.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def collect_learned_spans(spark, texts, **options):
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if not span.base
    }


def test_base_spans_match_brute_force(spark):
    rng = random.Random(7)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256",
        "007",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+378282246310005",
        "+",
        "@",
        ".",
        "-",
        " ",
        " ",
        "x",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(500)]
    actual = find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert [span[:3] for span in row.spans if span.base] == brute_force_spans(
            texts[row.doc_id]
        )
        for span in (span for span in row.spans if not span.base):
            assert (
                sum(
                    span.start < other.end and other.start < span.end
                    for other in row.spans
                )
                == 1
            )


def test_sample_corpus_spans_match_brute_force(spark, medium_data):
    texts = {
        row.doc_id: row.text
        for row in read_corpus(spark, medium_data, DOCUMENTS).collect()
    }
    result_df = queries.personal_data_spans(spark, medium_data)
    actual = result_df.collect()
    assert len(actual) == len(texts) and not uses_python_workers(result_df)
    for row in actual:
        spans = brute_force_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]{4}", texts[row.doc_id]) or row.spans == ",".join(
            formatted_spans
        )


def test_bootstrapping_iteratively_learns_identifiers_and_patterns(spark):
    texts = [f"please phone +1 555 010 {i:04} today" for i in range(60)]
    texts += [
        f"please phone 010-{i:04} now, or else dial 010-{i:04} twice" for i in range(8)
    ]
    texts += [
        "or else dial 0800 7654321 instead",
        "invoice dated 2020-01-31",
        "no numbers here",
    ]
    local_numbers = {("phone", f"010-{i:04}") for i in range(8)}
    assert (
        collect_learned_spans(spark, texts, bootstrap=BootstrapConfig(steps=1))
        == local_numbers
    )
    assert collect_learned_spans(spark, texts) == local_numbers | {
        ("phone", "0800 7654321")
    }


def test_bootstrapping_rejects_low_precision_context(spark):
    texts = [f"seen at 10.0.0.{i} then" for i in range(5)] + [
        "seen at 10.0.0.1 then"
    ] * 200
    texts += [f"seen at 2020-01-{day:02} then" for day in range(1, 29)]
    assert collect_learned_spans(spark, texts) == set()


def test_bootstrapping_learns_new_kind_from_seeds(spark):
    keys = [f"k{i:02}x9041z" for i in range(10)]
    seed_rows = [("secret", key.upper()) for key in keys[:8]]
    seeds_df = create_control_df(spark, seed_rows, "kind string, value string")
    actual = collect_learned_spans(
        spark, [f'api key = "{key}"' for key in keys], seeds=seeds_df
    )
    assert actual == {("secret", key) for key in keys}


def test_redaction_edge_cases(spark):
    repetitive_text = (
        "1" * 200_000
        + " "
        + "a" * 200_000
        + " "
        + "1 " * 200_000
        + "1x"
        + "a." * 50_000
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "clean", "clean"),
        (4, repetitive_text, repetitive_text),
        (None, "😀 a@b.cd, 10.0.0.1", "😀 <EMAIL>, <IP>"),
        (5, "x@1.2.3.4 y", "<EMAIL> y"),
        (5, "x@1.2.3.4 y", "<EMAIL> y"),
        (5, "+378282246310005", "<PHONE>"),
        (6, "é a@b.cd" * 20_000, "é <EMAIL>" * 20_000),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    result_df = redact_personal_data(docs_df)
    assert result_df.columns == docs_df.columns and not uses_python_workers(result_df)
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(case[::2] for case in cases)


def test_empty_table(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
