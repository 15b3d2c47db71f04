"""Tests for maximal segment search and the toxicity model, including held-out evaluation."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries, storage, toxicity
from tallyhouse.llm.segments import NullDistribution, maximal_segments
from tallyhouse.llm.tables import LABELS, read_corpus
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tallyhouse.sources.tables import create_control_df
from tallyhouse.workspace import session_settings
from tests.llm.support import (
    to_sorted_tuples,
    make_documents_df,
    random_words,
    get_shuffle_metrics,
)

# Synthetic toxic words for the tests.
INSULTS = ["grumblewort", "grumblesnout", "grumblepot"]


def brute_force_maximal_segments(scores, offset=0):
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    i, j = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    best = offset + i, offset + j, sum(scores[i:j])
    return [
        *brute_force_maximal_segments(scores[:i], offset),
        best,
        *brute_force_maximal_segments(scores[j:], offset + j),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores)) == brute_force_maximal_segments(scores)


def test_segment_significance_decreases_with_text_length():
    null_distribution = NullDistribution.fit(
        floor=2, n_tokens=999_000, n_segments=999, excess=999
    )
    assert null_distribution.surprise(2, 1000) == pytest.approx(0)
    assert (
        null_distribution.surprise(5, 10)
        > null_distribution.surprise(5, 1000)
        == pytest.approx(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [(None, "x"), (900, None)]
    labels = [(None, 1), (900, 1), (1, None)]
    for doc_id in range(400):
        words = random_words(rng, 80, 300) + rng.sample(
            INSULTS, 2 if doc_id % 20 == 0 else 0
        )
        rows += [(doc_id, " ".join(rng.sample(words, len(words))))] * 2
        labels.append((doc_id, int(doc_id % 20 == 0)))
    labels_df = create_control_df(spark, labels * 2, "doc_id long, toxic int")
    return train_toxicity(make_documents_df(spark, rows), labels_df)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(random_words(random.Random(1), 50_000, 300))
    passages = [
        "Grumblewort, w1 GRUMBLEPOT grumblepot",
        "grumblesnout grumblefish w2 grumblewort",
    ]
    text = f"😀 {filler} {passages[0]}! {filler} {passages[1]}"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[span.start : span.end] for span in row.passages] == passages


def test_edge_cases(spark, model):
    rows = [(1, None), (2, ""), (3, "?!"), (None, "w1 w2")] + [(4, "a grumblepot")] * 2
    docs_df = make_documents_df(spark, rows)
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert [score >= 0.5 for score in scores] == [False] * 4 + [True] * 2
    assert all(0 < score < 1 for score in scores)
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:4]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = make_documents_df(spark, [(1, "one two three four")])
    model = train_toxicity(
        docs_df, create_control_df(spark, labels, "doc_id long, toxic int")
    )
    assert score_toxicity(docs_df, model).first().score < 0.5


@pytest.fixture
def plans_fixed_in_advance(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def test_rare_words_reach_final_shuffle_only_as_stems(
    spark, monkeypatch, plans_fixed_in_advance
):
    texts = [
        "walks to",
        "walked to",
        "Walking to",
        "",
        None,
        " ".join(map(str, range(100))),
    ]
    rows = [(0, text, 0) for text in texts]
    examples_df = create_control_df(spark, rows, "y int, text string, fold int")
    collected_dfs = []
    original_to_arrow = type(examples_df).toArrow
    monkeypatch.setattr(
        type(examples_df),
        "toArrow",
        lambda df: collected_dfs.append(df) or original_to_arrow(df),
    )
    features, counts = toxicity._feature_counts(examples_df, 100)
    assert dict(zip(features, counts[0, 0])) == {"": 106, "to$": 3, "wal": 3, "walk": 3}
    assert get_shuffle_metrics(collected_dfs[0], "shuffleRecordsWritten")[0] < 50


def test_texts_without_near_duplicates_are_not_shuffled(
    spark, monkeypatch, plans_fixed_in_advance
):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, 500)) for _ in range(100)]
    docs_df = make_documents_df(spark, enumerate(texts + texts[:2]))
    labels_df = create_control_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(102)], "doc_id long, toxic int"
    )
    shuffle_sizes, original_write = [], storage._write

    def write_with_metrics(df, path):
        df.collect()
        shuffle_sizes.extend(get_shuffle_metrics(df, "dataSize"))
        return original_write(df, path)

    monkeypatch.setattr(storage, "_write", write_with_metrics)
    train_toxicity(docs_df, labels_df)
    assert 0 < sum(shuffle_sizes) < sum(map(len, texts)) / 5


@pytest.mark.parametrize("settings", [{}, {BROADCAST_LIMIT_SETTING: "0"}])
def test_training_examples_keep_min_text_per_cluster_and_label(spark, settings):
    expected = [
        (0, ""),
        (0, "A b c"),
        (1, "a b c"),
        (0, "all alone"),
        (1, "x y z"),
        (0, "x y z"),
    ]
    duplicates = [(0, ""), (0, " \n"), (0, "a b c")] + [(1, "a b c")] * 50
    labelled_df = create_control_df(spark, duplicates + expected, "y int, text string")
    with session_settings(spark, settings), storage.scratch(spark) as materialize:
        assert to_sorted_tuples(
            toxicity._build_training_examples(labelled_df, materialize)
            .drop("fold")
            .collect()
        ) == to_sorted_tuples(expected)


def test_held_out_precision_and_recall(spark, large_data):
    scores_df = queries.toxicity_scores(spark, large_data)
    rows = scores_df.join(read_corpus(spark, large_data, LABELS), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.toxic for row in held_out_rows if row.predicted]) >= 0.95
    # Some low-quality texts are still labelled toxic even though noise replaced all their toxic words.
    assert (
        np.mean([row.predicted for row in held_out_rows if row.toxic and row.quality])
        >= 0.95
    )
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.9
