"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_groups,
    similar_pairs,
)
from tallyhouse.llm.shingles import set_signatures, shingle_sets
from tests.llm.support import (
    to_sorted_tuples,
    make_documents_df,
    find_connected_components,
    random_words,
)


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_jaccard_join(texts, similarity):
    doc_shingles = [shingles(text, similarity.words) for text in texts]
    return doc_shingles, [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in itertools.combinations(enumerate(doc_shingles), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def make_near_duplicate_corpus():
    """Generate clusters of near-duplicate texts.

    One cluster holds a third of all texts, and many clusters share a boilerplate passage.
    """
    rng = random.Random(8)
    boilerplate, texts = random_words(rng, 30), []
    small_clusters = [(rng.randrange(1, 90), 7) for _ in range(40)]
    for length, n_copies in [(120, 150), (400, 20), *small_clusters]:
        cluster = [random_words(rng, length) + boilerplate * (length % 3 == 1)]
        for _ in range(n_copies):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randrange(4)] = random_words(
                    rng, rng.randrange(3)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(5, 80, 8000), SimilarityConfig(1, 50)],
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus()
    doc_shingles, pairs = brute_force_jaccard_join(texts, similarity)
    roots = find_connected_components(range(len(texts)), (pair[:2] for pair in pairs))
    actual = duplicate_groups(
        make_documents_df(spark, enumerate(texts)), similarity
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, len(doc_shingles[doc_id]), root) for doc_id, root in roots.items()
    )


def test_pairs_match_brute_force(spark):
    texts = sorted(set(make_near_duplicate_corpus()))
    similarity = SimilarityConfig(4, 85, 8000)
    actual = similar_pairs(
        make_documents_df(spark, enumerate(texts + texts[:50])), similarity
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_jaccard_join(texts, similarity)[1]
    )


def test_edge_cases(spark):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (None, "a b"),
        (5, "A\tb "),
        (6, "a b"),
        (6, "a b"),
        (7, "É"),
        (8, "é"),
        (8, "a b"),
        (9, long_text),
        (9, long_text),
        (10, long_text + " more"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert to_sorted_tuples(duplicate_groups(docs_df).collect()) == to_sorted_tuples(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (None, 1, None),
            (5, 1, 5),
            (6, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
            (8, 1, 5),
            (9, 99_996, 9),
            (9, 99_996, 9),
            (10, 99_997, 9),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples([*rows[:6], *rows[8:10], (9, long_text)])


def test_empty_table(spark):
    assert duplicate_groups(make_documents_df(spark, [])).collect() == []


@given(
    st.lists(
        st.none() | st.text("aAbÉ \t\n\x0b\x0c\r\x1c\xa0", max_size=20), min_size=1
    ),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, n_words):
    hashed = shingle_sets(pa.array(texts, pa.string()), n_words)
    for (a, a_text), (b, b_text) in itertools.product(zip(hashed, texts), repeat=2):
        assert np.isin(a, b).sum() == len(
            shingles(a_text, n_words) & shingles(b_text, n_words)
        )


@settings(deadline=None, max_examples=1000)
@given(st.integers(0, 2**32), st.integers(1, 300), st.sampled_from([50, 80, 85, 100]))
def test_sets_at_the_threshold_share_a_signature(seed, n_common, percent):
    rng = np.random.default_rng(seed)
    n_union = n_common * 100 // percent
    tokens = rng.integers(-(2**63), 2**63, n_union)
    frequencies = np.sort(
        rng.choice([2, 100, 5000], n_union, p=rng.dirichlet([0.3] * 3))
    )
    # Put the differing tokens early in the sort order, the worst case for prefix filtering.
    n_differing = n_union - n_common
    differing = rng.permutation(min(n_union, n_differing * rng.integers(1, 4)))[
        :n_differing
    ]
    first, second = (
        np.delete(np.arange(n_union), excluded)
        for excluded in np.split(differing, [rng.integers(len(differing) + 1)])
    )
    signatures = [
        set_signatures(percent, len(indices), tokens[indices], frequencies[indices])
        for indices in (first, second)
    ]
    assert np.intersect1d(*signatures).size


def test_frequent_tokens_use_linear_number_of_composite_signatures():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 20_000))
    tokens[1, :2] = tokens[0, :2]
    frequent = [
        set_signatures(80, len(token_set), token_set, np.full(len(token_set), 5000))
        for token_set in tokens
    ]
    rare = [
        set_signatures(80, len(token_set), token_set, np.full(len(token_set), 2))
        for token_set in tokens
    ]
    assert np.intersect1d(*rare).size == 2 and np.intersect1d(*frequent).size == 0
    assert len(frequent[0]) < 5 * tokens.shape[1]
