"""Tests for connected components, next-row lookup, batching, caching and scratch tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse import folders
from tallyhouse.llm.chunks import ChunkCache, split_at_white_space
from tallyhouse.llm.graphs import connected_components, local_roots
from tallyhouse.llm.ordering import with_next_row
from tallyhouse.llm.storage import scratch
from tallyhouse.llm.tasks import BATCH_BYTES, BoundedCache, map_columns
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples, find_connected_components


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 3000)),
        (5000, 5000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch(spark) as materialize:
        result_df = connected_components(
            create_control_df(spark, edges, "node long, other long"), materialize
        )
        assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
            item for item in expected.items() if item[0] != item[1]
        )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_roots(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(local_roots(30, left, right))) == find_connected_components(
        range(30), edges
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 1000])
def test_with_next_row_adds_successor_and_wraps_around(spark, n_rows):
    df = spark.range(n_rows).selectExpr("format_string('é\"%04d', id) AS name", "id")
    actual = with_next_row(df, "name").select("id", "next.id").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, (i + 1) % n_rows) for i in range(n_rows)
    )


def test_map_columns_limits_batch_size(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id", "repeat('x', 100000) AS text"
    )
    batch_sizes_df = map_columns(
        df, ["text"], lambda texts: [[texts.nbytes] * len(texts)], "n long"
    )
    assert [row.id for row in batch_sizes_df.collect()] == list(range(100))
    assert max(row.n for row in batch_sizes_df.collect()) <= BATCH_BYTES


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(str.upper, 2)
    assert [cache[key] for key in ("a", "b", "c", "x" * 100)] == [
        "A",
        "B",
        "C",
        "X" * 100,
    ]
    assert list(cache) == ["c"]


def bracketed(chunk):
    return b"[%s]" % chunk if chunk else b""


# Synthetic malformed byte strings; many are not valid UTF-8.
MALFORMED_BYTES = st.lists(
    st.sampled_from(b"ab \t\n\x0b\x1c\x00\xa0\xff"), max_size=12
).map(bytes)


@settings(deadline=None)
@given(
    st.lists(st.lists(MALFORMED_BYTES, max_size=5), max_size=5),
    st.sampled_from([0, 60, 10_000]),
)
def test_chunk_cache_matches_uncached_results(batches, capacity):
    cache = ChunkCache(bracketed, capacity)
    for texts in batches:
        sliced = pa.array([b"before", *texts, b"after"]).slice(1, len(texts))
        expected = [b"".join(map(bracketed, text.split())) for text in texts]
        assert cache.translate(split_at_white_space(sliced)) == expected


def test_full_chunk_cache_retains_frequent_chunks():
    cache_misses = []
    cache = ChunkCache(lambda chunk: cache_misses.append(chunk) or chunk, capacity=8000)
    for i in range(1000):
        (actual,) = cache.translate(split_at_white_space(pa.array([f"the w{i}"])))
        assert actual == b"thew%d" % i and cache.entries.nbytes <= 8000
    assert len(cache_misses) == len(set(cache_misses)) == 1001


def test_scratch_tables_are_removed(spark):
    with scratch(spark) as materialize:
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)
