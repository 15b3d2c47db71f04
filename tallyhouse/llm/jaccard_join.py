"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Identical texts are deduplicated before the join.
2. Shingles are ordered by document frequency. A text whose prefix contains only shingles unique to
   that text cannot have a match and is pruned.
3. The remaining texts are indexed by individual rare tokens and by combinations of frequent tokens,
   taken from a prefix that is extended to compensate for combining them (Wang et al., 2016).
4. Texts that share a signature form a *neighbourhood*, keyed by its *pivot*: the member with the
   fewest unshared shingles. Signatures with the same pivot share a neighbourhood, so near-duplicates
   are compared only once or a few times, regardless of how many signatures they share.
5. Each neighbourhood is verified against the full shingle sets, in tiles of bounded size.

The only approximation is that shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import digest, row_key
from tallyhouse.llm.graphs import connected_components, local_roots
from tallyhouse.llm.shingles import shingle_sets, signatures
from tallyhouse.llm.storage import Materializer, scratch, store
from tallyhouse.llm.tasks import list_array, map_columns
from tallyhouse.llm.tiles import split_tile_sides, group_by_tile
from tallyhouse.operators.joins import broadcast_if_small

_TOKENS_PER_SET = 256
# For parallelism, even a neighbourhood that fits in one tile is split across tasks. This is both
# the target number of sets per chunk and the maximum number of chunks for that split.
_SPREAD = 32
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for a match.

    ``tile_tokens`` is the approximate maximum number of tokens on one side of a tile. It affects
    performance only.
    """

    words: int = 5
    percent: int = 80
    tile_tokens: int = 2**18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle
    length becomes a single shingle. Rows with a null or blank text, or a null id, never match.
    Rows that share an id are each evaluated on their own text. Other columns are ignored.
    """
    rows = _prepare_keyed_rows(docs, id_column, text_column)
    doc_sizes = store(_with_shingle_counts(rows, similarity))
    return doc_sizes.join(
        _find_component_roots(rows, doc_sizes, similarity), "digest", "left"
    ).select(
        F.col("key.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "key")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from :func:`duplicate_groups`, preserving all columns.

    The row with the minimum id is kept. Ties are broken by text hash, then by full-row hash.
    """
    rows = _prepare_keyed_rows(docs, id_column, text_column)
    with scratch(docs.sparkSession) as materialize:
        doc_sizes = materialize(_with_shingle_counts(rows, similarity))
        grouped = doc_sizes.join(
            _find_component_roots(rows, doc_sizes, similarity, materialize), "digest"
        )
        duplicate_keys = store(grouped.filter("key != root").select("key").distinct())
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64("row"))
    )
    unique_docs = keyed_docs.withColumn("turn", row_number).filter("turn = 1")
    return unique_docs.join(duplicate_keys, "key", "left_anti").select("row.*")


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``left_id, right_id, jaccard`` for every matching pair of distinct texts.

    Identical texts are represented by their minimum id. The number of pairs is quadratic in the
    size of a near-duplicate group; :func:`duplicate_groups` needs only enough pairs to connect it.
    """
    rows = _prepare_keyed_rows(docs, id_column, text_column)
    with scratch(docs.sparkSession) as materialize:
        token_sets = _shared_tokens(
            rows,
            materialize(_with_shingle_counts(rows, similarity)),
            similarity,
            materialize,
        )
        neighbours = materialize(
            _build_neighbourhoods(token_sets, similarity, materialize).withColumn(
                "settled", F.lit(False)
            )
        )
        schema = token_sets.selectExpr(
            "node", "node AS other", "double(size) AS jaccard"
        ).schema
        pairs = _group_into_tiles(neighbours, similarity, materialize).applyInArrow(
            lambda tile: _tile_pairs(similarity, tile), schema
        )
        ordered = pairs.selectExpr(
            "least(node, other) a", "greatest(node, other) b", "jaccard"
        )
        return store(
            ordered.distinct().selectExpr("a.id left_id", "b.id right_id", "jaccard")
        )


def _prepare_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column).alias("key"),
        F.when(F.col(id_column).isNotNull(), digest(text_column)).alias("digest"),
        F.col(text_column).alias("text"),
    )


def _with_shingle_counts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_shingles(texts: pa.Array) -> list[list[int]]:
        return [[len(tokens) for tokens in shingle_sets(texts, similarity.words)]]

    return map_columns(rows, ["text"], count_shingles, "size long")


def _with_tokens(
    rows: DataFrame, similarity: SimilarityConfig, fraction: float = 1
) -> DataFrame:
    """Replace ``text`` with its ``tokens`` in the lowest ``fraction`` of the hash range."""
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        token_sets = shingle_sets(texts, similarity.words)
        return [
            list_array(
                [
                    tokens[: tokens.searchsorted(max_hash, "right")]
                    for tokens in token_sets
                ]
            )
        ]

    return map_columns(rows, ["text"], tokenize, "tokens array<long>")


def _find_component_roots(
    rows: DataFrame,
    doc_sizes: DataFrame,
    similarity: SimilarityConfig,
    materialize_result: Materializer = store,
) -> DataFrame:
    """Return ``digest, root`` for each text with an exact or near duplicate.

    ``root`` is the minimum row key in the text's connected component.
    """
    with scratch(rows.sparkSession) as materialize:
        token_sets = _shared_tokens(rows, doc_sizes, similarity, materialize)
        roots = connected_components(
            _spanning_links(token_sets, similarity, materialize), materialize
        )
        texts = _distinct_texts(doc_sizes).join(roots, "node", "left")
        duplicates = texts.filter("copies > 1 OR root IS NOT NULL")
        return materialize_result(
            duplicates.selectExpr("digest", "coalesce(root, node) AS root")
        )


def _distinct_texts(doc_sizes: DataFrame) -> DataFrame:
    text_groups = doc_sizes.filter("size > 0 AND digest IS NOT NULL").groupBy(
        "digest", "size"
    )
    return text_groups.agg(F.min("key").alias("node"), F.count("*").alias("copies"))


def _filter_candidate_texts(
    rows: DataFrame, doc_sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the keys of distinct texts, pruning those with too many unshared shingles to match.

    Sampling part of the hash range is usually enough to rule a text out. The sample can only
    undercount unshared shingles, so pruning causes no false negatives.
    """
    fraction = 1.6 * (100 - similarity.percent) / 100
    sampled = _with_tokens(
        rows.selectExpr("key.content AS owner", "text"), similarity, fraction
    )
    token_owners = (
        sampled.select("owner", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
    )
    unshared_counts = (
        token_owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_own"))
    )
    texts = _distinct_texts(doc_sizes).join(
        unshared_counts, F.col("node.content") == F.col("owner"), "left"
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    return texts.filter(
        similarity.links(max_overlap, F.col("size"), max_overlap)
    ).select("node")


def _shared_tokens(
    rows: DataFrame,
    doc_sizes: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return each candidate text's size and shared tokens, in ascending document frequency."""
    candidates = broadcast_if_small(
        materialize(_filter_candidate_texts(rows, doc_sizes, similarity))
    )
    texts = rows.selectExpr("key AS node", "text").join(candidates, "node", "left_semi")
    token_sets = materialize(_with_tokens(texts.dropDuplicates(["node"]), similarity))
    sized_sets = token_sets.withColumn("size", F.size("tokens").cast("long"))
    tokens = sized_sets.select("node", "size", F.explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    ranked = (
        tokens.join(materialize(token_counts.filter("frequency > 1")), "token")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias("ranked")
        )
    )
    n_shared = F.size("ranked").cast("long")
    return materialize(
        ranked.filter(similarity.links(n_shared, F.col("size"), n_shared)).selectExpr(
            "node", "size", "ranked.token AS tokens", "ranked.frequency AS frequencies"
        )
    )


def _build_neighbourhoods(
    token_sets: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the members of each neighbourhood, flagged ``settled`` if they match the ``pivot``.

    A member's ``tokens`` hold its symmetric difference with the pivot, which is small for
    near-duplicates. ``n_shared`` counts the tokens it shares with any other text.
    """
    pivot_rank = F.struct((F.col("size") - F.size("tokens")).alias("n_own"), "node")
    doc_signatures = materialize(
        map_columns(
            token_sets.withColumn("standing", pivot_rank).drop("node"),
            ["size", "tokens", "frequencies"],
            partial(signatures, similarity.percent),
            "signatures array<long>",
        )
    )
    index = doc_signatures.select(
        "standing", F.explode("signatures").alias("signature")
    )
    buckets = index.groupBy("signature").agg(
        F.min("standing")["node"].alias("pivot"), F.count("*").alias("n")
    )
    candidates = index.join(materialize(buckets.filter("n > 1").drop("n")), "signature")
    pivots = token_sets.selectExpr(
        "node AS pivot", "size AS pivot_size", "tokens AS usual"
    )
    members = (
        candidates.select("pivot", "standing.node").distinct().join(token_sets, "node")
    )
    overlap = F.size(F.array_intersect("tokens", "usual")).cast("long")
    symmetric_diff = F.concat(
        F.array_except("tokens", "usual"), F.array_except("usual", "tokens")
    )
    return members.join(pivots, "pivot").select(
        "pivot",
        "node",
        "size",
        F.size("tokens").cast("long").alias("n_shared"),
        symmetric_diff.alias("tokens"),
        similarity.links(overlap, F.col("size"), F.col("pivot_size")).alias("settled"),
    )


def _spanning_links(
    token_sets: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return enough verified edges to produce the same connected components as the full join.

    Members that match their pivot (``settled``) are already connected through it, so they do not
    need to be compared with each other.
    """
    neighbours = materialize(_build_neighbourhoods(token_sets, similarity, materialize))
    pivot_edges = neighbours.filter("settled").selectExpr("node", "pivot AS other")
    forest_edges = _group_into_tiles(neighbours, similarity, materialize).applyInArrow(
        lambda tile: _tile_forest(similarity, tile), pivot_edges.schema
    )
    return pivot_edges.union(forest_edges)


def _group_into_tiles(
    neighbours: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> GroupedData:
    """Build tiles that pair each non-``settled`` member with the rest of its neighbourhood."""

    def count_chunks(condition: Column) -> Column:
        weight = F.sum(
            F.when(condition, F.size("tokens") + _TOKENS_PER_SET).otherwise(0)
        )
        min_chunks = F.least(F.count_if(condition) / _SPREAD, F.lit(_SPREAD))
        return F.ceil(F.greatest(weight / similarity.tile_tokens, min_chunks)).cast(
            "int"
        )

    layouts = neighbours.groupBy("pivot").agg(
        count_chunks(~F.col("settled")).alias("n_open"),
        count_chunks(F.col("settled")).alias("n_settled"),
        F.min("size").alias("least_size"),
    )
    can_match = similarity.links(F.col("n_shared"), F.col("size"), F.col("least_size"))
    candidates = neighbours.join(materialize(layouts.filter("n_open > 0")), "pivot")
    return group_by_tile(candidates.filter(can_match), ["pivot"])


def _verify_pairs(
    similarity: SimilarityConfig, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and Jaccard scores of matching pairs, via incidence matrix products."""
    left, right, pair_mask = split_tile_sides(tile)
    token_sets = tile["tokens"].combine_chunks()
    lengths = token_sets.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(token_sets)), lengths)
    tokens = token_sets.flatten().to_numpy()
    order = np.argsort(tokens)
    row_idx, tokens = row_idx[order], tokens[order]
    col_idx = np.cumsum(np.r_[0, tokens[1:] != tokens[:-1]])

    overlap = np.zeros(pair_mask.shape, np.int64)
    for start in range(0, col_idx[-1] + 1 if len(tokens) else 0, _COLUMNS_PER_PRODUCT):
        block = slice(*np.searchsorted(col_idx, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(token_sets), col_idx[block][-1] - start + 1), np.float32
        )
        incidence[row_idx[block], col_idx[block] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)

    # Recover the full overlap from the symmetric differences: A ^ B == (A ^ pivot) ^ (B ^ pivot).
    sizes = tile["size"].to_numpy()
    correction = tile["n_shared"].to_numpy() - lengths
    overlap += (correction[left, None] + correction[right]) // 2
    pair_mask &= similarity.links(overlap, sizes[left, None], sizes[right])
    left_idx, right_idx = np.nonzero(pair_mask)
    left = left[left_idx]
    right = right[right_idx]
    overlap = overlap[left_idx, right_idx]
    return left, right, overlap / (sizes[left] + sizes[right] - overlap)


def _tile_pairs(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    left, right, jaccard = _verify_pairs(similarity, tile)
    nodes = tile["node"]
    return pa.table(
        {"node": nodes.take(left), "other": nodes.take(right), "jaccard": jaccard}
    )


def _tile_forest(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    left, right, _ = _verify_pairs(similarity, tile)
    roots = local_roots(tile.num_rows, left, right)
    nodes = tile["node"]
    non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
    return pa.table(
        {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
    )
