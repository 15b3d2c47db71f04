"""Find near-duplicate embeddings with a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``.
A random rotation spreads that distance over all coordinates, which are then split into equal
blocks. At least one block must be within its share of the distance threshold, so a range join on
each block finds every matching pair. Candidates are then verified against the original vectors.

The range join partitions each block into a grid and replicates each vector to all cells within half
the search radius, so both vectors of a close pair appear in the cell containing their midpoint. The
pair is counted only in that cell, and only in the first block that finds it, so pairs are never
shuffled: tasks emit counts and spanning forests. Rotated coordinates are quantized to integers so
that these decisions are consistent across tasks.

A large cluster of near-duplicates skews the same cells in every block. Its *core* is a ball with a
radius of half the distance threshold. By the triangle inequality, all pairs within a core match, so
they are counted without being compared.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.columns import digest, row_key
from tallyhouse.llm.graphs import connected_components, local_roots
from tallyhouse.llm.storage import Materializer, scratch, store
from tallyhouse.llm.tasks import list_array, map_columns
from tallyhouse.llm.tiles import split_tile_sides, group_by_tile
from tallyhouse.operators.counts import count_by
from tallyhouse.operators.joins import broadcast_if_small

_SCALE = 2**14
_ROTATION_SEED = 1
_GRID_BITS = 24


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    block_width: int = 8,
    tile_rows: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept``. The search is exact.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. ``n_links`` counts the other directly linked rows,
    including identical vectors and duplicate rows. ``component_id`` is the minimum id in the
    connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. Other columns are ignored. ``block_width`` and ``tile_rows`` affect
    only performance: a task compares two batches of about ``tile_rows`` vectors at a time.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vector = F.col(vector_column)
    label = F.col(label_column)
    is_valid = (
        F.col(id_column).isNotNull()
        & label.isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    keyed_vectors = vectors.select(
        row_key(id_column, label, vector).alias("key"),
        F.when(is_valid, digest(label, vector)).alias("digest"),
        F.struct(label.alias("label"), F.size(vector).alias("length")).alias("space"),
        vector.alias("vector"),
    )
    with scratch(vectors.sparkSession) as materialize:
        unique_vectors = materialize(
            keyed_vectors.filter("digest IS NOT NULL")
            .groupBy("digest", "space", "vector")
            .agg(F.min("key").alias("node"), F.count("*").alias("copies"))
        )
        matches = materialize(
            _range_joins(
                unique_vectors, min_cosine, block_width, tile_rows, materialize
            )
        )
        linked_vectors = store(
            unique_vectors.select("digest", "node", "copies")
            .join(
                matches.groupBy("node").agg(F.sum("n_links").alias("n_others")),
                "node",
                "left",
            )
            .join(connected_components(matches, materialize), "node", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(n_others, 0) AS n_links",
                "coalesce(root, node).id AS component_id",
            )
            .filter("n_links > 0")
        )
    component_id = F.coalesce("component_id", "key.id")
    return keyed_vectors.join(linked_vectors, "digest", "left").select(
        F.col("key.id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.id")).alias("kept"),
    )


def _range_joins(
    unique_vectors: DataFrame,
    min_cosine: float,
    block_width: int,
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each linked vector's link count and a connected node, per core and per tile."""
    required_bits = F.ceil(F.log2(F.ceil(F.count("*") / tile_rows)))
    halvings = F.least(required_bits, F.lit(_GRID_BITS))
    grids = materialize(unique_vectors.groupBy("space").agg(halvings.alias("halvings")))
    vectors_with_grid = unique_vectors.join(grids, "space").select(
        "node",
        "copies",
        "vector",
        F.col("vector").alias("raw"),
        F.col("halvings").alias("bits"),
        F.col("space").withField("halvings", F.col("halvings")).alias("space"),
    )
    assign_cells = partial(_assign_grid_cells, min_cosine, block_width)
    output_schema = "code array<short>, cells array<long>"
    indexed_vectors = materialize(
        map_columns(vectors_with_grid, ["raw", "bits"], assign_cells, output_schema)
    )
    cores = materialize(
        _find_dense_cores(indexed_vectors, min_cosine, tile_rows, materialize)
    )
    core_totals = materialize(
        cores.groupBy("space", "core").agg(
            F.min("node").alias("other"), F.sum("copies").alias("n")
        )
    )
    core_links = cores.join(core_totals, ["space", "core"]).selectExpr(
        "node", "other", "n - copies AS n_links"
    )
    tiles = _group_into_tiles(
        indexed_vectors.join(cores.select("node", "core"), "node", "left"),
        tile_rows,
        materialize,
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _join_tile(min_cosine, block_width, tile), core_links.schema
    )
    return core_links.union(tile_links)


def _find_dense_cores(
    indexed_vectors: DataFrame,
    min_cosine: float,
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Find vectors within half the distance threshold of their densest cell's median."""
    assignments = indexed_vectors.select(
        "node", "space", F.explode("cells").alias("core")
    )
    dense_cells = materialize(
        count_by(assignments, ["space", "core"]).filter(F.col("n") > 2 * tile_rows)
    )
    densest_cell_per_node = (
        assignments.join(dense_cells, ["space", "core"])
        .groupBy("node")
        .agg(F.max(F.struct("n", "core"))["core"].alias("core"))
    )
    candidates = materialize(
        indexed_vectors.select("node", "space", "copies", "code").join(
            densest_cell_per_node, "node"
        )
    )
    coordinates = candidates.select("space", "core", F.posexplode("code"))
    medians = coordinates.groupBy("space", "core", "pos").agg(
        F.percentile_approx("col", 0.5, 100).cast("double").alias("median")
    )
    centres = medians.groupBy("space", "core").agg(
        F.sort_array(F.collect_list(F.struct("pos", "median")))["median"].alias(
            "centre"
        )
    )
    squared_diffs = F.zip_with("code", "centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    radius = _SCALE * math.sqrt(2 - 2 * min_cosine) / 2 - F.sqrt(F.size("code"))
    core_members = candidates.join(materialize(centres), ["space", "core"]).filter(
        distance <= radius
    )
    return core_members.select("node", "space", "core", "copies")


def _group_into_tiles(
    indexed_vectors: DataFrame, tile_rows: int, materialize: Materializer
) -> GroupedData:
    """Split each cell into tiles, skipping comparisons within its largest core."""
    assignments = indexed_vectors.withColumn("cell", F.explode("cells")).drop("cells")
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("n", "core")))
    n_core_rows = F.coalesce(largest_core["n"], F.lit(0))

    def count_partitions(n_rows: Column) -> Column:
        return F.greatest(F.round(n_rows / tile_rows), F.sign(n_rows)).cast("int")

    layouts = (
        count_by(assignments, ["space", "cell", "core"])
        .groupBy("space", "cell")
        .agg(
            largest_core["core"].alias("largest_core"),
            count_partitions(n_core_rows).alias("n_settled"),
            count_partitions(F.sum("n") - n_core_rows).alias("n_open"),
        )
    )
    in_largest_core = F.coalesce(F.col("core") == F.col("largest_core"), F.lit(False))
    joined = assignments.join(
        broadcast_if_small(materialize(layouts)), ["space", "cell"]
    )
    return group_by_tile(
        joined.withColumn("settled", in_largest_core).drop("largest_core"),
        ["space", "cell"],
    )


class _BlockLayout:
    """The blocks, squared distance threshold and grid for vectors of a given dimension."""

    def __init__(self, length: int, halvings: int, min_cosine: float, block_width: int):
        self.length = length
        self.width = min(block_width, length)
        self.count = math.ceil(length / self.width)
        # Rounding increases the difference between two vectors by at most 1 per coordinate.
        radius = _SCALE * math.sqrt((2 - 2 * min_cosine) / self.count) + math.sqrt(
            self.width
        )
        self.budget = math.ceil(radius**2) + 1
        distribution = NormalDist(0, _SCALE / math.sqrt(self.count * self.width))
        bins_per_axis = [
            2 ** len(range(axis, halvings, self.width)) for axis in range(self.width)
        ]
        self.grid = [
            np.rint([distribution.inv_cdf(i / n) for i in range(1, n)])
            for n in bins_per_axis
        ]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors. Output axes are vector, block and coordinate."""
        rng = np.random.RandomState(_ROTATION_SEED)
        rotation, _ = np.linalg.qr(
            rng.standard_normal((self.count * self.width, self.length))
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(unit_vectors @ rotation.T * _SCALE).reshape(
            -1, self.count, self.width
        )

    def cells_near(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return the cells within half the search radius of each vector, across all blocks."""
        points = codes.reshape(-1, self.width)
        point_idx = np.arange(len(points))
        cell = np.zeros(len(points), np.int64)
        sq_dist = np.zeros(len(points))
        for axis, edges in enumerate(self.grid):
            value = points[point_idx, axis, None]
            axis_dist = np.maximum(
                np.r_[-np.inf, edges] - value, value - np.r_[edges, np.inf]
            ).clip(0)
            next_sq_dist = sq_dist[:, None] + axis_dist**2
            row_idx, bin_idx = np.nonzero(4 * next_sq_dist <= self.budget)
            point_idx = point_idx[row_idx]
            cell = cell[row_idx] * (len(edges) + 1) + bin_idx
            sq_dist = next_sq_dist[row_idx, bin_idx]
        vector_idx, block = np.divmod(point_idx, self.count)
        return np.split(
            cell * self.count + block, np.flatnonzero(np.diff(vector_idx)) + 1
        )

    def holds_midpoints(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        in_cell = np.ones((len(left), len(right)), bool)
        for axis, edges in reversed(list(enumerate(self.grid))):
            cell, bin_idx = divmod(cell, len(edges) + 1)
            if len(edges):
                low, high = np.r_[-np.inf, edges, np.inf][bin_idx : bin_idx + 2]
                midpoints = (left[:, axis, None] + right[:, axis]) / 2
                in_cell &= (low <= midpoints) & (midpoints < high)
        return in_cell

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        scores = left @ (2 * right.T)
        scores -= (right**2).sum(1)
        return scores >= ((left**2).sum(1) - self.budget)[:, None]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two to keep squares in range."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(1, keepdims=True))[1])


def _assign_grid_cells(
    min_cosine: float, block_width: int, vectors: pa.Array, halvings: pa.Array
) -> tuple:
    layout_keys = np.column_stack(
        [vectors.value_lengths().to_numpy(), halvings.to_numpy()]
    )
    rotated = [None] * len(vectors)
    cells = [None] * len(vectors)
    for layout_key in np.unique(layout_keys, axis=0):
        rows = np.flatnonzero((layout_keys == layout_key).all(1))
        layout = _BlockLayout(*layout_key.tolist(), min_cosine, block_width)
        codes = layout.codes(_to_scaled_matrix(vectors.take(rows)))
        for row, code, nearby_cells in zip(
            rows, codes.astype(np.int16), layout.cells_near(codes)
        ):
            rotated[row], cells[row] = code.ravel(), nearby_cells
    return list_array(rotated), list_array(cells)


def _join_tile(min_cosine: float, block_width: int, tile: pa.Table) -> pa.Table:
    space = tile["space"][0].as_py()
    layout = _BlockLayout(space["length"], space["halvings"], min_cosine, block_width)
    cell, block = divmod(tile["cell"][0].as_py(), layout.count)
    codes = tile["code"].combine_chunks().flatten().to_numpy().astype(np.float64)
    codes = codes.reshape(tile.num_rows, layout.count, layout.width)

    left, right, pair_mask = split_tile_sides(tile)
    core_ids = tile["core"].fill_null(-1).to_numpy()
    pair_mask &= (core_ids[left, None] != core_ids[right]) | (core_ids[right] < 0)
    pair_mask &= layout.in_range(codes[left, block], codes[right, block])
    has_right = pair_mask.any(1)
    has_left = pair_mask.any(0)
    left = left[has_right]
    right = right[has_left]
    pair_mask = pair_mask[has_right][:, has_left]
    pair_mask &= layout.holds_midpoints(cell, codes[left, block], codes[right, block])
    for earlier_block in range(block):
        if pair_mask.any():
            pair_mask &= ~layout.in_range(
                codes[left, earlier_block], codes[right, earlier_block]
            )
    if pair_mask.any():
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        squared_norms = (vectors**2).sum(1)
        norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        pair_mask &= vectors[left] @ vectors[right].T / norm_products >= min_cosine

    copies = tile["copies"].to_numpy()
    n_links = np.zeros(tile.num_rows, np.int64)
    n_links[left] += pair_mask @ copies[right]
    n_links[right] += copies[left] @ pair_mask
    left_idx, right_idx = np.nonzero(pair_mask)
    roots = local_roots(tile.num_rows, left[left_idx], right[right_idx])
    linked = np.flatnonzero(n_links)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "other": nodes.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )
